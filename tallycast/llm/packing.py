"""Pack documents into fixed-length sequences that each contain a configurable mixture of sources.

Each source is a queue of tokens. Deficit round-robin scheduling interleaves the queues, and the resulting stream is
split into sequences. A token's position in the stream depends only on its offset in its queue, so deficits carry over
across sequences and partitions, while a source of any size is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tallycast.errors import require_columns
from tallycast.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    enumerate_items,
    sizes_to_offsets,
    run_offsets,
)
from tallycast.llm.documents import to_valid_text
from tallycast.llm.encoding import Vocabulary
from tallycast.llm.round_robin import RoundRobinSchedule
from tallycast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    split_batches,
)
from tallycast.workspace import materialize_as_parquet

_PIECES_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_TOKENS_PER_BUCKET = 1 << 26
# Buckets are hash-partitioned across tasks, so each task needs many of them to avoid skew on a large source.
_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class SourceMixture:
    """The proportion of each source in a sequence.

    A source's weight comes from ``weights``, or is ``other_weight`` if it is not listed. Without ``weights``, it is the
    source's token count raised to ``exponent``: 1 preserves the corpus mixture and 0 weights all sources equally.

    Up to ``max_queues`` sources get a dedicated queue, those listed in ``weights`` first and then the largest. The
    remaining sources and documents with no source share one additional queue. Listed sources never use the shared
    queue: if the documents contain more than ``max_queues`` of them, packing raises ``ValueError``.
    """

    weights: Mapping[str, float] | None = None
    other_weight: float = 1.0
    exponent: float = 1.0
    max_queues: int = 255

    def __post_init__(self):
        if not all(
            0 < weight < np.inf
            for weight in [self.other_weight, *(self.weights or {}).values()]
        ):
            raise ValueError(
                "Weights must be positive and finite; filter out the sources that are not wanted"
            )

    def weight(self, source: str | None, num_tokens: int) -> float:
        """Return the weight of a queue given its source and token count."""
        return (
            self.weights.get(source, self.other_weight)
            if self.weights
            else float(num_tokens) ** self.exponent
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 2048,
    mixture: SourceMixture = SourceMixture(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill ``window``-token sequences.

    Each output row is one piece: its ``doc_id`` and ``source``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit
    integers. Every sequence except the last is full. When a source is exhausted, the others keep their relative
    proportions. Documents are ordered by a hash of their id and text, so the result does not depend on partitioning.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Rows with a null or
    duplicate id are all packed. Other columns are ignored, and an empty input produces an empty result.
    """
    require_columns(documents, ["doc_id", "text", "source"], "table of documents")
    texts = documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        to_valid_text().alias("text"),
    )
    texts = texts.withColumn("place", xxhash64("doc_id", "text"))
    schema = "doc_id long, source string, place long, tokens long, ids binary"
    encoded = materialize_as_parquet(
        map_batches(texts, partial(_encode_documents, vocabulary, end_id), schema),
        "token-ids",
    )

    sources, queue_sizes = _plan_queues(encoded, mixture)
    if not queue_sizes.any():
        return documents.sparkSession.createDataFrame([], _PIECES_SCHEMA)
    schedule = RoundRobinSchedule.of(
        queue_sizes,
        np.array(list(map(mixture.weight, [None, *sources], queue_sizes))),
        window,
    )
    queue_id = zeroifnull(
        array_position(lit(sources).cast("array<string>"), col("source"))
    )
    queued = _with_token_offsets(
        encoded.withColumn("queue", queue_id), int(queue_sizes.sum())
    )
    return map_batches(
        queued,
        partial(_split_documents, schedule, window, vocabulary.id_type),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, piece start ``offsets`` and concatenated ``ids``.

    The ids are padded to ``window`` unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = substring(lit(pad_id.to_bytes(4, "little") * window), 1, 4 * pad_length)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        concat(ids, padding).alias("ids"),
    )


def _encode_documents(
    vocabulary: Vocabulary, end_id: int, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        ids, offsets = vocabulary.encoder().encode(batch["text"], end_id)
        yield batch["doc_id"], batch["source"], batch["place"], np.diff(
            offsets
        ), to_binary_array(ids, offsets)


def _plan_queues(
    encoded: DataFrame, mixture: SourceMixture
) -> tuple[list[str], np.ndarray]:
    """Return the sources of the dedicated queues (numbered from 1) and each queue's token count. Queue 0 is shared."""
    source_sizes = (
        encoded.filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("tokens").alias("tokens"))
    )
    has_weight = col("source").isin(list(mixture.weights or ()))
    if len(mixture.weights or ()) > mixture.max_queues:
        num_weighted = source_sizes.filter(has_weight).count()
        if num_weighted > mixture.max_queues:
            raise ValueError(
                f"{num_weighted} sources have a weight, but only {mixture.max_queues} can have a queue; raise max_queues"
            )
    dedicated_sizes = dict(
        sorted(
            source_sizes.orderBy(has_weight.desc(), desc("tokens"), "source").take(
                mixture.max_queues
            )
        )
    )
    total_tokens = encoded.agg(zeroifnull(F.sum("tokens"))).first()[0]
    return list(dedicated_sizes), np.array(
        [total_tokens - sum(dedicated_sizes.values()), *dedicated_sizes.values()],
        np.int64,
    )


def _with_token_offsets(documents: DataFrame, total_tokens: int) -> DataFrame:
    """Add ``ahead``, each document's token offset in its queue, using a separate prefix sum per hash-range bucket."""
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    min_buckets = max(
        num_partitions * _BUCKETS_PER_TASK, total_tokens // _TOKENS_PER_BUCKET
    )
    bucketed = documents.withColumn(
        "stretch", shiftright("place", 64 - min_buckets.bit_length())
    )

    def sum_preceding_tokens(window_spec: WindowSpec) -> Column:
        return F.sum("tokens").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("tokens")

    # Seed each bucket with a row holding the token total of all earlier buckets. Its `place` is null, so it sorts first.
    bucket_sizes = bucketed.groupBy("queue", "stretch").agg(
        F.sum("tokens").alias("tokens")
    )
    seed_rows = bucket_sizes.withColumn(
        "tokens", sum_preceding_tokens(Window.partitionBy("queue").orderBy("stretch"))
    )
    bucket_window = Window.partitionBy("queue", "stretch").orderBy(
        "place", "doc_id", "source", "ids"
    )
    combined = bucketed.unionByName(seed_rows, allowMissingColumns=True)
    return combined.withColumn("ahead", sum_preceding_tokens(bucket_window)).filter(
        "place IS NOT NULL"
    )


def _split_documents(
    rounds: RoundRobinSchedule, window: int, id_type: np.dtype, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches, "ids"):
        for run_start, run_end in pairwise(run_offsets(batch["queue"].to_numpy())):
            rows = batch[run_start:run_end]
            offsets = rows["ahead"].to_numpy()
            doc_tokens = rows["tokens"].to_numpy()
            row_idx, start, length, position = _compute_piece_bounds(
                rounds, rows["queue"][0].as_py(), offsets, doc_tokens, window
            )
            ids = get_byte_buffers(rows["ids"])[0].view(id_type).astype("<u4")
            doc_columns = (
                rows["doc_id"].take(row_idx),
                rows["source"].take(row_idx),
                start,
                length,
                doc_tokens[row_idx],
            )
            yield *doc_columns, *np.divmod(position, window), to_binary_array(
                ids, sizes_to_offsets(length)
            )


def _compute_piece_bounds(
    rounds: RoundRobinSchedule,
    queue: int,
    offsets: np.ndarray,
    doc_tokens: np.ndarray,
    window: int,
) -> Columns:
    """Split one queue's documents at round and sequence boundaries.

    Return each piece's row index, start within the document, length and position in the stream.
    """
    # Probing at intervals no longer than the queue's shortest turn finds every round that a document spans.
    step = rounds.least_turn(queue)
    row_idx, probe_idx = enumerate_items((doc_tokens - 1) // step + 2)
    round_idx = rounds.round_of(
        queue, offsets[row_idx] + np.minimum(probe_idx * step, doc_tokens[row_idx] - 1)
    )
    distinct_idx = run_offsets(row_idx, round_idx)[:-1]
    row_idx = row_idx[distinct_idx]
    round_idx = round_idx[distinct_idx]
    start = np.maximum(rounds.served(queue, round_idx) - offsets[row_idx], 0)
    stream_start = rounds.position_of(queue, offsets[row_idx] + start)
    stream_end = (
        stream_start
        + np.minimum(
            rounds.served(queue, round_idx + 1) - offsets[row_idx], doc_tokens[row_idx]
        )
        - start
    )

    span_idx, split_idx = enumerate_items(
        (stream_end - 1) // window - stream_start // window + 1
    )
    sequence_start = (stream_start[span_idx] // window + split_idx) * window
    position = np.maximum(stream_start[span_idx], sequence_start)
    length = np.minimum(stream_end[span_idx], sequence_start + window) - position
    return (
        row_idx[span_idx],
        start[span_idx] + position - stream_start[span_idx],
        length,
        position,
    )
