"""Exact substring deduplication across a corpus, using sharded run-length indexes.

A single index cannot hold the whole corpus, and streaming every text against every shard would be quadratic, so the
data is partitioned by content:

1. Split texts into overlapping segments, each keyed by its anchor (minimizer). A segment with a unique anchor cannot
   contain a duplicate, so its bytes are never shuffled.
2. Partition the remaining segments by anchor, so all occurrences of a long substring land in the same shard.
3. Build a run-length index per shard, stream its matching statistics and mark the long matches.
4. Join the marked ranges back to the texts, which stay in bucketed blocks throughout.

A skewed anchor with too many distinct segments for one shard is split recursively with longer n-grams. In the worst
case the n-gram spans the whole window, so all segments with the same anchor are identical and need no extra index
space.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    size,
)

from tallycast.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    enumerate_items,
    sizes_to_offsets,
    find_sequence_indices,
    chunk_slices,
    run_offsets,
)
from tallycast.llm.documents import select_id_and_text
from tallycast.llm.minimizers import MAX_WINDOW, find_minimizer_segments
from tallycast.llm.run_index import MAX_SYMBOLS, RunLengthIndex
from tallycast.llm.tasks import (
    Batches,
    Columns,
    coalesce_tables,
    map_batches,
    map_cogroups,
    get_shuffle_partitions,
)
from tallycast.operators.grouping import broadcast_if_small
from tallycast.workspace import materialize, new_scratch_folder, materialize_as_parquet

_BLOCK_BYTES = 8 << 20
_TASK_ADDRESS_BITS = 40
_MAX_BUCKETS = 100_000
_MAX_ANCHORS_COMPARED_PER_TASK = 1 << 20


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns one row per input row with ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans`` as byte
    offsets (``start`` inclusive, ``end`` exclusive), and the ``kept`` bytes, which may begin or end mid-character.
    Matches never cross document boundaries, but may overlap and may occur within one document. All occurrences are
    removed, including the first. ``shard_bytes`` sets the index size and does not affect the result.

    Null and empty texts have zero bytes, and long texts are not truncated. Each row is a separate document regardless
    of its id, so duplicate rows match each other. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= min_bytes <= MAX_WINDOW or not 1 <= shard_bytes <= MAX_SYMBOLS // 4:
        raise ValueError(
            f"min_bytes must be from 1 to {MAX_WINDOW} and shard_bytes from 1 to {MAX_SYMBOLS // 4}"
        )
    texts = select_id_and_text(documents).select(
        col("doc_id").alias("id"), col("text").cast("binary").alias("data")
    )
    gram_sizes = sorted({max(min_bytes // 5, 1), max(min_bytes * 4 // 5, 1), min_bytes})
    return _deduplicate_substrings(
        texts, min_bytes, gram_sizes, shard_bytes
    ).withColumnRenamed("id", "doc_id")


def _deduplicate_substrings(
    texts: DataFrame, window: int, gram_sizes: list[int], shard_bytes: int
) -> DataFrame:
    id_ddl = f"id {texts.schema['id'].dataType.simpleString()}"
    blocks = _bucket_by_block(
        map_batches(
            texts, _assign_addresses, f"{id_ddl}, data binary, block long, address long"
        )
    )
    candidates = _find_candidate_segments(blocks, window, gram_sizes[0])
    schema = (
        "anchor long, digest binary, data binary, block long, addresses array<long>"
    )
    segments = materialize_as_parquet(
        map_cogroups(blocks, candidates, ["block"], _extract_segments, schema),
        "shared-stretches",
    )

    copy_count = F.sum(size("addresses")).alias("copies")
    distinct_segments = materialize_as_parquet(
        segments.groupBy("anchor", "digest", "data").agg(copy_count),
        "distinct-stretches",
    )
    matches = materialize_as_parquet(
        _find_long_matches(distinct_segments, window, gram_sizes[1:], shard_bytes),
        "long-matches",
    )
    marks = (
        segments.join(matches, "digest")
        .select("block", explode("addresses").alias("address"), "start", "end")
        .selectExpr("block", "address + start AS start", "address + end AS end")
    )
    schema = f"{id_ddl}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_cogroups(blocks, marks, ["block"], _remove_marked_ranges, schema)


def _assign_addresses(batches: Batches) -> Iterator[Columns]:
    """Assign each byte a globally unique address, and each text to the block containing its start address."""
    address = TaskContext.get().partitionId() << _TASK_ADDRESS_BITS
    for batch in batches:
        # Pad each text by one address so that empty texts also count towards the block size.
        offsets = address + sizes_to_offsets(
            pc.binary_length(batch["data"]).to_numpy() + 1
        )
        yield batch["id"], batch["data"], offsets[:-1] // _BLOCK_BYTES, offsets[:-1]
        address = offsets[-1]


def _bucket_by_block(texts: DataFrame) -> DataFrame:
    """Write texts bucketed by block, so that Spark can cogroup on the block without shuffling them."""
    spark = texts.sparkSession
    table_name = f"text_blocks_{uuid.uuid4().hex}"
    writer = texts.write.bucketBy(
        min(get_shuffle_partitions(spark), _MAX_BUCKETS), "block"
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=new_scratch_folder(spark, "text-blocks"),
        compression="zstd",
    )
    bucketed = spark.table(table_name)
    # The table is external, so this drops only the catalog entry; the files and the resolved plan remain valid.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def _find_candidate_segments(blocks: DataFrame, window: int, gram: int) -> DataFrame:
    """Return segments whose anchor occurs more than once, comparing one representative per anchor from each task."""
    schema = "anchor long, block long, address long, length int, copy int"
    segments = map_batches(
        blocks.drop("id"), partial(_compute_anchors, window, gram), schema
    )
    anchor_count = count("*").over(
        Window.partitionBy("anchor", greatest("copy", lit(1)))
    )
    candidates = segments.withColumn("witnesses", anchor_count).filter(
        "copy > 0 OR witnesses > 1"
    )
    return candidates.select("block", "anchor", "address", "length")


def _compute_anchors(window: int, gram: int, batches: Batches) -> Iterator[Columns]:
    """Yield all segments with a ``copy`` number: counted from 1 if the anchor repeats within the task, otherwise 0."""

    def iter_segment_tables() -> Iterator[pa.Table]:
        for batch in batches:
            data, offsets = get_byte_buffers(batch["data"])
            blocks = batch["block"].to_numpy()
            shifts = batch["address"].to_numpy() - offsets[:-1]
            for segments in find_minimizer_segments(data, offsets, window, gram):
                rows = find_sequence_indices(offsets, segments.starts)
                columns = [
                    segments.anchors,
                    blocks[rows],
                    shifts[rows] + segments.starts,
                    segments.lengths,
                    segments.periodic,
                ]
                yield pa.table(
                    columns, ["anchor", "block", "address", "length", "periodic"]
                )

    for table in coalesce_tables(iter_segment_tables(), _MAX_ANCHORS_COMPARED_PER_TASK):
        anchors, blocks, addresses, lengths, periodic = (
            column.to_numpy() for column in table.columns
        )
        order = np.argsort(anchors, kind="stable")
        group_sizes = np.diff(run_offsets(anchors[order]))
        group_ids, index_in_group = enumerate_items(group_sizes)
        copy_numbers = np.empty_like(index_in_group)
        copy_numbers[order] = index_in_group + (
            (group_sizes[group_ids] > 1) | periodic[order]
        )
        yield anchors, blocks, addresses, lengths, copy_numbers


class _Block:
    """The texts of one block, concatenated in address order."""

    def __init__(self, texts: pa.Table):
        self.texts = texts.sort_by("address")
        self.data, self.offsets = get_byte_buffers(self.texts["data"].combine_chunks())

    def locate(self, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each address to the row index of its text and its offset within that text."""
        text_addresses = self.texts["address"].to_numpy()
        rows = find_sequence_indices(text_addresses, addresses)
        return rows, addresses - text_addresses[rows]


def _extract_segments(texts: pa.Table, candidates: pa.Table) -> Columns:
    """Return a block's distinct candidate segments, each with the addresses of its occurrences."""
    block = _Block(texts)
    anchors, addresses, lengths = (
        candidates[name].to_numpy() for name in ("anchor", "address", "length")
    )
    rows, starts = block.locate(addresses)
    starts = starts + block.offsets[rows]
    data = memoryview(block.data)
    occurrences = defaultdict(list)
    for anchor, address, start, end in np.column_stack(
        [anchors, addresses, starts, starts + lengths]
    ).tolist():
        occurrences[anchor, bytes(data[start:end])].append(address)
    segments = [segment for _, segment in occurrences]
    digests = [blake2b(segment, digest_size=16).digest() for segment in segments]
    blocks = np.full(len(occurrences), texts["block"][0].as_py())
    return (
        [anchor for anchor, _ in occurrences],
        digests,
        segments,
        blocks,
        list(occurrences.values()),
    )


def _find_long_matches(
    segments: DataFrame, window: int, longer_gram_sizes: list[int], shard_bytes: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of the duplicate ranges in each distinct segment, keyed by ``digest``."""

    def index_and_match(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(
            get_shuffle_partitions(df.sparkSession), "anchor"
        ).sortWithinPartitions("anchor")
        return map_batches(
            partitioned,
            partial(_mark_duplicate_ranges, window, shard_bytes),
            "digest binary, start long, end long",
        )

    if not longer_gram_sizes:
        return index_and_match(segments)
    anchor_sizes = segments.groupBy("anchor").agg(F.sum(length("data")).alias("bytes"))
    skewed_anchors = materialize(
        anchor_sizes.filter(col("bytes") > shard_bytes).select("anchor")
    )
    if skewed_anchors.isEmpty():
        return index_and_match(segments)
    skewed_anchors = broadcast_if_small(skewed_anchors)
    texts = segments.join(skewed_anchors, "anchor", "semi").selectExpr(
        "digest AS id", "explode(array_repeat(data, int(least(copies, 2)))) AS data"
    )
    skewed_matches = (
        _deduplicate_substrings(texts, window, longer_gram_sizes, shard_bytes)
        .select("id", inline("spans"))
        .distinct()
    )
    return index_and_match(segments.join(skewed_anchors, "anchor", "anti")).union(
        skewed_matches
    )


def _mark_duplicate_ranges(
    window: int, shard_bytes: int, batches: Batches
) -> Iterator[Columns]:
    for shard in _group_into_shards(batches, shard_bytes):
        data, offsets = get_byte_buffers(shard["data"])
        match_lengths = RunLengthIndex.of(
            data, offsets, shard["copies"].to_numpy()
        ).matching_statistics()
        starts = np.flatnonzero(match_lengths >= window)
        rows = find_sequence_indices(offsets, starts)
        runs = run_offsets(rows, starts - np.arange(len(starts)))
        starts -= offsets[rows]
        yield shard["digest"].take(rows[runs[:-1]]), starts[runs[:-1]], starts[
            runs[1:] - 1
        ] + window


def _group_into_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Regroup segments, already sorted by anchor, into shards without splitting an anchor across shards."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_offsets = run_offsets(pending["anchor"].to_numpy())
        sizes = np.diff(get_byte_buffers(pending["data"])[1][group_offsets])
        *full_shards, pending = [
            pending[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            for chunk in chunk_slices(sizes, shard_bytes)
        ]
        yield from full_shards
    if pending is not None:
        yield pending


def _remove_marked_ranges(texts: pa.Table, marks: pa.Table) -> Columns:
    """Merge a block's overlapping or adjacent marked ranges and remove their bytes from its texts."""
    block = _Block(texts)
    starts = np.sort(marks["start"].to_numpy())
    ends = np.sort(marks["end"].to_numpy())
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    ends = np.append(ends[gaps], ends[-1:])
    lengths = ends - starts
    rows, starts = block.locate(starts)

    boundaries = np.column_stack([starts, starts + lengths]) + block.offsets[rows, None]
    sizes = np.diff(boundaries.ravel(), prepend=0, append=len(block.data))
    keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
    span_offsets = np.searchsorted(rows, np.arange(len(block.offsets)))
    spans = pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"])
    kept_bytes = to_binary_array(
        block.data[keep_mask], block.offsets - sizes_to_offsets(lengths)[span_offsets]
    )
    return (
        block.texts["id"],
        np.diff(block.offsets),
        pa.ListArray.from_arrays(span_offsets, spans),
        kept_bytes,
    )
