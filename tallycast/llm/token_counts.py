"""Exact token counts, with very large documents encoded as overlapping chunks across executors.

A chunk's first and last tokens may be wrong, because it starts and ends at an arbitrary character. Adjacent chunks are
therefore merged inside their overlap, at a position where both start a word with the same token. This is correct by
induction: the left chunk is correct from its own merge point until shortly before its end, so the full text also starts
a word there. The tokenizer never looks back past the start of a word, so the right chunk is correct from there on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    every,
    expr,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    map_keys,
    octet_length,
    try_element_at,
    when,
)

from tallycast.llm.documents import select_id_and_text, row_key
from tallycast.llm.encoding import Vocabulary
from tallycast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    get_shuffle_partitions,
    split_batches,
)
from tallycast.operators.grouping import broadcast_if_small
from tallycast.workspace import materialize, materialize_as_parquet

_OVERLAP_GROWTH_FACTOR = 8
# Maximum lookahead of the pre-tokenizer pattern, in characters (e.g. for 'll).
_LOOKAHEAD = 3
_CHUNKS_PER_BATCH = 256
# Characters that normalization never merges into the previous one: all except marks, Hangul jamo and unassigned ones.
_STANDALONE_CHAR_PATTERN = regex.compile(r"[^\p{M}\p{Cn}\p{Block=HangulJamo}]")
_CHUNK_SCHEMA = "key binary, doc_id long, n_bytes long, start long"


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 size (``n_bytes``) and token count (``n_tokens``) for each input row.

    Texts that fit in one chunk are counted without a shuffle. Longer texts whose chunks cannot all be aligned are
    retried with eight times the overlap, and in the worst case are encoded as a single chunk.

    Null and empty texts have a count of 0. Rows with a null or duplicate id are counted normally, other columns are
    ignored, and empty input produces no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    texts = select_id_and_text(documents)
    is_long = (octet_length("text") > chunk_chars) & lit(vocabulary.restartable)
    count_fn = partial(_count_unchunked, vocabulary)
    count_dfs = [
        map_batches(
            texts.filter(~is_long), count_fn, "doc_id long, n_bytes long, n_tokens long"
        )
    ]

    pending_df = texts.filter(is_long).select(row_key().alias("key"), "doc_id", "text")
    while True:
        merged_df = materialize(
            _merge_chunk_counts(
                _encode_in_chunks(pending_df, vocabulary, chunk_chars, overlap_chars)
            )
        )
        aligned_df = merged_df.filter("aligned").withColumn(
            "copy", expr("explode(sequence(1, copies))")
        )
        count_dfs.append(aligned_df.select("doc_id", "n_bytes", "n_tokens"))
        unaligned_df = merged_df.filter("NOT aligned").select("key")
        if unaligned_df.isEmpty():
            return reduce(DataFrame.union, count_dfs)
        pending_df = materialize_as_parquet(
            pending_df.join(broadcast_if_small(unaligned_df), "key", "semi"),
            "unaligned-texts",
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _count_unchunked(vocabulary: Vocabulary, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        yield batch["doc_id"], pc.binary_length(
            batch["text"]
        ), vocabulary.encoder().count(batch["text"])


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, step: int, overlap: int
) -> DataFrame:
    """Return each chunk's token count, and the token index of each stable boundary in its ``head`` and ``tail``."""
    chunks_df = map_batches(
        texts,
        partial(_split_into_chunks, step, overlap),
        f"{_CHUNK_SCHEMA}, text string",
    )
    return map_batches(
        chunks_df.repartition(
            get_shuffle_partitions(texts.sparkSession), "key", "start"
        ),
        partial(_encode_chunks, vocabulary, step, overlap),
        f"{_CHUNK_SCHEMA}, tokens long, head map<long, long>, tail map<long, long>",
    )


def _split_into_chunks(step: int, overlap: int, batches: Batches) -> Iterator[Columns]:
    def iter_chunks() -> Iterator[tuple]:
        for batch in split_batches(batches, "text"):
            for key, doc_id, text in zip(*batch.to_pydict().values()):
                n_bytes = len(text.encode())
                for start in range(0, max(len(text) - overlap, 1), step):
                    yield key, doc_id, n_bytes, start, text[
                        start : start + step + overlap
                    ]

    for rows in batched(iter_chunks(), _CHUNKS_PER_BATCH):
        yield list(zip(*rows))


def _encode_chunks(
    vocabulary: Vocabulary, step: int, overlap: int, batches: Batches
) -> Iterator[Columns]:
    # A chunk boundary can truncate a special token, which also affects the word whose lookahead reaches into it.
    margin = vocabulary.longest_special + _LOOKAHEAD

    def encode_chunk(start: int, text: str) -> tuple:
        encoded = vocabulary.encoder().tokenizer.encode(text, add_special_tokens=False)
        token_ids = np.array(encoded.ids, np.int64)
        word_ids = np.array(encoded.word_ids, np.int64)
        token_starts, token_ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
        is_word_start = np.ones(len(token_ids), bool)
        is_word_start[1:] = (word_ids[1:] != word_ids[:-1]) & (
            token_starts[1:] >= token_ends[:-1]
        )

        def find_boundaries(overlap_start: int) -> list[tuple[int, int]]:
            """Return (key, token index) per stable boundary. The key packs the document offset and the token id."""
            stable_offsets = [
                match.start()
                for match in _STANDALONE_CHAR_PATTERN.finditer(
                    text, overlap_start, overlap_start + overlap
                )
            ][:-margin]
            indices = np.flatnonzero(
                is_word_start & np.isin(token_starts, stable_offsets)
            )
            return list(
                zip(
                    (
                        (start + token_starts[indices]) << 32 | token_ids[indices]
                    ).tolist(),
                    indices.tolist(),
                )
            )

        return len(token_ids), find_boundaries(0), find_boundaries(step)

    for batch in split_batches(batches, "text"):
        encoded_chunks = map(
            encode_chunk, batch["start"].to_pylist(), batch["text"].to_pylist()
        )
        yield *batch.drop_columns("text").columns, *zip(*encoded_chunks)


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Return each distinct document's ``copies``, whether all its chunks ``aligned``, and if so its ``n_tokens``."""
    document_keys = ["key", "doc_id", "n_bytes"]
    deduplicated_df = chunks_df.groupBy(*document_keys, "start").agg(
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("tokens", "head", "tail")),
    )
    paired_df = deduplicated_df.withColumn(
        "next_head", lead("head").over(Window.partitionBy("key").orderBy("start"))
    )
    merge_point = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", merge_point) - try_element_at(
        "next_head", merge_point
    )
    chunk_counts_df = paired_df.withColumn(
        "share", when(isnull("next_head"), col("tokens")).otherwise(net_tokens)
    )
    return chunk_counts_df.groupBy(*document_keys, "copies").agg(
        every(isnotnull("share")).alias("aligned"), F.sum("share").alias("n_tokens")
    )
