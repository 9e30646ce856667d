"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from tallycast.llm.components import connected_components
from tallycast.llm.documents import select_id_and_text, row_key, unique_column_name
from tallycast.llm.hamming_join import find_spanning_edges
from tallycast.llm.tasks import Batches, Columns, map_batches, split_batches
from tallycast.workspace import materialize, materialize_as_parquet

# Match up to 64 kB, extended to the end of the last word, so that very large texts are tokenized in chunks.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash fingerprinting and matching.

    Shingles of ``shingle_words`` words are hashed with ``seed``. Two fingerprints match if their Hamming distance is
    at most ``max_distance``. Each task searches about ``shard_size`` distinct fingerprints, which does not affect the
    result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    shard_size: int = 32_768


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``, the minimum id in its group.

    A group is a connected component of matching documents. Fingerprints are deduplicated before the search and the
    pairs within a group are never enumerated, so groups can be arbitrarily large.

    Texts that are null or contain no words get fingerprint 0 and are matched like any other; long texts are not
    truncated. Duplicate rows are all returned. Null ids are never chosen as ``component_id``, so it is null only if
    every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(select_id_and_text(documents), settings)
    groups = _min_per_component(fingerprints, col("doc_id"), settings)
    return fingerprints.join(groups, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "least AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the text, and
    arbitrarily if both id and text are equal.
    """
    key_col = unique_column_name(documents, "key")
    fingerprints = _compute_fingerprints(
        select_id_and_text(documents).withColumn("key", row_key()), settings
    )
    groups = _min_per_component(
        fingerprints, struct(isnull("doc_id"), "doc_id", "key"), settings
    )
    canonical_keys = groups.select(col("least.key").alias(key_col)).distinct()
    return (
        documents.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "semi")
        .drop(key_col)
    )


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the unsigned SimHash of UTF-8 ``text``: a bit is set if over half of the XXH64 shingle hashes set it.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), seed)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def _compute_fingerprints(texts: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Replace the ``text`` column with its ``fingerprint``."""
    passthrough_ddl = "".join(
        f"{name} {dtype}, " for name, dtype in texts.drop("text").dtypes
    )
    return materialize_as_parquet(
        map_batches(
            texts, partial(_hash_texts, settings), f"{passthrough_ddl}fingerprint long"
        ),
        "fingerprints",
    )


def _hash_texts(settings: SimHashSettings, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [
                fingerprint(text, settings.shingle_words, settings.seed)
                for text in texts
            ],
            np.uint64,
        )
        yield *batch.drop_columns("text").columns, fingerprints.view(np.int64)


def _min_per_component(
    fingerprints: DataFrame, value: Column, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum ``value`` in its connected component, as ``least``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    components = connected_components(
        find_spanning_edges(nodes, settings.max_distance, settings.shard_size)
    )
    labelled_nodes = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled_nodes = materialize(
        labelled_nodes.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_minimums = materialize(
        labelled_nodes.groupBy("root").agg(F.min("own").alias("least"))
    )
    return labelled_nodes.join(component_minimums, "root").select(
        "fingerprint", "least"
    )
