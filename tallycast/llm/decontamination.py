"""Find and remove training documents that contain benchmark items.

The items are indexed with BM25, with long items split into sections. Every passage of every document is a query,
evaluated with block-max WAND in the task that reads the document, so the corpus is never shuffled. Passages overlap by
one section length, so a section that occurs in a document is fully contained in one passage. BM25 ignores word order,
so each retrieved item is verified by the word n-grams that its question and answer share with the text around the
passage.

A partial copy can have an arbitrarily low BM25 score, but it still shares an n-gram with its item. The items' n-grams
are therefore indexed too, and an item is also retrieved wherever a text has enough of them to pass verification.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from tallycast.errors import require_columns
from tallycast.llm.arrays import (
    enumerate_items,
    sizes_to_offsets,
    find_sequence_indices,
    run_offsets,
    splitmix64,
)
from tallycast.llm.documents import (
    select_id_and_text,
    row_key,
    to_valid_text,
    unique_column_name,
)
from tallycast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    split_batches,
)
from tallycast.llm.wand import TieredIndex
from tallycast.llm.words import TokenizedTexts
from tallycast.operators.grouping import broadcast_if_small
from tallycast.sources.files import qualify_path
from tallycast.workspace import materialize, new_scratch_folder

_LEAKS_SCHEMA = "key binary, doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_PASSAGE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LeakSettings:
    """Settings for retrieving candidate items and verifying them as leaks.

    A passage retrieves a section if it reaches a ``min_score`` fraction of the BM25 score of the section's own text.
    An item word overlaps if it is in an n-gram of ``run_words`` words that also occurs in the document; shorter items
    must occur in full. An item has leaked if both its question and its answer reach a ``min_overlap`` fraction of
    overlapping words, or if one does and at least ``min_lone_words`` words overlap in total. A contiguous match of
    that many words is a leak regardless of the fraction. No leak is missed for scoring below ``min_score``.

    A benchmark of more than ``index_words`` words is indexed in shards, each searched in a separate pass. Tasks build
    the shards and exchange them through the shared folder, which must be accessible to PyArrow.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    run_words: int = 5
    min_lone_words: int = 13
    section_words: int = 64
    k1: float = 1.2
    b: float = 0.75
    index_words: int = 2_000_000

    def __post_init__(self):
        if not (1e-6 <= self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError("min_score and min_overlap must be above 0 and at most 1")


class _NgramIndex:
    """An inverted index from word n-grams to their positions in the benchmark items."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = items["words"].combine_chunks()
        self.item_sizes = words.value_lengths().to_numpy()
        offsets = sizes_to_offsets(self.item_sizes)
        starts, hashes = _hash_ngrams(words.flatten().to_numpy(), offsets, ngram_size)
        order = np.argsort(hashes)
        self._items = find_sequence_indices(offsets, starts[order])
        self._places = starts[order] - offsets[self._items]
        self._offsets = run_offsets(hashes[order])
        self._hashes = pd.Index(hashes[order][self._offsets[:-1]])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the n-gram id for each hash, or -1 if no item contains the n-gram."""
        return self._hashes.get_indexer(hashes)

    def occurrences(
        self, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each occurrence's index into ``ngram_ids``, item and position, sorted by item and position."""
        query_indices, posting_indices = enumerate_items(
            self._offsets[ngram_ids + 1] - self._offsets[ngram_ids]
        )
        entries = self._offsets[ngram_ids[query_indices]] + posting_indices
        order = np.lexsort((self._places[entries], self._items[entries]))
        return (
            query_indices[order],
            self._items[entries[order]],
            self._places[entries[order]],
        )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """One index shard: its items, their BM25 and n-gram indexes, and each section's item and weighted terms."""

    items: pa.Table
    index: TieredIndex
    runs: _NgramIndex
    section_items: np.ndarray
    section_offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def score(self, section: int, passage: np.ndarray) -> float:
        """Return the fraction of a section's BM25 score that the words of ``passage`` account for."""
        section_slice = slice(*self.section_offsets[section : section + 2])
        return float(
            self.weights[section_slice][
                np.isin(self.terms[section_slice], passage)
            ].sum()
        )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    answer_column: str | None = None,
    settings: LeakSettings = LeakSettings(),
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, and a ``score`` and two overlaps in [0, 1].

    ``items`` has an integer ``item_id`` and the question as ``text``. Without an ``answer_column``, the last quarter
    of the text's words is treated as the answer. Case, punctuation and whitespace are ignored.

    Texts that are null or have no words match nothing. An item missing its question or answer is evaluated on the
    other alone, and the missing part's overlap is null. Long texts are searched in full. Items are deduplicated, while
    documents with a null or duplicate id are each reported. Other columns are ignored; if either input is empty, so is
    the result.
    """
    return _find_keyed_leaks(documents, items, answer_column, settings).drop("key")


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    answer_column: str | None = None,
    settings: LeakSettings = LeakSettings(),
) -> DataFrame:
    """Return the rows of ``documents`` in which ``find_leaks`` finds no leak, preserving all columns."""
    key_column = unique_column_name(documents, "key")
    leaked_keys = materialize(
        _find_keyed_leaks(documents, items, answer_column, settings).select(
            col("key").alias(key_column)
        )
    )
    return documents.join(
        broadcast_if_small(leaked_keys), row_key() == col(key_column), "anti"
    )


def _find_keyed_leaks(
    documents: DataFrame,
    items: DataFrame,
    answer_column: str | None,
    settings: LeakSettings,
) -> DataFrame:
    require_columns(items, ["item_id", "text", answer_column or "text"], "benchmark")
    texts = select_id_and_text(documents).withColumn("key", row_key())
    answer = to_valid_text(answer_column) if answer_column else lit("")
    items = items.select(
        col("item_id").cast("long"),
        to_valid_text().alias("text"),
        answer.alias("answer"),
    )
    tokenize = partial(_tokenize_items, answer_column is not None)
    items = map_batches(
        items, tokenize, "item_id long, words array<long>, question_words long"
    ).distinct()
    items = materialize(
        items.where("size(words) > 0").withColumn("item", monotonically_increasing_id())
    )
    spark = documents.sparkSession
    folder = qualify_path(spark, new_scratch_folder(spark, "benchmark-index"))
    shard_names = _index(items, folder, settings)
    shard_leaks = [
        map_batches(
            texts, partial(_search_index_shard, folder, name, settings), _LEAKS_SCHEMA
        )
        for name in shard_names
    ]
    return (
        reduce(DataFrame.union, shard_leaks)
        if shard_leaks
        else spark.createDataFrame([], _LEAKS_SCHEMA)
    )


def _words(texts: list[str]) -> TokenizedTexts:
    return TokenizedTexts.of([text.casefold() for text in texts])


def _tokenize_items(has_answers: bool, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        words = _words(
            [
                part
                for item in zip(batch["text"].to_pylist(), batch["answer"].to_pylist())
                for part in item
            ]
        )
        offsets = words.offsets[::2]
        question_lengths = np.diff(words.offsets)[::2]
        if not has_answers:
            question_lengths = question_lengths - question_lengths // 4
        yield batch["item_id"], pa.ListArray.from_arrays(
            offsets, words.hashes()
        ), question_lengths


def _index(items: DataFrame, folder: str, settings: LeakSettings) -> list[str]:
    """Write the benchmark index as size-bounded shards, weighted by global statistics, and return the file names."""
    items = items.withColumn("sections", ceil(size("words") / settings.section_words))
    num_words, num_sections = items.agg(F.sum(size("words")), F.sum("sections")).first()
    if not num_words:
        return []
    postings = materialize(
        _postings(items, num_sections, num_words / num_sections, settings)
    )
    shard_id = pmod(xxhash64("item"), lit(-(-num_words // settings.index_words)))
    items = items.withColumn("part", shard_id)
    postings = postings.withColumn("part", shard_id)
    shard_files = map_cogroups(
        items,
        postings,
        ["part"],
        partial(_write_index_shard, folder, settings),
        "name string",
    )
    return [name for (name,) in shard_files.collect()]


def _write_index_shard(
    folder: str, settings: LeakSettings, items: pa.Table, postings: pa.Table
) -> Columns:
    """Build and write one shard. Each task attempt uses a unique file name, so a failed one's output is never read."""
    items, postings = items.sort_by("item"), postings.sort_by(
        [("item", "ascending"), ("section", "ascending")]
    )
    item, section, term, weight = (
        postings[name].to_numpy() for name in ("item", "section", "term", "weight")
    )
    offsets = run_offsets(item, section)
    index = TieredIndex(
        term, enumerate_items(np.diff(offsets))[0], weight, settings.min_score
    )
    section_items = np.searchsorted(items["item"].to_numpy(), item[offsets[:-1]])
    benchmark = _BenchmarkIndex(
        items,
        index,
        _NgramIndex(items, settings.run_words),
        section_items,
        offsets,
        term,
        weight,
    )
    (file_system, root), name = _resolve_filesystem(folder), uuid.uuid4().hex
    file_system.create_dir(root)
    with file_system.open_output_stream(f"{root}/{name}") as file:
        file.write(pickle.dumps(benchmark))
    return [[name]]


def _load_index_shard(folder: str, name: str) -> _BenchmarkIndex:
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{root}/{name}") as file:
        return pickle.loads(file.read())


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def _postings(
    items: DataFrame, num_sections: int, mean_length: float, settings: LeakSettings
) -> DataFrame:
    """Compute the BM25 ``weight`` of each section and term, normalized so that a section's weights sum to 1."""
    words = items.select(
        "item",
        "sections",
        size("words").alias("size"),
        posexplode("words").alias("at", "term"),
    )
    section = expr("at * sections DIV size AS section")
    term_counts = words.groupBy("item", section, "term").agg(
        count("*").alias("frequency")
    )
    doc_freq = count("*")
    idf = term_counts.groupBy("term").agg(
        log1p((num_sections - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    )

    section_window = Window.partitionBy("item", "section")
    term_freq = col("frequency")
    length_norm = settings.k1 * (
        1
        - settings.b
        + settings.b * F.sum(term_freq).over(section_window) / mean_length
    )
    bm25 = col("rarity") * term_freq * (settings.k1 + 1) / (term_freq + length_norm)
    weighted = term_counts.join(idf, "term").select(
        "item", "section", "term", bm25.alias("weight")
    )
    return weighted.withColumn(
        "weight", col("weight") / F.sum("weight").over(section_window)
    )


def _search_index_shard(
    folder: str, name: str, settings: LeakSettings, batches: Batches
) -> Iterator[Columns]:
    benchmark = _load_index_shard(folder, name)
    for batch in split_batches(batches, "text"):
        words = _words(batch["text"].to_pylist())
        hashes, best_matches = words.hashes(), {}
        bm25_hits = _retrieve_by_bm25(benchmark.index, hashes, words.offsets, settings)
        for row, start, section, score in chain(
            bm25_hits, _retrieve_by_ngrams(benchmark, hashes, words.offsets, settings)
        ):
            item = int(benchmark.section_items[section])
            item_words = benchmark.items["words"][item].values.to_numpy()
            context_start = max(start - len(item_words), words.offsets[row])
            context_end = min(
                start + 2 * settings.section_words + len(item_words),
                words.offsets[row + 1],
            )
            get_overlap_mask = partial(
                _ngram_overlap_mask,
                item_words.tolist(),
                hashes[context_start:context_end].tolist(),
            )
            overlap_mask = get_overlap_mask(settings.run_words)
            qa_masks = np.split(
                overlap_mask, [benchmark.items["question_words"][item].as_py()]
            )
            meets_overlap = [
                mask.mean() >= settings.min_overlap for mask in qa_masks if len(mask)
            ]
            has_min_words = overlap_mask.sum() >= settings.min_lone_words
            if (
                all(meets_overlap)
                or has_min_words
                and (
                    any(meets_overlap)
                    or get_overlap_mask(max(settings.min_lone_words, 1)).any()
                )
            ):
                metrics = (
                    overlap_mask.sum(),
                    round(score, 6),
                    *(mask.mean() if len(mask) else None for mask in qa_masks),
                )
                best_matches[row, item] = max(
                    best_matches.get((row, item), metrics), metrics
                )
        if best_matches:
            rows, items = map(list, zip(*best_matches))
            _, *metric_columns = zip(*best_matches.values())
            item_ids = benchmark.items["item_id"].take(items).combine_chunks()
            yield batch["key"].take(rows), batch["doc_id"].take(
                rows
            ), item_ids, *metric_columns


def _retrieve_by_bm25(
    index: TieredIndex, hashes: np.ndarray, offsets: np.ndarray, settings: LeakSettings
) -> Iterator[tuple[int, int, int, float]]:
    """Query the BM25 index with every passage and yield (row, passage start, section, score) for each hit."""
    stride = settings.section_words
    terms = np.append(index.term_numbers(hashes), np.int32(index.no_term))
    rows, passage_indices = enumerate_items(
        np.maximum((np.diff(offsets) - 1) // stride, 1)
    )
    starts = offsets[rows] + passage_indices * stride
    text_ends = offsets[rows + 1]
    for batch_start in range(0, len(rows), _PASSAGE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
        positions = starts[batch_slice, None] + np.arange(2 * stride)
        queries = terms.take(
            np.where(positions < text_ends[batch_slice, None], positions, -1)
        )
        for query, section, score in index.search(queries):
            yield rows[batch_start + query], starts[batch_start + query], section, score


def _retrieve_by_ngrams(
    benchmark: _BenchmarkIndex,
    hashes: np.ndarray,
    offsets: np.ndarray,
    settings: LeakSettings,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield hits in the format of ``_retrieve_by_bm25`` for items with enough n-gram overlap to be a possible leak."""
    stride = settings.section_words
    ngram_index = benchmark.runs
    starts, ngram_hashes = _hash_ngrams(hashes, offsets, settings.run_words)
    ngram_ids = ngram_index.numbers(ngram_hashes)
    starts = starts[ngram_ids >= 0]
    ngram_ids = ngram_ids[ngram_ids >= 0]
    row_bounds = np.searchsorted(starts, offsets)
    for row in np.flatnonzero(np.diff(row_bounds)):
        row_slice = slice(*row_bounds[row : row + 2])
        text = hashes[offsets[row] : offsets[row + 1]]
        query_indices, item, position = ngram_index.occurrences(ngram_ids[row_slice])
        item_size = ngram_index.item_sizes[item]
        group_offsets = run_offsets(item)
        newly_covered = np.minimum(np.diff(position, prepend=0), settings.run_words)
        newly_covered[group_offsets[:-1]] = settings.run_words
        covered_words = np.repeat(
            np.add.reduceat(newly_covered, group_offsets[:-1]), np.diff(group_offsets)
        )
        is_candidate = (covered_words >= settings.min_lone_words) | (
            covered_words / item_size >= settings.min_overlap
        )
        sections = (
            np.searchsorted(benchmark.section_items, item)
            + position * -(-item_size // stride) // item_size
        )
        passage_indices = (starts[row_slice][query_indices] - offsets[row]) // stride
        # Passages overlap, so each n-gram starts in two of them.
        candidates = set(
            zip(passage_indices[is_candidate].tolist(), sections[is_candidate].tolist())
        )
        for start, section in {
            (max(passage - shift, 0) * stride, section)
            for passage, section in candidates
            for shift in (0, 1)
        }:
            yield row, offsets[row] + start, section, benchmark.score(
                section, text[start : start + 2 * stride]
            )


def _hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every word n-gram that does not cross a text boundary."""
    starts = np.flatnonzero(
        np.arange(len(words)) + ngram_size <= np.repeat(offsets[1:], np.diff(offsets))
    )
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(ngram_size):
        hashes = splitmix64(hashes) + words[starts + shift].view(np.uint64)
    return starts, hashes


def _ngram_overlap_mask(item: list[int], text: list[int], run_words: int) -> np.ndarray:
    """Return a mask of the words of ``item`` that are covered by an n-gram shared with ``text``."""
    ngram_size = min(run_words, len(item))

    def iter_ngrams(words: list[int]) -> Iterator[tuple]:
        return zip(*(words[shift:] for shift in range(ngram_size)))

    text_ngrams = set(iter_ngrams(text))
    return (
        np.convolve(
            [ngram in text_ngrams for ngram in iter_ngrams(item)], np.ones(ngram_size)
        )
        > 0
    )
