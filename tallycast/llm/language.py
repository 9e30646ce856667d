"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share the same hash functions and are stored slot
by slot, one bit per language, so ANDing an n-gram's slots yields a bit mask of all languages that contain it. A text
is assigned the language with the most hits, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftrightunsigned,
)

from tallycast.errors import require_columns
from tallycast.llm.arrays import enumerate_items, chunk_slices
from tallycast.llm.documents import to_valid_text, unique_column_name
from tallycast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    ship_library,
    split_batches,
    preaggregate_counts,
)
from tallycast.llm.words import LETTERS, TokenizedTexts, hash_ranges
from tallycast.schemas import create_small_df
from tallycast.workspace import materialize_as_parquet

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

_LETTER_PATTERN = regex.compile(r"\p{L}")
_CHARS_PER_BATCH = 1 << 18
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class BloomFilterSettings:
    """Settings for n-gram selection and Bloom filter size.

    N-grams of each length in ``orders`` are extracted from words padded with a space on both sides. An n-gram is
    typical of a language if its relative frequency there is at least ``min_rate`` and at least ``min_ratio`` times its
    relative frequency in any other language. The first threshold bounds the filter's fill ratio; the second stops
    quotations and mislabeled rows from adding the n-gram to every filter.
    """

    orders: tuple[int, ...] = (1, 2, 3, 4, 5)
    min_rate: float = 1e-6
    min_ratio: float = 0.25
    slots: int = 1 << 22
    hashes: int = 3


@dataclass(frozen=True)
class LanguageBloomFilters:
    """A fitted model with one Bloom filter per language. ``languages`` is sorted by descending training n-gram count.

    Language ``n`` is bit ``n % 8`` in row ``n // 8`` of ``masks``, which has one column per slot.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    settings: BloomFilterSettings

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: BloomFilterSettings = BloomFilterSettings()
    ) -> LanguageBloomFilters:
        """Fit the filters on the ``text`` and ``lang`` columns, without deduplicating rows.

        Rows with no label or no letters are ignored. If no other rows exist, the model has no languages.
        """
        require_columns(examples, ["text", "lang"], "table of examples")
        labelled = examples.where("lang IS NOT NULL").select(
            col("lang").cast("string"), to_valid_text().alias("text")
        )
        counts = map_batches(
            labelled,
            partial(_count_ngrams, settings.orders),
            "lang string, gram long, count long",
        )
        counts = materialize_as_parquet(
            counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
            "language-grams",
        )

        max_languages = MAX_MODEL_BYTES // settings.slots * 8
        totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
        totals = totals.orderBy(desc("total"), "lang").take(max_languages + 1)
        if len(totals) > max_languages:
            raise ValueError(
                f"Filters of {settings.slots} slots can be broadcast for at most {max_languages} languages"
            )
        indexed_totals = [(idx, *row) for idx, row in enumerate(totals)]
        languages = create_small_df(
            examples.sparkSession, indexed_totals, "number int, lang string, total long"
        )
        rates = counts.join(broadcast(languages), "lang").selectExpr(
            "number", "gram", "count / total AS rate"
        )
        masks = _build_bloom_masks(rates, len(totals), settings)
        fill_ratios = [
            np.count_nonzero(masks[idx // 8] & (1 << idx % 8)) / settings.slots
            for idx, *_ in indexed_totals
        ]
        return cls(
            tuple(row.lang for row in totals),
            masks,
            np.array(fill_ratios) ** settings.hashes,
            settings,
        )

    def guess(self, spark: SparkSession, column: str = "text") -> Column:
        """Return a struct column with the predicted ``lang`` and ``score`` for each whole text.

        The score is the fraction of the text's n-grams that are typical of that language. Ties go to the language with
        more training data. Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if
        the model has no languages.
        """
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang string, score double")
        def guess_language(texts: pa.Array) -> pa.Array:
            labels = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), 2 << 20):
                labels[chunk], scores[chunk] = broadcast_model.value.classify(
                    texts[chunk].to_pylist()
                )
            return pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), scores], ["lang", "score"]
            )

        return guess_language(to_valid_text(column))

    def classify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score of each text. See ``guess`` for details."""
        words = TokenizedTexts.of(texts, LETTERS)
        word_ids, starts, ends = _deduplicate_words(words)
        ngram_counts = np.zeros(len(starts))
        hits = np.zeros((len(self.languages), len(starts)), np.int32)
        for hashes, parent_idx in _hash_ngrams(
            words.codes, starts, ends, self.settings.orders
        ):
            ngram_counts += np.bincount(parent_idx, minlength=len(starts))
            slots = _bloom_slots(
                hashes & _LOW_32_BITS_MASK,
                hashes >> 32 & _LOW_32_BITS_MASK,
                self.settings,
            )
            for row_idx, row_masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([row_masks[slot] for slot in slots])
                for bit, lang_hits in enumerate(hits[8 * row_idx : 8 * row_idx + 8]):
                    lang_hits += np.bincount(
                        parent_idx, hit_masks >> bit & 1, len(starts)
                    ).astype(np.int32)

        parent_idx = words.owners()
        ngrams_per_text = np.maximum(
            np.bincount(parent_idx, ngram_counts[word_ids], len(texts)), 1
        )
        has_letter = np.array(
            [_LETTER_PATTERN.search(text) is not None for text in texts]
        )
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.full(len(texts), -1.0)
        for lang, lang_hits, fp_rate in zip(
            self.languages, hits, self.false_positive_rates
        ):
            hit_rate = (
                np.bincount(parent_idx, lang_hits[word_ids], len(texts))
                / ngrams_per_text
            )
            hit_rate = np.clip((hit_rate - fp_rate) / max(1 - fp_rate, 1e-12), 0, 1)
            is_better = has_letter & (hit_rate > scores)
            labels[is_better], scores[is_better] = lang, hit_rate[is_better]
        return labels, np.maximum(scores, 0)


def filter_recognised_languages(
    documents: DataFrame, filters: LanguageBloomFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose text matches a known language with a score of at least ``min_score``. Columns are unchanged.

    If the model has no languages, texts cannot be scored, so only those without letters are dropped.
    """
    if not filters.languages:
        logger.warning("No language was learned, so every text with a letter is kept")
        return documents.where(to_valid_text().rlike(_LETTER_PATTERN.pattern))
    pred_col = unique_column_name(documents, "guess")
    scored_df = documents.withColumn(pred_col, filters.guess(documents.sparkSession))
    return scored_df.where(
        (col(pred_col)["lang"] != UNDETERMINED) & (col(pred_col)["score"] >= min_score)
    ).drop(pred_col)


def _count_ngrams(orders: tuple[int, ...], batches: Batches) -> Iterator[Columns]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in split_batches(batches, "text", 4 << 20):
            for lang in pc.unique(batch["lang"]):
                words = TokenizedTexts.of(
                    batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist(),
                    LETTERS,
                )
                word_ids, starts, ends = _deduplicate_words(words)
                word_counts = np.bincount(word_ids)
                for hashes, word_idx in _hash_ngrams(words.codes, starts, ends, orders):
                    ngram_ids, unique_hashes = pd.factorize(hashes)
                    counts = np.bincount(ngram_ids, word_counts[word_idx]).astype(
                        np.int64
                    )
                    yield pa.table(
                        {
                            "lang": pa.repeat(lang, len(unique_hashes)),
                            "gram": unique_hashes,
                            "count": counts,
                        }
                    )

    for totals in preaggregate_counts(iter_partial_counts(), ["lang", "gram"]):
        yield totals["lang"], totals["gram"], totals["count"]


def _build_bloom_masks(
    rates: DataFrame, num_languages: int, settings: BloomFilterSettings
) -> np.ndarray:
    """Insert the typical n-grams into the Bloom filters. Each collect to the driver returns at most one row per slot."""
    is_typical = (col("rate") >= settings.min_rate) & (
        col("rate") >= settings.min_ratio * col("highest")
    )
    typical_df = rates.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    ).where(is_typical)
    slots = _bloom_slots(
        col("gram").bitwiseAND(_LOW_32_BITS_MASK),
        shiftrightunsigned("gram", 32),
        settings,
    )
    bits_df = typical_df.select("number", explode(array(*slots)).alias("slot"))
    masks_df = bits_df.groupBy(expr("number DIV 8 AS row"), "slot").agg(
        expr("bit_or(shiftleft(1, number % 8)) AS mask")
    )
    masks_df = materialize_as_parquet(masks_df, "language-masks")
    masks = np.zeros((-(-num_languages // 8), settings.slots), np.uint8)
    for row_idx, row_masks in enumerate(masks):
        filled_slots = (
            masks_df.where(col("row") == row_idx).select("slot", "mask").toArrow()
        )
        row_masks[filled_slots["slot"].to_numpy()] = filled_slots["mask"].to_numpy()
    return masks


def _bloom_slots[Numbers: (Column, np.ndarray)](
    low: Numbers, high: Numbers, settings: BloomFilterSettings
) -> list[Numbers]:
    """Compute an n-gram's slots by double hashing with the low and high halves of its hash."""
    return [(low + i * high) % settings.slots for i in range(settings.hashes)]


def _deduplicate_words(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's index among the distinct words, and the start and end of one occurrence per distinct word."""
    word_ids, unique_hashes = pd.factorize(words.hashes())
    occurrence_idx = np.empty(len(unique_hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    return word_ids, words.starts[occurrence_idx], words.ends[occurrence_idx]


def _hash_ngrams(
    code_points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    orders: tuple[int, ...],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes with the index of each n-gram's word. Padding spaces are not counted as unigrams."""
    padded_lengths = ends - starts + 2
    for chunk in chunk_slices(padded_lengths, _CHARS_PER_BATCH):
        word_idx, char_pos = enumerate_items(padded_lengths[chunk])
        word_idx += chunk.start
        # Shift the codes so that padding is 1, because a trailing 0 would not change the hash.
        padded = code_points[starts[word_idx] + char_pos - 1] + 1
        remaining = padded_lengths[word_idx] - char_pos
        for order in orders:
            ngram_starts = np.flatnonzero(
                remaining >= order if order > 1 else padded > 1
            )
            yield hash_ranges(padded, ngram_starts, ngram_starts + order), word_idx[
                ngram_starts
            ]
