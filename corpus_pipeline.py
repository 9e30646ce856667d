"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is written to
Parquet and read back as the next stage's input, so losing an executor recomputes at most part of one stage. Every
stage except the last preserves its input columns, including extra ones, and an empty DataFrame passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tallycast.llm.decontamination import decontaminate
from tallycast.llm.inputs import read_documents
from tallycast.llm.jobs import packing_report
from tallycast.llm.language import LanguageBloomFilters, filter_recognised_languages
from tallycast.llm.sanitisation import sanitise
from tallycast.llm.simhash import SimHashSettings, drop_near_duplicates
from tallycast.sources.tables import read_table
from tallycast.workspace import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match none of the languages.

    Null texts and texts with no letters are dropped. Filtering uses only the full text, so a document with a null or
    wrong label, or a null or duplicate id, can be kept. If no document is labelled, every text with a letter is kept.
    """
    return filter_recognised_languages(docs, LanguageBloomFilters.fit(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate documents, keeping the smallest id in each group (nulls last).

    Exact duplicate rows collapse to one. Null and empty texts form a single group, and long texts are compared in full.
    """
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text contains any item from the ``benchmark`` table.

    Null and empty texts are kept, as are clean documents that share an id (including null) with a contaminated one.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the words that reveal them, then recompute ``n_chars``.

    All rows are kept regardless of id. ``n_chars`` is unchanged where the text is null.
    """
    masked_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 2,048-token sequences, each matching the corpus's source mix.

    A null or empty text yields only the end token, and rows with no source are treated as one additional source.
    """
    return packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
