"""Jobs that run the corpus operators on a data directory and return metrics and checksums instead of large outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallycast.llm.chat import rotate_perspectives
from tallycast.llm.decontamination import find_leaks
from tallycast.llm.identifiers import IDENTIFIER_KINDS
from tallycast.llm.inputs import load_vocabulary, read_documents
from tallycast.llm.language import LanguageBloomFilters
from tallycast.llm.packing import pack_documents
from tallycast.llm.repeats import remove_duplicate_substrings
from tallycast.llm.sanitisation import find_personal_data
from tallycast.llm.simhash import find_near_duplicate_groups
from tallycast.llm.token_counts import count_tokens
from tallycast.llm.token_records import read_records, write_records
from tallycast.llm.vector_search import quantise_embedding, top_k_search
from tallycast.sources.tables import read_table
from tallycast.workspace import resolve_output_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, list_inner_product(query.vector, candidate.vector) AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 20
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, with the question and answer overlap."""
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Return each document's byte and span counts for long duplicate substrings, and the SHA-256 of the remaining bytes."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        load_vocabulary(spark, WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, the SHA-256 of those spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences that each match the corpus's source mixture, and return the pieces."""
    return packing_report(read_documents(spark, data_dir), tokenizer_dir)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` matches by inner product for each embedding whose id is a multiple of ``query_every``.

    Embeddings are quantized in steps of 1/64 before scoring.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_embedding("embedding", 64).alias("vector")
    )
    return top_k_search(vectors.filter(col("vec_id") % query_every == 0), vectors, k)


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and return each record's offset, length and CRC-32."""
    records_dir = resolve_output_folder(spark, "token_records", output_dir)
    vocabulary = load_vocabulary(spark, BYTE_TOKENIZER, tokenizer_dir)
    write_records(
        read_table(spark, data_dir, "documents"), records_dir, vocabulary, end_id=2
    )
    return read_records(spark, records_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it is in the third held out from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = LanguageBloomFilters.fit(documents.filter(~is_held_out)).guess(spark)
    predictions_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score AS score"
    )


def packing_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``documents`` with end-of-document token id 1, and return each piece with the CRC-32 of its token ids."""
    vocabulary = load_vocabulary(documents.sparkSession, WORD_TOKENIZER, tokenizer_dir)
    return pack_documents(documents, vocabulary, end_id=1).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
