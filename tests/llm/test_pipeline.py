"""Tests for the corpus pipeline. The documents and the email address are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tallycast.llm import jobs
from tallycast.workspace import materialize_as_parquet
from tests.llm.corpora import make_edge_case_rows, make_random_text, table, to_multiset

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_produces_expected_output(spark, tokenizers, tmp_path):
    original_text = make_random_text("original", 2000)
    benchmark_text = make_random_text("item", 40)
    message_text = make_random_text("letter", 30)
    texts = {
        1: original_text,
        2: f"{original_text} ka",
        3: "404 :-(",
        4: f"{make_random_text(4, 99)} {benchmark_text}",
        5: f"{message_text} jo@example.org",
    }
    rows = [(i, text, "xx", "web", len(text)) for i, text in texts.items()]
    documents_df = table(
        spark,
        rows + [(*row, None, None, None) for row in make_edge_case_rows(5000)],
        DOCUMENT_SCHEMA,
    )
    table(spark, [(1, benchmark_text), (2, None)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_ids = []
    expected_dtypes = documents_df.dtypes
    for name, stage in cleaning_stages:
        input_df, documents_df = documents_df, materialize_as_parquet(
            stage(spark, documents_df, str(tmp_path)), name
        )
        assert documents_df.dtypes == expected_dtypes
        ids_before, ids_after = (
            Counter(row.doc_id for row in df.collect())
            for df in (input_df, documents_df)
        )
        dropped_ids.append(ids_before - ids_after)
    assert dropped_ids == [
        Counter([3, 901, 902, 903, None]),
        Counter([2, 905]),
        Counter([4]),
        Counter(),
    ]
    assert tuple(
        documents_df.filter("doc_id = 5").select("text", "n_chars").first()
    ) == (f"{message_text} [email]", len(message_text) + 8)

    packed_counts = Counter()
    expected_counts = Counter()
    for piece in pack_stage(spark, documents_df, str(tmp_path)).collect():
        packed_counts[piece.doc_id] += piece.length
    for row in documents_df.collect():
        expected_counts[row.doc_id] += (
            len(
                tokenizers[jobs.WORD_TOKENIZER].encode(
                    row.text, add_special_tokens=False
                )
            )
            + 1
        )
    assert packed_counts == expected_counts


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_keeps_clean_texts_when_all_other_columns_are_null(spark, tmp_path, name):
    documents_df = table(
        spark,
        [(None, make_random_text(seed, 80), None, None, None) for seed in range(5)],
        DOCUMENT_SCHEMA,
    )
    table(
        spark, [(None, make_random_text("item", 40))], BENCHMARK_SCHEMA
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    expected_df = (
        documents_df.withColumn("n_chars", length("text"))
        if name == "pii"
        else documents_df
    )
    assert to_multiset(
        dict(corpus_pipeline.STAGES)[name](spark, documents_df, str(tmp_path))
    ) == to_multiset(expected_df)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, "an item")], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
