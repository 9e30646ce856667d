import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallycast.llm import jobs, wand
from tallycast.llm.decontamination import LeakSettings, decontaminate, find_leaks
from tallycast.llm.wand import BlockMaxIndex, TieredIndex
from tests.llm.corpora import make_edge_case_rows, make_random_text, table, to_multiset

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
QUESTION = make_random_text("question", 30)
ANSWER = make_random_text("answer", 8)
ESSAY = make_random_text("essay", 300)
BENCHMARK = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, ESSAY, None),
    (3, "Wie groß?", "Zwölf"),
    (4, None, ""),
]


def surround_with_random_text(text):
    return f"{make_random_text(text, len(text) % 150)} {text} {make_random_text(text[::-1], 90)}"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.2, 1.0, 2.0])
def test_block_max_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(0)
    weights = rng.random((60, 300)) ** 3 * (
        rng.random((60, 300)) < 1 / np.arange(1, 61)[:, None]
    )
    terms, entries = np.nonzero(weights)
    index = BlockMaxIndex(terms, entries, weights[terms, entries], block_size)
    queries = rng.integers(0, 70, (80, 40))
    scores = np.array(
        [weights[np.unique(query[query < 60])].sum(axis=0) for query in queries]
    )
    hits = list(
        index.search(
            index.term_numbers(queries.ravel()).reshape(queries.shape), threshold
        )
    )
    assert (
        hits
        and sorted([query, entry] for query, entry, _ in hits)
        == np.argwhere(scores >= threshold).tolist()
    )
    assert all(
        score == pytest.approx(scores[query, entry]) for query, entry, score in hits
    )


@pytest.mark.parametrize("deferred_share", [0, 0.7, 0.99])
@pytest.mark.parametrize("threshold", [0.2, 1.0, 2.0])
def test_deferring_common_terms_preserves_hits_and_scores(deferred_share, threshold):
    rng = np.random.default_rng(1)
    # Use multiples of 1/8 as weights so that many scores equal the threshold exactly.
    weights = (
        rng.integers(1, 6, (60, 300))
        / 8
        * (rng.random((60, 300)) < 1 / np.arange(1, 61)[:, None])
    )
    terms, entries = np.nonzero(weights)
    index = TieredIndex(
        terms, entries, weights[terms, entries], threshold, deferred_share
    )
    queries = rng.integers(0, 70, (80, 40))
    scores = np.array(
        [weights[np.unique(query[query < 60])].sum(axis=0) for query in queries]
    )
    hits = list(
        index.search(index.term_numbers(queries.ravel()).reshape(queries.shape))
    )
    assert (
        hits
        and sorted([query, entry] for query, entry, _ in hits)
        == np.argwhere(scores >= threshold).tolist()
    )
    assert all(
        score == pytest.approx(scores[query, entry]) for query, entry, score in hits
    )


def test_deferring_common_terms_reduces_cursor_advances(monkeypatch):
    advance_counts = []
    original_advance = wand._advanced
    monkeypatch.setattr(
        wand,
        "_advanced",
        lambda positions, *args: advance_counts.append(len(positions))
        or original_advance(positions, *args),
    )
    words = np.random.default_rng(0).zipf(1.2, (2020, 45))
    entries, terms = np.array(
        [(entry, term) for entry in range(2000) for term in set(words[entry])]
    ).T
    _, term_ids, doc_freqs = np.unique(terms, return_inverse=True, return_counts=True)
    idf = np.log1p(2000 / doc_freqs[term_ids])
    postings = terms, entries, idf / np.bincount(entries, idf)[entries]

    def count_cursor_advances(index, *search_args):
        advance_counts.clear()
        assert (
            list(
                index.search(
                    index.term_numbers(words[2000:].ravel()).reshape(5, -1),
                    *search_args,
                )
            )
            == []
        )
        return sum(advance_counts)

    assert (
        count_cursor_advances(TieredIndex(*postings, 0.5))
        < count_cursor_advances(BlockMaxIndex(*postings), 0.5) / 10
    )


@pytest.fixture(scope="module")
def documents(spark):
    words = f"{QUESTION} {ANSWER}".split()
    texts = {
        10: surround_with_random_text(f"{QUESTION} {ANSWER}"),
        11: surround_with_random_text("!!\n".join(words).upper()),
        12: surround_with_random_text(QUESTION),
        13: surround_with_random_text(" ".join([*words[:15], "changed", *words[16:]])),
        14: f"{make_random_text('long', 30_000)} {ESSAY}",
        15: "WIE GROSS? ZWÖLF.",
        906: QUESTION,
        None: ESSAY,
        20: surround_with_random_text(ANSWER),
        21: surround_with_random_text(
            " ".join(random.Random(0).sample(words, len(words)))
        ),
        22: surround_with_random_text(" ".join(words[:10])),
    }
    return table(spark, [*texts.items(), *make_edge_case_rows()])


@pytest.mark.parametrize("index_words", [10**6, 150])
def test_leaks_are_verified_by_question_and_answer(spark, documents, index_words):
    leaks_df = find_leaks(
        documents,
        table(spark, BENCHMARK, BENCHMARK_SCHEMA),
        "answer",
        LeakSettings(index_words=index_words),
    )
    assert to_multiset(leaks_df.drop("score")) == to_multiset(
        [
            (10, 1, 1.0, 1.0),
            (11, 1, 1.0, 1.0),
            (12, 1, 1.0, 0.0),
            (13, 1, 29 / 30, 1.0),
            (14, 2, 1.0, None),
            (15, 3, 1.0, 1.0),
            (906, 1, 1.0, 0.0),
            (None, 2, 1.0, None),
        ]
    )


def test_finds_item_at_every_offset_with_expected_bm25_score(spark):
    items = [make_random_text(i, 20 + 11 * i).split() for i in range(5)]
    leaked_words = items[4][:56]
    doc_freqs = Counter(word for item in items for word in set(item))
    length_norm = 1.2 * (0.25 + 0.75 * len(items[4]) * 5 / sum(map(len, items)))
    weights = {
        word: math.log1p((5.5 - doc_freqs[word]) / (doc_freqs[word] + 0.5))
        * term_freq
        / (term_freq + length_norm)
        for word, term_freq in Counter(items[4]).items()
    }
    expected_score = round(
        sum(weights[word] for word in set(leaked_words)) / sum(weights.values()), 6
    )
    rows = [
        (offset, " ".join(["x"] * offset + leaked_words + ["y"] * (offset % 3 * 50)))
        for offset in range(200)
    ]
    benchmark_df = table(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    assert to_multiset(find_leaks(table(spark, rows), benchmark_df)) == to_multiset(
        (i, 4, expected_score, 1.0, 0.5) for i in range(200)
    )


def test_detects_partial_copies_regardless_of_score_and_overlap_ratio(spark):
    short_words = make_random_text("short", 59).split()
    essay_words = ESSAY.split()
    excerpts = [
        short_words[45:],
        short_words[:25],
        essay_words[:130],
        essay_words[55:68],
        short_words[:5] + short_words[50:],
        essay_words[55:67],
    ]
    rows = [
        (doc_id, " ".join(["x"] * 60 + words + ["y"] * 200))
        for doc_id, words in enumerate(excerpts)
    ]
    benchmark_df = table(
        spark, [(1, " ".join(short_words)), (2, ESSAY)], "item_id long, text string"
    )
    assert to_multiset(
        find_leaks(table(spark, rows), benchmark_df).drop("score")
    ) == to_multiset(
        [
            (0, 1, 0.0, 1.0),
            (1, 1, 25 / 45, 0.0),
            (2, 2, 130 / 225, 0.0),
            (3, 2, 13 / 225, 0.0),
            (4, 1, 5 / 45, 9 / 14),
        ]
    )


def test_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    documents_df = table(spark, [(1, ESSAY), (2, QUESTION)])
    benchmark_df = table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    monkeypatch.setattr(
        type(benchmark_df),
        "toArrow",
        lambda _: pytest.fail("The benchmark was collected"),
    )
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("The index was broadcast"),
    )
    leaks_df = find_leaks(
        documents_df, benchmark_df, "answer", LeakSettings(index_words=150)
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        [(1, 2), (2, 1)]
    )


def test_decontaminate_keeps_clean_rows_unchanged(spark, documents):
    clean_rows = decontaminate(
        documents, table(spark, BENCHMARK, BENCHMARK_SCHEMA), "answer"
    ).collect()
    assert to_multiset(clean_rows) <= to_multiset(documents)
    assert Counter(row.doc_id for row in clean_rows) == Counter(
        [20, 21, 22, *(doc_id for doc_id, _ in make_edge_case_rows())]
    )


def test_empty_tables(spark, documents):
    assert (
        find_leaks(
            table(spark, []), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert (
        decontaminate(documents, table(spark, [], BENCHMARK_SCHEMA)).count()
        == documents.count()
    )


def test_job_finds_benchmark_items_contained_in_documents(
    spark, tiny_dir, tiny_documents
):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'\w+', row['text'].casefold()))} "

    items = pq.read_table(f"{tiny_dir}/benchmark.parquet").to_pylist()
    texts = {
        document["doc_id"]: normalize_text(document) for document in tiny_documents
    }
    expected = [
        (doc_id, item["item_id"])
        for item in items
        for doc_id, text in texts.items()
        if normalize_text(item) in text
    ]
    assert expected and to_multiset(
        jobs.benchmark_leaks(spark, tiny_dir).select("doc_id", "item_id")
    ) == to_multiset(expected)
