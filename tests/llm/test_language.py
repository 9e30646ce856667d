import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallycast.llm import jobs
from tallycast.llm.language import (
    BloomFilterSettings,
    LanguageBloomFilters,
    filter_recognised_languages,
)
from tests.llm.corpora import make_random_text, table, to_multiset

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
# Use ten synthetic languages so that the language bitmask needs more than one byte.
SYLLABLES = {
    f"l{i}": make_random_text(i, 12, "abcdefghiklmnoprstu").split() for i in range(10)
}
UNKNOWN_LANGUAGE_TEXT = make_random_text("foreign", 2000, "αβγδεζηθικλμνξοπρστυφχψω")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (1, make_random_text(seed, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    mislabelled_row = (2, make_random_text(0, 100, SYLLABLES["l1"]), "l0")
    return table(
        spark,
        [
            *rows,
            mislabelled_row,
            (3, UNKNOWN_LANGUAGE_TEXT, None),
            (4, None, "l0"),
            (5, "123", "digits"),
        ],
        LABELLED_DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def filters(examples):
    return LanguageBloomFilters.fit(examples)


def test_classifies_unseen_texts(filters):
    predicted_langs, scores = filters.classify(
        [
            make_random_text("new", 15, syllables).upper()
            for syllables in SYLLABLES.values()
        ]
    )
    assert sorted(filters.languages) == predicted_langs.tolist() == list(SYLLABLES)
    assert scores.min() > 0.7


def test_scores_correct_for_false_positives_in_saturated_filters(examples):
    saturated_filters = LanguageBloomFilters.fit(
        examples, BloomFilterSettings(slots=2003, hashes=2)
    )
    predicted_langs, scores = saturated_filters.classify(
        [
            UNKNOWN_LANGUAGE_TEXT,
            *(
                make_random_text("new", 40, syllables)
                for syllables in SYLLABLES.values()
            ),
        ]
    )
    assert saturated_filters.false_positive_rates.min() > 0.3 > scores[0]
    assert predicted_langs[1:].tolist() == list(SYLLABLES)


def test_classifies_on_full_text_and_drops_unrecognised_rows(spark, filters):
    mixed_language_text = f"{make_random_text(0, 20_000, SYLLABLES['l2'])} {make_random_text(0, 60_000, SYLLABLES['l9'])}"
    recognised_rows = [
        (1, mixed_language_text),
        (None, make_random_text(0, 9, SYLLABLES["l3"])),
        *[(2, make_random_text(0, 9, SYLLABLES["l4"]))] * 2,
    ]
    non_alphabetic_rows = [
        (3, None),
        (4, ""),
        (5, "12 + 3 \N{COMBINING ACUTE ACCENT} 😀"),
    ]
    documents_df = table(
        spark, [*recognised_rows, *non_alphabetic_rows, (6, UNKNOWN_LANGUAGE_TEXT)]
    )
    predictions = dict(documents_df.select("doc_id", filters.guess(spark)).collect())
    assert [predictions[doc_id].lang for doc_id in (1, None, 2)] == ["l9", "l3", "l4"]
    assert {tuple(predictions[doc_id]) for doc_id, _ in non_alphabetic_rows} == {
        ("und", 0.0)
    }
    assert predictions[6].lang in SYLLABLES and predictions[6].score < 0.01
    assert to_multiset(
        filter_recognised_languages(documents_df, filters)
    ) == to_multiset(table(spark, recognised_rows))


def test_empty_tables(spark, filters):
    empty_filters = LanguageBloomFilters.fit(table(spark, [], LABELLED_DOCUMENT_SCHEMA))
    assert tuple(
        table(spark, [(1, "words")]).select(empty_filters.guess(spark)).first()[0]
    ) == ("und", 0.0)
    assert filter_recognised_languages(table(spark, []), filters).collect() == []


def test_drops_only_non_alphabetic_texts_when_all_labels_are_null(spark):
    documents_df = table(
        spark,
        [
            (1, UNKNOWN_LANGUAGE_TEXT, None),
            (2, "12 + 3", None),
            (3, None, None),
            (4, "", None),
        ],
        LABELLED_DOCUMENT_SCHEMA,
    )
    assert [
        row.doc_id
        for row in filter_recognised_languages(
            documents_df, LanguageBloomFilters.fit(documents_df)
        ).collect()
    ] == [1]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = jobs.language_predictions(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)
