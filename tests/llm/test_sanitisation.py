"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from tallycast.llm import jobs
from tallycast.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from tallycast.llm.sanitisation import DisclosureSettings, find_personal_data, sanitise
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_edge_case_rows,
    make_random_text,
    table,
    to_multiset,
)


def plain_identifiers(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(digit * (1 + position % 2), 10))
                for position, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(IDENTIFIER_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_identifiers_are_valid_leftmost_regex_matches():
    fragments = [
        *"@.+- ()1a😀",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        "4111 1111",
        "11111111",
        "+49 30",
        "0" * 14,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=14)) for seed in range(20_000)
    ]
    actual = [
        [identifier[:3] for identifier in identifiers]
        for identifiers in find_identifiers(pa.array(texts))
    ]
    assert actual == list(map(plain_identifiers, texts))
    assert {kind for identifiers in actual for kind, _, _ in identifiers} == set(
        IDENTIFIER_KINDS
    )


def test_long_character_runs_are_searched_in_linear_time():
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6 + " 1.1.1",
        "1 " * 10**6,
        "0" * 10**4 + "1.2.3.4",
        "+1" + " " * 10**6,
    ]
    assert list(map(len, find_identifiers(pa.array(texts)))) == [0, 0, 0, 1, 0]


@pytest.fixture(scope="module")
def corpus():
    """Return rows in which "Zyxwel" and "Marlow" appear only with one email address and the prefix "mar" is common."""
    filler_rows = [
        (i, f"ask the clerk in town about marbles or mail {make_random_text(i, 5)}")
        for i in range(100, 160)
    ]
    pii_rows = [
        (1, "😀 Ask Zyxwel in Marlow: jo@example.org"),
        (2, "Mail JO@example.org or the clerk Zyxwel, Marlow"),
        (3, "Quibble lives at 10.0.0.1"),
        (4, "Quibble lives at 10.0.0.1"),
        (5, "+1 555 010 4477 or 4111-1111-1111-1111 or 10.0.0.2@example.org"),
        (906, f"{make_random_text('long', 30_000)} 10.0.0.3"),
    ]
    return filler_rows + pii_rows + make_edge_case_rows()


def test_quasi_identifiers_are_generalised_or_removed(spark, corpus):
    redacted_texts = {
        1: "😀 Ask [removed] in Mar*: [email]",
        2: "Mail [email] or the clerk [removed], Mar*",
        3: "Quibble lives at [ip]",
        4: "Quibble lives at [ip]",
        5: "[phone] or [card] or [email]",
    }
    expected = [
        (i, redacted_texts.get(i, text and text.replace("10.0.0.3", "[ip]")))
        for i, text in corpus
    ]
    passthrough_values = ["untouched"] * len(CLASHING_COLUMNS)
    assert to_multiset(sanitise(table(spark, corpus))) == to_multiset(
        (*row, *passthrough_values) for row in expected
    )


@pytest.mark.parametrize(
    ("threshold", "added"), [(0.74, [("removed", 0, 2)]), (0.76, [])]
)
def test_threshold_is_fraction_of_entity_information_content(spark, threshold, added):
    # The email address is in 2 of 32 documents, so it carries 4 bits. "qq" is in 4 documents and discloses 3 of those bits.
    texts = ["qq a@b.cd", "qq x a@b.cd", "qq", "qq qq", *["x"] * 26, "", None]
    spans_by_doc = dict(
        find_personal_data(
            table(spark, enumerate(texts)), DisclosureSettings(threshold)
        ).collect()
    )
    assert list(map(tuple, spans_by_doc[0])) == [*added, ("email", 3, 9)]
    assert [spans_by_doc[doc_id] for doc_id in range(2, 32)] == [[]] * 30


def sanitise_with_filler_rows(spark, texts):
    rows = enumerate([*texts, *["so one two"] * 60])
    return [
        row.text
        for row in sanitise(table(spark, rows)).orderBy("doc_id").take(len(texts))
    ]


def test_masks_name_regardless_of_distance_from_email(spark):
    gap = " so" * 40
    texts = [
        f"a@b.cd{gap} one Zyxwel",
        f"a@b.cd{gap} two Zyxwel",
        "Quibble e@f.gh",
        f"Quibble e@f.gh{gap} Quibble",
    ]
    assert sanitise_with_filler_rows(spark, texts) == [
        f"[email]{gap} one [removed]",
        f"[email]{gap} two [removed]",
        "[removed] [email]",
        f"[removed] [email]{gap} [removed]",
    ]


def test_repeated_contact_block_is_counted_in_each_distinct_text(spark):
    gap, prefixes = " so" * 15, ["one", "two", "two"]
    texts = [f"{prefix}{gap} Zyxwel a@b.cd 10.0.0.1{gap}" for prefix in prefixes]
    expected = [f"{prefix}{gap} [removed] [email] [ip]{gap}" for prefix in prefixes]
    assert sanitise_with_filler_rows(spark, texts) == expected


def test_entity_in_every_document_has_zero_information_content(spark):
    rows = [(1, "one a@b.cd"), (2, "one two a@b.cd")]
    assert {row.text for row in sanitise(table(spark, rows)).collect()} == {
        "one [email]",
        "one two [email]",
    }


def test_empty_table(spark):
    assert find_personal_data(table(spark, [])).collect() == []


def test_job_counts_and_hashes_identifier_spans(spark, tiny_dir, tiny_documents):
    rows_by_doc = {
        row.doc_id: row for row in jobs.personal_data(spark, tiny_dir).collect()
    }
    assert len(rows_by_doc) == len(tiny_documents)
    for document in tiny_documents:
        row, spans = rows_by_doc[document["doc_id"]], sorted(
            plain_identifiers(document["text"]), key=lambda span: span[1]
        )
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(IDENTIFIER_KINDS)
        ] == formatted_spans
