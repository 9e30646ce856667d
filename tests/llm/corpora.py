"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that could collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "_key",
    "spans",
    "guess",
    "start",
    "tokens",
    "fingerprint",
    "block",
    "score",
    "odd.name",
)

# Text fragments that exercise tokenizer edge cases.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'|<>=19aZ",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        "Word",
        "42",
        "é",
        "ß",
        "İ",
        "ΟΔΟΣ",
        "日本語",
        "。",
        "😀",
        "한",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>"],
    *map(
        chr,
        [
            0x00,
            0x1C,
            0x85,
            0xA0,
            0x301,
            0x323,
            0x338,
            0x958,
            0x1100,
            0x1161,
            0x11A8,
            0x2003,
            0x212B,
            0x3000,
        ],
    ),
]


def make_random_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ren", "tu", "sha", "vé", "or", "pli", "dun"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_text(seed, num_fragments):
    return "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=num_fragments))


def make_edge_case_rows(long_text_words=30_000):
    """Return rows with null, empty, blank and very long texts, null IDs, a duplicate row and an ID with two texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (904, make_random_text("long", long_text_words)),
        (None, make_random_text("no id", 60)),
        (None, None),
        (905, make_random_text("repeated", 60)),
        (905, make_random_text("repeated", 60)),
        (906, make_random_text("one", 60)),
        (906, make_random_text("other", 60)),
    ]


def table(spark, rows, schema="doc_id long, text string", num_partitions=3):
    """Create a repartitioned DataFrame from ``rows``, with extra columns to expose name collisions in operators."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    rows = [dict(zip(column_names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(rows) if rows else [], schema)
    return df.repartition(num_partitions).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, lit("untouched"))
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
