import csv
import io
from math import inf, log1p, nan

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform

from tallycast.functions.csv_text import count_fields, split_fields, split_records
from tallycast.functions.dates import parse_date
from tallycast.functions.numbers import finite_or_zero, one_decimal, to_count
from tallycast.functions.text import (
    MISSING_MARKERS,
    normalize_name,
    normalized_name,
    or_unknown,
)
from tallycast.schemas import create_small_df
from tests import brute_force
from tests.awkward_tables import INVALID_DATES


def apply(spark, column_fn, values, data_type):
    df = create_small_df(spark, enumerate(values), f"position int, value {data_type}")
    return [
        row[1]
        for row in sorted(df.select("position", column_fn(col("value"))).collect())
    ]


def test_parse_date_requires_valid_calendar_date_and_exact_format(spark):
    date_strings = INVALID_DATES + [
        f"{year:04d}/{month}/{day:0{width}d}"
        for year in (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
        for month in range(14)
        for day in range(33)
        for width in (1, 2)
    ]
    assert apply(spark, parse_date, date_strings, "string") == [
        brute_force.parse_date(text) for text in date_strings
    ]


def test_missing_markers_require_exact_match(spark):
    non_markers = [" ", "na", "N/A ", "none", "NAN", "0"]
    filled = apply(spark, or_unknown, [None, *MISSING_MARKERS, *non_markers], "string")
    assert filled == ["Unknown"] * (len(MISSING_MARKERS) + 1) + non_markers


def test_header_normalization_matches_in_python_and_spark(spark):
    names = [
        " G Date ",
        "Two  Spaces",
        "\tTAB\t",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}TAT",
        "",
    ]
    expected = [
        "g_date",
        "two__spaces",
        "tab",
        "\N{LATIN SMALL LETTER E WITH ACUTE}tat",
        "",
    ]
    assert (
        apply(spark, normalized_name, names, "string")
        == [normalize_name(name) for name in names]
        == expected
    )


def test_non_finite_values_become_zero(spark):
    assert apply(
        spark, finite_or_zero, [None, nan, inf, -inf, -1e308, 2.5], "double"
    ) == [0, 0, 0, 0, -1e308, 2.5]


def test_to_count_rounds_half_to_even_and_clips_at_zero(spark):
    assert apply(
        spark, lambda x: to_count(x, False), [-0.7, 0.5, 1.5, 2.5, 3.5], "double"
    ) == [0, 0, 2, 2, 4]
    assert apply(
        spark, lambda x: to_count(x, True), [-3.0, 0.0, log1p(41)], "double"
    ) == [0, 0, 41]


def test_one_decimal_rounds_half_to_even_despite_floating_point_error(spark):
    assert apply(
        spark, one_decimal, [0.25, 0.35, 0.25000000000000006, 0.2501], "double"
    ) == [0.2, 0.4, 0.2, 0.3]


@given(
    files=st.lists(
        st.lists(
            st.lists(st.text('a ,"\\\r\n\N{BUS}', max_size=6), min_size=1, max_size=4)
        ),
        min_size=8,
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip(spark, files, line_end, quoting):
    csv_texts = []
    for records in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
        csv_texts.append(buffer.getvalue())

    def parse_csv(text):
        return transform(
            split_records(text),
            lambda record: struct(split_fields(record), count_fields(record)),
        )

    parsed = apply(spark, parse_csv, csv_texts, "string")
    assert parsed == [
        [(fields, len(fields)) for fields in records] for records in files
    ]
