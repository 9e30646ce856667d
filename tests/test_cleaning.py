from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from tallycast.errors import MissingColumnsError
from tallycast.operators import audits
from tallycast.operators.cleaning import (
    clean_incidents,
    select_incident_facts,
    get_rejected_reports,
)
from tallycast.schemas import REPORT_SCHEMA, create_small_df
from tallycast.settings import INCIDENT_LOG, FlagRule, LogLayout
from tallycast.sources.logs import read_csv_log
from tests.helpers import report, collect_rows

# Synthetic test data with deliberate data quality issues.
DIRTY_CSV = """\
 G Date ,Location Name,Injury Type Name,Vehicle Damage Name,Vehicle Collision Type Name
2024/12/30,A,No injury,No,Unknown
2024/1/5,A,,Yes,"Rear, Contact with moving vehicle"
2024/01/05,A,N/A,Yes,"Rear, Contact with moving vehicle"
2023/01/01,B,Unknown,no,contact with moving vehicle
2023/02/29,B,Minor injury,No,Unknown
,B,Minor injury,No,Unknown
2024/03/01,,Minor injury,No,Unknown
"""
FLAG_COLUMNS = tuple(INCIDENT_LOG.flags)


@pytest.fixture
def csv_log(spark, tmp_path):
    def write_and_read(text, encoding="utf-8", **options):
        path = tmp_path / "log.csv"
        path.write_bytes(text.encode(encoding))
        return read_csv_log(spark, path, **options)

    return write_and_read


@pytest.mark.parametrize("multi_line", [True, False])
def test_cleaning_drops_invalid_and_duplicate_reports(csv_log, multi_line):
    incidents = clean_incidents(csv_log(DIRTY_CSV, multi_line=multi_line))
    assert collect_rows(
        incidents,
        "g_date",
        "location_name",
        "year",
        "day_of_week",
        "week_of_year",
        *FLAG_COLUMNS,
    ) == [
        (date(2023, 1, 1), "B", 2023, 6, 52, 0, 1, 0),
        (date(2024, 1, 5), "A", 2024, 4, 1, 0, 1, 1),
        (date(2024, 12, 30), "A", 2024, 0, 1, 1, 0, 0),
    ]


def test_row_counts_reconcile_with_rejected_and_duplicate_reports(csv_log):
    reports = csv_log(DIRTY_CSV)
    assert collect_rows(audits.reconcile_row_counts(reports)) == [(7, 3, 1, 3)]
    assert collect_rows(get_rejected_reports(reports), "reason") == [
        ("invalid_date",),
        ("missing_date",),
        ("missing_location",),
    ]
    assert collect_rows(
        audits.find_duplicate_reports(reports), "g_date", "copies", "raw_forms"
    ) == [(date(2024, 1, 5), 2, 2)]


def test_duplicate_audit_counts_each_date_format_and_missing_marker_as_a_raw_form(
    spark,
):
    # Synthetic test data with deliberate data quality issues.
    date_rows = [
        report(day, "Dates")
        for day in ("2024/1/5", "2024/01/5", "2024/1/05", "2024/01/05", "2024/01/05")
    ]
    markers = (None, "", "N/A", "null", "Unknown")
    marker_rows = [
        report("2024/01/05", "Unknown", injury, description=text)
        for injury in markers
        for text in markers
    ]
    unique_rows = [
        report("2024/01/05", "A", vehicle=0),
        report("2024/01/05", "A"),
        report("2024/01/05", "A", "unknown"),
    ]
    invalid_rows = [
        report(None, "A"),
        report("2023/02/29", "A"),
        report("2024/01/05", None),
        report("2024/01/05", ""),
    ]
    reports = create_small_df(
        spark,
        date_rows + 2 * marker_rows + unique_rows + 2 * invalid_rows,
        REPORT_SCHEMA,
    ).repartition(3)
    default_values = (*["Unknown"] * 4, None, "Unknown")
    assert collect_rows(audits.find_duplicate_reports(reports)) == [
        (date(2024, 1, 5), "Dates", *default_values, 5, 4),
        (date(2024, 1, 5), "Unknown", *default_values, 50, 25),
    ]
    assert collect_rows(audits.find_duplicate_reports(reports.limit(0))) == []


def test_duplicate_audit_supports_custom_schema(spark):
    sales = [
        (7, datetime(2024, 5, 1, hour, tzinfo=UTC), {"till": 1}) for hour in (9, 9, 10)
    ]
    events = spark.createDataFrame(
        sales, "`Shop No.` int, Sold timestamp, Tags map<string, int>"
    )
    original_conf = spark.conf.getAll
    duplicates = audits.find_duplicate_reports(
        events, LogLayout(entity="Shop No.", date="Sold")
    )
    assert collect_rows(duplicates) == [(7, date(2024, 5, 1), {"till": 1}, 3, 2)]
    assert spark.conf.getAll == original_conf


def test_csv_quoting_line_breaks_and_byte_order_mark(csv_log):
    text = '"G Date","Location Name",Note\r\n2024/1/1," A ""x"", y","one\ntwo\\"\r\n\r\n2024/1/2,B\r\n'
    incidents = clean_incidents(csv_log(text, encoding="utf-8-sig"))
    assert collect_rows(incidents, "location_name", "note") == [
        (' A "x", y', "one\ntwo\\"),
        ("B", "Unknown"),
    ]


@pytest.mark.parametrize("options", [{}, {"multi_line": False}])
def test_reads_mixed_line_endings_and_unnamed_columns(csv_log, options):
    for eol_a, eol_b in (("\n", "\r\n"), ("\r\n", "\n")):
        text = f',g_date,location_name,{eol_a}0,2024/1/1,A,{eol_b}{eol_b}1,2024/1/2,B{eol_b}2,,"C","x"{eol_a}'
        reports = csv_log(text, **options)
        assert reports.columns == ["_c0", "g_date", "location_name", "_c3"]
        assert collect_rows(reports) == [
            ("0", "2024/1/1", "A", None),
            ("1", "2024/1/2", "B", None),
            ("2", None, "C", "x"),
        ]


def test_quoted_line_breaks_are_preserved(csv_log):
    reports = csv_log(
        'g_date,location_name\r\n2024/1/1,"A\r\nB"\r\n2024/1/1,"A\nB"\r\n'
    )
    assert collect_rows(clean_incidents(reports), "location_name") == [
        ("A\nB",),
        ("A\r\nB",),
    ]


def test_flags_default_to_zero_for_missing_or_empty_optional_columns(csv_log):
    reports = csv_log("g_date,location_name,injury_type_name\n2024/1/1,A,\n")
    assert collect_rows(clean_incidents(reports), *FLAG_COLUMNS) == [(0, 0, 0)]
    assert (
        collect_rows(
            audits.summarize_category_flags(reports), "category", "flag", "share"
        )
        == [("Unknown", 0, 1.0)] * 3
    )


def test_extra_columns_are_preserved_and_used_for_deduplication(csv_log):
    incidents = clean_incidents(
        csv_log(
            "g_date,location_name,Ref. `No`\n2024/1/1,A,1\n2024/1/1,A,2\n2024/1/1,A,2\n"
        )
    )
    assert sorted(row["ref._`no`"] for row in incidents.collect()) == ["1", "2"]


def test_extra_columns_colliding_with_derived_columns_are_prefixed(csv_log):
    reports = csv_log(
        "g_date,location_name,quarter,extra_quarter,reason\n2024/5/1,A,Old Town,x,ice\n,A,,,fog\n"
    )
    columns = ("quarter", "extra_extra_quarter", "extra_quarter", "reason")
    assert collect_rows(clean_incidents(reports), *columns) == [
        (2, "Old Town", "x", "ice")
    ]
    assert collect_rows(get_rejected_reports(reports), "reason", "extra_reason") == [
        ("missing_date", "fog")
    ]


@pytest.mark.parametrize(
    ("records", "locations"),
    [
        ('1,"A" \n', ["A"]),
        ('1,"A\r"\n1,A\n', ["A", "A"]),
        ("1,A,surplus\n", ["A"]),
        ('1,"5 inch\n2,B\n3,C', ["5 inch\n2,B\n3,C"]),
    ],
)
def test_malformed_records_parse_consistently_across_split_sizes(
    csv_log, session_settings, records, locations
):
    # The malformed records are synthetic.
    for split_bytes in (8, 1 << 20):
        with session_settings({"spark.sql.files.maxPartitionBytes": split_bytes}):
            assert [
                row.location_name
                for row in csv_log(f"g_date,location_name\n{records}").collect()
            ] == locations


def test_incident_facts_match_cleaning_on_deduplication(spark):
    rows = [
        ("ab", "c", 1, None),
        ("a", "bc", 1, None),
        ("a", "bc", None, 1),
        ("a", "bc", None, 1),
        ("a", "bc", 1, 1),
    ]
    schema = "g_date string, location_name string, first string, second string, month int, size int"
    reports = create_small_df(spark, [("2024/1/1", "A", *row) for row in rows], schema)
    assert (
        collect_rows(select_incident_facts(reports, ["month"]))
        == collect_rows(clean_incidents(reports), "month")
        == [(1,)] * 4
    )


@pytest.mark.parametrize("flags", [FLAG_COLUMNS, FLAG_COLUMNS[1:2], ()])
def test_incident_facts_match_cleaning_on_flags_and_nulls(spark, flags):
    # Synthetic test data with deliberate data quality issues.
    rows = [
        report(day, location, injury, damage, collision, vehicle=vehicle)
        for day, location in [
            ("2024/1/5", "A"),
            ("2024/01/05", "A"),
            (None, "A"),
            ("2024/1/5", None),
        ]
        for injury in (None, "N/A", "Minor injury")
        for damage in ("No", "Yes")
        for collision in (None, "Contact with moving vehicle")
        for vehicle in (None, 1)
    ]
    reports = create_small_df(spark, rows, REPORT_SCHEMA)
    columns = ["location_name", "year", "vehicle_id", *flags]
    facts = select_incident_facts(reports, columns)
    incidents = clean_incidents(reports).select(*columns)
    assert (facts.schema, collect_rows(facts)) == (
        incidents.schema,
        collect_rows(incidents),
    )
    assert (
        facts.count(),
        select_incident_facts(reports.limit(0), columns).count(),
    ) == (16, 0)


def test_missing_required_column_is_named_in_error(csv_log):
    with pytest.raises(MissingColumnsError, match="lacks location_name"):
        clean_incidents(csv_log("g_date,site\n2024/1/1,A\n"))


def test_rejects_duplicate_column_names_after_normalization(csv_log):
    with pytest.raises(ValueError, match="more than one column named g_date"):
        clean_incidents(csv_log("g_date,G Date,location_name\n"))


def test_flag_rules_are_configurable(csv_log):
    layout = replace(
        INCIDENT_LOG,
        injury=FlagRule("injury_type_name", negatives=("Unknown", "No injury")),
    )
    assert (
        collect_rows(clean_incidents(csv_log(DIRTY_CSV), layout), "has_injury")
        == [(0,)] * 3
    )


def test_cleaning_supports_custom_schema(spark):
    sales = [(7, date(2024, 5, 1)), (None, date(2024, 5, 1)), (8, None)]
    events = create_small_df(spark, sales, "`Shop Id` int, Sold date")
    incidents = clean_incidents(events, LogLayout(entity="Shop Id", date="Sold"))
    assert collect_rows(incidents, "shop_id", "year", "quarter") == [(7, 2024, 2)]
