"""Parse CSV uploads with differing headers into a single log.

An upload is a row with ``file_id``, ``file_name`` and the full file contents in ``csv_text``. Files that
are empty, have duplicate column names or lack the date or location column are skipped, as are records
with more fields than their header. Fields absent from a record or a whole file are treated as missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tallycast.functions.columns import with_pushdown_barrier
from tallycast.functions.csv_text import (
    count_fields,
    first_record,
    split_fields,
    split_records,
)
from tallycast.functions.text import UNKNOWN, normalized_name, or_unknown
from tallycast.schemas import REPORT_COLUMNS
from tallycast.settings import INCIDENT_LOG, LogLayout

EXTRA_FIELDS_COLUMN = "extra_fields"


def check_uploads(uploads: DataFrame, layout: LogLayout = INCIDENT_LOG) -> DataFrame:
    """Return one row per upload with its status, header differences from the layout, and ragged record counts."""
    expected_columns = lit(list(layout.expected_columns))
    files = _with_header(uploads, layout).withColumn(
        "_widths", transform(_data_records(), count_fields)
    )
    header_width = size("header")
    widths_by_metric = {
        "records": col("_widths"),
        "short_records": F.filter("_widths", lambda width: width < header_width),
        "long_records": F.filter("_widths", lambda width: width > header_width),
    }
    return files.select(
        "file_id",
        "file_name",
        "status",
        array_join(array_except(expected_columns, "header"), ",").alias(
            "absent_columns"
        ),
        size(
            F.filter("header", lambda name: ~array_contains(expected_columns, name))
        ).alias("extra_columns"),
        *(
            size(widths).cast("long").alias(name)
            for name, widths in widths_by_metric.items()
        ),
    )


def parse_uploads(
    uploads: DataFrame,
    columns: Sequence[str] = REPORT_COLUMNS,
    layout: LogLayout = INCIDENT_LOG,
) -> DataFrame:
    """Parse uploads once for ``get_accepted_reports``, ``get_skipped_input`` and ``get_extra_column_names``.

    Returns one row per record, plus one for each file that is skipped or has no records. Requires no shuffle.
    """
    is_accepted = col("status") == "ok"
    files = _with_header(uploads, layout).select(
        "file_id",
        "file_name",
        "status",
        *_header_positions(columns),
        when(is_accepted, _data_records()).alias("_all"),
    )
    records = files.select(
        "*", posexplode_outer("_all").alias("_index", "record")
    ).drop("_all")
    parsed = records.withColumn(
        "_fields", with_pushdown_barrier(split_fields(col("record")))
    )

    def build_extra_field(extra: Column) -> Column:
        return struct(
            extra["name"].alias("name"),
            or_unknown(get("_fields", extra["position"])).alias("value"),
        )

    known_fields = [
        get("_fields", col("_positions")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    extra_fields = F.filter(
        transform("_extras", build_extra_field), lambda field: field["value"] != UNKNOWN
    )
    has_too_many_fields = array_size("_fields") > col("_width")
    return parsed.select(
        "file_id",
        "file_name",
        (col("_index") + 1).cast("long").alias("record_number"),
        when(~is_accepted, col("status"))
        .when(has_too_many_fields, "too_many_fields")
        .alias("reason"),
        when(has_too_many_fields, col("record")).alias("record"),
        when(
            ~has_too_many_fields,
            struct(*known_fields, extra_fields.alias(EXTRA_FIELDS_COLUMN)),
        ).alias("report"),
        when(is_accepted & (zeroifnull("_index") == 0), col("_extras.name")).alias(
            "extra_names"
        ),
    )


def get_accepted_reports(parsed: DataFrame) -> DataFrame:
    """Return accepted records as raw reports, with known columns as strings and all others in ``extra_fields``.

    ``extra_fields`` is sorted by name and omits unknown values. It therefore distinguishes reports exactly as
    the union of all headers would, while keeping the schema stable when a later file adds a column.
    """
    return parsed.filter("record_number IS NOT NULL AND reason IS NULL").select(
        "report.*"
    )


def get_skipped_input(parsed: DataFrame) -> DataFrame:
    """Return the files and records excluded by ``get_accepted_reports``, with the reason for each.

    A skipped file has one row with a null ``record_number``. A skipped record includes its 1-based
    position after the header and its raw text.
    """
    return parsed.filter("reason IS NOT NULL").drop("report", "extra_names")


def get_extra_column_names(parsed: DataFrame) -> DataFrame:
    """Return the distinct header names in accepted files that are not known columns."""
    return parsed.select(explode("extra_names").alias("name")).distinct()


def expand_extra_fields(incidents: DataFrame, names_df: DataFrame) -> DataFrame:
    """Expand ``extra_fields`` into one column per name in ``names_df``, with no limit on the column count.

    A name that is empty or collides with another column is prefixed with ``extra_``.
    """
    extra_names = sorted(row.name for row in names_df.collect())
    field_map = map_from_entries(EXTRA_FIELDS_COLUMN)
    new_columns = {}
    for name in extra_names:
        column = name
        while (
            not column
            or column in incidents.columns
            or column in new_columns
            or (column != name and column in extra_names)
        ):
            column = f"extra_{column}"
        new_columns[column] = coalesce(
            try_element_at(field_map, lit(name)), lit(UNKNOWN)
        )
    return incidents.withColumns(new_columns).drop(EXTRA_FIELDS_COLUMN)


def _with_header(uploads: DataFrame, layout: LogLayout) -> DataFrame:
    """Add the normalized ``header`` and the file's validation ``status``."""
    names = transform(split_fields(first_record(col("csv_text"))), normalized_name)
    header = col("header")
    status = (
        when(isnull("csv_text") & col("file_name").rlike("^[_.]"), "hidden_name")
        .when(size(header) == 0, "empty")
        .when(size(array_distinct(header)) < size(header), "repeated_name")
        .when(
            size(array_except(lit(list(layout.required_columns)), header)) > 0,
            "missing_required",
        )
        .otherwise("ok")
    )
    return uploads.withColumn(
        "header", with_pushdown_barrier(coalesce(names, array()))
    ).withColumn("status", status)


def _header_positions(columns: Sequence[str]) -> list[Column]:
    """Return the header's ``_width``, the ``_positions`` of ``columns`` (-1 if absent) and other columns as ``_extras``."""
    positions = transform(
        lit(list(columns)), lambda name: array_position("header", name).cast("int") - 1
    )
    indexed_header = transform(
        "header",
        lambda name, position: struct(name.alias("name"), position.alias("position")),
    )
    extra_columns = sort_array(
        F.filter(indexed_header, lambda field: ~field["name"].isin(*columns))
    )
    return [
        size("header").alias("_width"),
        positions.alias("_positions"),
        extra_columns.alias("_extras"),
    ]


def _data_records() -> Column:
    return F.filter(split_records(col("csv_text")), lambda _, index: index > 0)
