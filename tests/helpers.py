"""Test helpers for comparing results and building small input tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallycast.schemas import SCHEMAS

TABLE_SCHEMAS = SCHEMAS | {
    "site_features": (
        "return_id bigint, location_name string, year int, incident_count bigint, operator_name string, "
        "fleet_size int, vehicle_km double, night_share double, driver_turnover double, vehicle_age double, "
        "budget_change double, rain_days int, audit_score double, form_version int"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
}


def report(
    date,
    location,
    injury=None,
    damage=None,
    collision=None,
    time=None,
    vehicle=None,
    description=None,
):
    """Build one row of the ``incidents`` table."""
    return (date, location, injury, damage, collision, time, vehicle, description)


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append a Parquet file to a table, creating the table if it does not exist."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*values)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``actual_df`` has the same column names, types and rows as ``sql`` run against ``data_dir``."""
    expected = run_sql(sql, data_dir)
    schema = to_arrow_schema(actual_df.schema)
    assert (
        schema.names == expected.schema.names
    ), f"{schema.names} instead of {expected.schema.names}"
    assert (
        schema.types == expected.schema.types
    ), f"{schema.types} instead of {expected.schema.types}"
    assert_same_rows(
        actual_df.collect(), (tuple(row.values()) for row in expected.to_pylist())
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
