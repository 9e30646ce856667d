"""Input table schemas and a helper for creating small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_REPORT_FIELDS = {
    "g_date": "string",
    "location_name": "string",
    "injury_type_name": "string",
    "vehicle_damage_name": "string",
    "vehicle_collision_type_name": "string",
    "g_time": "string",
    "vehicle_id": "bigint",
    "description": "string",
}
REPORT_COLUMNS = tuple(_REPORT_FIELDS)
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _REPORT_FIELDS.items()
)

# Delivery metadata columns. They are not part of an incident's deduplication key.
DELIVERY_COLUMNS = ("message_id", "received_at")

SCHEMAS = {
    "incidents": REPORT_SCHEMA,
    "incident_feed": f"message_id bigint, received_at timestamp_ntz, {REPORT_SCHEMA}",
    "incident_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "issued_forecasts": (
        "forecast_id bigint, issued_at timestamp_ntz, location_name string, prediction_year int, predicted_count bigint"
    ),
    "holdout_scores": (
        "score_id bigint, model_name string, location_name string, test_year int, actual double, predicted double"
    ),
}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per feature. Uses Arrow to avoid a Python worker."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
