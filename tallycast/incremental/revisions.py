"""Current forecast per location and year, updated incrementally as revisions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallycast.incremental.tables import KeyedTable
from tallycast.operators.forecasts import (
    FORECAST_KEY,
    REVISION_ORDER,
    current_forecasts,
)


class CurrentForecasts(KeyedTable):
    """The latest accepted forecast per location and year, regardless of the order in which revisions arrive."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, FORECAST_KEY, year="prediction_year")

    def apply(self, revisions_df: DataFrame) -> None:
        """Upsert the latest revision for each key, ignoring duplicate and stale revisions."""
        latest_df = current_forecasts(revisions_df)
        if self.last_batch >= 0:
            revision = struct(*REVISION_ORDER)
            existing_df = self.lookup(revisions_df).select(
                *self.keys, revision.alias("_stored")
            )
            is_newer = col("_stored").isNull() | (revision > col("_stored"))
            latest_df = (
                latest_df.join(existing_df, self.keys, "left")
                .filter(is_newer)
                .select(*latest_df.columns)
            )
        self.upsert(latest_df, self.last_batch + 1)
