"""Base class for streaming jobs, with one folder for the checkpoint and tables and an idempotent batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallycast.errors import TableNotInitializedError
from tallycast.schemas import create_small_df


class StreamJob(ABC):
    """A streaming job that maintains tables under ``folder``.

    Spark replays the uncommitted micro-batch after a restart, so ``process`` must be idempotent.
    The checkpoint and the tables must stay in sync: move or delete the folder as a whole.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        Without a ``trigger_interval`` such as ``"5 minutes"``, it stops once all available input is processed.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    def run(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return ``result``, which is empty or only seed data until input arrives."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        try:
            return self.result()
        except TableNotInitializedError:
            # Spark's batch IDs start at 0, so -1 cannot collide with a real batch.
            self.process(
                self.prepare(
                    create_small_df(
                        stream_df.sparkSession, [], stream_df.schema.toDDL()
                    )
                ),
                -1,
            )
            return self.result()
