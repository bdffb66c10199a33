"""Base class that handles output location, checkpointing and triggers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one location and resumes on restart."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every `interval` (e.g. '1 minute') or, if unset, runs on all available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._writer(stream_df)
            .option("checkpointLocation", f"{self.location}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, wait for the query to stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
