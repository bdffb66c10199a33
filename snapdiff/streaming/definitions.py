"""Incremental backup of object definitions from a stream of DDL captures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from snapdiff.backup.captures import latest
from snapdiff.model import OBJECT_KEY
from snapdiff.sources.bucketed import BUCKETS, BucketedTable
from snapdiff.sources.schemas import OBJECT_COLUMNS
from snapdiff.streaming.job import StreamJob

_DEFINITION_SCHEMA = f"{OBJECT_COLUMNS}, capture_id bigint, captured_at timestamp_ntz, ddl string, stale boolean"


class DefinitionStream(StreamJob):
    """Tracks each object's latest successful capture and whether a later capture failed.

    Both are max aggregates over capture order, so they tolerate late and duplicate captures. Each micro-batch
    upserts complete rows for the affected objects, which makes replays idempotent.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = BUCKETS):
        super().__init__(spark, location)
        self._definitions = BucketedTable(
            spark, f"{location}/definitions", _DEFINITION_SCHEMA, OBJECT_KEY, buckets
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        last_success = latest(
            struct("capture_id", "captured_at", "ddl"), among=isnotnull("ddl")
        )
        state_df = stream_df.groupBy(OBJECT_KEY).agg(
            last_success.alias("good"), latest(isnull("ddl")).alias("stale")
        )
        writer = state_df.select(*OBJECT_KEY, "good.*", "stale").writeStream.outputMode(
            "update"
        )
        return writer.foreachBatch(
            lambda batch_df, _: self._definitions.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        """Return each object's latest definition (null if no capture succeeded) and its `stale` flag."""
        return self._definitions.read()
