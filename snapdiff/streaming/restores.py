"""Streaming jobs that monitor restores and teardowns using the statement log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import DataStreamWriter

from snapdiff.functions.messages import is_permission_denied
from snapdiff.model import OBJECT_KEY
from snapdiff.operators.joins import lookup
from snapdiff.runs.log import SEND_ORDER, filter_create_statements
from snapdiff.sources.bucketed import BUCKETS, BucketedTable
from snapdiff.sources.schemas import OBJECT_COLUMNS
from snapdiff.streaming.job import StreamJob

_HOURLY_PROGRESS_SCHEMA = (
    "run_id bigint, statement_type string, hour_start timestamp_ntz, "
    "n_statements bigint, n_failed bigint, n_denied bigint, total_ms bigint"
)
_STATEMENT_SCHEMA = (
    f"{OBJECT_COLUMNS}, started_at timestamp_ntz, statement_id bigint, error string"
)
_OPEN_FAILURE_SCHEMA = f"{OBJECT_COLUMNS}, n_failures bigint, failing_since timestamp_ntz, last_error string"


class ProgressStream(StreamJob):
    """Counts statements by run, statement type and hour.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every statement id.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        keys = ["run_id", "statement_type", "hour_start"]
        self._hours = BucketedTable(
            spark, f"{location}/hours", _HOURLY_PROGRESS_SCHEMA, keys, buckets=1
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Avoid date_trunc: it converts through the session time zone and shifts timestamps that fall in a DST gap.
        hour_start = expr(
            "timestampadd(HOUR, hour(started_at), cast(date(started_at) AS timestamp_ntz))"
        )
        statements_df = stream_df.select(
            "statement_id",
            "run_id",
            "statement_type",
            "duration_ms",
            hour_start.alias("hour_start"),
            is_permission_denied(col("error")).alias("denied"),
        )
        hourly_df = (
            statements_df.dropDuplicates(["statement_id"])
            .groupBy(self._hours.keys)
            .agg(
                count("*").alias("n_statements"),
                count("denied").alias("n_failed"),
                count_if("denied").alias("n_denied"),
                expr("coalesce(sum(duration_ms), 0) AS total_ms"),
            )
        )
        return hourly_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._hours.upsert(batch_df)
        )

    def read(self) -> DataFrame:
        """Return hourly counts of submitted, failed and permission-denied statements, with the total duration."""
        return self._hours.read()


def _filter_since_last_success(log_df: DataFrame) -> DataFrame:
    """Deduplicate statements and drop those submitted before each table's last success, if it has one."""
    last_success_df = (
        log_df.filter("error IS NULL")
        .groupBy(OBJECT_KEY)
        .agg(expr(f"max({SEND_ORDER}) AS success"))
    )
    filtered_df = lookup(log_df, last_success_df, OBJECT_KEY).filter(
        f"success IS NULL OR {SEND_ORDER} >= success"
    )
    return filtered_df.drop("success").distinct()


class OpenFailureStream(StreamJob):
    """Tracks tables with unresolved CREATE TABLE failures.

    A late-arriving success resolves only the failures submitted before it, so failures are tracked individually.
    Storing them in a journal table instead of a list in per-key state allows any number of failures per table.
    Each micro-batch reads and rewrites only the buckets of the affected tables.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = BUCKETS):
        super().__init__(spark, location)
        self._journal = BucketedTable(
            spark, f"{location}/journal", _STATEMENT_SCHEMA, OBJECT_KEY, buckets
        )
        self._failing = BucketedTable(
            spark, f"{location}/failing", _OPEN_FAILURE_SCHEMA, OBJECT_KEY, buckets
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.add_batch(batch_df)
        )

    def add_batch(self, batch_df: DataFrame) -> None:
        """Idempotently merge a micro-batch into the journal and refresh the affected tables' failure summaries."""
        creates_df = filter_create_statements(batch_df).select(
            *OBJECT_KEY, "started_at", "statement_id", "error"
        )
        affected_buckets = self._journal.update(
            creates_df,
            lambda old, new: _filter_since_last_success(old.unionByName(new)),
        )
        failures_df = self._journal.read(affected_buckets).filter("error IS NOT NULL")
        summary_df = failures_df.groupBy(OBJECT_KEY).agg(
            count("*").alias("n_failures"),
            F.min("started_at").alias("failing_since"),
            expr(f"max_by(error, {SEND_ORDER}) AS last_error"),
        )
        self._failing.replace(summary_df, emptied=affected_buckets)

    def read(self) -> DataFrame:
        """Return the count, earliest start time and latest error of each table's unresolved failures."""
        return self._failing.read()
