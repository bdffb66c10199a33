"""Streaming jobs for row replication and drift detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    current_timestamp,
    explode,
    expr,
    lit,
    pmod,
)
from pyspark.sql.streaming import DataStreamWriter

from snapdiff.model import TABLE
from snapdiff.operators.diff import diff_status
from snapdiff.operators.fingerprints import DIGEST, compute_row_digests
from snapdiff.operators.joins import lookup
from snapdiff.operators.sides import LEFT_FLAG_COLUMN, count_rows_per_side, select_sides
from snapdiff.sources.bucketed import BUCKETS, BucketedTable
from snapdiff.sources.schemas import SCHEMAS
from snapdiff.streaming.job import StreamJob

_ROW_KEY = [*TABLE, *DIGEST]
_METRIC_COLUMNS = ["n_source", "n_replica", "missing", "unexpected"]
_REPORT_SCHEMA = "table_schema string, table_name string, " + ", ".join(
    f"{name} bigint" for name in [*_METRIC_COLUMNS, "batch"]
)


class CopyStream(StreamJob):
    """Appends a catalog's rows to a partitioned dataset. The file sink's commit log ensures exactly-once output.

    Each micro-batch writes at most `files_per_partition` files per partition, one per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source: str,
        partition_by: Sequence[str] = ("year", "month"),
        files_per_partition: int = 4,
    ):
        super().__init__(spark, location)
        self._source = source
        self._partition_by = partition_by
        self._files = files_per_partition
        self._rows = f"{location}/rows"

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        source_df = stream_df.filter(col("table_catalog") == self._source).drop(
            "table_catalog"
        )
        salted_df = source_df.repartition(
            *self._partition_by, pmod(F.hash(*source_df.columns), lit(self._files))
        )
        return (
            salted_df.writeStream.format("parquet")
            .partitionBy(*self._partition_by)
            .option("path", self._rows)
        )

    def read(self) -> DataFrame:
        """Return the copied rows."""
        return (
            self.spark.read.schema(SCHEMAS["table_rows"])
            .parquet(self._rows)
            .drop("table_catalog")
        )

    def describe(self) -> DataFrame:
        """Return the row count, distinct id count and latest update time per copied table and partition."""
        return (
            self.read()
            .groupBy(*TABLE, *self._partition_by)
            .agg(
                count("*").alias("n_rows"),
                count_distinct("id").alias("n_ids"),
                F.max("updated_at").alias("last_updated"),
            )
        )


def _compute_batch_deltas(counts_df: DataFrame) -> DataFrame:
    """Compute per-table metric deltas from the micro-batch and cumulative counts of each row digest."""
    batch_filter = "FILTER (WHERE batch_time IS NOT NULL)"
    net_counts_df = counts_df.groupBy(_ROW_KEY).agg(
        expr(f"sum(_n_left) {batch_filter} AS n_source"),
        expr(f"sum(_n_right) {batch_filter} AS n_replica"),
        expr("sum(_n_left - _n_right) FILTER (WHERE batch_time IS NULL) AS after"),
    )
    return (
        net_counts_df.withColumn("before", expr("after - n_source + n_replica"))
        .groupBy(TABLE)
        .agg(
            F.sum("n_source").alias("n_source"),
            F.sum("n_replica").alias("n_replica"),
            expr("sum(greatest(after, 0) - greatest(before, 0)) AS missing"),
            expr("sum(least(before, 0) - least(after, 0)) AS unexpected"),
        )
    )


def _apply_deltas_idempotently(report: DataFrame, moves: DataFrame) -> DataFrame:
    """Add the deltas in `moves` to the report, skipping any already applied if the micro-batch is replayed."""
    union_df = report.unionByName(lookup(moves, report, [*TABLE, "batch"], "anti"))
    return union_df.groupBy(TABLE).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
        F.max("batch").alias("batch"),
    )


class DriftStream(StreamJob):
    """Maintains per-table counts of unmatched rows between the source and the replica.

    Spark's state store holds the source and replica counts for each row digest. A micro-batch reads and writes
    only the state for its own rows, then applies the change in their net counts to the report. A matching row can
    arrive arbitrarily late, so the cumulative counts never expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        source: str,
        replica: str,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, location)
        self._source, self._replica = source, replica
        self._report = BucketedTable(
            spark, f"{location}/report", _REPORT_SCHEMA, TABLE, buckets
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        digests_df = compute_row_digests(
            select_sides(stream_df, "table_catalog", self._source, self._replica),
            [*TABLE, LEFT_FLAG_COLUMN],
        )
        # Count each row twice: cumulatively under a null time, and under the batch time, which the watermark evicts.
        exploded_df = digests_df.withColumn(
            "batch_time", explode(array(current_timestamp(), lit(None)))
        )
        counts_df = (
            exploded_df.withWatermark("batch_time", "1 hour")
            .groupBy(*_ROW_KEY, "batch_time")
            .agg(*count_rows_per_side())
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._add_batch)

    def _add_batch(self, counts_df: DataFrame, batch_id: int) -> None:
        self._report.update(
            _compute_batch_deltas(counts_df).withColumn(
                "batch", lit(batch_id).cast("bigint")
            ),
            _apply_deltas_idempotently,
        )

    def read(self) -> DataFrame:
        """Return each table's source, replica, missing and unexpected row counts, with its `status`."""
        return self._report.read().select(*TABLE, *_METRIC_COLUMNS, diff_status())
