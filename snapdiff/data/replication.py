"""Incrementally replicate a database's managed tables, preserving each table's schema and partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from snapdiff.data.repair import resync
from snapdiff.data.transfer import CopyTarget
from snapdiff.functions.values import column
from snapdiff.operators.combine import run_concurrently, union_all
from snapdiff.sources.database import list_objects
from snapdiff.sources.schemas import empty_dataframe

_REPORT_SCHEMA = "relation string, partition array<string>, action string, n_before bigint, n_after bigint"


def replicate_database(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Sync each managed table to `location/<table>`, rewriting only the partitions that differ.

    Returns the `resync` report per `relation` and `partition` (an array of partition values as strings). Source files
    are already clustered by partition, so rows are written without a shuffle. Replicas of tables that were dropped
    from the database are left unchanged.
    """
    tables = {
        table.name: table
        for table in list_objects(spark, database)
        if table.table_type == "MANAGED"
    }

    def replicate_table(name: str) -> DataFrame:
        partition_cols = tables[name].partition_columns
        report_df = resync(
            spark.table(tables[name].sql_name),
            CopyTarget(f"{location}/{name}", partition_cols, clustered=True),
        )
        partition_values = array(
            *(column(col_name).cast("string") for col_name in partition_cols)
        ).alias("partition")
        return report_df.select(
            lit(name).alias("relation"),
            partition_values,
            "action",
            "n_before",
            "n_after",
        )

    return union_all(
        [
            empty_dataframe(spark, _REPORT_SCHEMA),
            *run_concurrently(spark, replicate_table, tables).values(),
        ]
    )
