"""Query wrappers for the streaming jobs. Each processes all available data into a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from snapdiff.scratch import new_folder
from snapdiff.settings import DEFAULTS, Settings
from snapdiff.sources.metastore import Metastore
from snapdiff.streaming.definitions import DefinitionStream
from snapdiff.streaming.restores import OpenFailureStream, ProgressStream
from snapdiff.streaming.rows import CopyStream, DriftStream


def stream_definition_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's latest successfully captured definition from the DDL capture stream.

    Failed or late captures never overwrite a newer successful one. `stale` is true if the most recent capture failed.
    """
    job = DefinitionStream(spark, new_folder(spark, "definition-stream"))
    return job.catch_up(Metastore(spark, data_dir).stream("ddl_captures"))


def stream_restore_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of submitted, failed and permission-denied statements for each run.

    Use this to monitor a long-running restore. Late-arriving statements are counted in the hour they started.
    """
    job = ProgressStream(spark, new_folder(spark, "progress-stream"))
    return job.catch_up(Metastore(spark, data_dir).stream("statement_log"))


def stream_open_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables with unresolved CREATE TABLE failures.

    A successful statement resolves the failures submitted before it, even if log rows arrive out of order.
    """
    job = OpenFailureStream(spark, new_folder(spark, "failure-stream"))
    return job.catch_up(Metastore(spark, data_dir).stream("statement_log"))


def stream_table_copy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Copy incoming source rows exactly once and return partition statistics for the copy.

    Use this to keep replication lag low between bulk copies.
    """
    job = CopyStream(spark, new_folder(spark, "copy-stream"), settings.source)
    job.start(Metastore(spark, data_dir).stream("table_rows")).awaitTermination()
    return job.describe()


def stream_row_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return running per-table counts of unmatched rows between the source and the replica.

    A row on one side counts as a difference until a matching row arrives on the other.
    """
    job = DriftStream(
        spark, new_folder(spark, "drift-stream"), settings.source, settings.replica
    )
    return job.catch_up(Metastore(spark, data_dir).stream("table_rows"))
