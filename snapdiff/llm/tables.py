"""Intermediate tables for the corpus operators, stored in the shared checkpoint folder to survive executor loss."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct

from snapdiff.scratch import cleaning_up, new_folder

# Maximum estimated hash table size for broadcasting a table of results or keys.
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 64
_USUAL_SHARE = 1 / 8
# The size Spark reports for a source without size statistics.
_UNKNOWN_SIZE = 2**63 - 1
_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents, the JVM and the Python worker would each buffer 100 MB per task.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_FREE_SHUFFLE_FILES)
    spark.conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLE_FILES, previous_value)


def _write(rows: DataFrame, folder: str) -> tuple[DataFrame, int]:
    spark = rows.sparkSession
    observation = Observation()
    with _eager_shuffle_cleanup(spark):
        # Cap row groups at the split size so that later jobs can read even a single file in parallel.
        writer = rows.observe(observation, count("*").alias("rows")).write
        writer.option("parquet.block.size", _get_max_partition_bytes(spark)).parquet(
            folder
        )
    return spark.read.schema(rows.schema).parquet(folder), observation.get["rows"]


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_source_bytes(rows: DataFrame) -> int | None:
    """Return the size in bytes of the largest source table in the query plan, or None if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    source_bytes = max(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return source_bytes if source_bytes < _UNKNOWN_SIZE else None


def _compact_partitions(rows: DataFrame, share: float) -> DataFrame:
    """Repartition to about one split per file, estimating output size as a `share` of the largest source table.

    This avoids the overhead of one small file per task. Round-robin repartitioning distributes rows in sorted order,
    so row contents must be deterministic across task retries: collected lists have to be sorted.
    """
    if (source_bytes := estimate_source_bytes(rows)) is None:
        return rows
    return rows.repartition(
        math.ceil(source_bytes * share / _get_max_partition_bytes(rows.sparkSession))
        or 1
    )


def materialize_scan(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the output of a corpus scan without repartitioning, and return it with truncated lineage."""
    return _write(rows, new_folder(rows.sparkSession, label))[0]


def counted(
    rows: DataFrame, label: str, share: float = _USUAL_SHARE
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with truncated lineage, along with its row count."""
    return _write(
        _compact_partitions(rows, share), new_folder(rows.sparkSession, label)
    )


def saved(rows: DataFrame, label: str, share: float = _USUAL_SHARE) -> DataFrame:
    """Materialize a DataFrame and return it with truncated lineage.

    `share` is the expected output size as a fraction of the largest source table.
    """
    return counted(rows, label, share)[0]


def prepare_small_join_side(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to the small side of a join if its estimated size is at most `BROADCAST_BYTES`.

    Broadcasting avoids shuffling the large table; above the limit, the join shuffles both sides. Estimating the
    size evaluates `rows`, so it should be cheap to recompute.
    """
    [estimated_bytes] = rows.agg(
        F.sum(octet_length(struct("*").cast("string")) + _BYTES_PER_ENTRY)
    ).first()
    return broadcast(rows) if (estimated_bytes or 0) <= BROADCAST_BYTES else rows


def outcome(
    spark: SparkSession,
    label: str,
    job: Callable[[], DataFrame],
    share: float | None = _USUAL_SHARE,
) -> DataFrame:
    """Run a multi-step job, materialize its result, and delete its intermediate tables.

    See `saved` for `share`. If it is None, the result is written without repartitioning.
    """
    folder = new_folder(spark, label)
    with cleaning_up(spark):
        return _write(
            job() if share is None else _compact_partitions(job(), share), folder
        )[0]
