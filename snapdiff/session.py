"""Spark session creation and configuration helpers."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Performance tuning only; no job depends on these settings for correctness.
RECOMMENDED_CONFIG = {
    # Split skewed join partitions even if that adds a shuffle before the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep more per-table sketches in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The statement IDs held in streaming state grow with the log, so store them on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the recommended settings that the deployment has not already set.

    The Spark UI exposes query plans with catalog and storage names, so it is disabled unless `settings` enables it.
    """
    conf = (
        SparkConf()
        .setAppName("snapdiff")
        .set("spark.ui.enabled", "false")
        .setAll(list((settings or {}).items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    deployment_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONFIG.items():
        if not deployment_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def full_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage that produces far more rows than it reads."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
