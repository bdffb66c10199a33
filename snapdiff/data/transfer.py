"""Copy table data. Every copy is read back and verified."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from snapdiff.model import TABLE
from snapdiff.operators.combine import run_concurrently, union_with_label
from snapdiff.operators.diff import summarize_diff
from snapdiff.operators.fingerprints import (
    compare_groups,
    fingerprints,
    require_matches,
    verify_copy,
)
from snapdiff.operators.joins import broadcast_if_small, flag_present, lookup
from snapdiff.operators.sides import pair_by_key, union_sides
from snapdiff.plans.managed import get_managed_tables
from snapdiff.scratch import materialize
from snapdiff.sources import stored
from snapdiff.sources.metastore import Catalog
from snapdiff.sources.snapshot import SnapshotWriter

# Partition columns of an exported catalog: one directory per table, subpartitioned by year and month.
PARTITION = [*TABLE, "year", "month"]


@dataclass(frozen=True)
class CopyTarget:
    """The destination path and partition columns of a copy.

    If the source files are already `clustered` by those columns, rows are written without a shuffle.
    """

    path: str
    keys: Sequence[str] = ()
    clustered: bool = False

    @property
    def record(self) -> str:
        """Path of the checkpoint that lists a resumable copy's completed partitions. Data readers ignore it."""
        return f"{self.path}/_progress/complete"


def copy_managed_tables(
    source: Catalog, replica_catalog: str, location: str, clustered: bool = False
) -> DataFrame:
    """Copy the rows of all managed tables for `replica_catalog`, and return the rows read back from the copy.

    Existing data under `location` is replaced only after every table has been verified against its source.
    """
    managed_tables_df = broadcast_if_small(get_managed_tables(source).select(TABLE))
    rows_df = lookup(
        source.read_whole("table_rows"), managed_tables_df, TABLE, "semi"
    ).withColumn("table_catalog", lit(replica_catalog))
    return stored.save(
        rows_df,
        location,
        PARTITION,
        check=partial(verify_copy, rows_df, keys=TABLE),
        clustered=clustered,
    )


def _load_completed_partitions(source_df: DataFrame, target: CopyTarget) -> DataFrame:
    checkpoint_layout = stored.layout(source_df.sparkSession, target.record)
    return (
        stored.load(source_df.sparkSession, target.record)
        if checkpoint_layout
        else source_df.select(*target.keys).limit(0)
    )


def copy_pending_partitions(source_df: DataFrame, target: CopyTarget) -> None:
    """Copy the partitions missing from the checkpoint, overwriting any partial output, and mark them complete."""
    completed_df = _load_completed_partitions(source_df, target)
    pending_df = lookup(
        source_df, broadcast_if_small(completed_df), target.keys, "anti"
    )
    stored.save_partitions(
        pending_df, target.path, target.keys, clustered=target.clustered
    )
    stored.save(
        completed_df.union(pending_df.select(*target.keys).distinct()), target.record
    )


def resume_copy(
    source_df: DataFrame, target: CopyTarget, num_batches: int = 1
) -> DataFrame:
    """Complete a possibly interrupted copy, verify it, and return its partitions with `n_rows` and `reused`.

    Partitions are hashed into `num_batches` batches and progress is checkpointed after each, so an interruption loses
    at most one batch. If the source has the same partitioning, partition pruning limits each batch to its own
    directories; otherwise the source is scanned once per batch.
    """
    previously_completed_df = materialize(
        _load_completed_partitions(source_df, target), "finished-earlier"
    )
    batch_id_col = pmod(xxhash64(*target.keys), lit(num_batches))
    for batch_id in range(num_batches):
        copy_pending_partitions(source_df.filter(batch_id_col == batch_id), target)
    target_df = stored.load(source_df.sparkSession, target.path)
    comparison_df = materialize(
        compare_groups(union_sides(source_df, target_df), target.keys),
        "verified-partitions",
    )
    require_matches(comparison_df)
    report_df = flag_present(
        comparison_df, previously_completed_df, target.keys, "reused"
    )
    return report_df.select(*target.keys, col("n_replica").alias("n_rows"), "reused")


def snapshot_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    resume: bool = False,
    data_format: str = "parquet",
) -> DataFrame:
    """Snapshot tables of any schema, compare each with its source, and return the manifest.

    The manifest contains each table's `n_rows`, `column_names` and `fingerprint` as read back, plus `n_different`, the
    number of rows that differ from the source. A table is shuffled to compute that count only if its fingerprints differ.
    """
    writer = SnapshotWriter(spark, location, "data tables", resume, data_format)
    writer.save(tables)

    def build_manifest_entry(name: str) -> DataFrame:
        source_df = tables[name]
        snapshot_df = writer.relations[name]
        expected, actual = pair_by_key(
            union_sides(fingerprints(source_df, []), fingerprints(snapshot_df, [])), []
        ).first()
        diff_count = lit(0)
        if actual != expected:
            diff_count = (
                summarize_diff(source_df, snapshot_df)
                .selectExpr("missing + unexpected")
                .scalar()
            )
        return spark.range(1, numPartitions=1).select(
            lit(actual["n_rows"]).cast("bigint").alias("n_rows"),
            lit(",".join(snapshot_df.columns)).alias("column_names"),
            diff_count.cast("bigint").alias("n_different"),
            lit(actual["fingerprint"]).alias("fingerprint"),
        )

    return writer.finish(
        union_with_label(run_concurrently(spark, build_manifest_entry, tables))
    )
