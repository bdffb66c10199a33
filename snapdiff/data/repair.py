"""Sync a replica's stored data with the source, rewriting as little as possible."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from snapdiff.data.transfer import CopyTarget
from snapdiff.functions.values import all_not_null, column
from snapdiff.operators.combine import union_all
from snapdiff.operators.fingerprints import (
    compare_fingerprints,
    compare_groups,
    fingerprints,
    require_matches,
)
from snapdiff.operators.joins import SALT, broadcast_if_small, lookup, salt_hot_keys
from snapdiff.operators.merge import deduplicate_source, update_matched
from snapdiff.operators.sides import has_same_schema, union_sides
from snapdiff.scratch import LoopState, materialize
from snapdiff.sources import stored

_ACTION_EXPR = """CASE WHEN matches THEN 'KEPT' WHEN n_replica = 0 THEN 'ADDED' WHEN n_source = 0 THEN 'REMOVED'
                  ELSE 'REPLACED' END AS action"""


def _verify_written_partitions(
    plan: DataFrame, keys: Sequence[str], written: DataFrame
) -> None:
    expected_df = plan.filter("n_source > 0").selectExpr(
        *keys, "n_source AS n_rows", "source_fingerprint AS fingerprint"
    )
    require_matches(
        compare_fingerprints(
            union_sides(expected_df, fingerprints(written, keys).filter("n_rows > 0"))
        )
    )


def _verify_row_counts(
    plan: DataFrame, replica_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the plan with each partition's final row count, raising if any count differs from the source."""
    counts_df = (
        replica_df.groupBy(*keys).agg(count("*").alias("n_after")).filter("n_after > 0")
    )
    count_exprs = (
        coalesce(F.max(name), lit(0)).alias(name)
        for name in ("n_replica", "n_after", "n_source")
    )
    report_df = (
        union_all([plan, counts_df])
        .groupBy(*keys)
        .agg(F.max("action").alias("action"), *count_exprs)
    )
    report_df = materialize(
        report_df.filter("action IS NOT NULL OR n_after > 0"), "resync-outcome"
    )
    require_matches(report_df.withColumn("matches", col("n_after") == col("n_source")))
    return report_df.withColumnRenamed("n_replica", "n_before").drop("n_source")


def resync(source_df: DataFrame, replica: CopyTarget) -> DataFrame:
    """Sync a replica with its source by overwriting the partitions whose fingerprints differ.

    New partitions are read back and must match the source's row counts and fingerprints before they replace the old
    ones. Row counts for the whole replica are verified at the end. An unpartitioned replica is treated as a single
    partition. A replica that does not exist yet, or has a different schema or partitioning, is written in full.
    Returns each partition's `action`, `n_before` and `n_after`.
    """
    spark = source_df.sparkSession
    partition_cols = list(replica.keys)
    layout = stored.layout(spark, replica.path)
    existing_df = stored.load(spark, replica.path) if layout else None
    is_compatible = (
        layout
        and layout["partition_by"] == partition_cols
        and has_same_schema(source_df, existing_df)
    )
    comparison_df = compare_groups(
        union_sides(source_df, existing_df if is_compatible else source_df.limit(0)),
        partition_cols,
    )
    actions_df = comparison_df.filter("n_source + n_replica > 0").selectExpr(
        "*", _ACTION_EXPR
    )
    plan_df, counts = LoopState("resync-plan").save(
        actions_df, stale=count_if(~col("matches"))
    )
    stale_df = plan_df.filter("NOT matches")
    write_options = {
        "check": partial(_verify_written_partitions, stale_df, partition_cols),
        "clustered": replica.clustered,
    }
    if is_compatible and partition_cols and counts["stale"]:
        replacement_df = lookup(
            source_df,
            broadcast_if_small(stale_df.select(partition_cols)),
            partition_cols,
            "semi",
        )
        stored.save_partitions(
            replacement_df,
            replica.path,
            partition_cols,
            remove=stale_df.filter("n_source = 0"),
            **write_options
        )
        if stored.layout(spark, replica.record):
            stored.save(
                plan_df.filter("n_source > 0").select(partition_cols), replica.record
            )
    elif counts["stale"] or not is_compatible:
        stored.store(source_df, replica.path, partition_cols, **write_options)
    return _verify_row_counts(plan_df, stored.load(spark, replica.path), partition_cols)


def _find_stale_partitions(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str],
) -> DataFrame:
    """Pair each update with the partitions it would change, aggregating by partition and key before the join."""
    value_struct = struct(
        *(column(name) for name in updates_df.columns if name not in keys)
    )
    grouped = target_df.filter(all_not_null(keys)).groupBy(
        struct(*partition_cols).alias("_partition"), *keys
    )
    ranges_df = grouped.agg(
        F.min(value_struct).alias("_low"), F.max(value_struct).alias("_high")
    )
    is_unchanged = value_struct.eqNullSafe(col("_low")) & value_struct.eqNullSafe(
        col("_high")
    )
    return (
        lookup(ranges_df, updates_df, keys, "inner")
        .filter(~is_unchanged)
        .drop("_low", "_high")
    )


def merge_matched(
    target: CopyTarget,
    source_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    quarantine_path: str,
) -> DataFrame:
    """Update `update_cols` in a partitioned target from source rows with matching keys, and return the keys used.

    Source nulls overwrite target values, and no rows are inserted or deleted. Keys with conflicting source rows are
    skipped, and those rows are written to `quarantine_path`. Only partitions with changed values are rewritten.
    """
    deduplicated_df = materialize(
        deduplicate_source(source_df, keys, update_cols), "merge-source"
    )
    stored.save(
        lookup(
            source_df,
            broadcast_if_small(deduplicated_df.filter("ambiguous").select(*keys)),
            keys,
            "semi",
        ),
        quarantine_path,
    )
    updates_df = deduplicated_df.filter("NOT ambiguous").drop("ambiguous")

    target_df = stored.load(source_df.sparkSession, target.path)
    stale_df, counts = LoopState("merge-changes").save(
        _find_stale_partitions(target_df, updates_df, keys, target.keys), n=count("*")
    )
    if counts["n"]:
        # Updating a partition column also changes the row's destination partition and may empty its original one.
        destination_cols = [
            column(name) if name in update_cols else col("_partition")[name]
            for name in target.keys
        ]
        partitions_df = (
            stale_df.select("_partition.*")
            .union(stale_df.select(destination_cols))
            .distinct()
        )
        target_df = lookup(
            target_df, broadcast_if_small(partitions_df), target.keys, "semi"
        )
        merged_df = update_matched(
            *salt_hot_keys(target_df, stale_df.drop("_partition").distinct(), keys),
            [*keys, SALT]
        )
        partitions_to_remove_df = (
            partitions_df if set(update_cols) & set(target.keys) else None
        )
        stored.save_partitions(
            merged_df.drop(SALT),
            target.path,
            target.keys,
            remove=partitions_to_remove_df,
        )
    return updates_df.select(*keys)
