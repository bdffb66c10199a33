"""Built-in queries to copy, validate and repair table data. Queries that write use a new scratch directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapdiff.data import compare, repair, transfer
from snapdiff.data.transfer import PARTITION, CopyTarget
from snapdiff.model import OBJECT_KEY, PLACEHOLDER, TABLE
from snapdiff.operators import changes, diff, fingerprints, profile, sketches
from snapdiff.operators.combine import run_concurrently
from snapdiff.operators.joins import SALT, flag_present, salt_hot_keys
from snapdiff.operators.sides import select_sides
from snapdiff.scratch import new_folder
from snapdiff.settings import DEFAULTS, Settings
from snapdiff.sources import stored
from snapdiff.sources.metastore import Metastore

# Default tables for `backup_data_tables`.
DATA_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
)


def _rows(spark: SparkSession, data_dir: str, settings: Settings) -> list[DataFrame]:
    """Load the source and replica table rows, without the catalog column."""
    return [
        catalog.rows.drop("table_catalog")
        for catalog in settings.open_both(spark, data_dir)
    ]


def _load_stacked_rows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the source and replica rows into one DataFrame for comparison, using a single scan."""
    source, replica = settings.open_both(spark, data_dir)
    return select_sides(
        Metastore(spark, data_dir).rows, "table_catalog", source.name, replica.name
    )


def row_count_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each table's row count between the source and the replica.

    This is the cheapest validation: it reads no column values, so it cannot detect updated rows.
    """
    return compare.compare_row_counts(
        _load_stacked_rows(spark, data_dir, settings), TABLE
    )


def diff_rows_two_sided(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every row whose occurrence count differs between the source and the replica.

    The diff is exact. Missing and unexpected rows are also written separately, ready to be inserted or deleted.
    """
    diff_df = diff.surplus(diff.tally(_load_stacked_rows(spark, data_dir, settings)))
    return compare.save_differences(diff_df, new_folder(spark, "differences"))


def diff_rows_in_changed_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every differing row, shuffling only the buckets of each partition whose fingerprints differ.

    This trades extra scans for a smaller shuffle, which pays off when most of a large copy matches its source.
    """
    return fingerprints.diff_changed_buckets(
        _load_stacked_rows(spark, data_dir, settings), PARTITION
    )


def diff_rows_normalized(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Diff rows, ignoring update timestamps and attribute order and treating 'None' and null as equal.

    Reloading a table introduces these cosmetic differences, which would otherwise obscure the real ones.
    """
    normalized_df = diff.normalize(
        _load_stacked_rows(spark, data_dir, settings),
        ["updated_at"],
        PLACEHOLDER,
        unordered=["attrs"],
    )
    return diff.surplus(diff.tally(normalized_df))


def partition_fingerprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each partition's source and replica fingerprints, and whether they match.

    This identifies the differing partitions while transferring only a short string per partition between sites.
    """
    return fingerprints.compare_groups(
        _load_stacked_rows(spark, data_dir, settings), PARTITION
    )


def keyed_row_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the records that were inserted, deleted or updated in the replica, with the changed columns.

    Records are matched by id. An id with multiple distinct rows on one side is 'AMBIGUOUS', and rows with a null id
    are skipped.
    """
    return changes.find_changes_by_key(
        _load_stacked_rows(spark, data_dir, settings), [*TABLE, "id"]
    )


def column_mismatch_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the matched records that differ beyond floating-point tolerance, per table and column.

    A conversion bug shows up as a single column that is wrong or null throughout a table.
    """
    return changes.count_mismatches(
        _load_stacked_rows(spark, data_dir, settings), TABLE, ["id"]
    )


def sampled_copy_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare all columns for a deterministic 10% sample of each table's records.

    Returns one row per table. The sample's mismatch rate estimates that of the whole table.
    """
    return changes.count_sampled_differences(
        _load_stacked_rows(spark, data_dir, settings), TABLE, ["id"], fraction=0.1
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and distinct values in every column of every table.

    Save these exact counts before a migration as a baseline for validating the copy.
    """
    return profile.column_profile(Metastore(spark, data_dir).rows, OBJECT_KEY)


def approx_distinct_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each table's distinct id and name counts in the source and the replica.

    Unlike row counts, distinct counts are unaffected by duplicate loads and drop when values are lost.
    """
    return sketches.estimate_distinct_counts(
        _load_stacked_rows(spark, data_dir, settings), TABLE, ["id", "name"]
    )


def approx_quantile_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each table's 5th, 50th and 95th percentiles of age and score in the source and the replica.

    Rescaled or truncated values shift these percentiles even when all counts match.
    """
    return sketches.estimate_quantiles(
        _load_stacked_rows(spark, data_dir, settings),
        TABLE,
        ["age", "score"],
        [5, 50, 95],
    )


def approx_row_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the fraction of each table's distinct rows present in both the source and the replica.

    The overlap is 1 for identical tables and 0 for disjoint ones, so it can be used to prioritize repairs.
    """
    return sketches.estimate_overlap(
        _load_stacked_rows(spark, data_dir, settings), TABLE
    )


def copy_managed_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Copy and verify the source's managed tables, and return the copied rows.

    Each table gets a directory, partitioned by year and month. The job fails if a copy differs from its source.
    """
    source = settings.open_source(spark, data_dir)
    return transfer.copy_managed_tables(
        source, settings.replica, new_folder(spark, "managed")
    )


def backup_data_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = DATA_TABLES
) -> DataFrame:
    """Snapshot the given tables from `data_dir`, compare each with its source, and return the manifest.

    The tables may have any schema. `n_different` is 0 for every copy that matches its source.
    """
    source_dfs = run_concurrently(spark, Metastore(spark, data_dir).read_whole, tables)
    manifest_df = transfer.snapshot_tables(
        spark, source_dfs, new_folder(spark, "tables")
    )
    return manifest_df.select("relation", "n_rows", "column_names", "n_different")


def resync_changed_partitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the replica's data, overwrite the partitions that differ from the source, and report the actions taken.

    Returns one row per partition. Matching partitions keep their files, so write volume is proportional to the drift.
    """
    source_df, replica_df = _rows(spark, data_dir, settings)
    target = CopyTarget(f"{new_folder(spark, 'resync')}/store", PARTITION)
    stored.store(replica_df, target.path, target.keys)
    return repair.resync(source_df, target)


def merge_matched_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the replica's data, update its names, ages and scores from the source by id, and return the result.

    Only existing rows are updated, and source nulls overwrite target values. Ids with conflicting source rows are
    quarantined. The target is partitioned by table only, because an id cannot be used to prune month partitions.
    """
    source_df, replica_df = _rows(spark, data_dir, settings)
    scratch_dir = new_folder(spark, "merge")
    target = CopyTarget(f"{scratch_dir}/target", TABLE)
    merge_keys = [*TABLE, "id"]
    stored.store(replica_df, target.path, target.keys)
    update_keys_df = repair.merge_matched(
        target,
        source_df,
        merge_keys,
        ["name", "age", "score"],
        f"{scratch_dir}/quarantine",
    )
    merged_df = flag_present(
        *salt_hot_keys(stored.load(spark, target.path), update_keys_df, merge_keys),
        [*merge_keys, SALT],
        "matched",
    )
    return merged_df.selectExpr(
        *TABLE,
        "id",
        "name",
        "age",
        "year",
        "month",
        "if(score = 0, 0D, score) AS score",
        "matched",
    )
