"""The standard comparison of a catalog with a backup, relation by relation."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr, lit, map_from_arrays

from snapdiff.backup.captures import CAPTURED_COLUMNS, capture_failures
from snapdiff.backup.catalog import open_backup
from snapdiff.drift.coverage import find_non_external_tables
from snapdiff.files import list_names
from snapdiff.functions.predicates import in_user_schema
from snapdiff.model import INFORMATION_SCHEMA, PLACEHOLDER, TABLE
from snapdiff.operators.combine import run_concurrently, union_all, union_with_label
from snapdiff.operators.diff import (
    diff,
    create_totals_df,
    normalize,
    summarize_diff,
    surplus,
    tally,
    totals,
)
from snapdiff.operators.joins import anti_join, lookup
from snapdiff.operators.sides import has_same_schema, union_sides
from snapdiff.sources.information_schema import information_schema
from snapdiff.sources.metastore import Catalog, Relations
from snapdiff.sources.schemas import catalog_column
from snapdiff.sources.stored import archive_folder, save

# Columns that even a correct restore is expected to change. They are ignored in every relation.
VOLATILE_COLUMNS = (
    "table_catalog",
    "catalog_name",
    "created",
    "created_by",
    "last_altered",
    "last_altered_by",
    "storage_sub_directory",
    "table_type",
    "is_insertable_into",
    "grantor",
    "constraint_catalog",
    "unique_constraint_catalog",
    "comment",
)


@dataclass(frozen=True)
class ExclusionRule:
    """Additional columns and rows to exclude from both sides when comparing a relation."""

    columns: tuple[str, ...] = ()
    information_schema: bool = False
    views: bool = False
    failed_lookups: bool = False


EXCLUSION_RULES = {
    "meta_tables": ExclusionRule(CAPTURED_COLUMNS, information_schema=True, views=True),
    "meta_views": ExclusionRule(("ddl",), information_schema=True),
    "meta_columns": ExclusionRule(
        ("ordinal_position", "full_data_type"),
        information_schema=True,
        views=True,
        failed_lookups=True,
    ),
}


def _normalize_for_comparison(
    relation: str, catalog: Catalog, volatile_cols: Sequence[str]
) -> DataFrame:
    """Read a catalog's relation, drop the ignored columns and replace null strings with 'None'."""
    rule = EXCLUSION_RULES.get(relation, ExclusionRule())
    df = catalog.read_whole(relation)
    if rule.information_schema:
        df = df.filter(in_user_schema())
    if catalog_col := catalog_column(df.columns):
        df = df.drop(catalog_col)
    return normalize(df, ignore=[*volatile_cols, *rule.columns], null_text=PLACEHOLDER)


def _without_excluded_objects(
    df: DataFrame, relation: str, backup: Catalog
) -> DataFrame:
    """Filter out objects that a restore does not recreate, according to the relation's exclusion rule.

    The same objects are excluded from both sides, so this filter can run after the diff, on far fewer rows.
    """
    rule = EXCLUSION_RULES.get(relation, ExclusionRule())
    excluded_dfs = []
    if rule.views:
        excluded_dfs.append(backup.views.select(TABLE))
    if rule.failed_lookups:
        excluded_dfs.append(capture_failures(backup).select(TABLE))
    return anti_join(df, union_all(excluded_dfs), TABLE) if excluded_dfs else df


def relation_drift(
    relation: str,
    backup: Catalog,
    catalog: Catalog,
    volatile_cols: Sequence[str] = VOLATILE_COLUMNS,
) -> DataFrame:
    """Return a relation's missing and unexpected rows in the catalog, with the count difference in `n`."""
    differences = diff(
        *(
            _normalize_for_comparison(relation, side, volatile_cols)
            for side in (backup, catalog)
        )
    )
    return _without_excluded_objects(differences, relation, backup)


def _relation_names(relations: Relations) -> DataFrame:
    metadata_tables = relations.tables.filter(col("table_schema") == INFORMATION_SCHEMA)
    return metadata_tables.selectExpr(
        "table_catalog AS catalog_name", "table_name AS relation"
    )


def compare_relation_names(backup: Catalog, metastore: Relations) -> DataFrame:
    """Compare relation names with every other catalog, reporting `side` per relation and `lists_match` per catalog."""
    other_catalogs = metastore.catalogs.select("catalog_name").filter(
        col("catalog_name") != backup.name
    )
    # A metastore defines only a few relations, so the collected set does not grow with the data.
    expected_names = _relation_names(backup).agg(collect_set("relation")).scalar()
    expected = other_catalogs.withColumn("names", expected_names).select(
        "catalog_name", explode("names").alias("relation")
    )
    actual = _relation_names(metastore).join(other_catalogs, "catalog_name", "semi")
    name_comparison = tally(union_sides(expected, actual)).selectExpr(
        "catalog_name",
        "relation",
        "CASE WHEN _n_right = 0 THEN 'backup' WHEN _n_left = 0 THEN 'catalog' ELSE 'both' END AS side",
    )
    match_flags = name_comparison.groupBy("catalog_name").agg(
        expr("every(side = 'both') AS lists_match")
    )
    return lookup(name_comparison, match_flags, ["catalog_name"], "inner")


def compare_relation_lists(spark: SparkSession, **sides: Collection[str]) -> DataFrame:
    """Return each `relation` in two named lists with its `side`: 'both', or the name of the only list containing it."""
    side_by_relation = {}
    for side, names in sides.items():
        side_by_relation |= {
            name: "both" if name in side_by_relation else side for name in names
        }
    entries = map_from_arrays(
        lit(list(side_by_relation)), lit(list(side_by_relation.values()))
    )
    return spark.range(1, numPartitions=1).select(
        explode(entries).alias("relation", "side")
    )


def _compare_relation(
    relation: str,
    backup: Catalog,
    catalog: Catalog,
    volatile_cols: Sequence[str],
    path: str,
) -> DataFrame:
    """Write a relation's differing rows to `path`, and return one row of totals computed in the same pass."""
    sides = [
        _normalize_for_comparison(relation, side, volatile_cols)
        for side in (backup, catalog)
    ]
    if not has_same_schema(*sides):
        archive_folder(backup.spark, path)
        return summarize_diff(
            *(_without_excluded_objects(df, relation, backup) for df in sides)
        )
    observation = Observation()
    row_counts = _without_excluded_objects(tally(union_sides(*sides)), relation, backup)
    save(surplus(row_counts.observe(observation, *totals())), path)
    return create_totals_df(backup.spark, observation.get)


def _compare(
    backup: Catalog,
    catalog: Catalog,
    name_comparison: DataFrame,
    output: str,
    volatile_cols: Sequence[str],
) -> DataFrame:
    """Compare all relations unless `name_comparison` contains a mismatch, and replace the saved results."""
    spark = catalog.spark
    diff_dir = f"{output}/differences"
    relations = sorted(backup.found_metadata() | catalog.found_metadata())
    lists_match = save(
        name_comparison.filter("side <> 'both'"), f"{output}/differing_names"
    ).isEmpty()

    def compare(relation: str) -> DataFrame:
        return _compare_relation(
            relation, backup, catalog, volatile_cols, f"{diff_dir}/{relation}"
        )

    for stale_relation in set(list_names(spark, diff_dir, "[!_.]*")).difference(
        relations if lists_match else ()
    ):
        archive_folder(spark, f"{diff_dir}/{stale_relation}")
    if lists_match:
        results = run_concurrently(spark, compare, relations)
        save(find_non_external_tables(backup, catalog), f"{output}/leftovers")
    else:
        null_counts = (
            f"bigint(NULL) AS {name}"
            for name in ("n_left", "n_right", "missing", "unexpected")
        )
        skipped_result = spark.range(1, numPartitions=1).selectExpr(
            *null_counts, "'NAMES_DIFFER' AS status"
        )
        results = dict.fromkeys(relations, skipped_result)
        archive_folder(spark, f"{output}/leftovers")
    report = union_with_label(results).withColumnsRenamed(
        {"n_left": "n_backup", "n_right": "n_catalog"}
    )
    # The report has only one row per relation, so write it as a single file.
    return save(report.repartition(1), f"{output}/report")


def compare_with_backup(
    catalog: Catalog,
    backup_location: str,
    output: str,
    volatile_cols: Sequence[str] = VOLATILE_COLUMNS,
) -> DataFrame:
    """Compare a catalog with a complete backup and return the report: counts and a `status` per relation.

    Writes `report`, `differences/<relation>` and `leftovers` (non-external tables that a restore skips) under
    `output`. If the available relations or those listed in the information schemas differ, the mismatches are
    written to `differing_names` and no rows are compared. All results of earlier runs are replaced.
    """
    backup = open_backup(catalog.spark, backup_location)
    available_relations = compare_relation_lists(
        catalog.spark, backup=backup.found_metadata(), catalog=catalog.found_metadata()
    )
    listing_diff = diff(
        *(_relation_names(side).select("relation") for side in (backup, catalog))
    )
    name_comparison = available_relations.union(
        listing_diff.selectExpr("relation", "if(side = 'missing', 'backup', 'catalog')")
    )
    return _compare(backup, catalog, name_comparison, output, volatile_cols)


def compare_live(
    spark: SparkSession,
    schema: str,
    backup_location: str,
    output: str,
    catalog_name: str | None = None,
) -> DataFrame:
    """Like `compare_with_backup`, but query the views of a live information schema directly (read-only).

    `catalog_name` filters the live rows and defaults to the backup's catalog. Relation names come from listing
    the schema and the backup, and the returned report also includes the `side` each relation is found on.
    """
    backup = open_backup(spark, backup_location)
    live_catalog = information_schema(spark, schema).catalog(
        catalog_name or backup.name
    )
    name_comparison = compare_relation_lists(
        spark, backup=backup.found_metadata(), catalog=live_catalog.found_metadata()
    )
    return name_comparison.join(
        _compare(backup, live_catalog, name_comparison, output, VOLATILE_COLUMNS),
        "relation",
    )
