"""Back up multiple catalogs with one write per relation, regardless of the number of catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, explode, lit

from snapdiff.operators.combine import run_concurrently, union_all, union_with_label
from snapdiff.operators.joins import broadcast_if_small, anti_join
from snapdiff.sources import stored
from snapdiff.sources.metastore import Catalog, Relations
from snapdiff.sources.schemas import catalog_column
from snapdiff.sources.snapshot import MANIFEST, IncompleteSnapshotError


def _save_partitioned_by_catalog(
    df: DataFrame, catalogs: DataFrame, path: str
) -> DataFrame:
    """Write the rows for `catalogs`, partitioned by catalog, and return the catalog name of each saved row."""
    partition_col = catalog_column(df.columns)
    catalogs = catalogs.toDF(partition_col)
    stored.save_partitions(
        df.join(catalogs, partition_col, "semi").select(df.columns),
        path,
        [partition_col],
        remove=catalogs,
    )
    return (
        stored.load(df.sparkSession, path)
        .join(catalogs, partition_col, "semi")
        .select(col(partition_col).alias("catalog_name"))
    )


def backup_catalogs(
    metastore: Relations, location: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Back up the metadata of all listed catalogs, or those in `only`, partitioning each relation by catalog.

    Returns the manifest, with `n_rows` per `catalog_name` and `relation`. A catalog is removed from the manifest
    while it is being written. Manifest entries and files for other catalogs are left unchanged.
    """
    spark = metastore.spark
    manifest_path = f"{location}/{MANIFEST}"
    catalogs = metastore.catalogs.select("catalog_name")
    if only is not None:
        catalogs = catalogs.filter(col("catalog_name").isin(*only))
    retained_entries = []
    if stored.layout(spark, manifest_path):
        retained_entries.append(
            stored.save(
                anti_join(
                    stored.load(spark, manifest_path), catalogs, ["catalog_name"]
                ),
                manifest_path,
            )
        )
    relations = {
        name: df
        for name, df in metastore.metadata().items()
        if catalog_column(df.columns)
    }
    selected_catalogs = broadcast_if_small(catalogs)
    saved = run_concurrently(
        spark,
        lambda name: _save_partitioned_by_catalog(
            relations[name], selected_catalogs, f"{location}/{name}"
        ),
        relations,
    )
    # Include a manifest entry for every (catalog, relation) pair, even those with no rows.
    expected_entries = catalogs.withColumn("relation", explode(lit(list(relations))))
    combined = union_all(
        [expected_entries, union_with_label(saved).withColumn("is_row", lit(True))]
    )
    new_entries = combined.groupBy("catalog_name", "relation").agg(
        count("is_row").alias("n_rows")
    )
    return stored.save(union_all([new_entries, *retained_entries]), manifest_path)


def open_saved_catalog(
    spark: SparkSession, location: str, catalog_name: str
) -> Catalog:
    """Open one catalog from a multi-catalog backup, reading only its partitions."""
    manifest_path, relation_names = f"{location}/{MANIFEST}", []
    if stored.layout(spark, manifest_path):
        entries = stored.load(spark, manifest_path).filter(
            col("catalog_name") == catalog_name
        )
        [relation_names] = entries.agg(collect_list("relation")).first()
    if not relation_names:
        raise IncompleteSnapshotError(
            f"there is no complete backup of {catalog_name} at {location}"
        )
    saved_relations = Relations(
        spark,
        lambda relation: stored.load(spark, f"{location}/{relation}"),
        lambda: relation_names,
    )
    return saved_relations.catalog(catalog_name)
