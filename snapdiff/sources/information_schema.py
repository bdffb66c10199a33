"""Read metadata relations from `information_schema` views, either live or dumped to folders."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from snapdiff.files import list_names
from snapdiff.model import INFORMATION_SCHEMA
from snapdiff.operators.combine import union_all
from snapdiff.sources.metastore import Reader, Relations
from snapdiff.sources.schemas import METADATA_PREFIX

_CONSTRAINT = ["constraint_catalog", "constraint_schema", "constraint_name"]
# Views joined into `meta_constraints`, and views unioned into `meta_privileges` (keyed by object type).
_CONSTRAINT_VIEWS = ("table_constraints", "referential_constraints")
_GRANT_VIEWS = {
    "TABLE": "table_privileges",
    "SCHEMA": "schema_privileges",
    "CATALOG": "catalog_privileges",
}


def _build_relations_from_views(
    spark: SparkSession, read_view: Reader, views: Collection[str]
) -> Relations:
    """Expose each view as `meta_<view>`, except grant and constraint views, which form one relation per group."""

    def read_privileges() -> DataFrame:
        column_renames = {
            "table_catalog": "catalog_name",
            "table_schema": "schema_name",
        }
        return union_all(
            read_view(view)
            .withColumnsRenamed(column_renames)
            .withColumn("object_type", lit(object_type))
            for object_type, view in _GRANT_VIEWS.items()
        )

    def read_constraints() -> DataFrame:
        table_constraints, referential_constraints = map(read_view, _CONSTRAINT_VIEWS)
        targets = referential_constraints.select(
            *_CONSTRAINT, *(f"unique_{name}" for name in _CONSTRAINT)
        )
        return table_constraints.join(targets, _CONSTRAINT, "left")

    def read_relation(relation: str) -> DataFrame:
        view = relation.removeprefix(METADATA_PREFIX)
        readers = {"privileges": read_privileges, "constraints": read_constraints}
        return (
            readers[view]()
            if view in readers and view not in views
            else read_view(view)
        )

    view_to_relation = dict.fromkeys(_CONSTRAINT_VIEWS, "constraints") | dict.fromkeys(
        _GRANT_VIEWS.values(), "privileges"
    )
    return Relations(
        spark,
        read_relation,
        lambda: {METADATA_PREFIX + view_to_relation.get(view, view) for view in views},
    )


def information_schema(spark: SparkSession, schema: str) -> Relations:
    """Read metadata from a schema that the session can query, such as `sales.information_schema`."""
    views = [
        view.name for view in spark.catalog.listTables(schema) if not view.isTemporary
    ]
    return _build_relations_from_views(
        spark, lambda view: spark.table(f"{schema}.{view}"), views
    )


def read_information_schema_dump(
    spark: SparkSession, folder: str, data_format: str = "parquet"
) -> Relations:
    """Read metadata from a dump with one subfolder per view, in any format that the session supports.

    Additional subfolders are included only if the dump's `tables` view lists them in the information schema.
    """

    def read_view(view: str) -> DataFrame:
        return spark.read.format(data_format).load(f"{folder}/{view}")

    is_dumped_view = (col("table_schema") == INFORMATION_SCHEMA) & col(
        "table_name"
    ).isin(list_names(spark, folder))
    [views] = (
        read_view("tables")
        .filter(is_dumped_view)
        .agg(collect_set("table_name"))
        .first()
    )
    return _build_relations_from_views(spark, read_view, views)
