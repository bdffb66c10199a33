"""Generate statements that recreate views in a new catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from snapdiff.backup.captures import views_with_ddl
from snapdiff.functions.definitions import (
    add_catalog_level,
    ascii_lower,
    add_if_not_exists,
    retarget,
    retarget_outside_quotes,
)
from snapdiff.functions.predicates import in_user_schema
from snapdiff.model import TABLE
from snapdiff.operators.joins import flag_present
from snapdiff.sources.metastore import Catalog


def build_view_statements(
    source: Catalog, target_catalog: str, spare_quoted: bool = False
) -> DataFrame:
    """Build an idempotent CREATE statement for each view.

    Properties are preserved because the view's query follows them in the DDL. The catalog is also renamed inside
    string literals, such as filter values, unless `spare_quoted` is set.
    """
    retarget_fn = retarget_outside_quotes if spare_quoted else retarget
    statement = add_if_not_exists(
        retarget_fn(col("ddl"), source.name, target_catalog), "VIEW"
    )
    status = expr("if(ddl IS NULL, 'NO_DEFINITION', 'READY') AS status")
    return (
        views_with_ddl(source)
        .filter(in_user_schema())
        .select(*TABLE, status, statement.alias("statement"))
    )


def build_legacy_view_statements(
    legacy_views: DataFrame, catalog: Catalog
) -> DataFrame:
    """Rewrite backed-up legacy views for `catalog`. `name_taken` flags name conflicts with existing objects."""
    existing_names = catalog.tables.select(
        *(ascii_lower(col(name)).alias(name) for name in TABLE)
    ).distinct()
    converted_views = legacy_views.select(
        "view_schema",
        "view_name",
        add_catalog_level(col("ddl"), catalog.name).alias("statement"),
        ascii_lower(col("view_schema")).alias("table_schema"),
        ascii_lower(col("view_name")).alias("table_name"),
    )
    return flag_present(converted_views, existing_names, TABLE, "name_taken").drop(
        *TABLE
    )
