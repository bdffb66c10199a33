"""Generate the script that removes a catalog. It only drops objects and never references data files or backups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from snapdiff.functions.messages import is_permission_denied
from snapdiff.functions.predicates import in_user_schema, is_stored_table
from snapdiff.functions.statements import backtick_quote, text
from snapdiff.model import OBJECT_KEY
from snapdiff.operators.combine import union_all
from snapdiff.plans.script import (
    SUBJECT,
    Target,
    about_catalog,
    about_schemas,
    about_tables,
    save_script,
)
from snapdiff.sources.metastore import Catalog


def build_teardown_script(
    catalog: Catalog, user: str, literal: bool = False
) -> DataFrame:
    """Build a four-step script: transfer ownership, then drop the tables, the schemas and the catalog.

    Ownership is transferred to `user` for tables where an earlier DROP failed with a permission error. Every table
    also has a `take_over` statement, in case permission is denied for the first time during this run.
    """
    target = Target(catalog.name, literal=literal)
    name = target.sql_name()
    take_ownership = when(
        col("object_type") == "TABLE",
        text("ALTER TABLE ", name, " SET OWNER TO ", backtick_quote(user)),
    )
    tables = about_tables(catalog.tables.filter(is_stored_table()))
    denied_drops = catalog.log.filter(
        (col("statement_type") == "DROP_TABLE") & is_permission_denied(col("error"))
    )
    schemas = about_schemas(catalog.schemata.filter(in_user_schema("schema_name")))
    steps = [
        (
            "SET_OWNER",
            tables.join(denied_drops.select(OBJECT_KEY).distinct(), OBJECT_KEY, "semi"),
            take_ownership,
        ),
        ("DROP", tables, text("DROP TABLE IF EXISTS ", name)),
        ("DROP", schemas, text("DROP SCHEMA IF EXISTS ", name, " CASCADE")),
        (
            "DROP",
            about_catalog(catalog.spark.range(1, numPartitions=1)),
            text("DROP CATALOG ", name),
        ),
    ]
    script = union_all(
        df.select(
            lit(step).alias("step"),
            lit(action).alias("action"),
            *SUBJECT,
            statement.alias("statement"),
        )
        for step, (action, df, statement) in enumerate(steps, start=1)
    )
    return script.select("*", target.object_name(), take_ownership.alias("take_over"))


def plan_teardown(
    catalog: Catalog, user: str, output_dir: str, literal: bool = False
) -> DataFrame:
    """Write the teardown script to `output_dir/script` and return the saved script without executing it."""
    return save_script(
        build_teardown_script(catalog, user, literal), f"{output_dir}/script"
    )
