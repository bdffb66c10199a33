"""Generate non-destructive ALTER statements that repair drift in a replica's tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

from snapdiff.backup.captures import latest_captures
from snapdiff.backup.descriptions import extract_table_properties
from snapdiff.drift.attributes import property_changes
from snapdiff.functions.definitions import table_properties
from snapdiff.functions.predicates import is_stored_table
from snapdiff.functions.statements import (
    backtick_quote,
    set_owner,
    string_literal,
    text,
)
from snapdiff.model import TABLE
from snapdiff.operators.combine import union_all
from snapdiff.operators.joins import lookup, join_old_and_new
from snapdiff.plans.grants import grant_repairs
from snapdiff.plans.script import SUBJECT, Target, about_tables, save_script
from snapdiff.sources.metastore import Catalog

# A column must be added before its default is set, and a table must be altered before its ownership is transferred.
_STEPS = ["ADD_COLUMN", "DEFAULT", "NULLABILITY", "PROPERTY", "COMMENT", "OWNER"]


def _explode_repair_statements(
    df: DataFrame, statements: dict[str, Column]
) -> DataFrame:
    """Unpivot the statements into one row per `repair`, dropping null statements."""
    candidates = about_tables(df).select(
        *TABLE, *(statement.alias(name) for name, statement in statements.items())
    )
    return candidates.unpivot(TABLE, None, "repair", "statement").filter(
        "statement IS NOT NULL"
    )


def _differs(field: str) -> Column:
    return ~col("old")[field].eqNullSafe(col("new")[field])


def _build_comment_and_owner_repairs(
    joined_tables: DataFrame, table: Column
) -> DataFrame:
    comment = coalesce(string_literal(col("old.comment")), lit("NULL"))
    return _explode_repair_statements(
        joined_tables,
        {
            "COMMENT": when(
                _differs("comment"), text("COMMENT ON TABLE ", table, " IS ", comment)
            ),
            "OWNER": when(
                _differs("table_owner"),
                set_owner("TABLE", table, col("old.table_owner")),
            ),
        },
    )


def _build_column_repairs(
    source: Catalog, replica: Catalog, table: Column
) -> DataFrame:
    join_keys = [*TABLE, "column_name"]
    compare_columns = ["full_data_type", "is_nullable", "column_default"]
    joined = join_old_and_new(
        *(
            catalog.columns.select(*join_keys, *compare_columns)
            for catalog in (source, replica)
        ),
        join_keys,
        "left",
    )
    column_name = backtick_quote(col("column_name"))
    add_column = text(
        "ALTER TABLE ",
        table,
        " ADD COLUMN ",
        column_name,
        " ",
        col("old.full_data_type"),
    )
    alter_column = text("ALTER TABLE ", table, " ALTER COLUMN ", column_name)
    default_clause = coalesce(
        text(" SET DEFAULT ", col("old.column_default")), lit(" DROP DEFAULT")
    )
    nullability_clause = expr(
        "if(old.is_nullable = 'NO', ' SET NOT NULL', ' DROP NOT NULL')"
    )
    return _explode_repair_statements(
        joined.filter("NOT old <=> new"),
        {
            "ADD_COLUMN": when(isnull("new"), add_column),
            "DEFAULT": when(
                _differs("column_default"), text(alter_column, default_clause)
            ),
            # A newly added column has no values yet, so it stays nullable.
            "NULLABILITY": when(
                expr("old.is_nullable <> new.is_nullable"),
                text(alter_column, nullability_clause),
            ),
        },
    )


def _build_property_repairs(
    source: Catalog, replica: Catalog, table: Column
) -> DataFrame:
    """Build SET and UNSET TBLPROPERTIES statements for properties that have drifted.

    DESCRIBE output shows which properties differ, but it is comma-delimited and may be truncated. Values are
    therefore taken from the source's captured DDL and set only if they match the DESCRIBE output. A property is
    unset only if the source's DESCRIBE output is complete and its DDL also lacks the property.
    """
    ddl_properties = latest_captures(source.captures).select(
        *TABLE, table_properties(col("ddl")).alias("defined")
    )
    describe_properties = extract_table_properties(source.descriptions).drop(
        "table_catalog"
    )
    changes = (
        property_changes(source, replica)
        .join(describe_properties, TABLE)
        .join(ddl_properties, TABLE)
    )
    key = col("property")
    quoted_key = string_literal(col("property"))
    value = try_element_at(
        F.filter("defined", lambda entry: entry.key == key), lit(-1)
    )["value"]
    properties_text = regexp_replace(coalesce("properties", lit("")), r"\A\[|\]\z", "")
    matches_describe = text(",", properties_text, ",").contains(
        text(",", key, "=", value, ",")
    )
    is_replica_only = (
        isnull("old_value") & isnull(value) & isnotnull("defined") & col("is_whole")
    )
    clause = when(
        matches_describe,
        text(" SET TBLPROPERTIES (", quoted_key, " = ", string_literal(value), ")"),
    ).when(is_replica_only, text(" UNSET TBLPROPERTIES IF EXISTS (", quoted_key, ")"))
    return _explode_repair_statements(
        changes, {"PROPERTY": text("ALTER TABLE ", table, clause)}
    )


def build_table_repairs(source: Catalog, replica: Catalog) -> DataFrame:
    """Build statements that sync columns, properties, comments and owners from the source for tables in both catalogs.

    Columns that exist only in the replica, and data type mismatches, are left for manual review.
    """
    target = Target(replica.name)
    table = target.sql_name()
    stored_tables = (
        catalog.tables.filter(is_stored_table()) for catalog in (source, replica)
    )
    common_tables = join_old_and_new(
        *(tables.select(*TABLE, "comment", "table_owner") for tables in stored_tables),
        TABLE,
        "inner",
    )
    candidate_repairs = _build_column_repairs(source, replica, table).unionByName(
        _build_property_repairs(source, replica, table)
    )
    repairs = union_all(
        [
            _build_comment_and_owner_repairs(common_tables, table),
            lookup(candidate_repairs, common_tables.select(TABLE), TABLE, "semi"),
        ]
    )
    step = array_position(lit(_STEPS), col("repair")).cast("int")
    return about_tables(repairs).select(
        step.alias("step"),
        col("repair").alias("action"),
        *SUBJECT,
        target.object_name(),
        "statement",
    )


def plan_repair(source: Catalog, replica: Catalog, output_dir: str) -> DataFrame:
    """Write the grant repairs (step 0) and table repairs to `output_dir/script` and return the saved script."""
    grants = grant_repairs(source, replica).withColumn("step", lit(0))
    return save_script(
        union_all([build_table_repairs(source, replica), grants]),
        f"{output_dir}/script",
    )
