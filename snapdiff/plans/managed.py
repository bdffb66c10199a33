"""Recreate tables that have no DDL in the backup, either by cloning or from column metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    flatten,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from snapdiff.functions.predicates import in_user_schema, is_stored_table
from snapdiff.functions.statements import backtick_quote, set_owner, text
from snapdiff.model import OBJECT_KEY, TABLE
from snapdiff.plans.script import Target, about_tables
from snapdiff.sources.metastore import Catalog, Relations

_COLUMNS_PER_CHUNK = 1024


def get_managed_tables(catalog: Catalog) -> DataFrame:
    """Return the managed tables in the catalog's user schemas."""
    return catalog.tables.filter(in_user_schema() & (col("table_type") == "MANAGED"))


def build_clone_statements(
    source: Catalog, managed_root: str, target: Target
) -> DataFrame:
    """Build statements that clone each managed table from its directory under `managed_root` and restore its owner.

    Both statements are null if the table's storage directory is unknown.
    """
    subdirectory = col("storage_sub_directory")
    clone_statement = text(
        "CREATE OR REPLACE TABLE ",
        target.sql_name(),
        " CLONE delta.",
        backtick_quote(text(managed_root, subdirectory)),
    )
    owner_statement = when(
        isnotnull(subdirectory),
        set_owner("TABLE", target.sql_name(), col("table_owner")),
    )
    tables = about_tables(get_managed_tables(source))
    return tables.select(
        *TABLE,
        clone_statement.alias("clone_statement"),
        owner_statement.alias("owner_statement"),
    )


def _collect_entries(entry: Column, *sort_cols: str) -> Column:
    """Collect entries with their sort keys into an array, skipping rows where the first sort key is null."""
    return collect_list(
        when(isnotnull(sort_cols[0]), struct(*sort_cols, entry.alias("entry")))
    )


def _concat_sorted_entries(entries: Column) -> Column:
    """Sort the output of `_collect_entries` and join it with commas. Return null if there are no entries."""
    return when(size(entries) > 0, array_join(sort_array(entries)["entry"], ", "))


def build_column_lists(relations: Relations) -> DataFrame:
    """Return every stored user table with `n_columns`, and its `column_list` and `partition_list` as SQL text.

    Columns of very wide tables are sorted and rendered in chunks across many tasks, so the final aggregation
    only needs to hold the rendered text of one result row in a single task.
    """
    quoted_name = backtick_quote(col("column_name"))
    declaration = text(
        quoted_name,
        " ",
        col("full_data_type"),
        expr("if(is_nullable = 'NO', ' NOT NULL', '')"),
    )
    chunks = relations.columns.groupBy(
        *OBJECT_KEY, expr(f"ordinal_position div {_COLUMNS_PER_CHUNK} AS piece")
    ).agg(
        count("*").alias("n_columns"),
        _concat_sorted_entries(
            _collect_entries(declaration, "ordinal_position", "column_name")
        ).alias("declarations"),
        _collect_entries(quoted_name, "partition_index", "column_name").alias(
            "partition_columns"
        ),
    )
    column_lists = chunks.groupBy(OBJECT_KEY).agg(
        F.sum("n_columns").alias("n_columns"),
        _concat_sorted_entries(_collect_entries(col("declarations"), "piece")).alias(
            "column_list"
        ),
        _concat_sorted_entries(flatten(collect_list("partition_columns"))).alias(
            "partition_list"
        ),
    )
    tables = relations.tables.filter(is_stored_table())
    return tables.join(column_lists, OBJECT_KEY, "left").fillna(0, ["n_columns"])
