"""Detect column-level schema drift, and identify renamed tables by column similarity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct, to_json, when

from snapdiff.functions.predicates import is_stored_table
from snapdiff.model import TABLE
from snapdiff.operators.changes import find_value_changes
from snapdiff.operators.combine import union_all
from snapdiff.operators.joins import anti_join, lookup, join_old_and_new
from snapdiff.operators.ordering import add_running_total
from snapdiff.operators.similarity import similar_sets
from snapdiff.scratch import materialize
from snapdiff.sources.metastore import Catalog

_COLUMN_KEY = [*TABLE, "column_name"]
_ATTRIBUTES = {
    "TYPE": "full_data_type",
    "NULLABILITY": "is_nullable",
    "DEFAULT": "column_default",
    "PARTITION": "partition_index",
}


def _paired_columns(source: Catalog, replica: Catalog) -> DataFrame:
    """Return every column with its `old_ordinal` and `new_ordinal`, plus `old` and `new` attributes if they differ."""
    sides = (
        side.columns.select(*_COLUMN_KEY, "ordinal_position", *_ATTRIBUTES.values())
        for side in (source, replica)
    )
    old, new = (col(side).dropFields("ordinal_position") for side in ("old", "new"))
    is_changed = ~old.eqNullSafe(new)
    return join_old_and_new(*sides, _COLUMN_KEY).select(
        *_COLUMN_KEY,
        col("old.ordinal_position").alias("old_ordinal"),
        col("new.ordinal_position").alias("new_ordinal"),
        when(is_changed, old).alias("old"),
        when(is_changed, new).alias("new"),
    )


def _find_reordered_columns(column_pairs: DataFrame) -> DataFrame:
    """Return the columns whose position changed, ranking only the columns of each table present on both sides."""
    ordinals = column_pairs.filter(
        "old_ordinal IS NOT NULL AND new_ordinal IS NOT NULL"
    ).selectExpr(
        *_COLUMN_KEY,
        "stack(2, true, old_ordinal, false, new_ordinal) AS (is_old, ordinal)",
    )
    return (
        add_running_total(
            ordinals, [*TABLE, "is_old"], ["ordinal", "column_name"], lit(1), "place"
        )
        .groupBy(_COLUMN_KEY)
        .agg(
            lit("POSITION").alias("change"),
            expr("string(max(place - 1) FILTER (WHERE is_old)) AS old_value"),
            expr("string(max(place - 1) FILTER (WHERE NOT is_old)) AS new_value"),
        )
        .filter("old_value <> new_value")
    )


def column_changes(source: Catalog, replica: Catalog) -> DataFrame:
    """Return one row per column and `change`, with old and new values, for tables that have columns on both sides."""
    column_pairs = materialize(_paired_columns(source, replica), "paired-columns")
    # Only the few tables whose column list changed need checking for added, dropped or reordered columns.
    changed_tables = (
        column_pairs.groupBy(TABLE)
        .agg(
            expr("count(old_ordinal) > 0 AND count(new_ordinal) > 0 AS on_both_sides"),
            expr("any(NOT old_ordinal <=> new_ordinal) AS reshaped"),
            expr("any(old_ordinal <> new_ordinal) AS renumbered"),
        )
        .filter("on_both_sides AND reshaped")
    )
    changed_tables = materialize(changed_tables, "reshaped-tables")
    unmatched = lookup(
        column_pairs.filter("old_ordinal IS NULL OR new_ordinal IS NULL"),
        changed_tables,
        TABLE,
        "semi",
    ).selectExpr(
        *_COLUMN_KEY,
        "if(old IS NULL, 'ADDED', 'DROPPED') AS change",
        "old.full_data_type AS old_value",
        "new.full_data_type AS new_value",
    )
    altered = column_pairs.filter("old IS NOT NULL AND new IS NOT NULL").select(
        *_COLUMN_KEY, "old", "new"
    )
    reordered = _find_reordered_columns(
        lookup(column_pairs, changed_tables.filter("renumbered"), TABLE, "semi")
    )
    return union_all(
        [unmatched, find_value_changes(altered, _ATTRIBUTES, "change"), reordered]
    )


def find_renamed_tables(
    source: Catalog, replica: Catalog, threshold: float = 0.8
) -> DataFrame:
    """Return all pairs of source-only and replica-only tables whose column similarity meets `threshold`."""

    def get_unmatched_table_columns(catalog: Catalog, other: Catalog) -> DataFrame:
        tables, other_tables = (
            side.tables.filter(is_stored_table()).select(TABLE)
            for side in (catalog, other)
        )
        column_signature = to_json(array("column_name", "data_type"))
        columns = lookup(
            catalog.columns, anti_join(tables, other_tables, TABLE), TABLE, "semi"
        )
        return columns.select(
            struct(*TABLE).alias("id"), column_signature.alias("member")
        )

    return similar_sets(
        get_unmatched_table_columns(source, replica),
        get_unmatched_table_columns(replica, source),
        threshold,
    ).selectExpr(
        "left_id.table_schema AS source_schema",
        "left_id.table_name AS source_table",
        "right_id.table_schema AS replica_schema",
        "right_id.table_name AS replica_table",
        "similarity",
    )
