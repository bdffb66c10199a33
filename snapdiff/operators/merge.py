"""DataFrame equivalent of MERGE ... WHEN MATCHED THEN UPDATE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from snapdiff.functions.values import all_not_null, column
from snapdiff.operators.joins import lookup


def deduplicate_source(
    source: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key, flagged as `ambiguous` if its source rows have conflicting values."""
    row = struct(*map(column, value_columns))
    bounds = (
        source.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.min(row).alias("_low"), F.max(row).alias("_high"))
    )
    return bounds.select(*keys, "_low.*", expr("NOT _low <=> _high").alias("ambiguous"))


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update target rows with the non-key columns of the matching source row, without inserting or deleting rows.

    Null source values overwrite target values, and null keys never match. Source keys must be unique; use
    `deduplicate_source` to ensure this.
    """
    value_columns = [name for name in source.columns if name not in keys]
    updates = source.filter(all_not_null(keys)).select(
        *keys, struct(*map(column, value_columns)).alias("_update")
    )
    update = col("_update")
    assignments = {
        name: when(isnotnull(update), update[name]).otherwise(column(name))
        for name in value_columns
    }
    return lookup(target, updates, keys).withColumns(assignments).drop("_update")
