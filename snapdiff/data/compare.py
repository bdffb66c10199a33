"""Exact comparisons between source and replica data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import any_value, col, lit, struct

from snapdiff.functions.values import is_groupable, column, to_comparable
from snapdiff.operators.combine import run_concurrently, union_with_label
from snapdiff.operators.diff import (
    create_totals_df,
    repeat_rows,
    summarize_diff,
    surplus,
    tally,
)
from snapdiff.operators.fingerprints import compare_groups
from snapdiff.operators.sides import (
    LEFT_FLAG_COLUMN,
    count_rows_per_side,
    require_same_schema,
    has_same_schema,
    union_sides,
)
from snapdiff.sources.stored import layout, load, save


def compare_row_counts(
    combined_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return source and replica row counts and a `status` for each group. Only the grouping columns are read."""
    return tally(combined_df.select(*group_columns, LEFT_FLAG_COLUMN)).selectExpr(
        *group_columns,
        "_n_left AS n_source",
        "_n_right AS n_replica",
        "if(_n_left = _n_right, 'PASSED', 'ERROR') AS status",
    )


def save_differences(
    diff_df: DataFrame, output_path: str, columns: str = "*"
) -> DataFrame:
    """Save a diff as `differences` and return the saved DataFrame.

    Each side's rows are also saved as `missing` and `unexpected`, with every row repeated `n` times.
    """
    saved_df = save(diff_df, f"{output_path}/differences")

    def save_side(side: str) -> DataFrame:
        side_df = repeat_rows(saved_df.filter(col("side") == side).drop("side"))
        return save(side_df.select(columns), f"{output_path}/{side}")

    run_concurrently(saved_df.sparkSession, save_side, ["missing", "unexpected"])
    return saved_df


def compare_tables(
    backup_tables: Mapping[str, DataFrame], current_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each backed-up table with its current version, returning one row of counts and a `status` per table.

    Tables may have any schema. Only those whose fingerprints differ are shuffled.
    """

    def compare_table(name: str) -> DataFrame:
        backup_df = backup_tables[name]
        current_df = current_tables[name]
        if (
            has_same_schema(backup_df, current_df)
            and (
                summary := compare_groups(
                    union_sides(backup_df, current_df), []
                ).first()
            )["matches"]
        ):
            totals = {
                "n_left": summary.n_source,
                "n_right": summary.n_replica,
                "missing": 0,
                "unexpected": 0,
            }
            return create_totals_df(backup_df.sparkSession, totals)
        return summarize_diff(backup_df, current_df)

    results = run_concurrently(
        next(iter(backup_tables.values())).sparkSession, compare_table, backup_tables
    )
    return union_with_label(results).withColumnsRenamed(
        {"n_left": "n_backup", "n_right": "n_current"}
    )


def open_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a table by name or, if the argument contains a slash, a snapdiff output or Parquet folder by path."""
    if "/" not in name_or_path:
        return spark.table(name_or_path)
    return (
        load(spark, name_or_path)
        if layout(spark, name_or_path)
        else spark.read.parquet(name_or_path)
    )


def diff_tables(
    backup_df: DataFrame, current_df: DataFrame, output_path: str
) -> DataFrame:
    """Save the row-level diff of two tables with the same schema, and return it as `side`, `row` and `n`.

    `output_path/missing` and `output_path/unexpected` keep the original columns and types, including maps, and are
    overwritten even if the diff is empty. Columns are matched by name, and may have any names.
    """
    require_same_schema(backup_df.schema, current_df.schema)
    row_struct = struct(*map(column, backup_df.columns)).alias("row")
    combined_df = backup_df.select(row_struct, lit(True).alias(LEFT_FLAG_COLUMN)).union(
        current_df.select(row_struct, lit(False))
    )
    if is_groupable(backup_df.schema):
        counts_df = tally(combined_df)
    else:
        grouped = combined_df.groupBy(
            to_comparable(col("row"), backup_df.schema).alias("form")
        )
        counts_df = grouped.agg(
            any_value("row").alias("row"), *count_rows_per_side()
        ).drop("form")
    return save_differences(surplus(counts_df), output_path, columns="row.*")
