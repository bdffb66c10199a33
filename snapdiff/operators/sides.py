"""Union both sides of a comparison into one *stacked* DataFrame, where `_left` flags each row's side.

The comparison operators take stacked input so that a single aggregation covers both sides. When both sides are
subsets of the same relation, this also requires only one scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, count_if, lit, struct, when
from pyspark.sql.types import StructType

from snapdiff.functions.values import is_groupable, column, to_comparable

LEFT_FLAG_COLUMN = "_left"


class SchemaMismatchError(ValueError):
    """Raised when two relations cannot be compared because their column names or types differ."""


def has_same_schema(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames have the same column names and types, ignoring column order."""
    return sorted(left.dtypes) == sorted(right.dtypes)


def require_same_schema(left: StructType, right: StructType) -> None:
    """Raise `SchemaMismatchError` if the schemas differ in column names or types, ignoring column order."""
    left_dtypes, right_dtypes = (
        sorted((field.name, field.dataType.simpleString()) for field in schema)
        for schema in (left, right)
    )
    if left_dtypes != right_dtypes:
        raise SchemaMismatchError(
            f"columns found on one side only: {sorted(set(left_dtypes) ^ set(right_dtypes))}"
        )


def to_comparable_rows(df: DataFrame) -> DataFrame:
    """Convert columns that Spark cannot group by to a groupable representation."""
    ungroupable_fields = [
        field for field in df.schema if not is_groupable(field.dataType)
    ]
    return df.withColumns(
        {
            field.name: to_comparable(column(field.name), field.dataType)
            for field in ungroupable_fields
        }
    )


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union and flag both sides. Raises `SchemaMismatchError` rather than match columns by position or widen types."""
    require_same_schema(left.schema, right.schema)
    return to_comparable_rows(
        left.withColumn(LEFT_FLAG_COLUMN, lit(True)).unionByName(
            right.withColumn(LEFT_FLAG_COLUMN, lit(False))
        )
    )


def select_sides(
    df: DataFrame, side_col: str, left_value: str, right_value: str
) -> DataFrame:
    """Stack the rows where `side_col` equals `left_value` or `right_value` as the two sides, and drop that column."""
    filtered = df.filter(column(side_col).isin(left_value, right_value))
    if left_value == right_value:
        return union_sides(filtered.drop(side_col), filtered.drop(side_col))
    return to_comparable_rows(
        filtered.withColumn(LEFT_FLAG_COLUMN, column(side_col) == left_value).drop(
            side_col
        )
    )


def get_data_columns(stacked: DataFrame, besides: Sequence[str] = ()) -> list[str]:
    """Return the column names, excluding the side flag and any listed in `besides`."""
    return [
        name
        for name in stacked.columns
        if name != LEFT_FLAG_COLUMN and name not in besides
    ]


def count_rows_per_side() -> list[Column]:
    """Return aggregate expressions that count each side's rows as `_n_left` and `_n_right`."""
    return [
        count_if(LEFT_FLAG_COLUMN).alias("_n_left"),
        count_if(~col(LEFT_FLAG_COLUMN)).alias("_n_right"),
    ]


def collect_row_per_side(value_cols: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that collect the left and right rows into the structs `_old` and `_new`.

    Each group must have at most one row per side. The struct is null for a missing side.
    """
    row = struct(*map(column, value_cols))
    is_left = col(LEFT_FLAG_COLUMN)
    return [
        any_value(when(is_left, row), ignoreNulls=True).alias("_old"),
        any_value(when(~is_left, row), ignoreNulls=True).alias("_new"),
    ]


def pair_by_key(stacked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with each side's non-key columns as `_old` and `_new`.

    Keys must be unique within each side. Matching is null-safe.
    """
    return stacked.groupBy(*keys).agg(
        *collect_row_per_side(get_data_columns(stacked, besides=keys))
    )
