"""Column profiling with exact row, non-null and distinct counts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructField

from snapdiff.functions.values import column
from snapdiff.operators.combine import union_all, union_with_label
from snapdiff.operators.sides import to_comparable_rows


def _profile_columns(
    df: DataFrame, group_cols: Sequence[str], fields: Mapping[int, StructField]
) -> DataFrame:
    """Profile `fields`, keyed by ordinal position, in a single scan.

    Values are unpivoted into narrow rows with one slot column per data type, so a single count covers all columns.
    """
    df = to_comparable_rows(df)
    types_by_position = {
        position: df.schema[field.name].dataType for position, field in fields.items()
    }
    slots = {
        dtype: f"_slot_{position}" for position, dtype in types_by_position.items()
    }

    def build_unpivoted_row(position: int) -> list[Column]:
        value_type = types_by_position[position]
        value = column(fields[position].name)
        values = (
            (value if dtype == value_type else lit(None).cast(dtype)).alias(slot)
            for dtype, slot in slots.items()
        )
        return [lit(position).alias("_position"), *values]

    def lookup_field_attribute(getter: Callable[[StructField], str]) -> Column:
        entries = (
            lit(item)
            for position, field in fields.items()
            for item in (position, getter(field))
        )
        return create_map(*entries)[col("_position")]

    row_exprs = [build_unpivoted_row(position) for position in fields]
    unpivot_cols = (
        row_exprs[0]
        if len(row_exprs) == 1
        else [inline(array(*map(struct, row_exprs)))]
    )
    counts = (
        df.select(*group_cols, *unpivot_cols)
        .groupBy(*group_cols, "_position", *slots.values())
        .agg(count("*").alias("_n"))
    )
    is_not_null = expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots.values()))
    counts = counts.select(*group_cols, "_position", "_n", is_not_null.alias("_filled"))
    if not group_cols:
        positions = df.sparkSession.range(1, numPartitions=1).select(
            explode(lit(list(fields)))
        )
        counts = counts.union(positions.select("*", lit(0), lit(False)))
    totals = counts.groupBy(*group_cols, "_position").agg(
        F.sum("_n").alias("n_rows"),
        expr("sum(if(_filled, _n, 0)) AS n_filled"),
        count_if("_filled").alias("n_distinct"),
    )
    return totals.select(
        *group_cols,
        lookup_field_attribute(lambda field: field.name).alias("column_name"),
        col("_position").alias("ordinal_position"),
        lookup_field_attribute(lambda field: field.dataType.simpleString()).alias(
            "data_type"
        ),
        "n_rows",
        "n_filled",
        "n_distinct",
    )


def column_profile(
    df: DataFrame, group_cols: Sequence[str], one_scan: bool = False
) -> DataFrame:
    """Return the position, type, and row, non-null and distinct counts of each non-grouping column, per group.

    Columns are scanned separately by default, so a task holds only one column's values. Use `one_scan` for inputs that
    are expensive to rescan, such as text files. Distinct counts shuffle on the value to avoid skew from large groups.
    """
    fields = dict(
        enumerate(field for field in df.schema if field.name not in group_cols)
    )
    field_batches = (
        [fields]
        if one_scan
        else [{position: field} for position, field in fields.items()]
    )
    return union_all(_profile_columns(df, group_cols, batch) for batch in field_batches)


def profile_relations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ungrouped `column_profile` of each `relation`, without data types. Empty relations get zero counts."""
    profiles = {
        name: column_profile(df, [], one_scan=True) for name, df in relations.items()
    }
    return union_with_label(profiles).drop("data_type")
