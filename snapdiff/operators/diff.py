"""Multiset difference between two DataFrames.

Both directions are computed in one shuffle, with duplicate rows pre-aggregated. Null equals only null, NaN
equals NaN, -0.0 equals 0.0, arrays are compared in order, and the order of columns and map entries is ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, sort_array, when

from snapdiff.functions.values import column
from snapdiff.operators.sides import (
    count_rows_per_side,
    get_data_columns,
    has_same_schema,
    union_sides,
)
from snapdiff.session import full_parallelism

_COPIES_PER_CHUNK = 10_000


def tally(stacked: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row per side, as `_n_left` and `_n_right`."""
    return stacked.groupBy(*map(column, get_data_columns(stacked))).agg(
        *count_rows_per_side()
    )


def surplus(row_counts: DataFrame) -> DataFrame:
    """Return the `tally` rows whose counts differ, as `side`, the data columns, and the absolute difference `n`."""
    count_diff = col("_n_left") - col("_n_right")
    side = when(count_diff > 0, "missing").otherwise("unexpected")
    mismatches = row_counts.filter(count_diff != 0)
    return mismatches.select(
        side.alias("side"), "*", F.abs(count_diff).alias("n")
    ).drop("_n_left", "_n_right")


def diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows that are 'missing' from or 'unexpected' in `right` (see `side`), with their count `n`."""
    return surplus(tally(union_sides(left, right)))


def totals() -> list[Column]:
    """Return the `n_left`, `n_right`, `missing` and `unexpected` aggregates for `tally` output (0 if it is empty)."""
    count_exprs = {
        "n_left": "_n_left",
        "n_right": "_n_right",
        "missing": "greatest(_n_left - _n_right, 0)",
        "unexpected": "greatest(_n_right - _n_left, 0)",
    }
    return [
        F.expr(f"coalesce(sum({expr}), 0)").alias(name)
        for name, expr in count_exprs.items()
    ]


def diff_status() -> Column:
    """Return the `status` column for a totals row: 'PASSED' if nothing is missing or unexpected, else 'ERROR'."""
    return F.expr("if(missing = 0 AND unexpected = 0, 'PASSED', 'ERROR')").alias(
        "status"
    )


def create_totals_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Create a single-row DataFrame of precomputed `totals` and their status."""
    columns = (lit(value).cast("bigint").alias(name) for name, value in counts.items())
    return spark.range(1, numPartitions=1).select(*columns).select("*", diff_status())


def summarize_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of totals and a status. On a schema mismatch, report only row counts and 'SCHEMA_DIFFERS'."""
    if has_same_schema(left, right):
        return tally(union_sides(left, right)).agg(*totals()).select("*", diff_status())
    counts = tally(union_sides(left.select(), right.select())).agg(*totals())
    unknown = lit(None).cast("bigint")
    return counts.withColumns(
        {"missing": unknown, "unexpected": unknown, "status": lit("SCHEMA_DIFFERS")}
    )


def normalize(
    df: DataFrame,
    ignore: Sequence[str] = (),
    null_text: str | None = None,
    unordered: Sequence[str] = (),
) -> DataFrame:
    """Normalize rows for a lenient comparison.

    Columns in `ignore` are dropped if present, null strings are filled with `null_text`, and the array columns in
    `unordered` are sorted.
    """
    df = df.drop(*ignore).withColumns(
        {name: sort_array(column(name)) for name in unordered}
    )
    return df if null_text is None else df.fillna(null_text)


def repeat_rows(df: DataFrame, count_column: str = "n") -> DataFrame:
    """Repeat each row by its `count_column`, which must be positive. Large counts are chunked to avoid skew."""
    n = col(count_column)
    chunks = (
        df.filter(n > _COPIES_PER_CHUNK)
        .withColumn("_start", explode(sequence(lit(0), n - 1, lit(_COPIES_PER_CHUNK))))
        .repartition(full_parallelism(df.sparkSession), "_start", count_column)
        .withColumn(count_column, least(n - col("_start"), lit(_COPIES_PER_CHUNK)))
        .drop("_start")
    )
    bounded = df.filter(n <= _COPIES_PER_CHUNK).unionByName(chunks)
    return bounded.withColumn(count_column, explode(sequence(lit(1), n))).drop(
        count_column
    )
