"""Approximate comparison of stacked DataFrames using bounded-size sketches.

Each sketch is built from a single side, within the scan tasks. Only the sketches are shuffled, and a cross-site
comparison would need to transfer nothing else.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from snapdiff.functions.values import column
from snapdiff.operators.fingerprints import DIGEST, compute_row_digests
from snapdiff.operators.sides import LEFT_FLAG_COLUMN, pair_by_key

# 2^14 registers give distinct counts a standard error of about 0.8%.
_HLL_LG_K = 14
# The overlap is exact for up to 2^12 rows. Above that, its standard error stays below 0.008.
_THETA_LG_K = 12
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_counts(
    stacked: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Estimate each side's distinct non-null count per group and `column_name`, using HyperLogLog."""
    # Hash first to support all data types, as well as empty strings, which the sketch would otherwise skip.
    hashed = {
        name: when(isnotnull(column(name)), xxhash64(column(name))) for name in columns
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(hashed[name], _HLL_LG_K)).alias(name)
        for name in columns
    )
    per_side = (
        stacked.groupBy(*group_cols, LEFT_FLAG_COLUMN)
        .agg(*estimates)
        .unpivot([*group_cols, LEFT_FLAG_COLUMN], None, "column_name", "estimate")
    )
    keys = [*group_cols, "column_name"]
    return pair_by_key(per_side, keys).selectExpr(
        *keys,
        "coalesce(_old.estimate, 0) AS source_estimate",
        "coalesce(_new.estimate, 0) AS replica_estimate",
    )


def estimate_quantiles(
    stacked: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return each side's numeric value count and approximate percentile per group, `column_name` and `percent`."""
    keys = [*group_cols, "column_name"]
    numeric_cols = (
        nanvl(column(name).cast("double"), lit(None)).alias(name) for name in columns
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    per_side = (
        stacked.select(*group_cols, LEFT_FLAG_COLUMN, *numeric_cols)
        .unpivot([*group_cols, LEFT_FLAG_COLUMN], None, "column_name", "value")
        .groupBy(*keys, LEFT_FLAG_COLUMN)
        .agg(count("value").alias("n"), quantiles.alias("quantiles"))
    )
    return (
        pair_by_key(per_side, keys)
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .selectExpr(
            *keys,
            "percent",
            "coalesce(_old.n, 0) AS n_source",
            "coalesce(_new.n, 0) AS n_replica",
            "_old.quantiles[position] AS source_value",
            "_new.quantiles[position] AS replica_value",
        )
    )


def estimate_overlap(stacked: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's row counts and a theta sketch estimate of the Jaccard similarity between the sides."""
    per_side = (
        compute_row_digests(stacked, [*group_cols, LEFT_FLAG_COLUMN])
        .groupBy(*group_cols, LEFT_FLAG_COLUMN)
        .agg(
            count("*").alias("n"),
            theta_sketch_agg(DIGEST[0], _THETA_LG_K).alias("sketch"),
        )
    )
    union_sketch = theta_union("_old.sketch", "_new.sketch", _THETA_LG_K)
    # Intersect with the union so that both estimates use the same sample and identical sets give exactly 1.
    intersection_sketch = theta_intersection(
        theta_intersection("_old.sketch", "_new.sketch"), union_sketch
    )
    overlap = coalesce(
        theta_sketch_estimate(intersection_sketch)
        / theta_sketch_estimate(union_sketch),
        lit(0.0),
    )
    return pair_by_key(per_side, group_cols).select(
        *group_cols,
        expr("coalesce(_old.n, 0) AS n_source"),
        expr("coalesce(_new.n, 0) AS n_replica"),
        overlap.alias("overlap"),
    )
