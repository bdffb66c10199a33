"""Record-level comparison of two datasets, with rows matched by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    equal_null,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from snapdiff.functions.values import all_not_null, column, nearly_equal
from snapdiff.operators.combine import union_all
from snapdiff.operators.diff import tally
from snapdiff.operators.sides import (
    count_rows_per_side,
    get_data_columns,
    collect_row_per_side,
)


def find_value_changes(
    paired: DataFrame, fields_by_label: Mapping[str, str], label_column: str
) -> DataFrame:
    """Return one row per field that differs between the `old` and `new` structs.

    `old_value` and `new_value` are cast to strings. `fields_by_label` maps each output label to the field to compare.
    """
    candidates = (
        struct(
            lit(label).alias(label_column),
            *(
                col(side)[field].cast("string").alias(f"{side}_value")
                for side in ("old", "new")
            ),
        )
        for label, field in fields_by_label.items()
    )
    unpivoted = paired.filter("NOT old <=> new").select("*", inline(array(*candidates)))
    return unpivoted.filter("NOT old_value <=> new_value").drop("old", "new")


def find_changes_by_key(stacked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys whose distinct rows differ between sides, with `change` type and `changed_columns`.

    A key is 'DELETED', 'INSERTED', 'UPDATED' (one distinct row on each side), or otherwise 'AMBIGUOUS'.
    """
    value_columns = get_data_columns(stacked, besides=keys)
    row = struct(*map(column, value_columns))
    # Only rows unique to one side carry their values into the second shuffle.
    per_key = (
        tally(stacked.filter(all_not_null(keys)))
        .groupBy(*keys)
        .agg(
            expr("count_if(_n_left > 0) AS _n_old"),
            expr("count_if(_n_right > 0) AS _n_new"),
            F.max(when(col("_n_right") == 0, row)).alias("_old"),
            F.max(when(col("_n_left") == 0, row)).alias("_new"),
        )
        .filter("_old IS NOT NULL OR _new IS NOT NULL")
    )
    change = expr("""CASE WHEN _n_new = 0 THEN 'DELETED' WHEN _n_old = 0 THEN 'INSERTED'
                WHEN _n_old = 1 AND _n_new = 1 THEN 'UPDATED' ELSE 'AMBIGUOUS' END""")
    changed_columns = concat_ws(
        ",",
        *(when(~equal_null(col("_old")[c], col("_new")[c]), c) for c in value_columns),
    )
    return per_key.select(
        *keys,
        change.alias("change"),
        when(change == "UPDATED", changed_columns).alias("changed_columns"),
    )


def count_mismatches(
    stacked: DataFrame,
    group_columns: Sequence[str],
    keys: Sequence[str],
    tolerance: float = 1e-9,
) -> DataFrame:
    """Count matched pairs, mismatched values and values that became null, per group and `column_name`.

    A pair is a non-null key with exactly one row on each side. Floats are compared with a relative `tolerance`.
    """
    record_key = [*group_columns, *keys]
    value_columns = get_data_columns(stacked, besides=record_key)
    per_key = (
        stacked.filter(all_not_null(keys))
        .groupBy(record_key)
        .agg(*count_rows_per_side(), *collect_row_per_side(value_columns))
    )
    pairs = per_key.filter("_n_left = 1 AND _n_right = 1")

    def build_column_counts(name: str) -> Column:
        before = col("_old")[name]
        after = col("_new")[name]
        is_float = isinstance(stacked.schema[name].dataType, DoubleType | FloatType)
        is_equal = (
            nearly_equal(before, after, tolerance)
            if is_float
            else equal_null(before, after)
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_pairs"),
            count_if(~is_equal).alias("n_different"),
            count_if(isnotnull(before) & isnull(after)).alias("n_nulled"),
        )

    counts = pairs.groupBy(*group_columns).agg(
        array(*map(build_column_counts, value_columns)).alias("_counts")
    )
    return counts.select(*group_columns, inline("_counts"))


def count_sampled_differences(
    stacked: DataFrame,
    group_columns: Sequence[str],
    keys: Sequence[str],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Count the total keys, the keys in a deterministic sample, and the sampled keys that differ, per group.

    Sampling is based on a hash of the key, so both sides select the same records without coordination.
    Only sampled records are shuffled with their values.
    """
    record_key = [*group_columns, *keys]
    is_sampled = pmod(xxhash64(lit(seed), *record_key), lit(1 << 32)) < fraction * (
        1 << 32
    )
    records = stacked.filter(all_not_null(keys))
    compared = tally(records.filter(is_sampled)).selectExpr(
        *record_key, "_n_left <> _n_right AS _differs"
    )
    return (
        union_all([compared, records.filter(~is_sampled).select(record_key)])
        .groupBy(record_key)
        .agg(bool_or("_differs").alias("_differs"))
        .groupBy(*group_columns)
        .agg(
            count("*").alias("n_keys"),
            count("_differs").alias("n_sampled"),
            count_if("_differs").alias("n_differing"),
        )
    )
