"""Order-dependent calculations over groups that may be too large for one task.

A window over a whole group would sort it in a single task. Instead, each group is range-partitioned into blocks.
Window functions run within each block, and one summary row per block propagates the results across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from snapdiff.operators.joins import lookup
from snapdiff.scratch import materialize

_VALUES_PER_BLOCK = 65_536


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row, and the `group_total`.

    Blocks are ranges of the first `order_by` column, which must be an integer with few duplicates per group.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumns(
        {"_block": expr(f"{order_by[0]} div {_VALUES_PER_BLOCK}"), "_amount": amount}
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(block_keys)
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *block_keys,
            (F.sum("_sum").over(group_window.orderBy("_block")) - col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    block_window = (
        Window.partitionBy(block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = lookup(
        df.withColumn(output_column, F.sum("_amount").over(block_window)),
        offsets,
        block_keys,
        "inner",
    )
    return local_sums.withColumn(
        output_column, col(output_column) + col("_offset")
    ).drop("_block", "_amount", "_offset")


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percent: int,
    output_column: str,
) -> DataFrame:
    """Compute the exact nearest-rank percentile of the integer `value_column` per key, ignoring nulls."""
    histogram = df.filter(isnotnull(value_column)).groupBy(*keys, value_column).count()
    cumulative = add_running_total(
        histogram, keys, [value_column], col("count"), "up_to_here"
    )
    candidates = cumulative.filter(
        col("up_to_here") * 100 >= col("group_total") * percent
    )
    return candidates.groupBy(*keys).agg(F.min(value_column).alias(output_column))


def runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Find runs of consecutive rows with the same non-null `value_column` (gaps and islands).

    Return the first row of each run with its 1-based `run_number`, its `run_length`, and `next_start`, a struct of
    the `order_by` columns of the next run's first row. `order_by` must have no ties within a key.
    """
    # Sampled range boundaries keep blocks balanced for any distribution of keys and timestamps. The blocks are
    # materialized because a retried task must see the same ones.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    block_keys = [*keys, "_block"]
    block_window = Window.partitionBy(block_keys).orderBy(*order_by)
    flagged = materialize(partitioned, "ordered-blocks").select(
        "*",
        row_number().over(block_window).alias("_position"),
        count("*").over(Window.partitionBy(block_keys)).alias("_size"),
        (~lag(value_column).over(block_window).eqNullSafe(col(value_column))).alias(
            "_starts"
        ),
    )
    local_runs = flagged.filter("_starts").withColumn(
        "_run", row_number().over(block_window)
    )

    block_summaries = local_runs.groupBy(block_keys).agg(
        min_by(value_column, "_run").alias("_first"),
        max_by(value_column, "_run").alias("_last"),
        F.max("_run").alias("_runs"),
        F.max("_size").alias("_size"),
        *(
            F.max(when(col("_run") == n, struct("_position", *order_by))).alias(
                f"_start_{n}"
            )
            for n in (1, 2)
        ),
    )
    global_runs = lookup(
        local_runs, _link_blocks(block_summaries, keys), block_keys, "inner"
    ).filter("_run > _continued")
    run_start = struct(
        (col("_rows_before") + col("_position")).alias("_position"), *order_by
    )
    next_start = coalesce(lead(run_start).over(block_window), col("_later_start"))
    return global_runs.withColumn("_next", next_start).select(
        *df.columns,
        expr("_runs_before + _run - _continued").alias("run_number"),
        expr("coalesce(_next._position, _total + 1) - _rows_before - _position").alias(
            "run_length"
        ),
        col("_next").dropFields("_position").alias("next_start"),
    )


def _link_blocks(block_summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each block's row and run offsets, whether it continues the previous run, and the next run's start."""
    group_window = Window.partitionBy(*keys)
    forward_window = group_window.orderBy("_block")
    later_blocks_window = group_window.orderBy(desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    linked = block_summaries.withColumns(
        {
            "_continued": lag("_last")
            .over(forward_window)
            .eqNullSafe(col("_first"))
            .cast("int"),
            "_rows_before": F.sum("_size").over(forward_window) - col("_size"),
        }
    )
    num_new_runs = col("_runs") - col("_continued")
    first_new_run = expr("if(_continued = 1, _start_2, _start_1)")
    first_new_run = first_new_run.withField(
        "_position", col("_rows_before") + first_new_run["_position"]
    )
    return linked.select(
        *keys,
        "_block",
        "_continued",
        "_rows_before",
        (F.sum(num_new_runs).over(forward_window) - num_new_runs).alias("_runs_before"),
        F.sum("_size").over(group_window).alias("_total"),
        F.min(first_new_run).over(later_blocks_window).alias("_later_start"),
    )
