"""Helpers to union, count and concurrently process multiple DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 12


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "relation"
) -> DataFrame:
    """Union DataFrames as in `union_all`, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def count_relations(
    spark: SparkSession, relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute `n_rows` for each `relation` in a single aggregation. Empty relations get a count of 0."""
    labeled = union_with_label(
        {name: df.selectExpr("true AS is_row") for name, df in relations.items()}
    )
    names = spark.range(1, numPartitions=1).select(
        explode(lit(list(relations))).alias("relation")
    )
    return (
        union_all([labeled, names])
        .groupBy("relation")
        .agg(count("is_row").alias("n_rows"))
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run one Spark job per name concurrently, so that small relations do not leave the cluster idle.

    Jobs inherit the caller's job group and context. If one fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), name
            )
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
