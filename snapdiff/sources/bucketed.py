"""A hash-bucketed table that is updated incrementally by rewriting only the affected buckets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, pmod

from snapdiff.operators.joins import lookup
from snapdiff.scratch import LoopState, cleaning_up
from snapdiff.sources import stored
from snapdiff.sources.schemas import empty_dataframe

BUCKETS = 16


class BucketedTable:
    """A Parquet table partitioned by a hash `bucket` of its key columns.

    `schema` lets the table be read as an empty DataFrame before its first update. For a large table, `buckets`
    should far exceed the number of keys per update. The bucket count is fixed by the first update.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int = BUCKETS,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = schema
        saved_layout = stored.layout(spark, path)
        self._buckets = saved_layout["notes"]["buckets"] if saved_layout else buckets

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.keys), lit(self._buckets))

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        if not stored.layout(self.spark, self.path):
            return empty_dataframe(self.spark, self._schema)
        df = stored.load(self.spark, self.path)
        return (df if buckets is None else df.filter(col("bucket").isin(buckets))).drop(
            "bucket"
        )

    def replace(self, df: DataFrame, emptied: Sequence[int] = ()) -> None:
        """Overwrite the buckets that have rows in `df`, and clear any `emptied` buckets that have none."""
        df = df.withColumn("bucket", self._bucket())
        if stored.layout(self.spark, self.path):
            to_clear = (
                self.spark.range(1).select(explode(lit(list(emptied))).alias("bucket"))
                if emptied
                else None
            )
            stored.save_partitions(df, self.path, ["bucket"], remove=to_clear)
        else:
            stored.save(df, self.path, ["bucket"], notes={"buckets": self._buckets})

    def update(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[int]:
        """Rewrite the buckets affected by `updates` with `merge_fn(existing_rows, updates)` and return their IDs.

        `updates` is evaluated once. On failure, the table is left unchanged.
        """
        with cleaning_up(self.spark):
            staged_updates, metrics = LoopState("arrived").save(
                updates, buckets=collect_set(self._bucket())
            )
            if affected_buckets := list(metrics["buckets"]):
                self.replace(merge_fn(self.read(affected_buckets), staged_updates))
        return affected_buckets

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. `df` must have at most one row per key."""
        self.update(
            df,
            lambda old, new: lookup(
                old, new.select(self.keys), self.keys, "anti"
            ).unionByName(new),
        )
