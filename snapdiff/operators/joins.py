"""Join helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
)

from snapdiff.functions.values import is_groupable, column
from snapdiff.session import full_parallelism

# Size limit for explicit broadcasts: about a million table or partition names.
BROADCAST_BYTES = 128 << 20
# Per-entry overhead of a broadcast hash table.
_BYTES_PER_ENTRY = 64
# Number of salt values over which `join_many_to_many` spreads each key.
_SALTS = 32
SALT = "_salt"


def _get_non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [column(name) for name in df.columns if name not in keys]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of keys if its estimated size fits in `BROADCAST_BYTES`.

    Filtering a table by broadcast keys avoids shuffling it, and enables partition pruning if the table is
    partitioned by those keys. A larger DataFrame is returned unchanged and falls back to a shuffle join. The input
    is evaluated once for the size estimate and again for the join, so it should be cheap to read.
    """
    entry_bytes = octet_length(
        concat_ws("", *(column(name).cast("string") for name in df.columns))
    )
    total_bytes = df.agg(F.sum(entry_bytes + _BYTES_PER_ENTRY)).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def lookup(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to the lookup table `facts` on potentially skewed keys, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both join inputs come directly from a
    shuffle and no later step relies on the join's partitioning. An aggregation by the same key, just before or
    after, would prevent the split. Wrapping the join keys in a struct gives the join its own exchanges.
    """
    join_key = struct(*map(column, keys))
    lookup_df = facts.select(join_key.alias("_key"), *_get_non_key_columns(facts, keys))
    return rows.join(lookup_df, join_key == col("_key"), how).drop("_key")


def join_many_to_many(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a salted inner join for keys with many rows on both sides, where the output far exceeds the inputs.

    AQE sees only the input sizes and would process such a key in one task. Instead, `rows` is salted, `other` is
    replicated for each salt present for its key, and a fixed partition count prevents the partitions from being
    coalesced. A row of `other` is therefore never replicated more often than it appears in the result.
    """
    salted_keys = [*keys, SALT]
    num_partitions = full_parallelism(rows.sparkSession)
    salted = rows.withColumn(
        SALT, pmod(F.hash(*map(column, rows.columns)), lit(_SALTS))
    )
    salts = salted.groupBy(*keys).agg(collect_set(SALT).alias(SALT))
    replicated = (
        lookup(other, salts, keys, "inner")
        if keys
        else other.withColumn(SALT, salts.scalar())
    )
    replicated = replicated.withColumn(SALT, explode(SALT))
    salted, replicated = (
        side.repartition(num_partitions, *salted_keys) for side in (salted, replicated)
    )
    return salted.join(replicated, salted_keys).drop(SALT)


def salt_hot_keys(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` join key to both sides to split hot keys, which have more rows than the per-task average.

    There are fewer hot keys than tasks, so the list is always small enough to broadcast. `facts` is replicated
    only for hot keys, and the matching `rows` are salted by a hash of all groupable columns.
    """
    key_counts = rows.groupBy(*keys).count()
    tasks_per_key = (
        col("count")
        * full_parallelism(rows.sparkSession)
        / rows.groupBy().count().scalar()
    )
    hot_keys = broadcast(
        key_counts.select(*keys, ceil(tasks_per_key).alias(SALT)).filter(col(SALT) > 1)
    )
    num_salts = coalesce(SALT, lit(1))
    row_hash = F.hash(
        *(column(field.name) for field in rows.schema if is_groupable(field.dataType))
    )
    return (
        lookup(rows, hot_keys, keys).withColumn(SALT, pmod(row_hash, num_salts)),
        lookup(facts, hot_keys, keys).withColumn(
            SALT, explode(sequence(lit(0), num_salts - 1))
        ),
    )


def anti_join(rows: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `excluded`, preserving column order.

    As in SQL, null keys never match, so rows with a null key are kept.
    """
    return rows.join(excluded.select(*keys), list(keys), "anti").select(
        *map(column, rows.columns)
    )


def flag_present(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in `other`, which must have unique keys."""
    joined = lookup(rows, other.select(*keys, lit(True).alias(flag_column)), keys)
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], how: str = "full"
) -> DataFrame:
    """Join two DataFrames on a unique key. Each side's non-key columns become a struct, null if it has no match."""

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*_get_non_key_columns(df, keys)).alias(name))

    return pack_values(old, "old").join(pack_values(new, "new"), list(keys), how)
