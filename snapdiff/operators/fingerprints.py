"""Group-level fingerprints for comparing data without shuffling it.

A fingerprint consists of the row count and the sums of two 64-bit row hashes. Sums are order-independent and,
unlike XOR, do not cancel out duplicate rows. They are partially aggregated within each scan task, so a task
shuffles only one small row per group, regardless of group size or skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, struct, xxhash64

from snapdiff.functions.values import column, hash_inputs
from snapdiff.operators.combine import union_with_label
from snapdiff.operators.diff import surplus, tally
from snapdiff.operators.joins import broadcast_if_small, lookup
from snapdiff.operators.sides import (
    LEFT_FLAG_COLUMN,
    to_comparable_rows,
    get_data_columns,
    pair_by_key,
    union_sides,
)
from snapdiff.scratch import LoopState

DIGEST = ["_hash_1", "_hash_2"]
# Fingerprinting buckets smaller than this would shuffle about as much data as comparing their rows.
_ROWS_PER_BUCKET = 16


class CopyMismatchError(RuntimeError):
    """Raised when a copy does not contain the same rows as its source."""


def compute_row_digests(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Select `keep_columns` plus a 128-bit digest of all other columns, stored in the `DIGEST` columns."""
    df = to_comparable_rows(df)
    fields = sorted(
        (field for field in df.schema if field.name not in keep_columns),
        key=lambda field: field.name,
    )
    inputs = [
        part
        for field in fields
        for part in hash_inputs(column(field.name), field.dataType)
    ]
    prepared = df.select(*keep_columns, struct(*inputs).alias("_input"))
    return prepared.select(
        *keep_columns, *(xxhash64(lit(name), "_input").alias(name) for name in DIGEST)
    )


def fingerprints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and a `fingerprint` string of the non-key columns per key. Can run independently per site."""
    hash_sums = (F.sum(col(name).cast("decimal(38,0)")) for name in DIGEST)
    return (
        compute_row_digests(df, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            concat_ws(":", F.count("*"), *hash_sums).alias("fingerprint"),
        )
    )


def fingerprint_relations(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `n_rows` and an overall `fingerprint` for each `relation`, regardless of its schema."""
    return union_with_label(
        {name: fingerprints(df, []) for name, df in relations.items()}
    )


def compare_fingerprints(stacked_fingerprints: DataFrame) -> DataFrame:
    """Pair the `fingerprints` output of both sides by key and add a `matches` flag."""
    keys = get_data_columns(stacked_fingerprints, besides=["n_rows", "fingerprint"])
    return pair_by_key(stacked_fingerprints, keys).selectExpr(
        *keys,
        "coalesce(_old.n_rows, 0) AS n_source",
        "coalesce(_new.n_rows, 0) AS n_replica",
        "_old.fingerprint AS source_fingerprint",
        "_new.fingerprint AS replica_fingerprint",
        "_old <=> _new AS matches",
    )


def compare_groups(stacked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fingerprint each side of `stacked` by key and compare the results."""
    return compare_fingerprints(fingerprints(stacked, [*keys, LEFT_FLAG_COLUMN]))


def require_matches(comparison: DataFrame) -> None:
    """Raise `CopyMismatchError` with an example group if the comparison contains any mismatches."""
    mismatches = comparison.filter("NOT matches").drop(
        "matches", "source_fingerprint", "replica_fingerprint"
    )
    count, example = mismatches.agg(F.count("*"), F.min(struct("*"))).first()
    if count:
        raise CopyMismatchError(
            f"{count} group(s) differ from the source, among them {example.asDict()}"
        )


def verify_copy(source: DataFrame, copy: DataFrame, keys: Sequence[str] = ()) -> None:
    """Raise `CopyMismatchError` unless the copy contains exactly the same rows as the source."""
    require_matches(compare_groups(union_sides(source, copy), keys))


def diff_changed_buckets(
    stacked: DataFrame,
    group_columns: Sequence[str] = (),
    buckets: int = 1024,
    few_rows: int = 1_000_000,
) -> DataFrame:
    """Compute the `diff` of `stacked` with a shuffle size that scales with the number of differences.

    The first scan fingerprints the groups. Each subsequent scan splits every mismatched bucket by row hash into
    up to `buckets` smaller ones, until at most `few_rows` rows remain or the buckets are too small to split.
    The remaining rows are then compared directly.
    """
    keys = [*group_columns, "_bucket"]
    row_hash = xxhash64(*map(column, get_data_columns(stacked)))
    candidates, num_buckets = stacked, 1
    while True:
        bucket = pmod(row_hash, lit(num_buckets)) if num_buckets > 1 else lit(0)
        mismatches = compare_groups(
            candidates.withColumn("_bucket", bucket), keys
        ).filter("NOT matches")
        sizes = mismatches.selectExpr(*keys, "n_source + n_replica AS n_rows")
        changed, metrics = LoopState("changed-buckets").save(
            sizes, buckets=F.count("*"), n_rows=F.sum("n_rows")
        )
        bucketed = stacked.withColumn("_bucket", bucket)
        candidates = lookup(
            bucketed, broadcast_if_small(changed.select(keys)), keys, "semi"
        ).drop("_bucket")
        split_factor = (
            min(buckets, metrics["n_rows"] // (metrics["buckets"] * _ROWS_PER_BUCKET))
            if metrics["buckets"]
            else 0
        )
        if split_factor < 2 or metrics["n_rows"] <= few_rows:
            return surplus(tally(candidates))
        num_buckets *= split_factor
