"""Exact set similarity join, based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection".

Uses prefix filtering: with members sorted rarest first, two sets can meet the threshold only if their prefixes
overlap. Only the prefixes are joined, and the candidate pairs are then verified in full. Identical sets are
deduplicated first, so many duplicates cost no more than a single set until the result is written out.
Sets are kept as one row per member throughout, so no set has to fit in a single task.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from snapdiff.operators.fingerprints import fingerprints
from snapdiff.operators.joins import join_many_to_many, lookup
from snapdiff.operators.ordering import add_running_total
from snapdiff.scratch import materialize

_SET_KEY = ["is_left", "id"]
# Number of hash bits used to order members of similar rarity, which spreads a very large set over many blocks.
_TIEBREAK_BITS = 24


def _select_side(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Select the rows of the 'left' or 'right' side, renaming `fingerprint` to `<side>_set`."""
    return df.filter(col("is_left") == (side == "left")).selectExpr(
        f"fingerprint AS {side}_set", *columns
    )


def _rank_members_by_rarity(members: DataFrame) -> DataFrame:
    """Add each member's 1-based `position` in its set. Members that generate the fewest candidate pairs come first."""
    rarity = members.groupBy("member").agg(
        expr("ceil(log2(1D + double(count_if(is_left)) * count_if(NOT is_left)))")
    )
    rank = expr(
        f"shiftleft(rarity, {_TIEBREAK_BITS}) + pmod(hash(member), {1 << _TIEBREAK_BITS})"
    )
    ranked = lookup(
        members, rarity.toDF("member", "rarity"), ["member"], "inner"
    ).withColumn("rank", rank)
    return add_running_total(
        ranked, ["is_left", "fingerprint"], ["rank", "member"], lit(1), "position"
    )


def _candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets, with sizes `m` and `n`, that pass the prefix, length, positional and bitmap filters.

    Each member flips one bit of its set's 64-bit bitmap, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set
    Similarity Joins with Bitwise Operations").
    """
    p, q = threshold.as_integer_ratio()
    bitmaps = members.groupBy("is_left", "fingerprint").agg(
        expr("bit_xor(shiftleft(1L, hash(member))) AS bitmap")
    )
    prefixes = _rank_members_by_rarity(members).filter(
        f"(position - 1) * {q} <= size * {q - p}"
    )
    prefixes = materialize(
        lookup(prefixes, bitmaps, ["is_left", "fingerprint"], "inner"), "set-prefixes"
    )
    left = _select_side(
        prefixes, "left", "member", "size AS m", "position AS i", "bitmap AS left_bits"
    )
    right = _select_side(
        prefixes,
        "right",
        "member",
        "size AS n",
        "position AS j",
        "bitmap AS right_bits",
    )
    # Apply the length and positional filters once per distinct combination, before joining individual sets.
    prefix_keys = (
        left.select("member", "m", "i").distinct(),
        right.select("member", "n", "j").distinct(),
    )
    eligible_keys = lookup(*prefix_keys, ["member"], "inner").filter(
        f"(least(m - i, n - j) + 1) * {p + q} >= (m + n) * {p}"
    )
    return (
        lookup(
            lookup(left, eligible_keys, ["member", "m", "i"], "inner"),
            right,
            ["member", "n", "j"],
            "inner",
        )
        .filter(f"bit_count(left_bits ^ right_bits) * {p + q}L <= (m + n) * {q - p}")
        .select("left_set", "right_set", "m", "n")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact Jaccard `similarity`."""
    left_members = lookup(
        candidates, _select_side(members, "left", "member"), ["left_set"], "inner"
    )
    return (
        lookup(
            left_members,
            _select_side(members, "right", "member"),
            ["right_set", "member"],
            "semi",
        )
        .groupBy("left_set", "right_set", "m", "n")
        .agg(count("*").alias("shared"))
        .filter(
            f"shared * {threshold.denominator} >= (m + n - shared) * {threshold.numerator}"
        )
        .selectExpr("left_set", "right_set", "shared / (m + n - shared) AS similarity")
    )


def _expand_to_id_pairs(similar_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of deduplicated sets into all pairs of their original ids."""
    left_ids = lookup(
        _select_side(sets, "left", "id AS left_id"),
        similar_pairs,
        ["left_set"],
        "inner",
    )
    matched_sets = similar_pairs.select("right_set").distinct()
    right_ids = lookup(
        _select_side(sets, "right", "id AS right_id"),
        matched_sets,
        ["right_set"],
        "semi",
    )
    return join_many_to_many(left_ids, right_ids, ["right_set"]).select(
        "left_id", "right_id", "similarity"
    )


def similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return every pair of a left and a right set with a Jaccard `similarity` of at least `threshold`.

    Both inputs must have one row per `id` and `member`. The result identifies the sets by `left_id` and `right_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    all_members = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    all_members = materialize(all_members, "set-members")
    sets = materialize(
        fingerprints(all_members, _SET_KEY).withColumnRenamed("n_rows", "size"), "sets"
    )
    distinct_sets = sets.groupBy("is_left", "fingerprint", "size").agg(
        F.min("id").alias("id")
    )
    members = materialize(
        lookup(all_members, distinct_sets, _SET_KEY, "inner").drop("id"),
        "distinct-sets",
    )
    similar_pairs = materialize(
        _verify_candidates(_candidates(members, ratio), members, ratio), "similar-sets"
    )
    return _expand_to_id_pairs(similar_pairs, sets)
