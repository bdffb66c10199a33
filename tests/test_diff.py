"""Tests for the multiset diff, fingerprint and matched-row update operators."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from snapdiff.data.compare import compare_tables, save_differences
from snapdiff.operators.diff import diff, normalize, repeat_rows
from snapdiff.operators.fingerprints import (
    CopyMismatchError,
    diff_changed_buckets,
    fingerprints,
    verify_copy,
)
from snapdiff.operators.joins import anti_join
from snapdiff.operators.merge import deduplicate_source, update_matched
from snapdiff.operators.sides import SchemaMismatchError, union_sides, select_sides
from snapdiff.sources.stored import load
from tests.support import bag, frame

NAN = float("nan")
MIXED_SCHEMA = "a string, b double, c array<string>"
mixed_rows = st.lists(
    st.tuples(
        *map(
            st.sampled_from, ([None, "", "None"], [None, 1.5, NAN], [None, [], [None]])
        )
    ),
    max_size=25,
)


@settings(max_examples=10, deadline=None, database=None)
@given(left=mixed_rows, right=mixed_rows)
def test_diff_equals_counter_subtraction(spark, left, right):
    differences = {
        "missing": bag(left) - bag(right),
        "unexpected": bag(right) - bag(left),
    }
    expected = bag(
        (side, *row, n) for side, rows in differences.items() for row, n in rows.items()
    )
    dfs = frame(spark, MIXED_SCHEMA, left), frame(spark, MIXED_SCHEMA, right)
    assert bag(diff(*dfs)) == expected
    assert (
        bag(diff_changed_buckets(union_sides(*dfs), buckets=4, few_rows=0)) == expected
    )
    assert (
        bag(diff_changed_buckets(union_sides(*dfs), ["a"], buckets=2, few_rows=0))
        == expected
    )


@pytest.mark.parametrize("right", ["a", "b", "absent"])
def test_select_sides_equals_union_of_filtered_dataframes(spark, right):
    df = frame(
        spark, "part string, v int", [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)]
    )
    filtered_dfs = (
        df.filter(col("part") == name).drop("part") for name in ("a", right)
    )
    assert bag(select_sides(df, "part", "a", right)) == bag(union_sides(*filtered_dfs))


def test_diff_matches_columns_by_name_with_special_characters(spark):
    left = frame(spark, "`a.b` int, `c``d` int", [(1, 2)])
    assert diff(left, frame(spark, "`c``d` int, `a.b` int", [(2, 1)])).isEmpty()


@pytest.mark.parametrize(
    "other", ["a string, b int", "a int", "a int, B int", "a bigint, b int"]
)
def test_mismatched_schemas_are_rejected(spark, other):
    left = frame(spark, "a int, b int", [(1, 1), (1, 1)])
    right = frame(spark, other, [])
    with pytest.raises(SchemaMismatchError):
        diff(left, right)
    assert bag(compare_tables({"t": left}, {"t": right})) == bag(
        [("t", 2, 0, None, None, "SCHEMA_DIFFERS")]
    )


def test_nested_maps_and_signed_zeros_compare_by_value(spark):
    def make_df(entries, zero):
        nested = f"array(struct(map(1, map({entries})) AS n))"
        return spark.sql(
            f"SELECT map({entries}) m, {nested} s, array({zero}) z, {zero} d"
        )

    base_df = make_df("'a', 1, 'b', NULL", "0D")
    equivalent_df = make_df("'b', NULL, 'a', 1", "-0D")
    different_df = make_df("'a', NULL, 'b', 1", "0D")
    assert diff(base_df, equivalent_df).isEmpty()
    verify_copy(base_df, equivalent_df)
    assert diff(base_df, different_df).count() == 2
    with pytest.raises(CopyMismatchError):
        verify_copy(base_df, different_df)


def test_null_equals_placeholder_only_after_normalization(spark):
    left, right = (
        frame(spark, "a string, seen int", [row]) for row in [(None, 1), ("None", 2)]
    )
    assert diff(left.drop("seen"), right.drop("seen")).count() == 2
    assert diff(
        *(
            normalize(df, ignore=["seen", "absent"], null_text="None")
            for df in (left, right)
        )
    ).isEmpty()


def test_repeat_rows_is_exact_for_large_counts(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 10_001), (None, 250_003)]
    assert bag(
        repeat_rows(frame(spark, "v string, n bigint", counts)).groupBy("v").count()
    ) == bag(counts)


def test_missing_and_unexpected_rows_are_saved_separately(spark, tmp_path):
    left = frame(spark, "v int", [(1,), (1,), (1,), (2,)])
    right = frame(spark, "v int", [(1,), (2,), (None,)])
    save_differences(diff(left, right), str(tmp_path))
    assert bag(load(spark, f"{tmp_path}/missing")) == bag([(1,), (1,)])
    assert bag(load(spark, f"{tmp_path}/unexpected")) == bag([(None,)])


def test_fingerprints_avoid_common_hash_collisions_and_ignore_order(spark):
    timestamp = datetime(2025, 1, 1)
    groups = [
        [{"a": "x"}],
        [{"b": "x"}],
        [{"a": "x", "b": ""}],
        [{"a": "", "b": "x"}],
        [{"a": "x"}, {"a": "y"}, {"a": "y"}],
        [{"a": "x"}, {"a": "z"}, {"a": "z"}],
        [{}],
        [{"c": []}],
        [{"c": [None]}],
        [{"c": [(None, None)]}],
        [{"c": [("x", None)]}],
        [{"c": [(None, "x")]}],
        [{"c": [("null", None)]}],
        [{"d": [1, None]}],
        [{"d": [None, 1]}],
        [{"t": timestamp}],
        [{"t": timestamp.replace(microsecond=1)}],
    ]
    schema = "g int, a string, b string, c array<struct<k:string,v:string>>, d array<int>, t timestamp_ntz"
    df = frame(
        spark,
        schema,
        [
            row | {"g": group_id}
            for group_id, group in enumerate(groups)
            for row in group
        ],
    )
    assert fingerprints(df, ["g"]).select("fingerprint").distinct().count() == len(
        groups
    )
    shuffled_df = df.select(df.columns[::-1]).orderBy(desc("a")).repartition(3)
    assert bag(fingerprints(shuffled_df, ["g"])) == bag(fingerprints(df, ["g"]))


def test_anti_join_preserves_column_order_duplicates_and_null_keys(spark):
    df = frame(spark, "v int, k string", [(1, "a"), (2, "b"), (2, "b"), (3, None)])
    unmatched_df = anti_join(
        df, frame(spark, "k string", [("a",), ("a",), (None,)]), ["k"]
    )
    assert bag(unmatched_df) == bag([(2, "b"), (2, "b"), (3, None)])


def test_update_matched_overwrites_with_null_and_does_not_insert(spark):
    target = frame(
        spark,
        "k int, v string, w int",
        [(1, "a", 7), (1, "b", 8), (2, "c", 9), (None, "d", 0)],
    )
    source = frame(spark, "v string, k int", [(None, 1), ("x", 3), ("y", None)])
    assert bag(update_matched(target, source, ["k"])) == bag(
        [(1, None, 7), (1, None, 8), (2, "c", 9), (None, "d", 0)]
    )


def test_only_conflicting_source_rows_are_flagged_as_ambiguous(spark):
    rows = [
        (1, NAN),
        (1, NAN),
        (2, 0.0),
        (2, -0.0),
        (3, None),
        (3, None),
        (4, None),
        (4, 1.0),
        (None, 1.0),
    ]
    deduplicated_df = deduplicate_source(
        frame(spark, "k int, v double", rows), ["k"], ["v"]
    )
    assert bag(deduplicated_df.select("k", "ambiguous")) == bag(
        [(1, False), (2, False), (3, False), (4, True)]
    )
