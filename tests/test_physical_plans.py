"""Test the physical plan properties that determine how jobs perform on large or skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, spark_partition_id

from snapdiff.data import queries as data
from snapdiff.operators import fingerprints, joins
from snapdiff.operators.joins import (
    SALT,
    broadcast_if_small,
    join_many_to_many,
    lookup,
    salt_hot_keys,
)
from snapdiff.operators.sides import union_sides
from snapdiff.plans import queries as plans
from tests.support import spark_settings

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_inputs(plan):
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


def test_row_count_check_prunes_columns_and_pushes_down_filters(
    spark, small_tables, plan_of
):
    plan = plan_of(data.row_count_check(spark, small_tables))
    assert "In(table_catalog, [depot,depot_new])" in plan
    assert set(re.findall("ReadSchema: struct<(.*)>", plan)) == {
        "table_catalog:string,table_schema:string,table_name:string"
    }


def test_bidirectional_diff_uses_one_scan_and_one_shuffle(spark, small_tables, plan_of):
    plan = plan_of(data.diff_rows_normalized(spark, small_tables))
    assert plan.count("ReadSchema") == len(extract_shuffle_inputs(plan)) == 1


def test_fingerprints_do_not_shuffle_data_columns(spark, small_tables, plan_of):
    shuffle_inputs = extract_shuffle_inputs(
        plan_of(data.partition_fingerprints(spark, small_tables))
    )
    assert shuffle_inputs and not any(
        re.search(r"\b(id|name|tags)#", columns) for columns in shuffle_inputs
    )


def test_column_profile_processes_one_column_per_task(spark, small_tables, plan_of):
    plan = plan_of(data.column_profile(spark, small_tables))
    assert max(columns.count("_slot_") for columns in extract_shuffle_inputs(plan)) == 1
    assert plan.count("ReadSchema") == 9


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_lookup_keys_are_broadcast_only_below_size_threshold(
    spark, monkeypatch, plan_of, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with spark_settings(spark, NO_AUTOMATIC_BROADCAST):
        matched_df = lookup(
            spark.range(1000), broadcast_if_small(spark.range(100)), ["id"], "semi"
        )
        assert join in plan_of(matched_df)
        assert matched_df.count() == 100


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, plan_of):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    with spark_settings(spark, NO_AUTOMATIC_BROADCAST | skew_settings):
        counts_df = (
            lookup(df, df.groupBy("k").count(), ["k"])
            .groupBy("k")
            .agg(max_by("count", "v").alias("n"))
        )
        max_count_df = counts_df.agg(F.max("n"))
        assert max_count_df.collect() == [(60_001,)]
        assert "skew=true" in plan_of(max_count_df)


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(200, numPartitions=1).selectExpr("0 AS k", f"id AS {name}")
        for name in "ab"
    )
    pairs = (
        join_many_to_many(left_df, right_df, ["k"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(pairs) == len({(pair.a, pair.b) for pair in pairs}) == 40_000
    assert max(Counter(pair.task for pair in pairs).values()) < 40_000 / 3


def test_salting_affects_only_hot_keys_and_preserves_join_matches(spark):
    df = spark.range(9000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    salted_df, lookup_df = salt_hot_keys(df, df.select("k").distinct(), ["k"])
    assert (
        salted_df.groupBy("k", SALT).count().agg(F.max("count")).first()[0] < 9000 / 7
    )
    assert lookup_df.filter("k > 0").count() == 6000
    assert lookup(salted_df, lookup_df, ["k", SALT], "inner").count() == 9000


def test_sparse_changes_in_large_group_shuffle_few_rows(spark, monkeypatch):
    row_counts = []
    original_tally = fingerprints.tally
    monkeypatch.setattr(
        fingerprints,
        "tally",
        lambda df: row_counts.append(df.count()) or original_tally(df),
    )
    base_df = spark.range(500_000).selectExpr("0 AS day", "id")
    changed_df = base_df.withColumn("id", expr("if(id % 2000 = 0, -id - 1, id)"))
    assert (
        fingerprints.diff_changed_buckets(
            union_sides(base_df, changed_df), ["day"], few_rows=1000
        ).count()
        == 500
    )
    assert row_counts[0] < 20_000
