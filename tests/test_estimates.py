"""Tests that validate fingerprints, sketches, samples and forecasts against exact results and held-out data."""

import bisect
import math
import random
import statistics
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr

from snapdiff.backup.captures import restorable_tables
from snapdiff.data import queries
from snapdiff.runs.forecast import (
    InsufficientTrainingDataWarning,
    duration_forecast,
    failure_risk,
    recovery_estimate,
)
from snapdiff.settings import DEFAULTS
from tests.support import bag, table_row, write_metastore


@pytest.fixture(scope="module")
def large_tables(spark, tmp_path_factory):
    """Write tables large enough that every sketch has to approximate."""
    rng = random.Random(2)
    id_ranges = {
        "equal": (range(20_000), range(20_000)),
        "shifted": (range(30_000), range(10_000, 45_000)),
    }
    scores = [rng.lognormvariate(0, 1) for _ in range(45_000)]
    rows = [
        table_row(
            f"{catalog}.s.{table}", id=n, name=f"n{n // 3}", age=n % 90, score=scores[n]
        )
        for table, range_pair in id_ranges.items()
        for catalog, ids in zip(("depot", "depot_new"), range_pair, strict=True)
        for n in ids
    ]
    rng.shuffle(rows)
    return write_metastore(tmp_path_factory.mktemp("large"), table_rows=rows)


@pytest.fixture(params=["awkward_tables", "large_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_source_and_replica_rows(spark, folder, *keys):
    """Return (source rows, replica rows) pairs grouped by schema, table and any additional keys."""
    groups = defaultdict(lambda: ([], []))
    for side, catalog in enumerate(DEFAULTS.open_both(spark, folder)):
        for row in (
            catalog.data().withColumn("score", col("score") + 0.0).toArrow().to_pylist()
        ):
            groups[tuple(row[key] for key in ("table_schema", "table_name", *keys))][
                side
            ].append(row)
    return dict(groups)


def test_fingerprints_match_only_for_identical_partitions(spark, folder):
    result = queries.partition_fingerprints(spark, folder).collect()
    expected = group_source_and_replica_rows(spark, folder, "year", "month")
    assert bag(
        (*r[:6], r.source_fingerprint is None, r.replica_fingerprint is None, r.matches)
        for r in result
    ) == bag(
        (*key, len(a), len(b), not a, not b, bag(a) == bag(b))
        for key, (a, b) in expected.items()
    )
    assert all(len(row.source_fingerprint or "") <= 128 for row in result)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    tables = group_source_and_replica_rows(spark, folder)
    result = queries.approx_distinct_check(spark, folder).collect()
    assert len(result) == 2 * len(tables)
    for schema, table, column, *estimates in result:
        for rows, estimate in zip(tables[schema, table], estimates, strict=True):
            exact = len({row[column] for row in rows} - {None})
            assert abs(estimate - exact) <= 0.04 * exact


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    tables = group_source_and_replica_rows(spark, folder)
    result = queries.approx_quantile_check(spark, folder).collect()
    assert len(result) == 6 * len(tables)
    for schema, table, column, percentile, *stats in result:
        for rows, count, estimate in zip(
            tables[schema, table], stats[:2], stats[2:], strict=True
        ):
            values = sorted(
                row[column]
                for row in rows
                if row[column] is not None and not math.isnan(row[column])
            )
            assert count == len(values) and (
                estimate in values if values else estimate is None
            )
            if values:
                tolerance = 0.01 * count + 1
                min_rank = bisect.bisect_left(values, estimate) + 1
                max_rank = bisect.bisect_right(values, estimate)
                assert (
                    min_rank - tolerance
                    <= percentile / 100 * count
                    <= max_rank + tolerance
                )


def test_approx_overlap_is_within_tolerance_and_exact_for_identical_or_disjoint_tables(
    spark, folder
):
    tables = group_source_and_replica_rows(spark, folder)
    result = queries.approx_row_overlap(spark, folder).collect()
    assert len(result) == len(tables)
    for schema, table, n_source, n_replica, overlap in result:
        source, replica = map(bag, tables[schema, table])
        exact = len(source & replica) / len(source | replica)
        assert (n_source, n_replica) == (source.total(), replica.total())
        assert abs(overlap - exact) <= (0 if exact in (0, 1) else 0.04)


def test_sample_covers_about_ten_percent_of_keys_and_mismatches(spark, folder):
    flags_by_table = defaultdict(list)
    for (schema, table, key), (source, replica) in group_source_and_replica_rows(
        spark, folder, "id"
    ).items():
        if key is not None:
            flags_by_table[schema, table].append(bag(source) != bag(replica))
    result = queries.sampled_copy_check(spark, folder).collect()
    assert len(result) == len(flags_by_table) and bag(result) == bag(
        queries.sampled_copy_check(spark, folder)
    )
    for schema, table, n_keys, n_sampled, n_differing in result:
        mismatch_flags = flags_by_table[schema, table]
        assert n_keys == len(mismatch_flags)
        for sample_count, total in (
            (n_sampled, n_keys),
            (n_differing, sum(mismatch_flags)),
        ):
            assert abs(sample_count - total / 10) <= 3 + 1.5 * math.sqrt(total)
        assert (any(mismatch_flags) or n_differing == 0) and (
            not all(mismatch_flags) or n_differing == n_sampled
        )


def with_other_outcomes_for_new_tables(source, log):
    new_tables = source.tables.filter("year(created) >= 2024").selectExpr(
        "table_schema", "table_name", "true AS newer"
    )
    return log.join(new_tables, ["table_schema", "table_name"], "left").withColumns(
        {
            "error": expr("if(newer, NULL, error)"),
            "duration_ms": expr("if(newer, 5, duration_ms)"),
        }
    )


def test_failure_risk_meets_auc_threshold_on_held_out_tables(spark, medium_tables):
    source, replica = DEFAULTS.open_both(spark, medium_tables)
    predictions = failure_risk(source, replica.log, DEFAULTS.train_before).collect()
    failed, succeeded = (
        [row.risk for row in predictions if row.failed == label]
        for label in (True, False)
    )
    assert min(len(failed), len(succeeded)) >= 10
    assert (
        statistics.mean((a > b) + (a == b) / 2 for a in failed for b in succeeded)
        >= 0.8
    )


def test_duration_forecast_outperforms_constant_baseline(spark, medium_tables):
    source, replica = DEFAULTS.open_both(spark, medium_tables)
    predictions = duration_forecast(
        source, replica.log, DEFAULTS.train_before
    ).collect()
    median = statistics.median(row.actual_ms for row in predictions)
    model_error = sum(
        abs(math.log(row.predicted_ms / row.actual_ms)) for row in predictions
    )
    baseline_error = sum(abs(math.log(median / row.actual_ms)) for row in predictions)
    assert len(predictions) >= 50 and model_error <= 0.6 * baseline_error


@pytest.mark.parametrize("forecast", [failure_risk, duration_forecast])
def test_held_out_labels_do_not_leak_into_forecasts(spark, medium_tables, forecast):
    source, replica = DEFAULTS.open_both(spark, medium_tables)
    logs = replica.log, with_other_outcomes_for_new_tables(source, replica.log)
    results = (forecast(source, log, DEFAULTS.train_before).collect() for log in logs)
    original, modified = ({row[:2]: row[3] for row in rows} for rows in results)
    assert {table: modified[table] for table in original} == pytest.approx(original)


@pytest.mark.parametrize(
    "train_before",
    [DEFAULTS.train_before, datetime(2000, 1, 1)],
    ids=["trained", "untrained"],
)
@pytest.mark.filterwarnings("ignore:.*is a guess")
def test_forecasts_handle_missing_values_and_missing_history(
    spark, awkward_tables, train_before
):
    source, replica = DEFAULTS.open_both(spark, awkward_tables)
    log = replica.log
    risks = [row.risk for row in failure_risk(source, log, train_before).collect()]
    durations = [
        row.predicted_ms
        for row in duration_forecast(source, log, train_before).collect()
    ]
    assert risks and all(0 <= risk <= 1 for risk in risks)
    assert durations and all(0 < duration < math.inf for duration in durations)


def test_recovery_estimate_is_within_tolerance_for_held_out_schemas(
    spark, medium_tables
):
    source, replica = DEFAULTS.open_both(spark, medium_tables)
    holdout = crc32("table_schema") % 2 == 0
    estimate = recovery_estimate(source, replica.log.filter(~holdout)).filter(holdout)
    assert estimate.filter("is_guess").isEmpty()
    failures, total_ms, n_tables = estimate.agg(
        *map(F.sum, ["expected_failures", "expected_ms", "n_tables"])
    ).first()

    log_rows = (
        replica.log.filter(holdout & (col("statement_type") == "CREATE_TABLE"))
        .orderBy("started_at")
        .collect()
    )
    failed = {
        (row.table_schema, row.table_name): row.error is not None
        for row in log_rows
        if row.attempt == 0
    }
    durations = [
        row.duration_ms for row in log_rows if row.error is None and row.duration_ms
    ]
    assert n_tables == restorable_tables(source).filter(holdout).count()
    assert failures / n_tables == pytest.approx(
        statistics.mean(failed.values()), abs=0.1
    )
    assert total_ms / n_tables == pytest.approx(statistics.mean(durations), rel=0.25)


def test_recovery_estimate_without_history_warns_and_sets_is_guess(spark, small_tables):
    source, replica = DEFAULTS.open_both(spark, small_tables)
    with pytest.warns(InsufficientTrainingDataWarning) as caught_warnings:
        estimate = recovery_estimate(source, replica.log.limit(0))
    assert (
        sum(
            warning.category is InsufficientTrainingDataWarning
            for warning in caught_warnings
        )
        == 2
    )
    assert {row.is_guess for row in estimate.collect()} == {True}


@pytest.mark.filterwarnings("ignore:.*is a guess")
def test_recovery_estimate_is_empty_for_empty_catalog(spark, empty_tables):
    source, replica = DEFAULTS.open_both(spark, empty_tables)
    assert recovery_estimate(source, replica.log).isEmpty()
