"""Test the block-wise ordering operators and the set similarity join against brute-force results."""

import itertools
import math
import random
from fractions import Fraction

import pytest

from snapdiff.operators.ordering import exact_percentile, runs
from snapdiff.operators.similarity import similar_sets
from tests.support import bag, frame, spark_settings


@pytest.mark.parametrize("blocks", [1, 7, 150])
def test_runs_are_independent_of_partition_boundaries(spark, blocks):
    rng = random.Random(3)
    series_by_key = {
        "busy": rng.choices("ab", k=120),
        "steady": "a" * 70 + "b" + "a" * 50,
        "constant": "c" * 40,
        "single": "a",
    }
    rows = [
        (key, time, value)
        for key, series in series_by_key.items()
        for time, value in enumerate(series)
    ]
    expected = []
    for key, series in series_by_key.items():
        groups = [
            list(group)
            for _, group in itertools.groupby(enumerate(series), lambda item: item[1])
        ]
        for run_number, (group, next_group) in enumerate(
            itertools.zip_longest(groups, groups[1:]), start=1
        ):
            expected.append(
                (
                    key,
                    *group[0],
                    run_number,
                    len(group),
                    next_group and (next_group[0][0],),
                )
            )
    rng.shuffle(rows)
    settings = {
        "spark.sql.shuffle.partitions": blocks,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with spark_settings(spark, settings):
        result_df = runs(
            frame(spark, "key string, time int, value string", rows),
            ["key"],
            ["time"],
            "value",
        )
    assert bag(result_df) == bag(expected)


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentile(spark, percent):
    rng = random.Random(5)
    sizes = (1, 19, 20, 21, 400)
    groups = {
        size: [rng.choice([0, 7, rng.randrange(-(10**6), 10**6)]) for _ in range(size)]
        for size in sizes
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    result_df = exact_percentile(
        frame(spark, "key int, value bigint", rows), ["key"], "value", percent, "p"
    )
    expected = {
        size: sorted(groups[size])[math.ceil(Fraction(size * percent, 100)) - 1]
        for size in sizes
    }
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(9)
    templates = [set(rng.sample(range(60), size)) for size in (1, 4, 5, 9, 10, 40)]

    def make_variant():
        sampled_members = {
            member for member in rng.choice(templates) if rng.random() < 0.9
        }
        return sampled_members | set(rng.sample(range(60), rng.randrange(2)))

    left = [make_variant() for _ in range(70)]
    right = [make_variant() for _ in range(70)]
    expected = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.product(enumerate(left), enumerate(right))
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(threshold)
    ]
    rows_per_side = (
        [(n, member) for n, members in enumerate(side) for member in members]
        for side in (left, right)
    )
    input_dfs = (frame(spark, "id int, member int", rows) for rows in rows_per_side)
    assert expected and bag(similar_sets(*input_dfs, float(threshold))) == bag(expected)
