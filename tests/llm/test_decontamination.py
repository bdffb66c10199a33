import math
import random
from collections import Counter

import pytest

from snapdiff.llm.decontamination import (
    FULL_WEIGHT,
    MatchConfig,
    drop_contaminated,
    find_contamination,
    join_within_hamming_radius,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_by_repr,
    frame,
    random_words,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def shingles(words):
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def best_similarity(doc_words, item_words, item_frequency):
    """Return the maximum weighted Jaccard similarity over all item-length windows, including partial trailing ones."""

    def sum_weights(counts):
        return sum(
            n * round(FULL_WEIGHT / (1 + math.log(item_frequency[shingle] or 1)))
            for shingle, n in counts.items()
        )

    item_shingles = Counter(shingles(item_words))
    window_size = len(item_words) - 4
    padded = shingles(doc_words) + [None] * window_size
    windows = (
        Counter(padded[start : start + window_size]) for start in range(len(doc_words))
    )
    return max(
        sum_weights(window & item_shingles) / sum_weights(window | item_shingles)
        for window in windows
    )


def test_join_returns_all_fingerprints_within_hamming_radius(spark):
    rng = random.Random(1)
    items = [
        (item_id, 7 + item_id % 2, rng.getrandbits(64) - 2**63) for item_id in range(20)
    ]
    windows = [
        (
            window_id,
            7,
            rng.choice(items)[2]
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(10, 18))),
        )
        for window_id in range(600)
    ]
    matches_df = join_within_hamming_radius(
        frame(spark, windows, "number long, length int, fingerprint long"),
        frame(spark, items, "item long, length int, item_fingerprint long"),
        MatchConfig(),
    )
    expected = [
        (window_id, item_id)
        for window_id, length, fingerprint in windows
        for item_id, item_length, item_fingerprint in items
        if length == item_length
        and ((fingerprint ^ item_fingerprint) % 2**64).bit_count() <= 14
    ]
    assert expected and sort_by_repr(
        matches_df.select("number", "item").collect()
    ) == sort_by_repr(expected)


def test_find_contamination_matches_brute_force(spark):
    rng = random.Random(2)
    template = random_words("template", 9)
    items = [
        template * (i % 2) + random_words(i, size)
        for i, size in enumerate([5, 12, 30, 55, 80, 120])
    ]
    items.append(random_words("refrain", 8) * 6)
    docs = []
    for i in range(90):
        mutated_item = list(rng.choice(items))[rng.choice((0, 0, 1, 3)) :]
        for _ in range(rng.choice((0, 1, 1, 2))):
            pos = rng.randrange(len(mutated_item))
            mutated_item[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        docs.append(
            random_words(100 + i, rng.choice((0, 40)))
            + mutated_item
            + rng.choice(([], template, items[2]))
        )
    item_frequency = Counter(
        shingle for item in items for shingle in set(shingles(item))
    )
    scores = {
        (doc_id, item_id): best_similarity(words, item, item_frequency)
        for doc_id, words in enumerate(docs)
        for item_id, item in enumerate(items)
        if set(shingles(words)) & set(shingles(item))
    }
    input_dfs = [
        frame(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
        for texts in (docs, items)
    ]
    matches = find_contamination(
        input_dfs[0], input_dfs[1].toDF("item_id", "text")
    ).collect()
    expected = {pair: score for pair, score in scores.items() if score >= 0.8}
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(expected)
    assert sum(score < 1 for score in expected.values()) > 10
    assert all(
        docs[r.doc_id][r.start_word : r.end_word] == items[r.item_id]
        for r in matches
        if r.similarity == 1
    )


def test_ignores_formatting_and_preserves_edge_case_rows(spark):
    question = "Which river runs through the old town of Nowhere?"
    benchmark_df = frame(
        spark,
        [(1, question), (1, question), (None, question), (2, None), (3, "Two Words")],
        ITEM_SCHEMA,
    )
    contaminated_rows = [
        (7, "So: WHICH river | runs\nthrough the old town, of nowhere"),
        (None, f"{question} " * 3000),
    ]
    docs_df = with_clashing_columns(
        frame(spark, [*EDGE_CASE_ROWS, *contaminated_rows, contaminated_rows[0]])
    )
    matches_df = find_contamination(docs_df, benchmark_df).select(
        "doc_id", "item_id", "start_word", "end_word"
    )
    assert sort_by_repr(matches_df.collect()) == sort_by_repr(
        [(7, 1, 1, 10), (7, None, 1, 10), (None, 1, 0, 9), (None, None, 0, 9)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sort_by_repr(clean_df.select("doc_id", "text").collect()) == sort_by_repr(
        EDGE_CASE_ROWS
    )


def test_detects_long_item_line_as_partial_match(spark):
    long_line, short_line, other_line = (
        " ".join(random_words(seed, size)) for seed, size in enumerate([13, 12, 30])
    )
    item = f"{long_line}\n{short_line}\n{other_line}"
    docs_df = frame(
        spark,
        [(1, f"so {item}"), (2, f"so {long_line}\nand then"), (3, f"so {short_line}")],
    )
    matches_df = find_contamination(
        docs_df, frame(spark, [(9, item)], ITEM_SCHEMA)
    ).select("doc_id", "is_whole", "start_word", "end_word")
    assert sort_by_repr(matches_df.collect()) == [(1, True, 1, 56), (2, False, 1, 14)]


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_contamination(
            frame(spark, EDGE_CASE_ROWS), frame(spark, [], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            frame(spark, []), frame(spark, [(1, "a b c d e f")], ITEM_SCHEMA)
        ).count()
        == 0
    )
