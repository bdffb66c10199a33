import random
import re
from collections import Counter

import duckdb
import pytest

from snapdiff.llm import queries, sql
from snapdiff.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_by_repr,
    frame,
    random_text,
    with_clashing_columns,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a", "b", "é#", "<", " ", " ", "\n", "\r\n", "\t"]
    rows = [*EDGE_CASE_ROWS, (9, random_text(0, 60_000))]
    rows += [
        (100 + n, "".join(rng.choices(parts, k=rng.randrange(400)))) for n in range(150)
    ]
    actual = (
        score_quality(frame(spark, rows)).select("doc_id", *COUNT_COLUMNS).collect()
    )
    assert sort_by_repr(actual) == sort_by_repr(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )


def test_expectation_maximisation_recovers_accuracies():
    rng = random.Random(2)
    good_accuracies = (0.95, 0.9, 0.8, 0.97, 0.7)
    bad_accuracies = (0.8, 0.6, 0.9, 0.5, 0.7)

    def sample_votes(is_good):
        label, accuracies = (
            (GOOD, good_accuracies) if is_good else (BAD, bad_accuracies)
        )
        return tuple(
            ABSTAIN if rng.random() < 0.2 else label if rng.random() < p else -label
            for p in accuracies
        )

    model = fit_label_model(
        Counter(sample_votes(rng.random() < 0.7) for _ in range(40_000)), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good + model.right_on_bad == pytest.approx(
        good_accuracies + bad_accuracies, abs=0.03
    )


def test_drops_corrupted_docs_but_keeps_docs_failing_one_rule(spark):
    clean = [random_text(seed, 200) for seed in range(200)]
    # Deliberately corrupted synthetic texts.
    corrupted = [
        text.replace(" ", noise) for text in clean[:20] for noise in ("### ", " | ")
    ]
    uppercase = [text.upper() for text in clean[:30]]
    docs_df = with_clashing_columns(
        frame(
            spark, list(enumerate([*clean, *uppercase, *corrupted, None, "too short"]))
        )
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(230))


def test_filter_is_noop_on_clean_or_empty_corpus(spark):
    assert (
        filter_by_quality(
            frame(
                spark, [(seed, random_text(seed, 60 + 9 * seed)) for seed in range(100)]
            )
        ).count()
        == 100
    )
    assert filter_by_quality(frame(spark, [])).count() == 0


def test_query_matches_reference_sql_and_labels(spark, medium_tables):
    scored_df = queries.quality_rules(spark, medium_tables)
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_tables}/documents.parquet").create_view(
        "documents"
    )
    assert sort_by_repr(
        scored_df.select("doc_id", *COUNT_COLUMNS).collect()
    ) == sort_by_repr(connection.sql(sql.QUALITY_COUNTS_SQL).fetchall())
    labels_df = queries.table(spark, medium_tables, "labels").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    labelled_df = scored_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert labelled_df.selectExpr("avg(int(kept = is_good))").first()[0] > 0.98
