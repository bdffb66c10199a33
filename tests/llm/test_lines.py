import random

import pytest

from snapdiff.llm import lines as line_dedup
from snapdiff.llm.lines import drop_repeated_lines, repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_by_repr,
    frame,
    random_words,
    with_clashing_columns,
)


def jaccard(left, right):
    return len(left & right) / len(left | right)


def make_near_duplicate_line_docs(seed):
    """Generate documents by mutating base lines of varying length, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    line_lengths = [1, 2, 5, 5, 9, 10, 24, 400]
    base_lines = [
        random_words(i, length, vocabulary=max(60, 3 * length))
        for i, length in enumerate(line_lengths)
    ]

    def make_line():
        words = list(rng.choice(base_lines))
        for _ in range(rng.randrange(2 + len(words) // 4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = [
                f"w{rng.randrange(90)}"
            ] * rng.randrange(2)
        return " ".join(words)

    return [
        (doc_id, "\n".join(make_line() for _ in range(6)))
        for doc_id in rng.sample(range(-50, 500), 130)
    ]


@pytest.mark.parametrize(
    ("threshold", "cell_size"),
    [(0.8, 1024), (0.8, 5), (0.5, 30), (1.0, 1024), (0.8, 1)],
)
def test_repeated_lines_matches_brute_force(spark, threshold, cell_size):
    rows = make_near_duplicate_line_docs(cell_size)
    lines = {
        (doc_id, line_no): line
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    word_sets = {key: set(line.split()) for key, line in lines.items() if line}
    expected = [
        key
        for key in word_sets
        if any(
            other < key and jaccard(word_sets[key], word_sets[other]) >= threshold
            for other in word_sets
        )
    ]
    duplicates = repeated_lines(frame(spark, rows), threshold, cell_size).collect()
    assert sorted((row.doc_id, row.line_no) for row in duplicates) == sorted(expected)
    for row in duplicates:
        line, source = (row.doc_id, row.line_no), (
            row.source_doc_id,
            row.source_line_no,
        )
        assert (
            source < line
            and row.similarity
            == jaccard(word_sets[line], word_sets[source])
            >= threshold
        )


@pytest.mark.parametrize(("own_words", "removed"), [(1, 2999), (2, 0)])
def test_template_variants_avoid_all_pairs_comparison(
    spark, monkeypatch, own_words, removed
):
    def counted_spy(df, label, **kwargs):
        result_df, count = original_counted(df, label, **kwargs)
        row_counts.append(count)
        return result_df, count

    row_counts = []
    original_counted = line_dedup.counted
    monkeypatch.setattr(line_dedup, "counted", counted_spy)
    rows = [
        (
            n,
            " ".join(
                [*"abcdefghij"[own_words:], *(f"{n}-{k}" for k in range(own_words))]
            ),
        )
        for n in range(3000)
    ]
    assert repeated_lines(frame(spark, rows), cell_size=16).count() == removed
    assert max(row_counts) < 20 * len(rows)


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of postings shuffled in each batch of each candidate generation pass."""

    def candidates_spy(blocks_df, *args):
        posting_counts.append(sum(block.n_postings for block in blocks_df.collect()))
        return original_candidates(blocks_df, *args)

    posting_counts = []
    original_candidates = line_dedup._candidates
    monkeypatch.setattr(line_dedup, "_candidates", candidates_spy)
    return posting_counts


@pytest.mark.parametrize(
    ("n_lines", "n_words", "vocabulary"), [(2000, 30, 600), (150, 400, 3000)]
)
def test_dissimilar_lines_without_rare_words_need_one_candidate_pass(
    spark, meetings, n_lines, n_words, vocabulary
):
    rows = [(n, " ".join(random_words(n, n_words, vocabulary))) for n in range(n_lines)]
    duplicates = repeated_lines(
        frame(spark, [*rows, (n_lines, f"{rows[-1][1]} more")]), cell_size=16
    ).collect()
    assert [(row.doc_id, row.source_doc_id) for row in duplicates] == [
        (n_lines, n_lines - 1)
    ]
    assert len(meetings) == 1


def test_large_index_is_shuffled_in_batches(spark, monkeypatch, meetings):
    monkeypatch.setattr(line_dedup, "_POSTINGS_PER_WAVE", 100)
    rows = [(n, " ".join([*random_words(n % 200, 30), f"own{n}"])) for n in range(400)]
    duplicates = repeated_lines(frame(spark, rows)).collect()
    assert sorted((row.doc_id, row.source_doc_id) for row in duplicates) == [
        (n + 200, n) for n in range(200)
    ]
    assert max(meetings) < sum(meetings) / 2


def test_index_shuffles_fewer_rows_than_input_lines(spark, monkeypatch):
    def candidates_spy(blocks_df, *args):
        shuffle_row_counts.append(blocks_df.count())
        return original_candidates(blocks_df, *args)

    shuffle_row_counts = []
    original_candidates = line_dedup._candidates
    monkeypatch.setattr(line_dedup, "_candidates", candidates_spy)
    rows = [
        (n, " ".join([*random_words(n % 4000, 50 if n % 10 else 200), f"own{n}"]))
        for n in range(4100)
    ]
    duplicates = repeated_lines(frame(spark, rows)).collect()
    assert sorted((row.doc_id, row.source_doc_id) for row in duplicates) == [
        (n + 4000, n) for n in range(100)
    ]
    assert 0 < sum(shuffle_row_counts) < len(rows)


def test_removes_only_duplicate_lines(spark):
    expected_text_by_row = {
        (10, "a b c d e\n\n e d c b a \n\nkept\r\na b c d"): "a b c d e\n\n\nkept\r",
        (11, "a b c x y\nwith two lines\n"): "a b c x y\n",
        (12, "kept"): "",
        (None, "one\nlast of all"): "last of all",
        (13, "again\n" * 30_000): "again\n",
    }
    docs_df = with_clashing_columns(
        frame(spark, [*expected_text_by_row, *EDGE_CASE_ROWS])
    )
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        *((doc_id, text) for (doc_id, _), text in expected_text_by_row.items()),
        *EDGE_CASE_ROWS,
    ]
    assert sort_by_repr(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sort_by_repr(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_corpus_without_words_is_unchanged(spark, rows):
    assert sort_by_repr(drop_repeated_lines(frame(spark, rows)).collect()) == rows
