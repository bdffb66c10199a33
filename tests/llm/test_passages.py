import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from snapdiff.files import exists
from snapdiff.llm import near_copies, passages, tables
from snapdiff.llm.alignment import Excerpts, align_pairs
from snapdiff.llm.compact_windows import (
    compact_windows,
    find_covered_ranges,
    local_minima,
    shingle_hashes,
)
from snapdiff.llm.near_copies import find_dense_spans
from snapdiff.llm.passages import (
    PassageSearch,
    align,
    align_texts,
    remove_passages,
    find_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_by_repr,
    frame,
    random_words,
    with_clashing_columns,
)


def build_reference_tree(values, left, right, width):
    if right - left + 1 < width:
        return []
    min_value = min(values[left : right + 1])
    centers = [pos for pos in range(left, right + 1) if values[pos] == min_value]
    gaps = zip([left - 1, *centers], [*centers, right + 1], strict=True)
    descendants = [
        node
        for before, after in gaps
        for node in build_reference_tree(values, before + 1, after - 1, width)
    ]
    return [
        (min_value, left, right, centers[0], centers[:2][-1], centers[-1]),
        *descendants,
    ]


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_compact_windows_match_cartesian_tree_nodes(texts, width):
    values = sum(texts, [])
    ends = np.cumsum([len(text) for text in texts]).tolist()
    trees = [
        build_reference_tree(values, end - len(text), end - 1, width)
        for text, end in zip(texts, ends, strict=True)
    ]
    actual = compact_windows(
        np.array(values, np.uint64), np.diff(ends, prepend=0), width
    )
    assert sorted(zip(*(column.tolist() for column in actual), strict=True)) == sorted(
        sum(trees, [])
    )


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 15), st.integers(1, 8))),
    st.integers(1, 3),
)
def test_covered_ranges_match_brute_force(spans, depth):
    group, start, length = np.array(spans, np.int64).reshape(-1, 3).T
    actual = list(
        zip(*find_covered_ranges(group, start, start + length, depth), strict=True)
    )
    counts = Counter(
        (key, pos) for key, first, size in spans for pos in range(first, first + size)
    )
    assert [
        (key, pos) for key, first, stop in actual for pos in range(first, stop)
    ] == sorted(position for position, count in counts.items() if count >= depth)
    assert all(counts[key, stop] < depth for key, _, stop in actual)


def shingles(words, width=5):
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def collect_passages(spark, docs):
    return find_repeated_passages(
        frame(spark, [(n, " ".join(words)) for n, words in enumerate(docs)])
    ).collect()


def test_passages_cover_all_long_duplicates_and_have_earlier_sources(spark):
    rng = random.Random(4)
    shared = [random_words(f"shared{i}", 130) for i in range(4)]

    def sample_fragment():
        start = rng.randrange(80)
        return rng.choice(shared)[start : start + rng.choice((20, 44, 49, 50, 51, 90))]

    docs = [
        sum(
            (
                random_words(f"{n}-{part}", rng.choice((0, 3, 70))) + sample_fragment()
                for part in range(3)
            ),
            [],
        )
        for n in range(80)
    ]
    docs += [["ha", "ho"] * 200, random_words("clean", 3000)]
    removed = set()
    for row in collect_passages(spark, docs):
        target = set(shingles(docs[row.doc_id][row.start_word : row.end_word]))
        source = set(
            shingles(
                docs[row.source_doc_id][row.source_start_word : row.source_end_word]
            )
        )
        assert (row.source_doc_id, row.source_start_word) < (row.doc_id, row.start_word)
        assert row.end_word - row.start_word >= 50
        assert (
            target <= source
            if row.similarity == 1
            else row.similarity == len(target & source) / len(target | source) >= 0.8
        )
        removed |= {
            (row.doc_id, pos) for pos in range(row.start_word, row.end_word - 49)
        }
    sequences = [
        (n, pos, words)
        for n, doc in enumerate(docs)
        for pos, words in enumerate(shingles(doc, 50))
    ]
    assert (
        max(
            Counter(
                words for n, pos, words in sequences if (n, pos) not in removed
            ).values()
        )
        == 1
    )


def test_finds_full_span_of_near_duplicates(spark):
    originals = [random_words(seed, 160) for seed in range(40)]
    copies = [
        random_words(f"lead{n}", n) + words[:45] + ["new"] + words[45:88] + words[89:]
        for n, words in enumerate(originals)
    ]
    actual = collect_passages(spark, originals + copies)
    assert sorted(
        (r.doc_id, r.source_doc_id, r.start_word, r.end_word) for r in actual
    ) == [(40 + n, n, n, n + 160) for n in range(40)]


def test_earlier_partial_matches_do_not_mask_duplicate_passage(spark):
    passage = random_words("passage", 52)
    fragments = passage[:30] + random_words("filler", 200) + passage[22:]
    actual = collect_passages(
        spark,
        [
            fragments,
            passage[1:51][:49],
            random_words(1, 9) + passage,
            passage + random_words(2, 9),
        ],
    )
    assert [(r.doc_id, r.source_doc_id, r.start_word, r.end_word) for r in actual] == [
        (3, 2, 0, 52)
    ]


@given(st.sets(st.integers(0, 40)), st.integers(1, 12))
def test_dense_spans_match_brute_force(position_set, min_length):
    positions = sorted(position_set)
    candidates = [
        (range(a, b + 1), j - i + 1)
        for i, a in enumerate(positions)
        for j, b in enumerate(positions)
    ]
    expected = {
        pos
        for span, count in candidates
        if len(span) >= min_length and 5 * count >= 4 * len(span)
        for pos in span
    }
    actual = map(
        range, *find_dense_spans(np.array(positions, np.int32), min_length, 0.8)
    )
    assert [pos for span in actual for pos in span] == sorted(expected)


@given(st.dictionaries(st.integers(0, 40), st.booleans()), st.integers(1, 12))
def test_uncounted_positions_affect_span_length_but_not_density(is_counted, min_length):
    positions, expected = sorted(is_counted), set()
    for span in (range(a, b + 1) for a in positions for b in positions):
        flag_counts = Counter(map(is_counted.get, span))
        expected |= (
            set(span)
            if len(span) >= min_length and flag_counts[True] >= 4 * flag_counts[None]
            else set()
        )
    counted_mask = np.array([is_counted[pos] for pos in positions], bool)
    actual = map(
        range,
        *find_dense_spans(np.array(positions, np.int32), min_length, 0.8, counted_mask),
    )
    assert [pos for span in actual for pos in span] == sorted(expected)


def test_repeated_source_shingles_do_not_slow_alignment():
    def time_alignment(source):
        start_time = time.process_time()
        assert (
            align(target, source, len(source), PassageSearch(min_words=len(target) + 5))
            == []
        )
        return time.process_time() - start_time

    target = np.arange(100_000, dtype=np.uint64) % 2
    assert time_alignment(np.zeros_like(target)) < 5 * time_alignment(
        2 * np.arange(len(target), dtype=np.uint64)
    )


@given(st.lists(st.integers(0, 12), max_size=40), st.integers(1, 12))
def test_local_minima_match_brute_force(values, length):
    windows = [
        range(start, start + length) for start in range(len(values) - length + 1)
    ]
    expected = {
        pos
        for span in windows
        for pos in span
        if values[pos] == min(values[span.start : span.stop])
    }
    assert local_minima(np.array(values, np.uint64), length).tolist() == sorted(
        expected
    )


def test_shared_source_is_hashed_once(monkeypatch):
    def hash_spy(texts, width):
        hashed.extend(texts.to_pylist())
        return shingle_hashes(texts, width)

    hashed, source = [], random_words("source", 300)
    monkeypatch.setattr(passages, "shingle_hashes", hash_spy)
    copies = [" ".join(source[n : 2 * n + 50]) for n in range(100)]
    actual = align_texts(
        pa.array(copies),
        pa.array([" ".join(source)] * 100),
        pa.array([300] * 100),
        PassageSearch(),
    )
    assert list(actual) == [[(0, n + 46, n, 2 * n + 46, 1.0)] for n in range(100)]
    assert sorted(hashed) == sorted([*copies, " ".join(source)])


@given(st.integers(0, 10**6), st.integers(5, 16), st.sampled_from((0.5, 0.8, 1.0)))
def test_batch_alignment_matches_per_pair_alignment(seed, min_words, min_similarity):
    def make_variant():
        text = list(range(rng.randrange(10), rng.randrange(60)))
        for _ in range(rng.randrange(6)):
            pos, size = rng.randrange(60), rng.randrange(8)
            fragment, text[pos : pos + size] = text[pos : pos + size], rng.sample(
                range(100, 999), rng.randrange(3)
            )
            text += fragment * rng.choice((0, 0, 1, 1, 3))
        return text

    rng = random.Random(seed)
    search = PassageSearch(min_words=min_words, min_similarity=min_similarity)
    texts = [np.array(make_variant(), np.uint64) for _ in range(6)]
    masks = [np.array([rng.random() < 0.1 for _ in text], bool) for text in texts]
    pairs = [
        (target, source, rng.choice((-1, 2, 999, 999)))
        for target in range(6)
        for source in range(6)
    ]
    expected = [
        (pair_index, *match)
        for pair_index, (target, source, max_shift) in enumerate(pairs)
        for match in align(texts[target], texts[source], max_shift, search)
        if masks[target][match[0] : match[1]].any()
    ]
    excerpts = Excerpts(np.concatenate(texts), np.array([len(text) for text in texts]))
    assert (
        align_pairs(
            excerpts,
            *np.array(pairs).T,
            search.min_shingles,
            min_similarity,
            np.hstack(masks),
        ).tolist()
        == expected
    )


def test_many_variants_do_not_materialize_a_row_per_window_or_word(spark, monkeypatch):
    def write_spy(df, folder):
        written.append(original_write(df, folder))
        return written[-1]

    # Synthetic variants with too many edits to match, followed by the original passage and one near-duplicate.
    passage = random_words("varied", 300)
    original_write = tables._write
    written = []
    variants = [
        [
            f"v{n}-{pos}" if (pos + n) % 14 == 0 else word
            for pos, word in enumerate(passage)
        ]
        for n in range(300)
    ]
    monkeypatch.setattr(tables, "_write", write_spy)
    actual = collect_passages(
        spark, [*variants, passage, [*passage[:150], "new", *passage[151:]]]
    )
    # The spans on both sides of the changed word are long enough to be found as exact matches.
    expected = [(301, 300, 0, 150), (301, 300, 151, 300)]
    assert (
        sorted((r.doc_id, r.source_doc_id, r.start_word, r.end_word) for r in actual)
        == expected
    )
    assert max(count for _, count in written) < 10 * len(variants)


def test_excerpts_split_words_on_ascii_whitespace(spark):
    rows = [(1, " a\tb\x0b\x0c\r\nc\xa0d  \x1c漢 "), (2, ""), (3, " \n"), (4, "x y")]
    texts_df = frame(spark, rows).selectExpr("*", "doc_id AS place", "0L AS text_hash")
    expected = {(1, 0, 2): "a b", (1, 2, 9): "c\xa0d \x1c漢", (4, 1, 2): "y"}
    expected |= {(1, 7, 9): "", (2, 0, 3): "", (3, 0, 3): ""}
    actual = passages._extract_excerpts(
        texts_df, frame(spark, list(expected), "place long, start int, stop int")
    ).collect()
    assert sorted(
        ((row.place, row.start, row.stop), row.text) for row in actual
    ) == sorted(expected.items())


def test_near_duplicates_preceded_by_variants_match_brute_force(spark):
    def replace_words(words, positions, tag):
        return [
            f"{tag}-{pos}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    # Each synthetic passage follows variants below the similarity threshold and precedes a copy with one word changed.
    docs = []
    for i, n_variants in enumerate([1] * 20 + [3] * 5 + [60] * 3):
        passage = random_words(f"hidden{i}", 80)
        docs += [
            replace_words(passage, (12, 30, 49, 67), f"variant{n}")
            for n in range(n_variants)
        ]
        docs += [passage, replace_words(passage, (40,), "copy")]
    shingle_sets = [set(shingles(words)) for words in docs]
    pairs = [
        (n, m, len(a & b) / len(a | b))
        for n, a in enumerate(shingle_sets)
        for m, b in enumerate(shingle_sets[:n])
    ]
    expected = [
        (n, m, 0, 80, similarity) for n, m, similarity in pairs if similarity >= 0.8
    ]
    actual = [
        (r.doc_id, r.source_doc_id, r.start_word, r.end_word, r.similarity)
        for r in collect_passages(spark, docs)
    ]
    assert len(expected) == 28 and sorted(actual) == expected


def test_finds_source_when_all_its_shingles_are_frequent(spark):
    # Synthetic variants with too many edits to match. Together they contain every shingle many times.
    passage = random_words("crowded", 80)
    variants = [
        [
            f"v{n}-{pos}" if (pos + n) % 14 == 0 else word
            for pos, word in enumerate(passage)
        ]
        for n in range(150)
    ]
    actual = collect_passages(
        spark, [*variants, passage, [*passage[:40], "new", *passage[41:]]]
    )
    assert [(r.doc_id, r.source_doc_id, r.start_word, r.end_word) for r in actual] == [
        (151, 150, 0, 80)
    ]


def test_finds_source_of_partially_matched_copy_with_common_suffix(spark):
    # Many synthetic documents share a suffix, but only one candidate source has it after the passage.
    passage = random_words("opening", 60)
    suffix = random_words("ending", 44)
    others = [
        random_words(f"other{n}", 30) + suffix + random_words(f"tail{n // 2}", 3)
        for n in range(600)
    ]
    actual = collect_passages(
        spark,
        [passage, *others, [*passage, "old", *suffix], [*passage, "new", *suffix]],
    )
    assert (602, 601, 0, 105) in [
        (r.doc_id, r.source_doc_id, r.start_word, r.end_word) for r in actual
    ]


def make_filled_form(name, form_id):
    """Fill two fields of a synthetic form. Jaccard similarity is 0.79 to other filled forms and 0.81 to the blank one."""
    words = random_words(name, 88)
    return [
        *words[:43],
        f"{name}-a{form_id}",
        *words[43:47],
        f"{name}-b{form_id}",
        *words[47:],
    ]


def test_prunes_dissimilar_variant_pairs_but_finds_shorter_source(spark, monkeypatch):
    def lookup_spy(df, lookup_df, keys, how):
        if keys == ["excerpt"]:
            row_counts.append(df.count())
        return original_lookup(df, lookup_df, keys, how)

    original_lookup = near_copies.lookup
    row_counts = []
    monkeypatch.setattr(near_copies, "lookup", lookup_spy)
    docs = [
        random_words(f"lead{n}", n % 7) + make_filled_form("form", n)
        for n in range(1500)
    ]
    docs[1400] = random_words("form", 88)
    actual = sorted(
        (r.doc_id, r.source_doc_id, r.similarity) for r in collect_passages(spark, docs)
    )
    assert actual[1:] == [(n, 1400, 76 / 94) for n in range(1401, 1500)]
    assert actual[0][::2] == (1400, 76 / 94)
    assert 0 < sum(row_counts) < 4 * len(docs)


def test_cell_receives_only_candidates_preceding_a_querying_core(spark):
    postings_df = spark.range(20).selectExpr(
        "id AS excerpt", "16L AS astray", "id % 2 AS list", "10L AS holders"
    )
    rows = [(0, 2, [0]), (0, 6, [0]), (0, 3, [1]), (1, 5, [1])]
    queries_df = frame(spark, rows, "cell long, excerpt long, lists array<long>")
    queries_df = queries_df.selectExpr("*", "16L AS astray", "false AS skips")
    sources = (
        near_copies._MatchRound(0, 5, 46, 0.8)
        .sources(queries_df, postings_df)
        .collect()
    )
    assert sorted((row.cell, row.excerpt) for row in sources) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 4),
        (1, 1),
        (1, 3),
    ]


def test_near_duplicates_among_aligned_and_shifted_variants_match_brute_force(spark):
    def make_variant(variant_id):
        words = random_words("varied form", 80)
        for pos in (rng.choice((43, 44, 45)), rng.choice((36, 39, 40))):
            words[pos : pos + rng.choice((0, 1, 1, 1))] = [
                f"v{variant_id}-{pos}"
            ] * rng.choice((0, *[1] * 18, 2))
        return words

    # Synthetic variants of one text, with words replaced, inserted or deleted so that many pairs are near the threshold.
    rng, search = random.Random(7), PassageSearch()
    docs = [make_variant(variant_id) for variant_id in range(400)]
    hashes = [shingle_hashes(pa.array([" ".join(words)]), 5)[0] for words in docs]
    expected = {
        n
        for n, target in enumerate(hashes)
        if any(align(target, source, len(source), search) for source in hashes[:n])
    }
    rows = [(n, n, n, 0, 0, " ".join(words)) for n, words in enumerate(docs)]
    cores_df = frame(
        spark,
        rows,
        "excerpt long, place long, doc_id long, text_hash long, start int, text string",
    )
    match_dfs = near_copies.match_cores(
        cores_df, frame(spark, [], near_copies._MATCH), 5, search.min_shingles, 0.8
    )
    assert 50 < len(expected) < 350
    assert {
        row.doc_id for match_df in match_dfs for row in match_df.collect()
    } == expected


def test_cells_are_full_regardless_of_input_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    queries_df = session.range(600).selectExpr(
        "id AS excerpt", "id div 100 AS anchor", "false AS skips"
    )
    cells_df, count = near_copies._assign_cells(queries_df)
    assert count == 600
    assert [row.cell for row in cells_df.orderBy("excerpt").collect()] == [
        n // 256 for n in range(600)
    ]


def test_full_window_table_is_deleted_before_grouping_shared_windows(
    spark, monkeypatch
):
    def write_spy(df, folder):
        folders.append(folder)
        return original_write(df, folder)

    original_write, folders = tables._write, []
    monkeypatch.setattr(tables, "_write", write_spy)
    texts_df = frame(
        spark, [(n, " ".join(random_words(n % 9, 200))) for n in range(10)]
    ).selectExpr("*", "doc_id AS place")
    shared_df = passages._find_shared_windows(texts_df, PassageSearch())
    assert [
        spark.read.parquet(folder).columns
        for folder in folders
        if exists(spark, folder)
    ] == [["place", "windows"]]
    assert sorted(row.place for row in shared_df.collect()) == [0, 9]


def test_remove_passages_keeps_first_occurrences_and_edge_case_rows(spark):
    passage = " ".join(random_words(5, 60))
    rows = [*EDGE_CASE_ROWS, (20, passage), (20, passage)]
    docs_df = with_clashing_columns(
        frame(spark, [*rows, (21, f" Before.\n{passage}\n\nAfter. "), (None, passage)])
    )
    deduplicated_df = remove_passages(docs_df, find_repeated_passages(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert sort_by_repr(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sort_by_repr([*rows, (21, " Before.\nAfter. "), (None, "")])
    assert find_repeated_passages(frame(spark, [])).count() == 0
