"""Remove lines that are near-duplicates of an earlier line in the corpus, using an exact set-similarity join.

Each line is treated as a set of words. With words in a global order, rarest first, two similar lines must share a
word in their prefixes, so only the prefix is indexed (PPJoin; Xiao, Wang, Lin and Yu, 2008). Candidate pairs that
share a word are pruned by length, position and bitmap filters. None of these filters produces false negatives, and
the remaining pairs are verified by computing the Jaccard similarity of their words.

One earlier match is enough to remove a line, so the full set of pairs is never materialized. In the first round,
each line verifies only its closest candidate. Long posting lists are scanned in chunks within a task, stopping early
once candidates are found; a list is split only if it is too large for one task. This resolves nearly all lines,
including large near-duplicate clusters. Unmatched lines that may have missed a candidate are retried until none
remain. Large rounds are partitioned by word into sequential waves, so only part of the index is on disk at a time.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from snapdiff.llm.arrays import mark_group_starts, slice_by_weight, ranges
from snapdiff.llm.documents import (
    DOC_KEY,
    apply_text_edits,
    select_keyed_texts,
    place,
    words,
)
from snapdiff.llm.line_postings import (
    ANSWERS,
    ASKS,
    pack_posting_blocks,
    build_prefix_blocks,
    unpack_posting_blocks,
)
from snapdiff.llm.line_sets import ceil_fraction, summarize_lines
from snapdiff.llm.tables import (
    counted,
    outcome,
    saved,
    materialize_scan,
    prepare_small_join_side,
    use_small_batches,
)
from snapdiff.operators.combine import union_all
from snapdiff.operators.joins import lookup
from snapdiff.session import full_parallelism

_POSTINGS_PER_TASK = 250_000
# Enough buckets to hash evenly across tasks, but few enough that each packs many postings into one shuffled row.
_BUCKETS_PER_TASK = 16
_PAIRS_AT_ONCE = 1 << 16
_MORE_TRIES = 256
# Posting lists of up to this many cells are not split. By default, this is an eighth of a task.
_CELLS_PER_LIST = 32
# Each wave scans all sets, so the wave count is capped. Later rounds have wider rows and replicate them.
_POSTINGS_PER_WAVE = 16_000_000
_FIRST_WAVES, _LATER_WAVES = 3, 16
# Up to this width, a grid replicates a line fewer times than indexing it by each subsequent word would.
_WIDEST_GRID = 8
# A line is keyed by its document's `place` and a `slot`, which packs part of the text hash and the line number.
_LINE = ["place", "slot"]
_SET = ["set_hash", "size", "bitmap_low", "bitmap_high"]
_POSTING = [*_LINE, *_SET[1:], "wide_bitmap", "position"]
_CANDIDATES = "place long, slot long, source_place long, source_slot long"


def _generate_candidate_pairs(
    postings: dict[str, np.ndarray],
    wide_bitmaps: np.ndarray,
    threshold: Fraction,
    cell_size: int,
    tries: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each probe row with the earlier build rows in its cell that pass all filters, closest first.

    Probe rows have the `ASKS` role and build rows have the `ANSWERS` role. `postings` must be sorted by cell and
    size. A probe row with more than `cell_size` rows to compare stops early once more than `tries` have passed.
    `wide_row` is the index of a row's bitmap in `wide_bitmaps`, or -1 if it has none.
    """
    size = postings["size"].astype(np.int64)
    line_place = postings["place"]
    slot = postings["slot"]
    low = postings["bitmap_low"].view(np.uint64)
    high = postings["bitmap_high"].view(np.uint64)
    # Position filter: if this is the first shared word, the overlap is limited to it and the words after it.
    remaining = size - postings["position"]
    overlap_ratio = threshold / (1 + threshold)
    cell = np.cumsum(mark_group_starts(postings["cell"])) << 32
    probe_rows = np.flatnonzero(postings["role"] & ASKS)
    build_rows = np.flatnonzero(postings["role"] & ANSWERS)
    build_keys = (cell + size)[build_rows]
    max_size = np.minimum(
        remaining * overlap_ratio.denominator // overlap_ratio.numerator - size, 1 << 31
    )
    scan_starts = np.searchsorted(
        build_keys, (cell + ceil_fraction(threshold, size))[probe_rows]
    )
    counts = np.maximum(
        np.searchsorted(build_keys, (cell + max_size)[probe_rows], side="right")
        - scan_starts,
        0,
    )
    build_low = low[build_rows]
    build_high = high[build_rows]
    wide_row = postings["wide_row"]
    # Each word in the symmetric difference adds at most 1 to the Hamming distance between the bitmaps.
    max_distance = np.minimum(
        size * threshold.denominator // threshold.numerator - size, 128
    ).astype(np.uint8)

    def filter_candidates(
        lines: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        indices = ranges(starts, lengths)
        distance = np.bitwise_count(np.repeat(low[lines], lengths) ^ build_low[indices])
        distance += np.bitwise_count(
            np.repeat(high[lines], lengths) ^ build_high[indices]
        )
        hits = np.flatnonzero(distance <= np.repeat(max_distance[lines], lengths))
        probe = lines[np.searchsorted(np.cumsum(lengths), hits, side="right")]
        build = build_rows[indices[hits]]
        total_size = size[probe] + size[build]
        distance = distance[hits].astype(np.int64)
        wide_idx = np.flatnonzero((wide_row[probe] >= 0) & (wide_row[build] >= 0))
        distance[wide_idx] = np.bitwise_count(
            wide_bitmaps[wide_row[probe[wide_idx]]]
            ^ wide_bitmaps[wide_row[build[wide_idx]]]
        ).sum(axis=1)
        min_overlap = ceil_fraction(overlap_ratio, total_size)
        same_place = line_place[build] == line_place[probe]
        is_earlier = np.where(
            same_place, slot[build] < slot[probe], line_place[build] < line_place[probe]
        )
        can_match = (distance <= total_size - 2 * min_overlap) & (
            remaining[build] >= min_overlap
        )
        return np.stack([probe, build, distance])[:, is_earlier & can_match]

    chunk_sizes = np.where(counts > cell_size, math.ceil(cell_size / 8), counts)
    for batch in slice_by_weight(chunk_sizes, _PAIRS_AT_ONCE):
        lines, offsets, n_unscanned = (
            probe_rows[batch],
            scan_starts[batch].copy(),
            counts[batch].copy(),
        )
        candidates = [np.empty((3, 0), np.int64)]
        n_candidates = np.zeros(len(lines), np.int64)
        while len(
            active := np.flatnonzero((n_unscanned > 0) & (n_candidates <= tries))
        ):
            lengths = np.minimum(n_unscanned, chunk_sizes[batch])[active]
            candidates.append(
                filter_candidates(lines[active], offsets[active], lengths)
            )
            n_candidates += np.bincount(
                np.searchsorted(lines, candidates[-1][0]), minlength=len(lines)
            )
            offsets[active] += lengths
            n_unscanned[active] -= lengths
        probe, build, distance = np.concatenate(candidates, axis=1)
        order = np.lexsort((slot[build], line_place[build], distance, probe))
        yield probe[order], build[order]


def _select_top_candidates(
    threshold: Fraction, cell_size: int, tries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to `tries` candidates per line and cell, plus a null-source marker row if the line has more."""
    if not (buffered := list(batches)):
        return
    postings, wide_bitmaps = unpack_posting_blocks(pa.Table.from_batches(buffered))
    buffered.clear()
    _, cell_ids, cell_sizes = np.unique(
        postings["cell"], return_inverse=True, return_counts=True
    )
    sort_key = cell_ids << 32 | postings["size"]
    # If a scan can stop early, break ties deterministically so that results do not depend on input row order.
    order = (
        np.lexsort((postings["slot"], postings["place"], sort_key))
        if cell_sizes.max() > cell_size
        else np.argsort(sort_key)
    )
    postings = {name: column[order] for name, column in postings.items()}
    for probe, build in _generate_candidate_pairs(
        postings, wide_bitmaps, threshold, cell_size, tries
    ):
        rank = np.arange(len(probe)) - np.searchsorted(probe, probe)
        probe, build, is_overflow = (
            probe[rank <= tries],
            build[rank <= tries],
            rank[rank <= tries] == tries,
        )
        if len(probe):
            line = {name: postings[name][probe] for name in _LINE}
            source = {
                f"source_{name}": pa.array(postings[name][build], mask=is_overflow)
                for name in _LINE
            }
            yield pa.record_batch(line | source)


def _text_tag() -> Column:
    return shiftrightunsigned("text_hash", 33)


def _line_slot() -> Column:
    return (shiftleft(_text_tag(), 32) + col("line_no")).alias("slot")


def _build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row for each `word` in each line's prefix."""
    return sets.select("*", posexplode("rarest").alias("position", "word")).filter(
        _suffix_meets_fraction(threshold)
    )


def _suffix_meets_fraction(share: Fraction) -> Column:
    """Check whether the suffix starting at `position` contains at least the fraction `share` of a line's words."""
    return expr(
        f"bigint(size - position) * {share.denominator} >= bigint(size) * {share.numerator}"
    )


def _is_in_short_prefix(threshold: Fraction) -> Column:
    """Check whether a word is early enough to be the first one shared with a similar line of equal or greater size."""
    return _suffix_meets_fraction(2 * threshold / (1 + threshold))


def _assign_partial_join_cells(postings: DataFrame) -> DataFrame:
    """Salt each posting into one of its word's `parts` cells, as both a probe row and a build row."""
    cell_expr = "shiftleft(pmod(xxhash64(place, slot), parts), 32) + word AS cell"
    return postings.selectExpr(cell_expr, *_POSTING, f"{ASKS | ANSWERS}Y AS role")


def _split_posting_lists(
    postings: DataFrame, threshold: Fraction, role: int
) -> DataFrame:
    """Split each word's posting list in two, keeping the probe and build rows of every similar pair together.

    The first word shared by two similar lines is always in the shorter line's short prefix. Lines that both have
    it outside the short prefix, such as variants of a template, are therefore not compared.
    """
    in_short_prefix = _is_in_short_prefix(threshold)
    list_flag = (
        in_short_prefix
        if role == ANSWERS
        else explode(when(in_short_prefix, lit([True, False])).otherwise(lit([True])))
    )
    later_words_expr = "slice(rarest, position + 2, size(rarest)) AS later_words"
    flagged = postings.withColumn("of_heads", list_flag)
    return flagged.selectExpr(
        "xxhash64(of_heads, word) AS list",
        *_POSTING,
        later_words_expr,
        f"{role}Y AS role",
    )


def _add_grid_dimensions(postings: DataFrame, side: int) -> DataFrame:
    """Keep posting lists that contain a pair, adding the grid `rows` and `columns` their probe and build sides need."""
    grids = postings.groupBy("list").agg(
        ceil(count_if(col("role") == ASKS) / side).alias("rows"),
        ceil(count_if(col("role") == ANSWERS) / side).alias("columns"),
        expr("min(place) < max(place) OR min(slot) < max(slot) AS has_pair"),
    )
    return lookup(
        postings,
        grids.filter("rows > 0 AND columns > 0 AND has_pair").drop("has_pair"),
        ["list"],
        "inner",
    )


def _split_by_second_word(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Split posting lists that are large on both join sides by the second shared word.

    Lines short enough to match on a single word also go into an extra list with no second word.
    """
    null_key = array(lit(None))
    second_words = (
        when(least("rows", "columns") <= _WIDEST_GRID, null_key)
        .when(col("size") <= math.floor(1 / threshold), concat("later_words", null_key))
        .otherwise(col("later_words"))
    )
    exploded = postings.withColumn("second", explode(second_words))
    return exploded.select(xxhash64("list", "second").alias("list"), *_POSTING, "role")


def _assign_exhaustive_join_cells(
    probe_postings: DataFrame, build_postings: DataFrame, threshold: Fraction, side: int
) -> DataFrame:
    """Assign join cells so that each probe line shares a cell with every line it could match.

    Long posting lists are partitioned over a grid with about `side` lines from each join side per cell. Build
    lines are replicated across one grid column, and probe lines across one grid row.
    """
    postings = _split_posting_lists(probe_postings, threshold, ASKS).union(
        _split_posting_lists(build_postings, threshold, ANSWERS)
    )
    assigned = _add_grid_dimensions(
        _split_by_second_word(
            saved(_add_grid_dimensions(postings, side), "lists"), threshold
        ),
        side,
    )
    for axis, count_col, role in (
        ("row", "rows", ASKS),
        ("column", "columns", ANSWERS),
    ):
        indices_expr = f"if(role = {role}, array(pmod(xxhash64(place, slot), {count_col})), sequence(0L, {count_col} - 1))"
        assigned = assigned.withColumn(axis, explode(expr(indices_expr)))
    return assigned.select(
        xxhash64("list", "row", "column").alias("cell"), *_POSTING, "role"
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute Jaccard similarity from the corpus text and keep each line's earliest source that meets `threshold`."""
    pair_keys = array(
        struct(*_LINE), expr("struct(source_place AS place, source_slot AS slot)")
    )
    required_lines = pairs.select(inline(pair_keys)).groupBy(
        "place", shiftright("slot", 32).alias("tag")
    )
    required_lines = prepare_small_join_side(
        required_lines.agg(expr("collect_set(int(slot & 4294967295)) AS line_nos"))
    )
    candidate_docs = texts.select("*", place(), _text_tag().alias("tag")).join(
        required_lines, ["place", "tag"]
    )
    lines = candidate_docs.withColumn("lines", split("text", "\n")).withColumn(
        "line_no", explode("line_nos")
    )
    lines = lines.select(
        "place",
        _line_slot(),
        *DOC_KEY,
        "line_no",
        get("lines", "line_no").alias("line"),
    ).distinct()
    lines = saved(lines, "line-texts")
    sources = lines.toDF(*(f"source_{name}" for name in lines.columns))
    joined = lookup(
        lookup(pairs, lines, _LINE, "inner"),
        sources,
        ["source_place", "source_slot"],
        "inner",
    )
    # Project the words and their counts as columns to avoid recomputing them for each use.
    joined = joined.withColumns({"own": words("line"), "other": words("source_line")})
    joined = joined.selectExpr(
        "*",
        "size(array_intersect(own, other)) shared",
        "size(array_union(own, other)) either",
    )
    overlap = col("shared").cast("long")
    union_size = col("either").cast("long")
    similarity = when(
        overlap * threshold.denominator >= union_size * threshold.numerator,
        overlap / union_size,
    )
    scored = joined.withColumn("similarity", similarity)
    source = struct(
        "source_place", "source_slot", "source_doc_id", "source_line_no", "similarity"
    )
    earliest_source = F.min(when(col("similarity").isNotNull(), source)).alias("source")
    matched = (
        scored.groupBy(*_LINE, *DOC_KEY, "line_no")
        .agg(earliest_source)
        .filter("source IS NOT NULL")
    )
    return matched.select(
        *_LINE,
        *DOC_KEY,
        "line_no",
        "source.source_doc_id",
        "source.source_line_no",
        "source.similarity",
    )


def _aggregate_probe_words(probe_postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each word's probe count (`askers`), short-prefix count (`heads`), and size and place bounds for a match."""
    return probe_postings.groupBy("word").agg(
        F.count("*").alias("askers"),
        count_if(_is_in_short_prefix(threshold)).alias("heads"),
        floor(F.min("size") * float(threshold)).alias("shortest"),
        ceil(F.max("size") / float(threshold)).alias("longest"),
        F.max("place").alias("latest"),
    )


def _estimate_task_count(n_postings: float) -> int:
    return math.ceil(n_postings / _POSTINGS_PER_TASK) or 1


def _buckets(spark: SparkSession, n_postings: float) -> int:
    return _BUCKETS_PER_TASK * max(
        _estimate_task_count(n_postings), full_parallelism(spark)
    )


def _candidates(meeting: DataFrame, n_postings: float, closest: Callable) -> DataFrame:
    return (
        meeting.repartition(_estimate_task_count(n_postings), "bucket")
        .mapInArrow(closest, _CANDIDATES)
        .distinct()
    )


def _run_in_waves(
    spark: SparkSession, count: int, meet: Callable[[int, int], DataFrame]
) -> DataFrame:
    """Run `meet` on `count` word partitions and union the results. Each wave's files are freed before the next starts."""
    return union_all(
        [
            outcome(spark, "line-pairs", partial(meet, wave, count))
            for wave in range(count)
        ]
    )


def _find_earlier_matches(
    sets: DataFrame, texts: DataFrame, threshold: Fraction, cell_size: int
) -> list[DataFrame]:
    """Return the lines in the deduplicated `sets` that match an earlier line, as one DataFrame per join round."""
    spark = sets.sparkSession
    max_list_size = cell_size * _CELLS_PER_LIST
    if not (
        n_postings := sets.agg(F.sum(col("size") * float(1 - threshold) + 1)).first()[0]
    ):
        return []
    common_words = (
        sets.select(explode("rarest").alias("word"))
        .filter("word & 1 = 1")
        .groupBy("word")
    )
    salt_counts = common_words.agg(ceil(F.count("*") / max_list_size).alias("parts"))
    skewed_words, n_skewed = counted(salt_counts.filter("parts > 1"), "crowded-words")
    index = _build_prefix_postings(sets, threshold)
    skewed_words = prepare_small_join_side(skewed_words)
    side = math.ceil(max_list_size / 8)
    # This collects at most one row per `max_list_size` prefix words to the driver.
    salt_table = skewed_words.toArrow()
    select_candidates = partial(_select_top_candidates, threshold, cell_size)
    n_initial_waves = min(math.ceil(n_postings / _POSTINGS_PER_WAVE), _FIRST_WAVES)

    def run_initial_wave(wave: int, n_waves: int) -> DataFrame:
        blocks = build_prefix_blocks(
            sets,
            threshold,
            salt_table,
            wave,
            n_waves,
            _buckets(spark, n_postings / n_waves),
        )
        return _candidates(blocks, n_postings / n_waves, partial(select_candidates, 1))

    def run_retry_wave(
        probe_sets: DataFrame,
        probe_words: DataFrame,
        use_partial_join: bool,
        tries: int,
        wave: int,
        n_waves: int,
    ) -> DataFrame:
        in_wave = pmod(shiftright("word", 1), lit(n_waves)) == wave
        probe_postings = _build_prefix_postings(probe_sets, threshold).filter(in_wave)
        probe_words = prepare_small_join_side(probe_words.filter(in_wave))
        if use_partial_join:
            short_prefix_postings = probe_postings.filter(
                _is_in_short_prefix(threshold)
            ).join(probe_words, "word")
            postings = _assign_partial_join_cells(
                short_prefix_postings.withColumn(
                    "parts", ceil(col("heads") / max_list_size)
                )
            )
        else:
            within_bounds = "size BETWEEN shortest AND longest AND place <= latest"
            postings = _assign_exhaustive_join_cells(
                probe_postings,
                index.filter(in_wave).join(probe_words, "word").filter(within_bounds),
                threshold,
                side,
            )
        postings, n_rows = counted(postings, "postings", share=0.25)
        return _candidates(
            pack_posting_blocks(postings, _buckets(spark, n_rows)),
            n_rows,
            partial(select_candidates, tries),
        )

    pairs = _run_in_waves(spark, n_initial_waves, run_initial_wave)
    partially_searched = (
        [index.join(skewed_words, "word", "semi").select(*_LINE)] if n_skewed else []
    )
    matches, tries, max_word_freq = [], 1, math.inf
    while True:
        verify = partial(
            _verify_pairs,
            pairs.filter("source_slot IS NOT NULL").distinct(),
            texts,
            threshold,
        )
        matches.append(outcome(spark, "line-matches", verify))
        incomplete = union_all(
            [pairs.filter("source_slot IS NULL").select(*_LINE), *partially_searched]
        )
        unresolved, n_unresolved = counted(
            incomplete.distinct().join(matches[-1], _LINE, "anti"), "unsettled-lines"
        )
        if not n_unresolved:
            return matches
        probe_sets = saved(
            sets.join(prepare_small_join_side(unresolved), _LINE, "semi"), "asking-sets"
        )
        probe_words, prev_max_word_freq = (
            saved(
                _aggregate_probe_words(
                    _build_prefix_postings(probe_sets, threshold), threshold
                ),
                "asked-words",
            ),
            max_word_freq,
        )
        max_word_freq, n_probe_postings = probe_words.agg(
            F.max("heads"), F.sum("askers")
        ).first()
        # A near-duplicate cluster leaves one line per salted cell. Self-join those while that keeps reducing them.
        use_partial_join = side < max_word_freq < prev_max_word_freq / 2
        partially_searched, tries = (
            ([unresolved], tries) if use_partial_join else ([], tries * _MORE_TRIES)
        )
        n_waves = min(math.ceil(n_probe_postings / _POSTINGS_PER_TASK), _LATER_WAVES)
        pairs = _run_in_waves(
            spark,
            n_waves,
            partial(run_retry_wave, probe_sets, probe_words, use_partial_join, tries),
        )


def _find_repeated_lines(
    docs: DataFrame, min_similarity: float, cell_size: int
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    use_small_batches(docs.sparkSession)
    texts = select_keyed_texts(docs)
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    lines = materialize_scan(
        summarize_lines(texts, threshold, cell_size * _CELLS_PER_LIST), "lines"
    )
    lines = lines.select("*", place(), _line_slot())
    first_occurrence = F.min(
        struct(*_LINE, "doc_id", "line_no", "rarest", "wide_bitmap")
    ).alias("first")
    sets = (
        lines.groupBy(*_SET)
        .agg(first_occurrence, F.count("*").alias("uses"))
        .select(*_SET, "first.*", "uses")
    )
    sets = materialize_scan(sets, "sets")
    originals = sets.filter("uses > 1").selectExpr(
        *_SET,
        "struct(place, slot) AS original",
        "doc_id AS source_doc_id",
        "line_no AS source_line_no",
    )
    exact_duplicates = lines.join(originals, _SET).filter(
        "struct(place, slot) <> original"
    )
    # Skip sets so small that one extra word drops the similarity below the threshold: they only match exactly.
    eligible_sets = sets.filter(
        f"bigint(size) * {threshold.denominator} >= bigint(size + 1) * {threshold.numerator}"
    )
    matches = [
        exact_duplicates.withColumn("similarity", lit(1.0)),
        *_find_earlier_matches(eligible_sets, texts, threshold, cell_size),
    ]
    return union_all(
        [
            df.select(
                *DOC_KEY, "line_no", "source_doc_id", "source_line_no", "similarity"
            )
            for df in matches
        ]
    )


def repeated_lines(
    docs: DataFrame, min_similarity: float = 0.8, cell_size: int = 1024
) -> DataFrame:
    """Return lines whose word set has a Jaccard `similarity` of at least `min_similarity` with any earlier line's.

    Lines are split on line feeds and ordered by document, then by zero-based `line_no`. `source_doc_id` and
    `source_line_no` identify one matching earlier line, which may itself be a duplicate. Lines with no words never
    match, so null texts, empty texts and empty input produce no rows. Duplicate rows of the same document are not
    matched against each other. `cell_size` limits how many lines are compared at once; it does not affect which
    lines are returned.
    """
    job = partial(_find_repeated_lines, docs, min_similarity, cell_size)
    return outcome(docs.sparkSession, "repeated-lines", job).distinct()


def drop_repeated_lines(
    docs: DataFrame, min_similarity: float = 0.8, cell_size: int = 1024
) -> DataFrame:
    """Return every row of `docs` with its `repeated_lines` removed from the text.

    All other columns and lines are unchanged. A null text stays null; a text with every line removed becomes empty.
    """

    def group_duplicates_by_document() -> DataFrame:
        duplicates = _find_repeated_lines(docs, min_similarity, cell_size)
        return duplicates.groupBy(*DOC_KEY).agg(
            sort_array(collect_set("line_no")).alias("gone")
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), F.size(lines) - 1), "gone")
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    lines_to_drop = outcome(
        docs.sparkSession, "lines-to-cut", group_duplicates_by_document
    )
    # Transform a single-element array so the text is split once rather than once per remaining line.
    return apply_text_edits(
        docs,
        prepare_small_join_side(lines_to_drop),
        transform(array(split("row.text", "\n")), join_remaining_lines)[0],
    )
