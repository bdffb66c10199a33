"""Finding benchmark items in training documents, with built-in functions only.

Every window of a document that is as long as some item gets a SimHash. A multi-index over blocks of the items'
fingerprints (Norouzi, Punjani and Fleet, 2012) returns every item of that length within the Hamming radius, and
the weighted Jaccard similarity of their word shingles then decides.

Two things keep this affordable without losing a match. A window in which too few shingles occur anywhere in the
benchmark cannot be similar to any item, so only the runs of text where they are dense get windows. And a run that
many documents share is examined once.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    lag,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from snapdiff.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from snapdiff.llm.tables import outcome, saved, prepare_small_join_side
from snapdiff.operators.joins import lookup
from snapdiff.session import full_parallelism

FINGERPRINT_BITS = 64
# Words are runs of letters and digits, in lower case, so that other punctuation or layout hides no item.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The weight of a shingle that at most one item has. Shingles that many items share are mere templates and weigh less.
FULL_WEIGHT = 1000
# The Bloom filter over the benchmark's shingles has at most 2 ** 20 rows of two longs, however large the benchmark.
_FILTER_ROW_BITS = 20
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """When a window counts as a copy of an item, and how candidates are searched.

    Fingerprints within `radius` bits differ in at most `radius // blocks` bits of one of the `blocks`. An item's
    lines of `min_line_words` or more are also sought on their own, since line dedup can leave just those standing.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5
    min_line_words: int = 13

    def __post_init__(self):
        sizes_fit = (
            self.shingle_words >= 1
            and self.radius >= 0
            and 2 <= self.blocks <= FINGERPRINT_BITS
        )
        if not sizes_fit or not 0 < self.min_similarity <= 1:
            raise ValueError(f"invalid settings: {self}")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _shingles(texts: DataFrame, keys: list[str], width: int) -> DataFrame:
    """The hash of every `shingle`, and the `position` of its first word."""
    split = texts.select(*keys, _tokenize(col("text")).alias("words"))
    ends = split.select(
        "*",
        posexplode(F.slice("words", width, size("words"))).alias("position", "last"),
    )
    leading = [get("words", col("position") + skip) for skip in range(width - 1)]
    return ends.select(*keys, "position", xxhash64(*leading, "last").alias("shingle"))


def _bit_weight_sums(weight: str) -> list[Column]:
    """Per bit, the weight of the shingles that have it set less the weight of those that do not."""
    return [
        F.sum(expr(f"if(getbit(shingle, {bit}) = 1, {weight}, -({weight}))"))
        for bit in range(FINGERPRINT_BITS)
    ]


def _simhash_fingerprint(votes: list[Column]) -> Column:
    bits = (shiftleft((vote > 0).cast("long"), bit) for bit, vote in enumerate(votes))
    return reduce(lambda low, high: low.bitwiseOR(high), bits)


def _block_keys(fingerprint: str, blocks: int, flips: int) -> Column:
    """Index keys for each block of a fingerprint and each way to flip up to `flips` of its bits."""

    def keys(block: int) -> Column:
        low = FINGERPRINT_BITS * block // blocks
        high = FINGERPRINT_BITS * (block + 1) // blocks
        value = shiftrightunsigned(fingerprint, low).bitwiseAND((1 << high - low) - 1)
        singles = [1 << bit for bit in range(high - low)]
        masks = ", ".join(
            f"{sum(chosen)}L"
            for count in range(flips + 1)
            for chosen in combinations(singles, count)
        )
        return transform(
            expr(f"array({masks})"),
            lambda mask: xxhash64("length", lit(block), value.bitwiseXOR(mask)),
        )

    return explode(concat(*map(keys, range(blocks)))).alias("block_key")


def _benchmark_search_texts(benchmark: DataFrame, min_line_words: int) -> DataFrame:
    """Each `item_id` with its whole `text` and with each of its long lines. `item` is the hash of that text."""
    long_lines = F.filter(
        F.split(text_or_empty(), "\n"),
        lambda line: size(_tokenize(line)) >= min_line_words,
    )
    parts = benchmark.select(
        "item_id", posexplode(array_union(array(text_or_empty()), long_lines))
    )
    return parts.selectExpr(
        "item_id", "col AS text", "xxhash64(col) AS item", "pos = 0 AS is_whole"
    )


def _item_shingles(sought: DataFrame, width: int) -> DataFrame:
    """How many `copies` of each `shingle` each `item` has, and the shingle's `weight`."""
    texts = sought.groupBy("item", "text").agg(bool_or("is_whole").alias("is_whole"))
    shingles = _shingles(texts, ["item", "is_whole"], width)
    copies = shingles.groupBy("item", "is_whole", "shingle").agg(
        F.count("*").alias("copies")
    )
    weight = F.round(FULL_WEIGHT / (1 + log(count_if("is_whole")))).cast("long")
    return lookup(
        copies.drop("is_whole"),
        copies.groupBy("shingle").agg(weight.alias("weight")),
        ["shingle"],
        "inner",
    )


def _filter_benchmark_shingles(
    docs: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """The documents' shingles that the benchmark has too. A Bloom filter drops the others before any shuffle."""
    row = shiftrightunsigned("shingle", FINGERPRINT_BITS - _FILTER_ROW_BITS)
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {skip}) & 63))"
            for skip in (0, 6, 12)
        )
    )
    bloom = item_shingles.groupBy(row.alias("filter_row")).agg(
        bit_or(bits).alias("filter_bits")
    )
    passes = (row == col("filter_row")) & (bits.bitwiseAND(col("filter_bits")) == bits)
    likely = _shingles(select_keyed_texts(docs), list(DOC_KEY), width).join(
        broadcast(bloom), passes, "semi"
    )
    return lookup(
        likely,
        item_shingles.select("shingle", "weight").distinct(),
        ["shingle"],
        "inner",
    )


def _split_dense_runs(
    known: DataFrame, lengths: list[int], min_similarity: float
) -> DataFrame:
    """Cut each document's known shingles into runs wherever no matching window can span the gap.

    A run's `cells` are its shingles from `run_start` on; those that the benchmark lacks are blanks of weight 0.
    """
    widest_gap = math.floor((1 - min_similarity) * lengths[-1] + _ROUNDING_TOLERANCE)
    in_order = Window.partitionBy(*DOC_KEY).orderBy("position")
    gapped = known.withColumn(
        "gap", col("position") - lag("position").over(in_order) - 1
    )
    opens = col("gap").isNull() | (col("gap") > widest_gap)
    placed = gapped.filter("gap IS NULL OR gap >= 0").withColumn(
        "run_start", F.max(when(opens, col("position"))).over(in_order)
    )
    cells = concat(
        _padding_cells(when(opens, 0).otherwise(col("gap"))),
        array(struct("shingle", "weight")),
    )
    pieces = sort_array(collect_list(struct("position", cells.alias("cells"))))
    runs = placed.groupBy(*DOC_KEY, "run_start").agg(
        flatten(pieces.cells).alias("cells"), F.count("*").alias("known")
    )
    runs = runs.filter(
        col("known") >= min_similarity * lengths[0] - _ROUNDING_TOLERANCE
    )
    return runs.select(*DOC_KEY, "run_start", xxhash64("cells").alias("run"), "cells")


def _padding_cells(count: Column) -> Column:
    return array_repeat(
        expr("named_struct('shingle', 0L, 'weight', 0L)"), count.cast("int")
    )


def _window_fingerprints(
    runs: DataFrame, lengths: list[int], min_similarity: float
) -> DataFrame:
    """The `fingerprint` of each item-sized window that starts on a known shingle and has enough of them.

    Sliding a window up to its first known shingle loses none, so other starts add nothing. Running sums from a
    start give the fingerprints of all lengths at once. Unknown shingles would only add noise and do not vote.
    """
    starts = runs.select(
        "run", "cells", posexplode("cells").alias("start", "cell")
    ).filter("cell.weight > 0")
    ahead = starts.select(
        "run", "start", F.slice("cells", col("start") + 1, lengths[-1]).alias("cells")
    )
    ahead = ahead.repartition(full_parallelism(runs.sparkSession), "run", "start")
    reach = least(
        lit(lengths[-1]), floor(size("cells") / min_similarity + _ROUNDING_TOLERANCE)
    )
    cells = ahead.select(
        "run",
        "start",
        posexplode(concat("cells", _padding_cells(reach - size("cells")))),
    )
    cells = cells.select("run", "start", (col("pos") + 1).alias("length"), "col.*")
    so_far = (
        Window.partitionBy("run", "start")
        .orderBy("length")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    windows = cells.select(
        "run",
        "start",
        "length",
        count_if(col("weight") > 0).over(so_far).alias("known"),
        _simhash_fingerprint(
            [vote.over(so_far) for vote in _bit_weight_sums("weight")]
        ).alias("fingerprint"),
    )
    dense = col("known") >= min_similarity * col("length") - _ROUNDING_TOLERANCE
    return windows.filter(col("length").isin(lengths) & dense).drop("known")


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Each window with each item of its `length` whose `item_fingerprint` is near its `fingerprint`."""
    near_keys = _block_keys(
        "item_fingerprint", matching.blocks, matching.radius // matching.blocks
    )
    index = prepare_small_join_side(items.select("item", "item_fingerprint", near_keys))
    probes = windows.select("*", _block_keys("fingerprint", matching.blocks, flips=0))
    found = probes.join(index, "block_key").withColumn(
        "distance", expr("bit_count(fingerprint ^ item_fingerprint)")
    )
    return (
        found.filter(col("distance") <= matching.radius)
        .drop("block_key", "item_fingerprint")
        .distinct()
    )


def _compute_similarities(
    candidates: DataFrame, runs: DataFrame, item_shingles: DataFrame, items: DataFrame
) -> DataFrame:
    """The weighted Jaccard `similarity` of each candidate window and its item, repeats of a shingle counted."""
    candidate = ["run", "start", "length", "item", "distance"]
    inside = inline(F.slice("cells", col("start") + 1, col("length")))
    cells = (
        lookup(candidates, runs, ["run"], "inner")
        .select(*candidate, inside)
        .filter("weight > 0")
    )
    in_window = cells.groupBy(*candidate, "shingle", "weight").agg(
        F.count("*").alias("found")
    )
    totals = (
        lookup(in_window, item_shingles.drop("weight"), ["item", "shingle"])
        .groupBy(*candidate)
        .agg(
            expr("sum(least(found, coalesce(copies, 0)) * weight) AS shared"),
            expr(
                f"sum(found * weight) + (length - sum(found)) * {FULL_WEIGHT} AS window_weight"
            ),
        )
    )
    return lookup(
        totals, items.select("item", "item_weight"), ["item"], "inner"
    ).select(
        *candidate,
        expr("shared / (window_weight + item_weight - shared) AS similarity"),
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    sought = _benchmark_search_texts(benchmark, matching.min_line_words)
    item_shingles = saved(
        _item_shingles(sought, matching.shingle_words), "item-shingles", share=4
    )
    items = item_shingles.groupBy("item").agg(
        F.sum("copies").cast("int").alias("length"),
        expr("sum(copies * weight) AS item_weight"),
        _simhash_fingerprint(_bit_weight_sums("copies * weight")).alias(
            "item_fingerprint"
        ),
    )
    items = saved(items, "items")
    lengths = sorted(items.agg(collect_set("length")).first()[0]) or [1]

    known = _filter_benchmark_shingles(docs, item_shingles, matching.shingle_words)
    placements = saved(
        _split_dense_runs(known, lengths, matching.min_similarity), "run-placements"
    )
    runs = saved(placements.select("run", "cells").dropDuplicates(["run"]), "runs")
    candidates = join_within_hamming_radius(
        _window_fingerprints(runs, lengths, matching.min_similarity), items, matching
    )
    verified = _compute_similarities(candidates, runs, item_shingles, items).filter(
        col("similarity") >= matching.min_similarity
    )

    def best(*order: Column) -> Column:
        return F.min(
            struct(
                *order,
                expr("-similarity AS rank"),
                "start",
                "similarity",
                "distance",
                "length",
            )
        )

    per_run = (
        verified.groupBy("run", "item")
        .agg(best().alias("best"))
        .select("run", "item", "best.*")
    )
    named = lookup(per_run, sought.drop("text").distinct(), ["item"], "inner")
    placed = lookup(placements.drop("cells"), named, ["run"], "inner").withColumn(
        "start", expr("run_start + start")
    )
    per_document = placed.groupBy(*DOC_KEY, "item_id").agg(
        best(expr("NOT is_whole AS is_line")).alias("best")
    )
    return per_document.selectExpr(
        *DOC_KEY,
        "item_id",
        "NOT best.is_line AS is_whole",
        "best.start AS start_word",
        f"best.start + best.length + {matching.shingle_words - 1} AS end_word",
        "best.similarity",
        "best.distance",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """One row per document and benchmark item (`item_id`, `text`) that it contains; clean documents have none.

    The row describes the most similar window, the first of equals: whether it `is_whole` or else matches one long
    line of the item, `start_word`, `end_word` (exclusive; it may lie past the end of a text that breaks off inside
    the item), `similarity` and fingerprint `distance`. An unchanged item has distance 0 and is always found. Items
    and texts shorter than a shingle, null ones included, match nothing. Items with equal texts are each reported.
    Rows that repeat a document give its rows once. If either table is empty, so is the result.
    """
    return outcome(
        docs.sparkSession,
        "leaks",
        lambda: _find_benchmark_matches(docs, benchmark, matching),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `find_leaks` finds no item."""
    return exclude_documents(
        docs,
        prepare_small_join_side(
            find_contamination(docs, benchmark, matching).select(*DOC_KEY)
        ),
    )
