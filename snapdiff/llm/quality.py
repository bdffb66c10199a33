"""Quality filtering by weak supervision.

Heuristic rules label each document good or bad, or abstain. No rule decides alone: expectation-maximisation
estimates each rule's accuracy from their agreement (Dawid and Skene, 1979), and a document is kept if its posterior
probability of being good is high enough. No labelled data is needed. Texts are scanned once, using only built-in
functions, and are never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from snapdiff.llm.documents import (
    DOC_KEY,
    WORD_PATTERN,
    select_keyed_texts,
    exclude_documents,
    words,
)
from snapdiff.llm.tables import saved, prepare_small_join_side

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """A labelling rule with two SQL predicates on the `compute_text_signals` columns. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.05 * n_words"),
    Rule(
        "punctuation_runs",
        "n_punctuation_runs > 0.2 * n_words",
        "n_punctuation_runs < 0.05 * n_words",
    ),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule(
        "letterless_words",
        "n_letter_words < 0.7 * n_words",
        "n_letter_words > 0.9 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 8 * n_words",
    ),
    # Vocabulary size grows sublinearly with text length (Heaps' law), so the thresholds do too.
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.4 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
)

# Regex patterns counted in each text, in addition to the word and line counts.
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_punctuation_runs": r"[!?#*$%&|<>=~_]{2,}",
    "n_other_chars": r"[^\p{L}\p{M}\x20\x09-\x0D]",
}


def _filter_to_duplicates(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Filter a sorted array to the elements whose key occurs more than once."""

    def is_duplicate(element: Column, idx: Column) -> Column:
        return (key(element) == key(get(sorted_col, idx - 1))) | (
            key(element) == key(get(sorted_col, idx + 1))
        )

    return F.filter(sorted_col, is_duplicate)


def _add_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. Candidate trigrams are found by sorting their hashes, then compared as text."""

    def pack_hash_and_position(last_word: Column, idx: Column) -> Column:
        return shiftleft(
            xxhash64(get("words", idx), get("words", idx + 1), last_word), 32
        ).bitwiseOR(idx)

    def unpack_trigram(packed: Column) -> Column:
        idx = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(" ", *(get("words", idx + offset) for offset in range(3)))
        return struct(text.alias("text"), idx.alias("at"))

    duplicate_hashes = _filter_to_duplicates(
        "hashes", lambda packed: shiftright(packed, 32)
    )
    duplicate_trigrams = _filter_to_duplicates("windows", lambda trigram: trigram.text)
    covered_indices = flatten(
        transform(
            duplicate_trigrams, lambda trigram: sequence(trigram.at, trigram.at + 2)
        )
    )
    return (
        df.withColumn(
            "hashes",
            sort_array(
                transform(F.slice("words", 3, size("words")), pack_hash_and_position)
            ),
        )
        .withColumn("windows", sort_array(transform(duplicate_hashes, unpack_trigram)))
        .withColumn("n_repeat_words", size(array_distinct(covered_indices)))
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules for each row of `docs`. All counts are 0 for a null or empty text.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line,
    and `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """
    features = select_keyed_texts(docs).select(
        *DOC_KEY,
        words("text").alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        *(
            regexp_count("text", lit(pattern)).alias(name)
            for name, pattern in _SIGNAL_PATTERNS.items()
        ),
    )
    features = _add_repeat_word_count(features).withColumn(
        "word_chars", length(concat_ws("", "words"))
    )
    signals = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_letters": col("word_chars") - col("n_other_chars"),
        "n_capitals": col("n_capitals"),
        "n_punctuation_runs": col("n_punctuation_runs"),
        "n_distinct_words": size(array_distinct("words")),
        "n_short_words": size(
            F.filter("words", lambda word: length(word).between(2, 3))
        ),
        "n_letter_words": size(F.filter("words", lambda word: word.rlike(r"\p{L}"))),
    }
    counts = (value.cast("long").alias(name) for name, value in signals.items())
    # Materialize to prevent predicate pushdown into these expressions, which would recompute the arrays per element.
    return saved(features.select(*DOC_KEY, *counts), "signals")


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's per-class accuracy when it does not abstain."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good vs. bad) of each possible vote, per rule."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.right_on_good, self.right_on_bad, strict=True
            )
        ]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        log_odds = lit(self.prior_log_odds())
        for i, weights in enumerate(self.evidence()):
            log_odds += (
                when(votes[i] == GOOD, weights[GOOD])
                .when(votes[i] == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


# Priors: most documents are good, and each rule rarely rejects a good one but catches only some of the bad ones.
# They count as `_PRIOR_WEIGHT` documents, which keeps the classes identifiable in a single-class corpus.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_RIGHT_ON_GOOD = 0.99
_PRIOR_RIGHT_ON_BAD = 0.35
_PRIOR_WEIGHT = 20
_TOLERANCE, _MAX_STEPS = 1e-9, 500


def _run_em_step(
    model: LabelModel, patterns: Sequence[tuple[tuple[int, ...], int]]
) -> LabelModel:
    """Run one EM iteration: compute expected class counts per vote pattern, then re-estimate the model."""
    evidence = model.evidence()
    good_counts = []
    bad_counts = []
    for votes, count in patterns:
        log_odds = model.prior_log_odds() + sum(
            weights[vote] for weights, vote in zip(evidence, votes, strict=True)
        )
        p_good = (1 + math.tanh(log_odds / 2)) / 2
        good_counts.append(count * p_good)
        bad_counts.append(count * (1 - p_good))

    def smooth_ratio(count: float, total: float, prior: float) -> float:
        return (count + prior * _PRIOR_WEIGHT) / (total + _PRIOR_WEIGHT)

    def estimate_accuracy(
        rule_idx: int, class_counts: list[float], label: int, prior: float
    ) -> float:
        vote_counts = dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0)
        for (votes, _), count in zip(patterns, class_counts, strict=True):
            vote_counts[votes[rule_idx]] += count
        return smooth_ratio(
            vote_counts[label], vote_counts[GOOD] + vote_counts[BAD], prior
        )

    rule_indices = range(len(evidence))
    return LabelModel(
        smooth_ratio(
            sum(good_counts), sum(good_counts) + sum(bad_counts), _PRIOR_GOOD_SHARE
        ),
        tuple(
            estimate_accuracy(rule_idx, good_counts, GOOD, _PRIOR_RIGHT_ON_GOOD)
            for rule_idx in rule_indices
        ),
        tuple(
            estimate_accuracy(rule_idx, bad_counts, BAD, _PRIOR_RIGHT_ON_BAD)
            for rule_idx in rule_indices
        ),
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Estimate rule accuracies from the document count of each vote pattern."""
    patterns = sorted(pattern_counts.items())
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        (_PRIOR_RIGHT_ON_GOOD,) * n_rules,
        (_PRIOR_RIGHT_ON_BAD,) * n_rules,
    )
    for _ in range(_MAX_STEPS):
        previous = model
        model = _run_em_step(model, patterns)
        delta = math.dist(
            previous.right_on_good + previous.right_on_bad,
            model.right_on_good + model.right_on_bad,
        )
        if delta < _TOLERANCE:
            break
    return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's text signals, `votes` in the order of `rules`, `quality` probability and `kept` flag.

    `base_failed` flags texts under `MIN_WORDS` words (including null and empty ones) or with over half their words
    in repeated trigrams; these are never `kept`. Other rows are kept if `quality >= min_probability`. The model
    is fitted on all rows, including duplicates. It needs only the count of each vote pattern, and there are at most
    `3 ** len(rules)` patterns. Empty input produces no rows.
    """
    votes_df = compute_text_signals(docs).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    quality = fit_label_model(pattern_counts, len(rules)).probability(col("votes"))
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    scored_df = votes_df.withColumns({"quality": quality, "base_failed": base_failed})
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `kept`, preserving all columns."""
    rejected_keys = (
        score_quality(docs, rules, min_probability).filter("NOT kept").select(*DOC_KEY)
    )
    return exclude_documents(docs, prepare_small_join_side(rejected_keys))
