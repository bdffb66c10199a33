"""Detect credentials in document text.

Three fixed patterns cover well-known formats, and their matches are always reported. In addition, every token
that is not an ordinary word is a candidate, as is any value after a credential-like key. A character-level
convolutional network scores each candidate together with its surrounding text. Scores are calibrated on
held-out findings, and the threshold is chosen to meet a target recall.
Texts are read once and never shuffled.
"""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64, zip_with

from snapdiff.llm.arrays import (
    to_list_array,
    code_points,
    lengths_to_offsets,
    slice_by_weight,
)
from snapdiff.llm.char_cnn import (
    Network,
    platt_scaling,
    recall_threshold,
    sigmoid,
    train,
)
from snapdiff.llm.documents import select_keyed_texts
from snapdiff.llm.tables import materialize_scan

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "model"
_ASSIGNMENT_RE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_ACCESS_KEY_RE = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_RE = re.compile(r"[0-9a-f]{32,}")
_MIN_LENGTH = 8
# A whole token of 8+ characters that has a digit, a lowercase-to-uppercase transition, or at least 32 characters.
_TOKEN_RE = re.compile(
    r"(?<![\w+/.-])(?=[\w+/.-]{8})(?![A-Z]?+[a-z]{0,31}+\.?+(?![\w+/.-]))[\w+/.-]++={0,2}+",
    re.ASCII,
)
_SUSPICIOUS_TOKEN_RE = re.compile(r"[0-9]|[a-z][A-Z]|^.{32}")
CREDENTIAL_KEYWORD_PATTERN = r"(?i)pass|pwd|secret|token|key|auth|bearer|credential"
_CREDENTIAL_KEYWORD_RE = re.compile(CREDENTIAL_KEYWORD_PATTERN, re.ASCII)
# The rest of a key name, followed by an optional key-value separator.
_KEY_SUFFIX_RE = re.compile(
    r"""([\w.-]*+)(?:(["'`]?\]?[ \t]*+(?::=|=>|[:=])\s*+|[ \t]+is:?[ \t]++)|[ \t]++)?""",
    re.ASCII,
)
# Keys that may be separated from their value by whitespace alone.
_BARE_KEY_RE = re.compile(
    r"bearer|token|pwd|pass(?:word|wd|phrase)", re.ASCII | re.IGNORECASE
)
_AUTH_SCHEME_RE = re.compile(
    r"(?:(?:basic|bearer|token)[ \t]++(?=\S))?", re.ASCII | re.IGNORECASE
)
_QUOTED_VALUE_RE = re.compile(r"""(["'`])((?:\\.|(?!\1).)++)\1""")
_UNQUOTED_VALUE_RE = re.compile(r"\S*+")
_NAME_CHARACTERS = string.ascii_letters + string.digits + "_.-"

# Each input frame holds left context, value and right context. Longer values span multiple frames.
BEFORE, _VALUE, AFTER = 24, 48, 8
# Non-ASCII characters share one symbol. Value characters use a separate symbol range from context characters.
_ALPHABET_SIZE = 129
_HOLDOUT_INTERVAL = 4

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_EXCERPT_FIELDS = ("before", "value", "after")
_CANDIDATE_TYPE = pa.struct(
    [*_SPAN_FIELDS, *((name, pa.string()) for name in _EXCERPT_FIELDS)]
)


def _find_credential_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each value after a credential-like key: the quoted text, or else up to the next whitespace."""
    pos = unquoted_end = 0
    while keyword := _CREDENTIAL_KEYWORD_RE.search(text, pos):
        prefix = text[pos : keyword.start()]
        suffix = _KEY_SUFFIX_RE.match(text, keyword.end())
        pos = suffix.end(1)
        key_name = (
            prefix[len(prefix.rstrip(_NAME_CHARACTERS)) :] + text[keyword.start() : pos]
        )
        if not (
            suffix[2]
            or (
                suffix.end() > pos
                and (key_name.startswith("-") or _BARE_KEY_RE.fullmatch(key_name))
            )
        ):
            continue
        for start in sorted(
            {suffix.end(), _AUTH_SCHEME_RE.match(text, suffix.end()).end()}
        ):
            if quoted := _QUOTED_VALUE_RE.match(text, start):
                if not quoted[2].isspace():
                    yield quoted.span(2)
            elif start >= unquoted_end and (
                value := _UNQUOTED_VALUE_RE.match(text, start)[0]
            ):
                unquoted_end = start + len(value)
                yield start, start + len(value.rstrip(".,;\"'`") or value)


def _find_suspicious_tokens(text: str) -> Iterator[tuple[int, int]]:
    for match in _TOKEN_RE.finditer(text):
        token = match[0].rstrip(".")
        if len(token) >= _MIN_LENGTH and _SUSPICIOUS_TOKEN_RE.search(token):
            yield match.start(), match.start() + len(token)


def _find_candidate_spans(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield (kind, start, value start, end) for pattern matches and for other candidates they do not fully cover."""
    assignments = (
        match for match in _ASSIGNMENT_RE.finditer(text) if len(match[2]) >= _MIN_LENGTH
    )
    matches = [
        ("assign", match.start(), match.start(2), match.end()) for match in assignments
    ]
    for kind, pattern in (("access", _ACCESS_KEY_RE), ("hex", _HEX_RE)):
        matches += [
            (kind, match.start(), match.start(), match.end())
            for match in pattern.finditer(text)
        ]
    yield from matches
    covered = bytearray(len(text))
    for _, start, _, end in matches:
        covered[start:end] = b"\1" * (end - start)
    for start, end in sorted(
        {*_find_suspicious_tokens(text), *_find_credential_values(text)}
    ):
        if 0 in covered[start:end]:
            yield MODEL_KIND, start, start, end


def _candidates(text: str) -> list[tuple]:
    return [
        (
            kind,
            start,
            end,
            text[max(value_start - BEFORE, 0) : value_start],
            text[value_start:end],
            text[end : end + AFTER],
        )
        for kind, start, value_start, end in sorted(
            _find_candidate_spans(text), key=lambda span: span[1]
        )
    ]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its secret `candidates`, ordered by start and then by kind.

    A candidate has a `kind`, a `start` and an exclusive `end` in code points, and its `value` with the text
    `before` and `after` it. The span of an assignment includes its key. A null text has no candidates.
    """

    @arrow_udf(
        "array<struct<kind: string, start: int, end: int, before: string, value: string, after: string>>"
    )
    def extract_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_candidates(text.as_py()) for text in texts], pa.list_(_CANDIDATE_TYPE)
        )

    return materialize_scan(
        select_keyed_texts(docs).select(
            "doc_id", extract_candidates("text").alias("candidates")
        ),
        "secret-candidates",
    )


def _encode_frames(
    excerpts: Iterable[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, value, after) excerpts as frames. Return the symbols and the frame count per excerpt."""
    width = BEFORE + _VALUE + AFTER
    frames = []
    value_lengths = []
    frame_counts = []
    for before, value, after in excerpts:
        padded_text = before[-BEFORE:].rjust(BEFORE, "\0") + value + after[:AFTER]
        last_start = max(len(value) - _VALUE, 0)
        starts = [*range(0, last_start, _VALUE), last_start]
        frames += [
            padded_text[start : start + width].ljust(width, "\0") for start in starts
        ]
        value_lengths += [min(len(value), _VALUE)] * len(starts)
        frame_counts.append(len(starts))
    symbols = (
        np.minimum(code_points("".join(frames)), _ALPHABET_SIZE - 1)
        .astype(np.int16)
        .reshape(-1, width)
    )
    value_offsets = np.arange(width) - BEFORE
    symbols[
        (value_offsets >= 0) & (value_offsets < np.array(value_lengths)[:, None])
    ] += _ALPHABET_SIZE
    return symbols, np.array(frame_counts, np.int64)


def _compute_logits(
    network: Network, excerpts: Iterable[tuple[str, str, str]]
) -> np.ndarray:
    """Return the maximum logit across each excerpt's frames."""
    symbols, frame_counts = _encode_frames(excerpts)
    return np.maximum.reduceat(
        network.logits(symbols), lengths_to_offsets(frame_counts)[:-1]
    )


@dataclass(frozen=True)
class SecretDetector:
    """A trained network, its Platt scaling parameters, and the probability threshold for reporting a secret."""

    network: Network
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, excerpts: Iterable[tuple[str, str, str]]) -> np.ndarray:
        """Return the calibrated probability that the value in each (before, value, after) excerpt is a secret."""
        return sigmoid(
            self.slope * _compute_logits(self.network, excerpts) + self.intercept
        )


def train_detector(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_per_class: int = 6000,
    epochs: int = 5,
) -> SecretDetector:
    """Train a detector on labelled findings with the columns `before`, `value`, `after` and `is_secret`.

    Up to `max_per_class` distinct findings per class are sampled by hash; those without a value or a label are
    skipped. A quarter is held out for calibration and threshold selection. The threshold is 0.5 unless
    `min_recall` requires a lower one.
    """
    excerpt_columns = [coalesce(name, lit("")).alias(name) for name in _EXCERPT_FIELDS]
    examples = []
    for is_secret in (False, True):
        class_df = findings.filter(
            (col("is_secret") == is_secret) & (col("value") != "")
        ).select(*excerpt_columns)
        sampled_rows = (
            class_df.distinct()
            .orderBy(xxhash64(*_EXCERPT_FIELDS))
            .limit(max_per_class)
            .collect()
        )
        if len(sampled_rows) < _HOLDOUT_INTERVAL:
            raise ValueError(
                f"training needs at least {_HOLDOUT_INTERVAL} findings of each class"
            )
        examples += [(tuple(row), is_secret) for row in sampled_rows]
    held_out = examples[::_HOLDOUT_INTERVAL]
    del examples[::_HOLDOUT_INTERVAL]

    symbols, frame_counts = _encode_frames(excerpt for excerpt, _ in examples)
    network = train(
        symbols,
        np.repeat([label for _, label in examples], frame_counts),
        2 * _ALPHABET_SIZE,
        epochs,
    )
    logits = _compute_logits(network, (excerpt for excerpt, _ in held_out))
    labels = np.array([label for _, label in held_out])
    slope, intercept = platt_scaling(logits, labels)
    threshold = recall_threshold(
        sigmoid(slope * logits[labels] + intercept), min_recall
    )
    return SecretDetector(network, slope, intercept, min(threshold, 0.5))


def find_secrets(candidates: DataFrame, detector: SecretDetector) -> DataFrame:
    """Score the output of `find_candidates` and return each row's `doc_id` and `secrets`.

    Each secret has a `kind`, `start`, `end` and `probability`. Pattern matches are kept regardless of probability.
    Other candidates, of kind `model`, are kept at or above the detector's threshold. Spans may overlap. Duplicate
    rows each get a result; empty input returns no rows.
    """

    @arrow_udf("array<double>")
    def predict_probabilities(candidate_lists: pa.Array) -> pa.Array:
        flattened = candidate_lists.flatten()
        chunks = slice_by_weight(
            pc.binary_length(flattened.field("value")).to_numpy() + _VALUE, 1 << 19
        )
        excerpts = (
            zip(
                *(flattened.field(name)[chunk].to_pylist() for name in _EXCERPT_FIELDS),
                strict=True,
            )
            for chunk in chunks
        )
        scores = np.concatenate([np.zeros(0), *map(detector.probabilities, excerpts)])
        return to_list_array(pc.list_value_length(candidate_lists).to_numpy(), scores)

    scored_df = candidates.withColumn(
        "probabilities", predict_probabilities("candidates")
    )
    spans = zip_with(
        "candidates",
        "probabilities",
        lambda span, prob: span.dropFields(*_EXCERPT_FIELDS).withField(
            "probability", prob
        ),
    )
    secrets = F.filter(
        spans,
        lambda span: (span.kind != MODEL_KIND)
        | (span.probability >= detector.threshold),
    )
    return scored_df.select("doc_id", secrets.alias("secrets"))
