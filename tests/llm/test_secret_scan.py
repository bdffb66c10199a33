"""Every credential here is made up for the tests."""

import hashlib
import random
import re
import string

import numpy as np
import pytest

from snapdiff.llm import queries
from snapdiff.llm.char_cnn import Network, platt_scaling, recall_threshold, sigmoid
from snapdiff.llm.secret_labels import FINDINGS_SCHEMA, generate_synthetic_findings
from snapdiff.llm.secret_scan import find_candidates, find_secrets, train_detector
from tests.llm.corpus import EDGE_CASE_ROWS, sort_by_repr, frame, with_clashing_columns

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(
        frame(
            spark,
            [*generate_synthetic_findings(8000, seed=1), (None, None, None, None)],
            FINDINGS_SCHEMA,
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        {
            name: values.astype(float)
            for name, values in Network.untrained(9, rng).weights.items()
        }
    )
    symbols = rng.integers(0, 9, (6, 12))
    labels = np.array([0, 1, 1, 0, 1, 0])

    def compute_loss():
        logits = network.logits(symbols)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(symbols, labels).items():
        loss_before = compute_loss()
        step = rng.normal(0, 1e-7, gradient.shape)
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * step), rel=1e-2
        )


def test_calibration_recovers_true_odds_and_threshold_meets_target_recall():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 4, 20_000)
    assert platt_scaling(
        logits, rng.random(20_000) < sigmoid(0.5 * logits - 1)
    ) == pytest.approx((0.5, -1), abs=0.06)
    thresholds = np.array([recall_threshold(rng.random(1000), 0.9) for _ in range(300)])
    assert np.mean(thresholds <= 0.1) > 0.92 and thresholds.mean() > 0.08
    assert recall_threshold(np.ones(5), 0.98) == 0


def test_detector_is_accurate_on_held_out_findings(detector):
    findings = generate_synthetic_findings(3000, seed=2)
    flagged = (
        detector.probabilities(finding[:3] for finding in findings)
        >= detector.threshold
    )
    is_secret = np.array([finding[3] for finding in findings])
    assert flagged[is_secret].mean() >= 0.975 and flagged[~is_secret].mean() < 0.03


def test_model_detects_secrets_missed_by_patterns(spark, detector):
    token = "ghp_Xq7Lm2Zr9Kd4Tb8Wn3Vy6Hc1Pf5Gs0JaEuRi"
    password = "Marigold4821"
    text = f"😀 use {token} or pwd={password}\non 2024-05-17 see /docs/guide/page12.html and user={password}"
    padded_token = "tomorrow" * 500 + token[4:] * 2 + "tomorrow" * 500
    docs_df = with_clashing_columns(frame(spark, [(20, text), (21, padded_token)]))
    spans_by_doc = dict(find_secrets(find_candidates(docs_df), detector).collect())
    assert [(span.kind, text[span.start : span.end]) for span in spans_by_doc[20]] == [
        ("model", token),
        ("model", password),
    ]
    assert [(span.start, span.end) for span in spans_by_doc[21]] == [
        (0, len(padded_token))
    ]
    assert find_secrets(find_candidates(frame(spark, [])), detector).collect() == []


def test_any_value_after_a_credential_key_is_a_candidate(spark):
    # These credentials are fake test data.
    cases = [
        ('password="', "P@ssw0rd!9x", '" next'),
        ("pwd=", "qzvkrmwtxb", " next"),
        ("Authorization: Bearer ", "QZVKRMWTXBHD", "\n"),
        ("Authorization: Basic ", "abcdefgh", ""),
        ("{'db_passphrase': '", "two words; and more", "'}"),
        ("secret=", "abcdefgh!tail", ", next"),
        ("run --api-key ", "a#1", " --fast"),
        ("my password is ", "sésame", "."),
    ]
    spans_by_doc = dict(
        find_candidates(frame(spark, list(enumerate(map("".join, cases))))).collect()
    )
    for doc_id, (prefix, value, _) in enumerate(cases):
        assert (len(prefix), len(prefix + value), value) in [
            (span.start, span.end, span.value) for span in spans_by_doc[doc_id]
        ]


def test_end_to_end_recall_on_single_case_and_special_character_passwords(
    spark, detector
):
    # These credentials are fake test data.
    rng = random.Random(5)
    affixes = [('password="', '"'), ("pwd=", ""), ("Bearer ", "")]
    alphabets = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters + string.digits + "@!#$%&" * 3,
    )
    values = [
        "".join(rng.choices(alphabet, k=rng.randint(8, 24)))
        for alphabet in alphabets
        for _ in range(40)
    ]
    cases = [
        (f"log in with {prefix}", value, f"{suffix} today")
        for value in values
        for prefix, suffix in affixes
    ]
    docs_df = frame(
        spark,
        [
            *enumerate(map("".join, cases)),
            (-1, "so the key is under a stone, and pwd=None here"),
        ],
    )
    spans_by_doc = dict(find_secrets(find_candidates(docs_df), detector).collect())
    fully_detected = [
        any(
            span.start <= len(prefix) and span.end == len(prefix + value)
            for span in spans_by_doc[doc_id]
        )
        for doc_id, (prefix, value, _) in enumerate(cases)
    ]
    assert np.mean(fully_detected) >= 0.975 and spans_by_doc[-1] == []


def test_pattern_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    parts = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        "AKIA",
        "QRS12345",
        "0a1b2c3d" * 2,
        "é",
        " ",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(parts, k=200))) for n in range(150)),
    ]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        matches = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(span for _, _, span in sorted(matches))
        counts = [serialized_spans.count(kind) for kind, *_ in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = [
        (
            *row[:-1],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("model")
            ),
        )
        for row in queries.secret_scan(spark, str(tmp_path)).collect()
    ]
    assert sort_by_repr(actual) == sort_by_repr(expected)
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))
