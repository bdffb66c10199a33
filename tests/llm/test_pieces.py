import heapq
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from snapdiff.llm.pieces import (
    DEFAULT_MODEL,
    decode,
    encode,
    load_vocabulary,
    explode_segmentations,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_by_repr,
    frame,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def best_scores(text, scores, n_best):
    """Return the top `n_best` scores over all segmentations of the text, ignoring word boundaries."""
    text, unknown_score = "▁" + text.replace(" ", "▁"), min(scores.values()) - 10
    best = [[0.0]]
    for end in range(1, len(text) + 1):
        edges = [
            (start, scores.get(text[start:end]))
            for start in range(max(end - 16, 0), end - 1)
        ]
        edges.append((end - 1, scores.get(text[end - 1], unknown_score)))
        totals = (
            prefix_score + score
            for start, score in edges
            if score is not None
            for prefix_score in best[start]
        )
        best.append(heapq.nlargest(n_best, totals))
    return best[-1]


def test_n_best_segmentations_match_exhaustive_search(spark, model, vocabulary):
    rng = random.Random(1)
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(259, len(model))
    }
    parts = ["the", "ing", "a", "aa", " ", " ", "   ", "\n", "é", "𐀀", "tion", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(150)]
    texts += ["7", "to to to to to to", *(random_text(seed, 40) for seed in range(10))]
    paths_by_doc = {}
    for row in explode_segmentations(
        encode(frame(spark, list(enumerate(texts))), vocabulary, n_best=6)
    ).collect():
        paths_by_doc.setdefault(row.doc_id, []).append(row)
    for doc_id, text in enumerate(texts):
        paths = sorted(paths_by_doc[doc_id], key=lambda row: row.rank)
        assert [row.score for row in paths] == best_scores(text, scores, 6)
        assert len({tuple(row.ids) for row in paths}) == len(paths)
        for row in paths:
            assert model.decode(row.ids) == text
            assert any(map(model.is_byte, row.ids)) or row.score == sum(
                map(model.get_score, row.ids)
            )


@pytest.mark.parametrize("n_best", [1, 3])
def test_encode_decode_round_trip_is_lossless(spark, vocabulary, n_best):
    rows = [*EDGE_CASE_ROWS, (9, "  spaces  around  "), (10, random_text(1, 50_000))]
    encoded_df = encode(with_clashing_columns(frame(spark, rows)), vocabulary, n_best)
    actual = encoded_df.select(
        "doc_id", decode("ids", vocabulary), "round_trips"
    ).collect()
    assert sort_by_repr(actual) == sort_by_repr(
        (doc_id, text or "", True) for doc_id, text in rows
    )
    assert encode(frame(spark, []), vocabulary, n_best).count() == 0


def test_decodes_sentencepiece_ids(spark, model, vocabulary):
    id_lists = [
        [1, *model.encode("Grüße,\n  𐀀 world"), 2],
        [],
        None,
        [model.piece_to_id("<0xFF>"), None],
    ]
    decoded_df = frame(spark, [(ids,) for ids in id_lists], "ids array<int>").select(
        decode("ids", vocabulary)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "Grüße,\n  𐀀 world",
        "",
        None,
        "�",
    ]
