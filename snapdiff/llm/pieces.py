"""SentencePiece n-best encoding and decoding.

A segmentation's score is the sum of its piece scores. For a unigram model, the best segmentation matches
SentencePiece's own output. A BPE model's scores are merge ranks, so its best path is a valid encoding in the same
vocabulary but may differ from the result of greedy merging.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices, and each batch
needs only one lattice per distinct word. No shuffle is required.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    concat,
    posexplode,
    reverse,
    size,
    struct,
    transform,
)
from sentencepiece import SentencePieceProcessor

from snapdiff.llm.arrays import (
    CACHED_CHUNK_BYTES,
    to_list_array,
    code_points,
    lengths_to_offsets,
    text_chunks,
)
from snapdiff.llm.documents import select_keyed_texts
from snapdiff.llm.lattice import Lattice, Vocabulary
from snapdiff.llm.tables import use_small_batches

DEFAULT_MODEL = "piece_bpe_32k.model"
_EDIT_TYPE = pa.struct(
    [("start", pa.int32()), ("stop", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)
_ENCODED_SCHEMA = (
    "doc_id long, ids array<int>, score double,"
    "alternatives array<struct<score: double, edits: array<struct<start: int, stop: int, ids: array<int>>>>>,"
    "round_trips boolean"
)


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            "the model has no byte fallback, so it cannot spell every text"
        )
    pieces = {
        piece_id: (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(len(model))
        if not (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        )
    }
    return Vocabulary(
        pieces, byte_ids, len(model), leading_space=model.normalize("a") != "a"
    )


def _split_words(
    texts: pa.Array, leading_space: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words, including leading spaces, and the offset of each text's first word."""
    prefix = b" " * leading_space
    text_bytes = [
        text and prefix + text for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text_starts = lengths_to_offsets(
        np.fromiter(map(len, text_bytes), np.int64, len(text_bytes))
    )
    buffer = b"".join(text_bytes)
    is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(buffer) + 1, dtype=bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_starts] = True
    word_starts = np.flatnonzero(is_word_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(buffer)
    )
    return words.dictionary_encode(), np.searchsorted(word_starts, text_starts)


def _find_next_best_paths(
    lattice: Lattice,
    words: np.ndarray,
    offsets: np.ndarray,
    ids: np.ndarray,
    n_paths: int,
) -> list[tuple]:
    """Return up to `n_paths` next-best paths for a text, as (score loss, edits to the best path).

    `ids` is the best path and `offsets` gives each word's start in it. Only the words with the smallest margin over
    their second-best path are searched, since changing any other word loses at least as much as changing one of these.
    """
    candidates = sorted(
        np.argsort(lattice.leads(words), kind="stable")[:n_paths].tolist()
    )
    best_spans = [
        (
            int(offsets[i]),
            int(offsets[i + 1]),
            ids[offsets[i] : offsets[i + 1]].tolist(),
        )
        for i in candidates
    ]
    paths = lattice.ranked_paths(words[candidates].tolist()) if candidates else []
    alternatives = (
        (
            loss,
            [
                (start, stop, new)
                for (start, stop, old), new in zip(best_spans, path, strict=True)
                if new != old
            ],
        )
        for loss, path in paths
    )
    return list(
        islice(((loss, edits) for loss, edits in alternatives if edits), n_paths)
    )


def _ids_to_bytes(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Convert each list of ids to bytes, keeping any leading space added during encoding."""
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    piece_bytes = vocabulary.spellings.take(ids.flatten()).fill_null(b"")
    return pc.binary_join(
        to_list_array(lengths, piece_bytes), pa.scalar(b"", pa.large_binary())
    )


def _decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    prefix = b" " * vocabulary.leading_space
    texts = [
        text.removeprefix(prefix).decode(errors="replace")
        for text in _ids_to_bytes(vocabulary, ids).to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


def _encode_batches(
    vocabulary: Vocabulary, n_best: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, CACHED_CHUNK_BYTES):
        words, word_offsets = _split_words(chunk["text"], vocabulary.leading_space)
        distinct_words = words.dictionary
        word_indices = words.indices.to_numpy()
        codes = code_points("".join(distinct_words.to_numpy(zero_copy_only=False)))
        lattice = Lattice(vocabulary, codes, pc.utf8_length(distinct_words).to_numpy())
        paths = lattice.best_paths().take(word_indices)
        ids = paths.flatten().to_numpy()
        id_offsets = paths.offsets.to_numpy()
        scores, alternatives = [], []
        for start, stop in zip(word_offsets[:-1], word_offsets[1:], strict=True):
            offsets = id_offsets[start : stop + 1] - id_offsets[start]
            next_best = _find_next_best_paths(
                lattice,
                word_indices[start:stop],
                offsets,
                ids[id_offsets[start] :],
                n_best - 1,
            )
            scores.append(lattice.best_scores(word_indices[start:stop]).sum())
            alternatives.append(
                [(scores[-1] - loss, edits) for loss, edits in next_best]
            )
        encoded = to_list_array(np.diff(id_offsets[word_offsets]), ids)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ids": encoded,
                "score": pa.array(scores, pa.float64()),
                "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
                "round_trips": pc.equal(
                    _decode_ids(vocabulary, encoded), chunk["text"]
                ),
            }
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Encode each full text, returning `doc_id`, the best segmentation's `ids` and `score`, and its alternatives.

    `alternatives` has up to `n_best - 1` entries, best first. Each has a score and its `edits` relative to `ids`,
    which `explode_segmentations` applies. Ties are broken deterministically. `round_trips` is true if decoding
    `ids` reproduced the text. Texts are not normalised, so every character is preserved.
    A null or empty text has no ids, a score of 0 and no alternatives. The output has one row per input row.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    use_small_batches(docs.sparkSession)
    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(partial(_encode_batches, vocabulary, n_best), _ENCODED_SCHEMA)
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode `encode` output into one row per segmentation, with `doc_id`, zero-based `rank`, `score` and `ids`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit.start),
            edit.ids,
            F.slice(ids, edit.stop + 1, size(ids)),
        )

    def expand_alternative(alt: Column) -> Column:
        return struct(
            alt.score.alias("score"),
            aggregate(reverse(alt.edits), "ids", apply_edit).alias("ids"),
        )

    ranked_paths = concat(
        array(struct("score", "ids")), transform("alternatives", expand_alternative)
    )
    return encoded.select(
        "doc_id", posexplode(ranked_paths).alias("rank", "path")
    ).select("doc_id", "rank", "path.*")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a list of ids to text, returning null for a null list.

    Control, unknown and null ids are skipped, invalid UTF-8 is replaced with U+FFFD, and an id outside the
    vocabulary raises an error.
    """

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(vocabulary, id_lists)

    return decode_batch(ids)
