"""Lattice of all segmentations of words into vocabulary pieces, with Viterbi and n-best path search."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from snapdiff.llm.arrays import to_list_array, lengths_to_offsets

NO_PIECE, AS_BYTES = -1, -2
_SPACE_MARK = "▁"
_CODE_POINT_BITS = 21
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


class Vocabulary:
    """A trie of pieces and their scores. `byte_ids` are the UTF-8 byte fallback ids for unknown characters."""

    def __init__(
        self,
        pieces: dict[int, tuple[str, float]],
        byte_ids: Sequence[int],
        size: int,
        leading_space: bool,
    ):
        self.leading_space = leading_space
        self.byte_ids = np.array(byte_ids, np.int32)
        min_score = min(score for _, score in pieces.values())
        # The last two entries are the scores for `AS_BYTES` and `NO_PIECE`.
        self.scores = np.array(
            [*[-np.inf] * size, min_score - _UNKNOWN_PENALTY, -np.inf]
        )
        piece_bytes = [b""] * size
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        transitions: dict[int, int] = {}
        piece_by_node: dict[int, int] = {}
        for piece_id, (piece, score) in pieces.items():
            text, node = piece.replace(_SPACE_MARK, " "), 0
            if " " in text.lstrip(" "):
                raise ValueError(f"the piece {piece!r} spans several words")
            for character in text:
                node = transitions.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            piece_by_node[node], self.scores[piece_id], piece_bytes[piece_id] = (
                piece_id,
                score,
                text.encode(),
            )
        self.longest = max(len(piece) for piece, _ in pieces.values())
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.piece_at = np.array(
            [piece_by_node.get(node, NO_PIECE) for node in range(len(transitions) + 1)],
            np.int32,
        )
        self._steps = pd.Index(np.fromiter(transitions, np.int64))

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one character, returning 0 (also the root) where there is no transition."""
        return self._steps.get_indexer(nodes << _CODE_POINT_BITS | codes) + 1

    def spell_as_bytes(self, codes: np.ndarray) -> np.ndarray:
        """Encode code points as UTF-8 and return the byte fallback ids."""
        return self.byte_ids[
            np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]


class Lattice:
    """Segmentation lattices for a batch of words, scored in one vectorized Viterbi forward pass.

    Characters are indexed consecutively across all words. `pieces[i, k]` is the piece of length k + 1 that ends at
    character i, and `forward[i]` is the best score of the word prefix that ends there.
    """

    def __init__(self, vocabulary: Vocabulary, codes: np.ndarray, lengths: np.ndarray):
        self.vocabulary, self.codes = vocabulary, codes
        offsets = lengths_to_offsets(lengths)
        self.firsts = offsets[:-1]
        self.lasts = offsets[1:] - 1
        self.pieces = self._find_pieces(np.repeat(self.lasts, lengths))
        self.forward = np.empty(len(codes))
        self._best_length = np.empty(len(codes), np.int32)
        self._lead = np.empty(len(codes))
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        for depth, n_active in enumerate(active_counts):
            self._advance(self.firsts[longest_first[:n_active]] + depth, depth)

    def _find_pieces(self, word_ends: np.ndarray) -> np.ndarray:
        pieces = np.full((len(self.codes), self.vocabulary.longest), NO_PIECE, np.int32)
        ends = np.arange(len(self.codes))
        nodes = np.zeros(len(self.codes), np.int64)
        for length_idx in range(self.vocabulary.longest):
            nodes = self.vocabulary.step(nodes, self.codes[ends])
            pieces[ends, length_idx] = self.vocabulary.piece_at[nodes]
            can_extend = (nodes > 0) & (ends < word_ends[ends])
            ends = ends[can_extend] + 1
            nodes = nodes[can_extend]
        pieces[pieces[:, 0] == NO_PIECE, 0] = AS_BYTES
        return pieces

    def _advance(self, ends: np.ndarray, depth: int) -> None:
        """Run one Viterbi step for the characters at offset `depth` within their words."""
        width = min(depth + 1, self.vocabulary.longest)
        rows = np.arange(len(ends))
        path_scores = self.vocabulary.scores[self.pieces[ends, :width]]
        path_scores[:, :depth] += self.forward[
            ends[:, None] - np.arange(1, min(depth, width) + 1)
        ]
        best = path_scores.argmax(axis=1)
        self.forward[ends], self._best_length[ends] = path_scores[rows, best], best + 1
        path_scores[rows, best] = -np.inf
        prefix_margins = np.where(best < depth, self._lead[ends - best - 1], np.inf)
        self._lead[ends] = np.minimum(
            prefix_margins, self.forward[ends] - path_scores.max(axis=1)
        )

    def best_scores(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the score of each word's best path."""
        return self.forward[self.lasts[word_indices]]

    def leads(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the score margin between each word's two best paths, or infinity if it has only one path."""
        return self._lead[self.lasts[word_indices]]

    def best_paths(self) -> pa.ListArray:
        """Return the token ids on each word's best path."""
        is_piece_end = np.zeros(len(self.codes), dtype=bool)
        ends, starts = self.lasts, self.firsts
        while len(ends):
            is_piece_end[ends] = True
            ends = ends - self._best_length[ends]
            ends, starts = ends[ends >= starts], starts[ends >= starts]
        ends = np.flatnonzero(is_piece_end)
        pieces = self.pieces[ends, self._best_length[ends] - 1]
        unknown_codes = self.codes[ends[pieces == AS_BYTES]]
        token_counts = np.ones(len(ends), np.int64)
        token_counts[pieces == AS_BYTES] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_codes, side="right"
        )
        ids = np.repeat(pieces, token_counts)
        ids[ids == AS_BYTES] = self.vocabulary.spell_as_bytes(unknown_codes)
        return to_list_array(
            np.diff(
                np.cumsum(token_counts)[np.searchsorted(ends, self.lasts)], prepend=0
            ),
            ids,
        )

    def ranked_paths(
        self, word_indices: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the paths through a word sequence, best first, as (loss relative to the best path, ids per word).

        Uses backward A* search from the last character (Nagata, 1994). The forward score is an exact heuristic,
        so a partial path's priority equals its final loss and no expansion is wasted.
        """
        scores = self.vocabulary.scores
        forward = self.forward
        tiebreaker = count()
        # On equal loss, expand the path closest to the start so that tied paths are completed one at a time.
        queue = [
            (
                0.0,
                len(word_indices) - 1,
                int(self.lasts[word_indices[-1]]),
                next(tiebreaker),
                None,
            )
        ]
        while queue:
            loss, word_pos, end, _, path = heapq.heappop(queue)
            if word_pos < 0:
                yield loss, self._ids_along(path, len(word_indices))
                continue
            start = int(self.firsts[word_indices[word_pos]])
            for length_idx, piece in enumerate(
                self.pieces[end, : end - start + 1].tolist()
            ):
                if piece != NO_PIECE:
                    prev_end = end - length_idx - 1
                    heuristic = forward[prev_end] if prev_end >= start else 0.0
                    next_state = (
                        (word_pos, prev_end)
                        if prev_end >= start
                        else (word_pos - 1, int(self.lasts[word_indices[word_pos - 1]]))
                    )
                    step_loss = float(forward[end] - (scores[piece] + heuristic))
                    heapq.heappush(
                        queue,
                        (
                            loss + step_loss,
                            *next_state,
                            next(tiebreaker),
                            (word_pos, end, piece, path),
                        ),
                    )

    def _ids_along(self, path: tuple | None, n_words: int) -> list[list[int]]:
        ids: list[list[int]] = [[] for _ in range(n_words)]
        while path:
            word_pos, end, piece, path = path
            if piece == AS_BYTES:
                ids[word_pos] += self.vocabulary.spell_as_bytes(
                    self.codes[end : end + 1]
                ).tolist()
            else:
                ids[word_pos].append(piece)
        return ids
