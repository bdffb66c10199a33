"""Array helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How much text a task works on at once. Its working arrays are some tens of times that.
CHUNK_BYTES = 2 << 20
# A smaller amount for work that passes over its arrays many times, which is faster while they stay in the CPU cache.
CACHED_CHUNK_BYTES = 1 << 19
# The fraction of the golden ratio in 64 bits, the usual odd multiplier for spreading numbers.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and every row that differs from the one before in any column."""
    marks = np.zeros(len(columns[0]), dtype=bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a permutation of the unsigned 64-bit numbers that looks random."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_weight(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than `most` plus their last element."""
    starts = np.flatnonzero(
        mark_group_starts(lengths_to_offsets(weights)[:-1] // most)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def text_chunks(
    batches: Iterable[pa.RecordBatch], most: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `most` bytes of `text`. A longer text stays whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        yield from (batch[rows] for rows in slice_by_weight(sizes, most))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, least: int = 100_000
) -> Iterator[dict[str, np.ndarray]]:
    """Rows sorted by `key` as numpy columns, in pieces of about `least` rows that never divide a group."""

    def columns(table: pa.Table) -> dict[str, np.ndarray]:
        return {name: table[name].to_numpy() for name in table.column_names}

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= least:
            table = pa.Table.from_batches(held)
            last_group = int(
                np.flatnonzero(mark_group_starts(table[key].to_numpy()))[-1]
            )
            held = table[last_group:].to_batches()
            if last_group:
                yield columns(table[:last_group])
    if sum(map(len, held)):
        yield columns(pa.Table.from_batches(held))


def _word_bounds(
    data: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes other than ASCII white space starts, and its length. No run crosses into another text."""
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    opens = solid[1:] > solid[:-1]
    closes = solid[1:] < solid[:-1]
    opens[text_starts], closes[text_starts] = solid[text_starts + 1], solid[text_starts]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) - starts


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in reading order, and how many words each of the non-null texts has."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    size = offsets[-1] - offsets[0]
    text_starts = offsets - offsets[0]
    padded = np.zeros(size + 8, np.uint8)
    padded[:size] = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ]
    starts, lengths = _word_bounds(padded[:size], text_starts)
    eight_bytes_from = np.ndarray(size + 1, "<u8", padded, strides=1)

    def blocks(at: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        """Hashes of up to eight bytes of a word, together with how far they are from its end."""
        content = eight_bytes_from[at] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return splitmix64(content + bytes_left.view(np.uint64) * GOLDEN_RATIO)

    hashes = blocks(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    word = np.repeat(longer, further)
    skipped = 8 * ranges(np.ones_like(further), further)
    np.add.at(hashes, word, blocks(starts[word] + skipped, lengths[word] - skipped))
    hashes[longer] = splitmix64(hashes[longer])
    return hashes, np.diff(np.searchsorted(starts, text_starts))


def code_points(text: str) -> np.ndarray:
    """A text's characters as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive runs of values as a column of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
