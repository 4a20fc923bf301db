"""Splitting and hashing the words of Arrow text columns with numpy.

Texts stay in Arrow's buffers: words are found as byte ranges, so a batch costs a few passes
over its bytes and no Python object per word.  Separators are ASCII, hence byte positions in
UTF-8 are safe to cut at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def _table(ranges: list[tuple[int, int]]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes that end a word: ASCII white space only.
WHITE_SPACE = _table([(0x09, 0x0D), (0x20, 0x20)])
#: Bytes that end a word once A-Z are lower-cased: all of ASCII but digits and a-z.
NOT_ALPHANUMERIC = _table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_TAIL_MASK = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


@dataclass
class Words:
    """The words of several texts, in order.

    ``data`` holds the bytes of all texts, ``texts`` the byte offset of each text (and the end),
    ``starts`` and ``ends`` the byte range of each word, and ``first`` the index of each text's
    first word (and the number of words).
    """

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def left(self) -> np.ndarray:
        """How many words of its text follow from each word on, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(lengths), 0
        while start < len(lengths):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(column: pa.Array, separators: np.ndarray, lower: bool = False) -> Words:
    """The words of a string column; a null text has none."""
    column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole number; one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, read eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
    at, left = words.starts, words.ends - words.starts
    hashes = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    rows = np.arange(len(at))
    while len(rows):
        hashes[rows] = mix(hashes[rows] ^ (eight[at] & _TAIL_MASK[np.minimum(left, 8)]))
        more = left > 8
        rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return hashes


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; runs may cross texts.

    The result has one entry for each start at which a whole run fits.
    """
    def join(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
        n = max(0, len(b) - shift)
        return mix(a[:n] * np.uint64(0x9E3779B97F4A7C15) + b[shift:shift + n])

    run, size = hashes, 1
    while size * 2 <= length:
        run, size = join(run, run, size), size * 2
    return run if size == length else join(run, run, length - size)
