"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of letters, digits and non-ASCII characters; other ASCII
characters separate words, and each ideograph, kana or Hangul syllable is a word
of its own. Texts are expected in lower case (``F.lower``), so that spelling
differences in case and punctuation do not matter. All work is done on the UTF-8
bytes of an Arrow column in pieces of about a megabyte, so a very long text
needs no more memory than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
SHINGLE = 5
_RADIX = 0x9E3779B97F4A7C15 | 1

_byte = np.arange(256)
WORD_BYTE = (
    ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128)
)
IDEOGRAPH_LEAD = (_byte >= 0xE3) & (_byte <= 0xED)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of each text in them.
    A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.fill_null("").cast(pa.large_string())
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash radix and of its inverse modulo 2**64."""
    both = []
    for base in (_RADIX, pow(_RADIX, -1, 1 << 64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        both.append(np.cumprod(p))
    return both[0], both[1]


class WordHasher:
    """Hashes the words of Arrow string columns; keeps its tables between batches."""

    def __init__(self) -> None:
        self._up, self._down = np.zeros(0, np.uint64), np.zeros(0, np.uint64)

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, bounds)``: text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``."""
        data, texts = text_bytes(column)
        hashes, places = [], []
        at = 0
        while at < len(data):
            end = self._cut(data, at)
            found, where = self._piece(data[at:end], texts[np.searchsorted(texts, at) : np.searchsorted(texts, end)] - at)
            hashes.append(found)
            places.append(where + at)
            at = end
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(places), texts)

    @staticmethod
    def _cut(data: np.ndarray, at: int) -> int:
        """The end of the piece that begins at ``at``: never inside a word."""
        end = at + PIECE
        while end < len(data):
            gaps = np.flatnonzero(~WORD_BYTE[data[end : end + 4096]])
            if len(gaps):
                return end + int(gaps[0])
            end += 4096
        return len(data)

    def _piece(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < len(data):
            self._up, self._down = powers(max(len(data), PIECE + 4096))
        word = WORD_BYTE[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        begins[text_starts] = word[text_starts]
        begins |= word & IDEOGRAPH_LEAD[data]
        ends = word.copy()
        ends[:-1] &= ~word[1:] | begins[1:]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        terms = data * self._up[: len(data)]
        sums = np.cumsum(terms)
        return mix((sums[last] - sums[first] + terms[first]) * self._down[first]), first


def shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and their bounds by text.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(made)))
    if not len(words):
        return np.zeros(0, np.uint64), out_bounds
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    runs = padded[: len(words)].copy()
    for k in range(1, size):
        runs *= np.uint64(_RADIX)
        runs += padded[k : k + len(words)]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        whole = 0
        for word in words[bounds[text] : bounds[text + 1]].tolist():
            whole = (whole * _RADIX + word) % (1 << 64)
        runs[bounds[text]] = whole
    start = np.repeat(bounds[:-1] - out_bounds[:-1], made) + np.arange(out_bounds[-1])
    return mix(runs[start]), out_bounds


def distinct_by_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, with their bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[bounds]
