"""Whole-text hashing in bulk: words, lines and shingles of an Arrow column as numpy arrays.

Inside a task, an Arrow batch holds many texts back to back in one byte
buffer.  ``TextBlock`` hashes every word or line of that buffer with a few
array operations instead of a Python loop over words.  Words are maximal runs
of bytes other than the ASCII blanks (space, tab to carriage return); a null
text has none.  Hashes are 64 bits wide and the same in every process, so they
can be grouped and joined across executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about this many bytes, to bound a task's memory.
BLOCK_BYTES = 2 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(n, dtype=_U) + _U(1)) * _U(0x9E3779B97F4A7C15) + _U(seed))


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    up = np.ones(1, _U)
    down = np.ones(1, _U)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 1))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, _U)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


class TextBlock:
    """The texts of one block: their bytes and where each text starts and ends."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
        self.bytes = _LOWER[raw] if lower else raw
        self.offsets = at - at[0]
        self.blank = _BLANK[self.bytes]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self, flags: np.ndarray, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """How many flagged bytes each text (or each given span) has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:] if ends is None else ends] - total[self.offsets[:-1] if starts is None else starts]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes in each span; equal bytes have equal hashes wherever they stand."""
        if self._sums is None:
            up, _ = _Powers.get(len(self.bytes) + 1)
            sums = np.zeros(len(self.bytes) + 1, _U)
            np.cumsum((self.bytes.astype(_U) + _U(1)) * up[:len(self.bytes)], out=sums[1:])
            self._sums = sums
        _, down = _Powers.get(len(self.bytes) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text where its words begin in these arrays."""
        word = ~self.blank
        first, last = word.copy(), word.copy()
        first[1:] &= self.blank[:-1]
        last[:-1] &= self.blank[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(word))]
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in order, and for each text where its words begin (one more at the end)."""
        starts, ends, at = self.word_spans()
        return self.hash_spans(starts, ends), at

    def line_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of all lines: what a split at newlines gives."""
        breaks = np.flatnonzero(self.bytes == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([self.offsets[1:], breaks])
        text_of_break = np.searchsorted(self.offsets, breaks, "right") - 1
        text = np.concatenate([np.arange(len(self)), text_of_break])
        start_order, end_order = np.lexsort((starts, text)), np.lexsort((ends, text))
        return starts[start_order], ends[end_order], text[start_order]


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``most`` bytes each; a longer text stands alone."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield start, i
            start, held = i, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def text_of(at: np.ndarray) -> np.ndarray:
    """For each word (or shingle), the number of its text, from the texts' offsets."""
    return np.repeat(np.arange(len(at) - 1), np.diff(at))


def shingles(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's offsets in them.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle; a text without words has none.
    """
    n = np.diff(at)
    weights = random_words(size + 1, 77)
    sums = np.zeros(len(words), _U)
    for j in range(size):
        sums[:len(words) - j] += words[j:] * weights[j] if j < len(words) else _U(0)
    whole = np.ones(len(words), bool)
    tail = np.minimum(n, size - 1)
    back = np.arange(1, size)
    drop = (at[1:, None] - back[None, :])[back[None, :] <= tail[:, None]]
    whole[drop] = False
    short = np.flatnonzero((n > 0) & (n < size))
    for i in short:
        whole_text = np.append(words[at[i]:at[i + 1]], _U(n[i]))
        sums[at[i]] = (whole_text * weights[:len(whole_text)]).sum(dtype=_U)
    whole[at[short]] = True
    out = mix(sums[whole])
    return out, np.concatenate([[0], np.cumsum(np.where(n == 0, 0, np.maximum(n - size + 1, 1)))])


def distinct_per_text(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, sorted, with the texts' new offsets."""
    text = text_of(at)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[first], np.concatenate([[0], np.cumsum(np.bincount(text[first], minlength=len(at) - 1))]).astype(np.int64)
