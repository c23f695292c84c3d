"""Words, lines and word n-grams of whole texts as 64-bit hashes.

Texts come as an Arrow string array; numpy works on their UTF-8 bytes, about a
megabyte at a time, so memory follows the longest single text and not the
batch. Separators are ASCII, so a byte table classifies them exactly.

A word's hash is a polynomial over random byte codes modulo 2**64, mixed
afterwards. It depends on the word's bytes only: every task, run and machine
gets the same value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are what lies between spaces, tabs and line ends.
SPACED = _byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are runs of ASCII digits, letters and all non-ASCII characters.
ALPHANUMERIC = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])

_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], dtype=np.uint8)
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES)
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


@dataclass
class TextBlock:
    """Some consecutive texts and their words.

    ``rows`` is the slice of the array that the block covers. ``first`` has one
    entry more than there are texts: the words of text ``i`` are
    ``first[i]:first[i + 1]``. ``start`` and ``end`` are byte positions in ``data``.
    """

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray
    _sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each span of bytes."""
        if not len(start):
            return np.zeros(0, dtype=np.uint64)
        _, down = _powers.get(len(self.data) + 1)
        return mix((self._sums[end] - self._sums[start]) * down[start] + _ODD)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def text_blocks(texts: pa.Array, is_word: np.ndarray = SPACED, lower: bool = False) -> Iterator[TextBlock]:
    """The texts' words, block by block; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield _block(slice(at, to), data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at], is_word, lower)
        at = to


def _block(rows: slice, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, lower: bool) -> TextBlock:
    n = len(data)
    inside = is_word[data]
    edges = offsets[(offsets > 0) & (offsets < n)]  # a word ends where its text ends
    before, after = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[edges], after[edges - 1] = False, False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    up, _ = _powers.get(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODES[(_LOWER if lower else _AS_IS)[data]] * up[:n], dtype=np.uint64, out=sums[1:])
    block = TextBlock(rows, data, offsets, np.searchsorted(start, offsets), start, end, np.zeros(0, np.uint64), sums)
    block.word = block.hash_spans(start, end)
    return block


def ngrams(block: TextBlock, size: int, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, and the index of each one's first word.

    A text of fewer words gives one n-gram of all its words if ``whole_short``, else none.
    """
    last = np.repeat(block.first[1:], block.counts)
    index = np.arange(len(block.word))
    full = index + size <= last
    if whole_short:
        short = np.repeat((block.counts > 0) & (block.counts < size), block.counts)
        full |= short & (index == np.repeat(block.first[:-1], block.counts))
    index, last = index[full], last[full]
    padded = np.concatenate((block.word, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(len(index), dtype=np.uint64)
    for j in range(size):
        total = total * _ODD + np.where(index + j < last, padded[index + j], np.uint64(0))
    return mix(total), index


def repeated(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values that occur more than once in their group, and of all but the first of each."""
    key = mix(value + (group.astype(np.uint64) + np.uint64(1)) * _ODD)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, twice = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later
