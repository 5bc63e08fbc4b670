"""Words and word hashes of many texts at once, computed on the raw UTF-8 bytes of Arrow batches.

A word is a longest run of characters other than the blank and the control characters 9 to 13.
A to Z are lower-cased. Hashes are unsigned 64-bit numbers and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
"""Texts are taken in slices of about this size, so that a task's arrays stay small."""

_BASE = 0x9E3779B97F4A7C15 | 1
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, SLICE_BYTES + SLICE_BYTES // 2)
        _powers = np.full(size, _BASE, dtype=np.uint64)
        _inverses = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of texts: first row, end row, their bytes, each text's offsets in these.

    A null counts as an empty text. One text longer than the size forms its own slice.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of runs within a list of hashes, given by their first places and the places after their last."""
    powers, inverses = _tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[first]) * inverses[first] + (end - first).astype(np.uint64))


class Words:
    """The words of a slice of texts: byte spans, hashes, and which words belong to which text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        solid = ~_BLANK[data]
        starts, ends = solid.copy(), solid.copy()
        if len(data):
            starts[1:] &= ~solid[:-1]
            ends[:-1] &= ~solid[1:]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            starts[inner] = solid[inner]
            ends[inner - 1] = solid[inner - 1]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, offsets)
        powers, inverses = _tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LOWER[data] * powers[: len(data)], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * inverses[self.start])

    def only(self, which: np.ndarray) -> Words:
        """Some of the words, without their texts' bounds."""
        some = Words.__new__(Words)
        some.start, some.end, some.hash = self.start[which], self.end[which], self.hash[which]
        return some

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of so many words, and each text's bounds among them.

        A text with fewer words has one run, its whole sequence; a text without words has none.
        """
        counts = np.diff(self.bounds)
        many = np.maximum(counts - size + 1, counts > 0)
        bounds = np.concatenate(([0], np.cumsum(many)))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1] - bounds[:-1], many)
        last = np.repeat(self.bounds[1:], many)
        total = np.zeros(len(at), dtype=np.uint64)
        for k in range(size):
            here = np.minimum(at + k, last - 1)
            step = np.where(at + k < last, self.hash[here], np.uint64(k + 1))
            total = mix(total * np.uint64(0xD6E8FEB86659FD93) + step)
        return total, bounds

    def spans(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of word sequences, given by their first words and the words after their last."""
        return sequence_hashes(self.hash, first, end)
