"""Vectorised tokenizing of Arrow text columns inside Spark tasks.

Whole batches are cut into words and hashed with numpy, without a Python object
per word.  Texts are taken in slices of a few megabytes, so a task's memory
depends on its longest text and not on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that end a word: white space only, or everything in ASCII but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
SEPARATORS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2**64."""
    def ladder(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return ladder(BASE), ladder(pow(BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of some consecutive texts.

    ``hashes``: one 64-bit hash per word, A-Z taken as lower case; ``text``: the
    number of each word's text in the slice; ``first``: for each text its first
    word, and the number of words at the end; ``data`` and ``starts``: the
    lower-cased bytes and where each word begins.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray):
        self.data = LOWER[data]
        inside = ~breaks[self.data]
        before = np.empty_like(inside)
        after = np.empty_like(inside)
        if len(inside):
            before[0], before[1:] = False, inside[:-1]
            after[-1], after[:-1] = False, inside[1:]
            edges = offsets[(offsets > 0) & (offsets < len(data))]
            before[edges] = False
            after[edges - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after)
        size = max(1 << 12, 1 << int(len(data)).bit_length())
        up, down = _powers(size)
        sums = np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)
        begin = np.where(self.starts > 0, sums[self.starts - 1], np.uint64(0)) if len(sums) else sums
        self.hashes = mix((sums[ends] - begin) * down[self.starts]) if len(sums) else sums
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))


def text_slices(column: pa.Array, breaks: np.ndarray = SPACES) -> Iterator[tuple[int, int, Words]]:
    """``(from, to, words)`` for runs of texts of about ``SLICE_BYTES``; nulls are empty."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop, Words(data[offsets[start]: offsets[stop]], offsets[start: stop + 1] - offsets[start], breaks)
        start = stop
