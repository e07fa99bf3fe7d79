"""Cutting Arrow text columns into words as Arrow strings, inside Spark tasks.

Texts are taken in slices of a few megabytes.  A longer text is a slice of its
own and needs some ten times its size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def separators(is_separator) -> np.ndarray:
    """Which bytes end a word: those below 128 for which ``is_separator`` holds."""
    return np.array([i < 128 and is_separator(chr(i)) for i in range(256)])


SPACES = separators(lambda c: c in " \t\n\v\f\r")
NOT_ALNUM = separators(lambda c: not c.isalnum())
NOT_ALPHA = separators(lambda c: not c.isalpha())


@dataclass
class Tokens:
    """The words of texts ``start`` to ``stop`` of a column, A-Z in lower case.

    ``text``: the number of each word's text, counted from ``start``.  The words lie
    end to end in ``data``, parted by one space if asked for; ``begin`` and ``end`` tell where.
    """

    start: int
    stop: int
    text: np.ndarray
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def strings(self) -> pa.Array:
        """The words as an Arrow array; only without spaces between them."""
        offsets = np.append(self.begin, len(self.data)).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.begin), pa.py_buffer(offsets), pa.py_buffer(self.data))


def _cut(start: int, stop: int, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray, spaced: bool) -> Tokens:
    inside = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(begin, offsets))
    lengths = end - begin
    kept = inside
    if spaced:
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        gap = end[end < len(data)]
        lengths = lengths.copy()
        lengths[: len(gap)] += ~inside[gap]
    packed = LOWER[data[kept]]
    if spaced:
        packed[breaks[packed]] = 32
    starts = np.cumsum(lengths) - lengths
    return Tokens(start, stop, np.repeat(np.arange(stop - start), counts), packed, starts, starts + (end - begin))


def token_slices(column: pa.Array, breaks: np.ndarray, spaced: bool = False) -> Iterator[Tokens]:
    """The words of runs of whole texts of about ``SLICE_BYTES``.  A null text has none."""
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
        yield _cut(start, stop, data[offsets[start]: offsets[stop]], offsets[start: stop + 1] - offsets[start], breaks, spaced)
        start = stop
