"""A minimal acyclic transducer: a sorted set of words that numbers its members.

Words share their beginnings and, as equal states are merged, their endings.  Each
transition carries how many words sort before those behind it, so the sum along a
word's path is the word's place in sorted order.  Many words are looked up at once,
one byte of all of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """``size`` words.  The transition of state ``s`` by byte ``b`` is row ``base[s] + b`` of
    ``arcs`` if that row's first number is ``s``; the others are the next state and
    the words before.  The last state is the start, and ``final`` marks where words end."""

    size: int
    base: np.ndarray
    final: np.ndarray
    arcs: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.base.nbytes + self.final.nbytes + self.arcs.nbytes

    def ordinals(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place in sorted order of each word ``data[begin:end]``, -1 for unknown ones."""
        out = np.full(len(begin), -1, np.int64)
        word, at, stop = np.arange(len(begin)), begin, end
        state = np.full(len(begin), len(self.base) - 1, np.int32)
        before = np.zeros(len(begin), np.int64)
        while len(word):
            over = at == stop
            if over.any():
                done = over & self.final[state]
                out[word[done]] = before[done]
                word, at, stop, state, before = (x[~over] for x in (word, at, stop, state, before))
            arc = self.arcs[self.base[state] + data[at]]
            known = arc[:, 0] == state
            if not known.all():
                word, at, stop, before, arc = (x[known] for x in (word, at, stop, before, arc))
            state, before, at = arc[:, 1], before + arc[:, 2], at + 1
        return out

    def word(self, ordinal: int) -> bytes:
        """The word at a place in sorted order."""
        state, out = len(self.base) - 1, bytearray()
        while ordinal or not self.final[state]:
            row = self.arcs[self.base[state]: self.base[state] + 256]
            byte = np.flatnonzero((row[:, 0] == state) & (row[:, 2] <= ordinal))[-1]
            out.append(byte)
            state, ordinal = row[byte, 1], ordinal - row[byte, 2]
        return bytes(out)


def build(words: Iterable[bytes]) -> Transducer:
    """The transducer of distinct words given in byte order."""
    states: dict[tuple, int] = {}
    final, held, owner, byte, target, before = [], [], [], [], [], []

    def close(ends: bool, arcs: list[int]) -> int:
        """The number of the state with these transitions (byte, state, byte, state and so on)."""
        key = (ends, *arcs)
        state = states.get(key)
        if state is None:
            state = states[key] = len(final)
            n = int(ends)
            for b, to in zip(arcs[::2], arcs[1::2]):
                owner.append(state)
                byte.append(b)
                target.append(to)
                before.append(n)
                n += held[to]
            final.append(ends)
            held.append(n)
        return state

    path, previous, size = [[False, []]], b"", 0
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        while len(path) > shared + 1:
            state = close(*path.pop())
            path[-1][1] += (previous[len(path) - 1], state)
        if word:
            path += ([False, []] for _ in word[shared:])
            path[-1][0] = True
            size += 1
        previous = word
    # The start is kept apart from equal states, so that it is the last one.
    states.clear()
    close(*path[0])

    owner, byte = np.array(owner, np.int32), np.array(byte, np.int32)
    first = np.searchsorted(owner, np.arange(len(final) + 1))
    low, high = np.zeros(len(final), np.int64), np.full(len(final), -1, np.int64)
    some = first[1:] > first[:-1]
    low[some], high[some] = byte[first[:-1][some]], byte[first[1:][some] - 1]
    width = high - low + 1
    base = np.cumsum(width) - width - low + 256
    arcs = np.full((int(width.sum()) + 512, 3), -1, np.int32)
    arcs[base[owner] + byte] = np.column_stack([owner, target, before]) if len(owner) else np.empty((0, 3))
    return Transducer(size, base.astype(np.int32), np.array(final, bool), arcs)
