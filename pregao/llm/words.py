"""Words and hashes of whole Arrow batches of texts, computed on byte arrays with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are treated as UTF-8; every separator is a single byte, so words can be
found in the bytes directly. Hashes are 64-bit and depend on the bytes alone, so they agree
between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds the working arrays.
SLICE_BYTES = 2 << 20

#: Multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n - 1)`` modulo 2**64; the longest list so far is kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """A slice of texts: their bytes joined, where each text begins, and where its words are.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``; the words of text
    ``t`` are ``first[t]`` to ``first[t + 1]``.
    """

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each byte range, the same for equal bytes."""
        if self.sums is None:
            value = self.data.astype(np.uint64)
            value += np.uint64(1)
            value *= powers(BASE, len(self.data))
            self.sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(value, out=self.sums[1:])
        total = self.sums
        return mixed((total[ends] - total[starts]) * powers(INVERSE, len(self.data) + 1)[starts])

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        upper = (self.data >= 65) & (self.data <= 90)
        return replace(self, data=np.where(upper, self.data + np.uint8(32), self.data), sums=None)

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sums of a per-byte array over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def separators(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _texts(row: int, data: np.ndarray, offsets: np.ndarray, separates: Callable[[np.ndarray], np.ndarray]) -> Texts:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separates(data)
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    # A word that runs over the end of a text is cut there.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    owner = np.searchsorted(offsets, starts, side="right") - 1
    first = np.searchsorted(starts, offsets)
    return Texts(row, data, offsets, starts, ends, owner, first)


def slices(texts: pa.Array, separates: Callable[[np.ndarray], np.ndarray] = separators, size: int | None = None) -> Iterator[Texts]:
    """The texts of an Arrow string array in slices of ``size`` bytes at most; null counts as empty.

    ``separates`` tells which bytes part words, by default white space.

    ``row`` of a slice is the position of its first text in the array. A longer text has a slice
    of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + (size or SLICE_BYTES), side="right")) - 1)
        yield _texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], separates)
        row = end


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; runs may cross texts (see ``full``)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(BASE)
        out += hashes[k : k + n]
    return mixed(out)


def full(texts: Texts, size: int) -> np.ndarray:
    """Whether the run of ``size`` words that starts at each word (as in ``windows``) lies in one text."""
    n = max(0, len(texts.starts) - size + 1)
    return texts.owner[:n] == texts.owner[size - 1 : size - 1 + n]
