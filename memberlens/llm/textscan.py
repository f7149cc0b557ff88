"""Words, lines and rolling hashes of whole batches of texts, computed on their UTF-8 bytes.

A :class:`Slice` lays the texts of some consecutive rows end to end in one byte array.
Words are runs of bytes other than ASCII white space.  The hash of any byte or word range
comes from prefix sums, so equal ranges have equal 64-bit hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
#: For work that handles each distinct word of a slice once.
WORD_SLICE_BYTES = 2 << 20
U = np.uint64
_MULT, _MOD = 0x9E3779B97F4A7C15 | 1, 1 << 64
_INVERSE = pow(_MULT, -1, _MOD)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=U) * U(2) + U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: The white space that separates words.
BLANKS = " \t\n\v\f\r"
_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _MULT) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` (kept and extended between calls)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, U)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


class Rolling:
    """Hashes of ranges of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, U)
        np.cumsum(codes * powers(len(codes)), out=self.sums[1:])
        self.inverse = powers(len(codes) + 1, _INVERSE)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(U)
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + length * U(0xD6E8FEB86659FD93))

    def windows(self, size: int) -> np.ndarray:
        """Hash of every range of ``size`` codes, by its start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n] + U(size * 0xD6E8FEB86659FD93 % _MOD))


class Slice:
    """Texts of consecutive rows: ``data`` holds their bytes, text i is data[bounds[i]:bounds[i+1]]."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.n = len(bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def owner(self, at: np.ndarray) -> np.ndarray:
        """The text that each byte position belongs to."""
        return np.searchsorted(self.bounds[1:], at, side="right")

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of each word, and where each text's words begin (n + 1 bounds)."""
        inside = ~_SPACE[self.data]
        edge = np.zeros(len(inside) + 1, bool)  # a word may not go on from one text into the next
        edge[self.bounds] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and text of each line (split at ``\\n``; every text has one at least)."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.r_[self.bounds[:-1], breaks + 1], kind="stable")
        owner = np.sort(np.r_[np.arange(self.n), self.owner(breaks)], kind="stable")
        ends = np.sort(np.r_[self.bounds[1:], breaks], kind="stable")
        return starts, ends, owner

    def rolling(self) -> Rolling:
        return Rolling(_BYTE_CODES[self.data])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``limit`` bytes; a null counts as an empty text."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    column = column.fill_null(b"") if column.null_count else column
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Slice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def window_owner(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``size`` items that stay inside one text, and their texts."""
    count = np.maximum(np.diff(bounds) - size + 1, 0)
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) + np.repeat(bounds[:-1] - np.r_[0, np.cumsum(count)[:-1]], count), owner


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """For each start, the first position of the smallest of ``width`` values (compared on 36 bits)."""
    low = U((1 << 28) - 1)
    best = (values & ~low) | np.arange(len(values), dtype=U)
    have = 1
    while have < width:
        step = min(have, width - have)
        best = np.minimum(best[:-step], best[step:])
        have += step
    return (best & low).astype(np.int64)
