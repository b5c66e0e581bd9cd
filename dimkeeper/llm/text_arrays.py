"""Arrow text columns as flat byte arrays, for whole-batch numpy work inside tasks.

The bytes of many texts lie in one array; texts, lines and words are ranges in it. A
running polynomial sum gives the 64-bit hash of any range in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled together up to this many bytes; a longer text is handled alone.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the longest table asked for is kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


@dataclass
class Texts:
    """Texts as ranges ``starts[i]:ends[i]`` of one array of UTF-8 bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def running(self) -> np.ndarray:
        """Running sum of byte values times powers, with a leading 0."""
        out = np.empty(len(self.data) + 1, np.uint64)
        out[0] = 0
        np.cumsum(_BYTE_VALUES[self.data] * powers(_BASE, len(self.data)), out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range; equal ranges have equal hashes."""
        x = (self.running[ends] - self.running[starts]) * powers(_BASE_INVERSE, len(self.data) + 1)[starts]
        return mix(x + (ends - starts).astype(np.uint64))

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.ends] - total[self.starts]

    def split(self, is_gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and text numbers of the longest runs of bytes that are no gap."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.starts] = edge[self.ends] = True
        kept = ~is_gap
        before = np.concatenate([[True], is_gap])
        after = np.concatenate([is_gap, [True]])
        starts = np.flatnonzero(kept & (before[:-1] | edge[:-1]))
        ends = np.flatnonzero(kept & (after[1:] | edge[1:])) + 1
        return starts, ends, np.searchsorted(self.ends, starts, side="right")

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.split(SPACE[self.data])


def texts_of(column: pa.Array) -> Iterator[Texts]:
    """The texts of a string or binary column in pieces of bounded size; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.binary() if pa.types.is_string(column.type) else pa.large_binary()
    column = pc.fill_null(column.cast(kind).cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        own = offsets[at : to + 1] - offsets[at]
        yield Texts(data[offsets[at] : offsets[to]], own[:-1], own[1:])
        at = to
