"""Vectorised views of text columns inside Arrow batches.

A batch of texts is one UTF-8 byte buffer. These helpers find words in it and
give each word a 64-bit hash with a handful of array passes, so that no
operator loops over words in Python. Texts are handled in slices of a few
megabytes, which bounds a task's memory whatever the batch size; one text
longer than that forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# White space of the word pattern [^\x20\x09-\x0D]+.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    return np.random.default_rng(20260101).integers(1, 1 << 63, size=256, dtype=np.uint64) | np.uint64(1)


BYTES = _byte_values()
# The same values with A-Z read as a-z.
BYTES_LOWER = BYTES.copy()
BYTES_LOWER[65:91] = BYTES[97:123]


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _round_up(n: int) -> int:
    return max(SLICE_BYTES + 1, 1 << int(n).bit_length())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextSlice:
    """Consecutive texts of a batch: `data` holds their bytes, text i being
    data[bounds[i]:bounds[i + 1]], and `first` is the batch row of text 0."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data, self.bounds, self.first = data, bounds, first
        self._prefix = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each maximal run of bytes whose
        `gap` entry (by byte value) is false; runs never cross texts."""
        inside = ~gap[self.data]
        if not len(inside):
            empty = np.zeros(0, dtype=np.int64)
            return empty, empty, empty
        cut = np.zeros(len(inside) + 1, dtype=bool)
        cut[self.bounds] = True
        start = inside.copy()
        start[1:] &= ~inside[:-1] | cut[1:-1]
        end = inside.copy()
        end[:-1] &= ~inside[1:] | cut[1:-1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        return starts, ends, self.text_of(starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text number of sorted byte positions."""
        at = np.searchsorted(positions, self.bounds)
        return np.repeat(np.arange(len(self), dtype=np.int64), np.diff(at))

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Sums that give any substring's hash by `hashes`; `values` maps bytes to numbers."""
        return running(values[self.data])


def running(values: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any run of 64-bit values by `hashes`."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_round_up(len(values)), _BASE)[: len(values)], out=out[1:])
    return out


def hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end), equal for equal bytes."""
    inverse = _powers(_round_up(len(prefix) - 1), _INVERSE)
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about `size` bytes; null texts are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield TextSlice(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row)
        row = stop


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def sums(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Sum of `values` by sorted or unsorted group number, as float64."""
    return np.bincount(groups, weights=values, minlength=n)[:n]


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values
