"""Stretches of words that repeat with a fixed period, such as a line pasted
over and over, found in every text by its suffix array.

A square is a stretch of words written twice in a row. Two suffixes that start
one period apart and agree on exactly that many words begin the last square of
such a stretch. In the suffix array they lie on two sides of a minimum of the
common prefixes, so it is enough to take each suffix of the smaller side and
look up where the suffixes one period before and behind it stand. Moving such a
square to the left as long as its words agree gives the whole run.

The alphabets of different texts are kept apart, so one suffix array serves a
slice of many texts and no match crosses from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm import texts
from marquee.runtime import ship_package

# Suffixes looked up at a time, which bounds the arrays.
CHUNK = 1 << 20


class SuffixArray:
    """Suffixes of a symbol sequence in order, with the ranks that sorting by
    1, 2, 4, ... symbols gave; equal ranks mean equal symbols."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        _, group, size = np.unique(symbols, return_inverse=True, return_counts=True)
        rank = (np.cumsum(size) - size)[group]
        self.levels = [np.append(rank, -1).astype(np.int32)]
        active, width = np.arange(n), 1
        while True:
            active = active[np.bincount(rank, minlength=n)[rank[active]] > 1]
            if not len(active):
                break
            behind = self.levels[-1][np.minimum(active + width, n)].astype(np.int64) + 1
            key = rank[active] * (n + 1) + behind
            order = np.argsort(key)
            active, key = active[order], key[order]
            old, at = rank[active], np.arange(len(active))
            place = old + at - np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
            rank[active] = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], place, 0))
            self.levels.append(np.append(rank, -1).astype(np.int32))
            width *= 2
        self.rank = rank
        self.suffixes = np.empty(n, dtype=np.int64)
        self.suffixes[rank] = np.arange(n)

    def common_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from the different places a and b on."""
        length = np.zeros(len(a), dtype=np.int64)
        for j in reversed(range(len(self.levels))):
            ranks = self.levels[j]
            length += (ranks[a + length] == ranks[b + length]).astype(np.int64) << j
        return length

    def common_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree just before the different places a < b."""
        length = np.zeros(len(a), dtype=np.int64)
        for j in reversed(range(len(self.levels))):
            ranks, start = self.levels[j], a - length - (1 << j)
            same = (start >= 0) & (ranks[np.maximum(start, 0)] == ranks[np.maximum(start + b - a, 0)])
            length += same.astype(np.int64) << j
        return length


def _sides(common: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries of `common`, the first entry of the stretch before them that
    is nowhere smaller, and the end of the stretch behind that is all larger."""
    levels = [common]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        half = 1 << (len(levels) - 1)
        lowest = np.minimum(levels[-1][:-half], levels[-1][half:])
        if not lowest.any():
            break
        levels.append(lowest)
    value = common[nodes]
    left, right = nodes.copy(), nodes + 1
    for j in reversed(range(len(levels))):
        lowest, width = levels[j], 1 << j
        start = left - width
        left = np.where((start >= 0) & (lowest[np.maximum(start, 0)] >= value), start, left)
        fits = right < len(lowest)
        right = np.where(fits & (lowest[np.where(fits, right, 0)] > value), right + width, right)
    return left, right


def _last_squares(array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that its next symbol ends."""
    suffixes, rank, n = array.suffixes, array.rank, len(array.rank)
    common = np.zeros(n, dtype=np.int64)
    same = 1 + np.flatnonzero(array.levels[0][suffixes[1:]] == array.levels[0][suffixes[:-1]])
    common[same] = array.common_ahead(suffixes[same - 1], suffixes[same])
    left, right = _sides(common, same)
    first, middle, period = left - 1, same, common[same]
    small_left = middle - first <= right - middle
    begin = np.where(small_left, first, middle)
    size = np.where(small_left, middle - first, right - middle)
    low, high = np.where(small_left, middle, first), np.where(small_left, right, middle)
    starts, periods = [], []
    total = np.cumsum(size)
    cuts = np.unique(np.searchsorted(total, np.arange(0, total[-1] + CHUNK, CHUNK), side="left")) if len(total) else []
    for a, b in zip(cuts, [*cuts[1:], len(size)], strict=True) if len(cuts) else []:
        node = np.repeat(np.arange(a, b), size[a:b])
        suffix = suffixes[texts.spread(begin[a:b], size[a:b])]
        for other, start in ((suffix + period[node], suffix), (suffix - period[node], suffix - period[node])):
            inside = (other >= 0) & (other < n)
            place = rank[np.where(inside, other, 0)]
            found = inside & (place >= low[node]) & (place < high[node])
            starts.append(start[found])
            periods.append(period[node[found]])
    none = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(starts or none), np.concatenate(periods or none)


def find_runs(symbols: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all stretches that repeat at least
    twice, have `min_length` symbols or more and cannot be extended; sorted by
    start, then period."""
    if not len(symbols):
        return (np.zeros(0, dtype=np.int64),) * 3
    array = SuffixArray(symbols)
    square, period = _last_squares(array)
    start, end = square - array.common_behind(square, square + period), square + 2 * period
    long = end - start >= min_length
    start, end, period = start[long], end[long], period[long]
    # A run is also found under multiples of its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])] if len(start) else np.zeros(0, dtype=bool)
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(part: texts.TextSlice, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> pa.Array:
    """The given words of each text, joined by one space."""
    size = ends - starts + 1
    stops = np.cumsum(size)
    data = np.append(part.data, np.uint8(32))[texts.spread(starts, size)]
    data[stops - 1] = 32
    last = np.r_[text[1:] != text[:-1], True] if len(text) else np.zeros(0, dtype=bool)
    keep = np.ones(len(data), dtype=bool)
    keep[stops[last] - 1] = False
    offsets = np.zeros(len(part) + 1, dtype=np.int64)
    offsets[1:] = np.cumsum(np.bincount(text, weights=size - last, minlength=len(part)))
    return pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data[keep])).cast(pa.string())


def _runs_of(part: texts.TextSlice, min_words: int) -> list[pa.Array]:
    starts, ends, text = part.runs(texts.SPACE)
    count = np.bincount(text, minlength=len(part))
    first = np.cumsum(count) - count
    words = texts.hashes(part.prefix(texts.BYTES), starts, ends)
    begin, end, period = find_runs(texts.mix(words + texts.mix(text.astype(np.uint64) + np.uint64(1))), min_words)
    repeats = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(repeats, begin + period, 1)
    np.add.at(repeats, end, -1)
    stay = np.cumsum(repeats)[:-1] == 0
    owner = text[begin]
    offsets = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(begin - first[owner]), pa.array(end - begin), pa.array(period)], names=["start", "length", "period"])
    return [pa.array(count), pa.ListArray.from_arrays(pa.array(offsets), runs), _joined(part, starts[stay], ends[stay], text[stay])]


def periodic_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Runs of repeating words in every whole text, and the text without them.

    `docs` needs `doc_id` and `text`; other columns are ignored. Words are
    separated by ASCII white space. Returns one row per input row, repeated
    rows included:

    * `doc_id`, `n_words`
    * `runs`: array of (`start`, `length`, `period`) in words, by start and then
      period. A run repeats its first `period` words at least twice in all, has
      `min_words` words or more, and no neighbouring word continues it. Runs may
      overlap. A text without runs has an empty array.
    * `collapsed`: the text's words joined by one space, without those that a
      run repeats after its first period.

    A null or empty text has no words, no runs and an empty `collapsed`; an empty
    table gives an empty table. A task's memory grows with its longest text.
    """
    ship_package(docs.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch.column("text")):
                ids = batch.column("doc_id").slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([ids, *_runs_of(part, min_words)], names=["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
