"""Remove long byte strings that occur more than once in a collection.

A text is represented by sampled suffixes. Every window of `length` bytes picks
its smallest fingerprint of a few bytes (the leftmost of equal ones), so equal
windows pick the same place, and about one suffix per half window is kept. A
suffix is filed under the hash of its first bytes, reaching from the picked
place to that side on which at least half of the window lies.

The suffixes of each new batch of documents are sorted into an array of their
own, which is merge-scanned against the arrays of earlier batches for common
heads. Two arrays of equal rank merge into one of the next rank, so that there
are only logarithmically many. Whatever has a common head is then compared over
its whole windows, which settles every match exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.runtime import scratch_path, ship_package

LENGTH = 200
SEED_BYTES = 32


def suffixes(part: texts.TextSlice, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a picked place: text number, first window
    start (in the slice), number of windows, head hash, and hash of all that
    the windows cover together with their place relative to the head."""
    empty = np.zeros(0, dtype=np.int64)
    if len(part.data) < length:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    prefix = part.prefix(texts.BYTES)
    at = np.arange(len(part.data) - SEED_BYTES + 1)
    seed = texts.hashes(prefix, at, at + SEED_BYTES)
    # High bits: fingerprint; low bits: place, so that the leftmost of equal ones wins.
    bits = np.uint64(int(len(part.data)).bit_length())
    picked = texts.smallest(seed >> bits << bits | at.astype(np.uint64), length - SEED_BYTES + 1)
    picked = (picked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(picked))
    text = part.text_of(start)
    inside = start + length <= part.bounds[text + 1]
    start, text, picked = start[inside], text[inside], picked[inside]
    if not len(start):
        return suffixes(texts.TextSlice(part.data[:0], part.bounds[:1], 0), length)
    half = (length - SEED_BYTES) // 2
    left = picked - start >= half
    new = np.r_[True, (picked[1:] != picked[:-1]) | (left[1:] != left[:-1]) | (np.diff(start) != 1) | (text[1:] != text[:-1])]
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(start)])
    text, picked, left, start = text[first], picked[first], left[first], start[first]
    head = np.where(left, picked - half, picked)
    key = texts.hashes(prefix, head, head + half + SEED_BYTES) ^ left.astype(np.uint64)
    whole = texts.hashes(prefix, start, start + count - 1 + length)
    whole = texts.mix(whole + (head - start).astype(np.uint64) * np.uint64(4096) + count.astype(np.uint64))
    return text, start, count, key, whole


def _suffix_table(docs: DataFrame, length: int, batches: int) -> DataFrame:
    def run(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups:
            for part in texts.slices(batch.column("text")):
                text, start, count, key, whole = suffixes(part, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(text + part.first)),
                        pa.array((start - part.bounds[text]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(key.view(np.int64)),
                        pa.array(whole.view(np.int64)),
                    ],
                    names=["doc_id", "start", "n", "head", "whole"],
                )

    table = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start int, n int, head long, whole long")
    return table.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))


def stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared folder and read again. Parquet packs
    these narrow columns into about half of a checkpoint's bytes."""
    path = scratch_path(table.sparkSession, "matches")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


class SuffixIndex:
    """Sorted arrays of suffix heads, at most one of each rank."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}

    def add(self, heads: DataFrame) -> DataFrame:
        """File the heads (column `head`) of a new batch. Returns those that
        occur twice in the batch or were filed before."""
        new = stored(heads.groupBy("head").agg((F.count("*") > 1).alias("again")).sortWithinPartitions("head"))
        known = [new.join(level, "head", "left_semi").select("head") for level in self.levels.values()]
        found = reduce(DataFrame.union, known, new.where("again").select("head"))
        rank, array = 0, new.select("head")
        while rank in self.levels:
            array, rank = array.union(self.levels.pop(rank)), rank + 1
        self.levels[rank] = stored(array.distinct().sortWithinPartitions("head")) if rank else array
        return found


def _windows(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Hash and place of each single window of the given runs."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    texts_of = docs.select("doc_id", "text").join(listed, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            for part in texts.slices(batch.column("text")):
                own = runs.slice(part.first, len(part))
                row = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy())
                flat = own.flatten()
                start, n = flat.field("start").to_numpy().astype(np.int64), flat.field("n").to_numpy().astype(np.int64)
                at, row = texts.spread(start, n), np.repeat(row, n)
                first = at + part.bounds[row]
                key = texts.hashes(part.prefix(texts.BYTES), first, first + length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + part.first)), pa.array(at.astype(np.int32)), pa.array(key.view(np.int64))],
                    names=["doc_id", "start", "window"],
                )

    return texts_of.mapInArrow(run, "doc_id long, start int, window long")


def repeated_spans(docs: DataFrame, length: int = LENGTH, batches: int = 2) -> DataFrame:
    """Runs of windows of `length` bytes that also start elsewhere: `doc_id`,
    `start` (byte) and `n` (windows that start there one after another)."""
    table = stored(_suffix_table(docs, length, batches))
    index = SuffixIndex()
    heads = reduce(DataFrame.union, [index.add(table.where(F.col("batch") == i).select("head")) for i in range(batches)])
    common = stored(table.drop("batch").join(stored(heads.distinct()), "head", "left_semi"))
    classes = common.groupBy("head", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("one"))
    # Runs found nowhere else as a whole are compared window by window, also
    # with one example of each run under the same head that was found again.
    mixed = classes.where("copies = 1").select("head").distinct()
    single = classes.join(mixed, "head", "left_semi").select("head", "whole", "one.doc_id", "one.start")
    examples = common.join(single, ["head", "whole", "doc_id", "start"], "left_semi").select("doc_id", "start", "n")
    windows = stored(_windows(docs, stored(examples), length))
    again = windows.groupBy("window").agg(F.count("*").alias("copies")).where("copies > 1").select("window")
    whole = common.join(classes.where("copies > 1").select("head", "whole"), ["head", "whole"], "left_semi")
    return whole.select("doc_id", "start", "n").union(windows.join(again, "window", "left_semi").select("doc_id", "start", F.lit(1)))


def remove_repeats(docs: DataFrame, length: int = LENGTH, batches: int = 2) -> DataFrame:
    """Remove every byte covered by a `length`-byte string that also starts
    anywhere else in the collection, the same text included.

    `docs` needs `doc_id` (unique) and `text` (null: empty), taken as UTF-8.
    Matches never cross documents and are judged on the input. Returns one row
    per input row: `doc_id`, `n_bytes`, `spans` (start and end of each maximal
    removed run) and `rest`, the remaining bytes.
    """
    ship_package(docs.sparkSession)
    spans = stored(repeated_spans(docs, length, batches).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 1000):
                some = batch.slice(a, 1000)
                sizes, spans, rests = [], [], []
                for text, runs in zip(some.column("text"), some.column("runs"), strict=True):
                    data = (text.as_py() or "").encode()
                    found = []
                    if runs.is_valid:
                        start, n = (runs.values.field(c).to_numpy().astype(np.int64) for c in ("start", "n"))
                        order = np.argsort(start, kind="stable")
                        start, end = start[order], np.maximum.accumulate((start + n - 1 + length)[order])
                        new = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
                        found = list(zip(start[new].tolist(), end[np.r_[new[1:] - 1, len(end) - 1]].tolist(), strict=True))
                    kept, at = [], 0
                    for start, end in found:
                        kept.append(data[at:start])
                        at = end
                    sizes.append(len(data))
                    spans.append([{"start": s, "end": e} for s, e in found])
                    rests.append(b"".join([*kept, data[at:]]))
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(rests, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "rest"],
                )

    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, rest binary")


def digest(removed: DataFrame) -> DataFrame:
    """Counts and a checksum of what `remove_repeats` returns."""
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return removed.select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256")
    )
