"""Near-duplicate texts by ProbMinHash.

Each distinct word shingle of a text sends out arrivals of a Poisson process
whose rate is its weight, and each arrival falls on a random register. A
register keeps the shingle that arrived first. Two texts agree in a register
with a probability equal to the probability Jaccard similarity of their weighted
shingles. Registers are compared in bands; texts that share a band are verified
on their shingles.

Texts that share a band are first compared with one of them only, another one in
each band, which already joins groups of copies, whatever their size. Then just those pairs
in a band are compared that no chain of links connects yet, so that no link
between classes is lost and groups of copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.components import components
from marquee.llm.neighbours import keyed_runs
from marquee.llm.shingles import weighted_shingles
from marquee.runtime import broadcast_if_small, checkpoint, ship_package

BANDS, ROWS = 20, 4
ROUNDS = 2
FINE = 512
BLOCK_ROWS = 2000


def _uniform(key: np.ndarray) -> np.ndarray:
    return ((key >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def sketch(text: np.ndarray, key: np.ndarray, weight: np.ndarray, n: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """The winning shingle of each register (columns) for n texts (rows), given
    each text's distinct shingles and their weights."""
    first = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, dtype=np.uint64)
    time, turn = np.zeros(len(key)), 0
    while len(key):
        turn += 1
        draw = texts.mix(key + np.uint64(turn * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        time = time - np.log(_uniform(draw)) / weight
        at = text * registers + (texts.mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = key[won]
        # A shingle whose last arrival is later than every register's winner is done.
        early = time < first.reshape(n, registers).max(axis=1)[text]
        text, key, weight, time = text[early], key[early], weight[early], time[early]
    return winner.reshape(n, registers)


def _sketches(docs: DataFrame, weighted: bool) -> DataFrame:
    """For each document with words: two hashes that name its shingles, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, text, key, count in weighted_shingles(batch.column("text")):
                has = np.bincount(text, minlength=n) > 0
                winner = sketch(text, key, count if weighted else np.ones(len(key)), n)[has]
                name = np.zeros((2, n), dtype=np.uint64)
                for i in range(2):
                    np.add.at(name[i], text, texts.mix(key + np.uint64(i)) * (2 * count + 1).astype(np.uint64))
                bands = np.zeros((len(winner), BANDS), dtype=np.uint64)
                for r in range(ROWS):
                    bands = texts.mix(bands + winner[:, r::ROWS]) + np.arange(BANDS, dtype=np.uint64)
                flat = pa.array(bands.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(np.flatnonzero(has) + first)),
                        pa.array(name[0, has].view(np.int64)),
                        pa.array(name[1, has].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(winner) + 1, dtype=np.int32) * BANDS), flat),
                    ],
                    names=["doc_id", "a", "b", "bands"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, a long, b long, bands array<long>")


def _fine_sketches(docs: DataFrame, weighted: bool) -> DataFrame:
    """One byte of each of many registers, for a close estimate of similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, text, key, count in weighted_shingles(batch.column("text")):
                winner = sketch(text, key, count if weighted else np.ones(len(key)), n, FINE)
                registers = [r.tobytes() for r in (winner >> np.uint64(56)).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, n), pa.array(registers, type=pa.binary())], names=["doc_id", "registers"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, registers binary")


def _across(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of ids in one band whose classes (x, y) differ and whose registers
    agree (`alike` of them) in nearly the share `threshold`. `rows` has `band`, `doc_id`, `class`,
    `bands` and `registers`. Bands with many rows are cut into blocks, and a
    block meets all rows of its band as a stream."""
    least = int(FINE * threshold - 4 * np.sqrt(FINE * threshold * (1 - threshold)))
    sizes = rows.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    roles = F.explode(F.array(F.lit(0), F.lit(1))).alias("role")
    met = (
        rows.join(sizes, "band").select("*", roles)
        .withColumn("block", F.explode(F.when(F.col("role") == 0, own).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
        .select("band", "block", "role", "doc_id", "class", "bands", "registers")
        .repartition("band", "block").sortWithinPartitions("band", "block", "role")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for (band, block, role), run in keyed_runs(batches, ["band", "block", "role"]):
            if (band, block) != current:
                current, parts = (band, block), []
            columns = (
                run.column("doc_id").to_numpy(),
                run.column("class").to_numpy(),
                run.column("bands").flatten().to_numpy().reshape(-1, BANDS),
                np.frombuffer(b"".join(run.column("registers").to_pylist()), dtype=np.uint8).reshape(-1, FINE),
            )
            if role == 0:
                parts.append(columns)
                continue
            parts = [tuple(np.concatenate(x) for x in zip(*parts, strict=True))]
            ids, classes, bands, registers = parts[0]
            for i in range(0, run.num_rows, 32):
                x_ids, x_classes, x_bands, x_registers = (c[i : i + 32] for c in columns)
                near = (x_ids[:, None] < ids[None, :]) & (x_classes[:, None] != classes[None, :])
                near[near] = (x_registers[:, None, :] == registers[None, :, :]).sum(axis=2)[near] >= least
                x, y = np.nonzero(near)
                # Each pair counts in the first band that it shares only.
                first = (x_bands[x] == bands[y]).argmax(axis=1)
                once = x_bands[x, first] == band
                if once.any():
                    x, y = x[once], y[once]
                    alike = (x_registers[x] == registers[y]).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in (x_ids[x], ids[y], np.minimum(x_classes[x], classes[y]), np.maximum(x_classes[x], classes[y]), alike)],
                        names=["a", "b", "x", "y", "alike"],
                    )

    return met.mapInArrow(compare, "a long, b long, x long, y long, alike long")


def similarities(left: pa.Array, right: pa.Array, weighted: bool) -> np.ndarray:
    """Probability Jaccard similarity of the texts in each row; without
    weights, the share of common distinct shingles."""
    out = np.zeros(len(left))
    if not len(left):
        return out
    size = sum(pc.fill_null(pc.binary_length(column), 0).to_numpy().astype(np.int64) for column in (left, right))
    part = np.cumsum(size) // texts.SLICE_BYTES
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    for start, n in zip(starts.tolist(), np.diff(np.r_[starts, len(left)]).tolist(), strict=True):
        sets = []
        for column in (left, right):
            parts = weighted_shingles(column.slice(start, n))
            sets.append([np.concatenate(x) for x in zip(*[(t + f, k, c) for f, _, t, k, c in parts], strict=True)])
        (ta, ka, ca), (tb, kb, cb) = sets
        text, key = np.r_[ta, tb], np.r_[ka, kb]
        side = np.r_[np.zeros(len(ta), dtype=bool), np.ones(len(tb), dtype=bool)]
        weight = np.r_[ca, cb].astype(float) if weighted else np.ones(len(key))
        order = np.lexsort((side, key, text))
        text, key, weight = text[order], key[order], weight[order]
        both = np.flatnonzero((text[1:] == text[:-1]) & (key[1:] == key[:-1]))
        if not weighted:
            common = np.bincount(text[both], minlength=n)
            out[start : start + n] = common / np.maximum(np.bincount(text, minlength=n) - common, 1)
            continue
        # For each common shingle: 1 / sum over all shingles of the larger ratio.
        only = np.ones(len(key), dtype=bool)
        only[both] = only[both + 1] = False
        is_right = side[order]
        rest_a = np.bincount(text[only & ~is_right], weights=weight[only & ~is_right], minlength=n)
        rest_b = np.bincount(text[only & is_right], weights=weight[only & is_right], minlength=n)
        bounds = np.searchsorted(text[both], np.arange(n + 1))
        common, repeats = np.diff(bounds), np.bincount(text[weight > 1], minlength=n)
        out[start : start + n] = common / np.maximum(common + rest_a + rest_b, 1)
        for i in np.flatnonzero(repeats):
            out[start + i] = 0
            a, b = weight[both[bounds[i] : bounds[i + 1]]], weight[both[bounds[i] : bounds[i + 1]] + 1]
            kinds, times = np.unique(np.stack([a, b], axis=1), axis=0, return_counts=True)
            for x, y in kinds:
                worst = (times * np.maximum(kinds[:, 0] / x, kinds[:, 1] / y)).sum() + rest_a[i] / x + rest_b[i] / y
                out[start + i] += times[(kinds[:, 0] == x) & (kinds[:, 1] == y)][0] / worst
    return out


def _verified(pairs: DataFrame, docs: DataFrame, threshold: float, weighted: bool) -> DataFrame:
    """The pairs (a, b) of ids whose texts are similar enough."""
    ids = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()
    own = docs.select("doc_id", "text").join(broadcast_if_small(ids), F.col("doc_id") == F.col("_id"), "left_semi")
    left, right = own.toDF("a", "left"), own.toDF("b", "right")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = pa.array(similarities(batch.column("left"), batch.column("right"), weighted) >= threshold)
            yield batch.select(["a", "b"]).filter(good)

    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def _links_between(pairs: DataFrame, docs: DataFrame, threshold: float, weighted: bool) -> list[DataFrame]:
    """At least one verified link (a, b) for all classes x and y that have one.

    The most similar pair of two classes is verified first. Only where it fails,
    the next 8, 64, ... pairs of these classes follow, until none is left."""
    best = Window.partitionBy("x", "y").orderBy(F.desc("alike"), "a", "b")
    left, last, links = checkpoint(pairs.withColumn("rank", F.row_number().over(best))), 1, []
    while not left.isEmpty():
        some = left.where(F.col("rank") <= last)
        links.append(checkpoint(_verified(some.select("a", "b"), docs, threshold, weighted)))
        linked = some.join(links[-1], ["a", "b"]).select("x", "y").distinct()
        left = checkpoint(left.where(F.col("rank") > last).join(linked, ["x", "y"], "left_anti"))
        last = 8 * last + 1
    return links


def near_duplicate_texts(docs: DataFrame, threshold: float = 0.8, weighted: bool = True) -> DataFrame:
    """Classes of texts linked by a shingle similarity of `threshold` or more.

    `docs` needs `doc_id` (unique) and `text`. Shingles are runs of five
    lower-cased, white-space separated words; with `weighted`, each weighs as
    often as it occurs, else all weigh the same and the similarity is the plain
    Jaccard similarity. Texts without words are alike to nothing. Returns one
    row per input row: `doc_id`, `class_id` (smallest id in its class),
    `class_size` and `kept` (doc_id = class_id).
    """
    ship_package(docs.sparkSession)
    every = docs.select("doc_id")
    sketches = checkpoint(_sketches(docs, weighted))
    texts_once = sketches.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    copies = checkpoint(sketches.join(texts_once, ["a", "b"]).select("doc_id", "first"))
    distinct = sketches.join(copies.where("doc_id = first").select("doc_id"), "doc_id")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("_size")).where("_size > 1").drop("_size")
    near = checkpoint(banded.select("doc_id", "band").join(shared, "band"))
    member, links = near.withColumn("class", F.col("doc_id")), []
    for turn in range(ROUNDS):
        chosen = F.min(F.struct(F.xxhash64("doc_id", "band", F.lit(turn)), "doc_id", "class")).alias("leader")
        leaders = member.groupBy("band").agg(chosen, F.min("class").alias("_low"), F.max("class").alias("_high")).where("_low <> _high")
        stars = member.join(leaders, "band").where("class <> leader.class").select(
            F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b")
        )
        links.append(checkpoint(_verified(checkpoint(stars.distinct()), docs, threshold, weighted)))
        classes = components(reduce(DataFrame.union, links))
        member = checkpoint(
            near.join(classes, F.col("doc_id") == F.col("id"), "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("class"))
        )
    # Bands in which several classes still meet: compare across classes only.
    mixed = member.groupBy("band").agg(F.min("class").alias("_low"), F.max("class").alias("_high")).where("_low <> _high").select("band")
    open_rows = checkpoint(member.join(mixed, "band"))
    ids = broadcast_if_small(open_rows.select("doc_id").distinct())
    fine = _fine_sketches(docs.join(ids, "doc_id", "left_semi"), weighted)
    open_rows = open_rows.join(distinct.select("doc_id", "bands"), "doc_id").join(checkpoint(fine), "doc_id")
    links += _links_between(_across(open_rows, threshold), docs, threshold, weighted)
    links.append(copies.where("doc_id <> first").select("first", "doc_id"))
    classes = components(reduce(DataFrame.union, links)).toDF("doc_id", "class_id")
    found = every.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return found.join(sizes, "class_id").select("doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept"))
