"""Short codes for vectors: every vector is cut into equal parts, and each part
is replaced by the number of the nearest of a few entries of its codebook.

All arithmetic on components is exact on integers, so codebooks and codes do
not depend on partitioning. Comparing every part with every entry in every round
is avoided by pivots, a few fixed points for each part position: distances from
the parts to their pivots are computed once and stored with the parts. In each
round the triangle inequality turns them and the distances from pivots to entries
into lower bounds. Entries are tried in the order of these bounds, until no bound
is below the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.runtime import checkpoint, scratch_path, ship_package

# Scaled components stay below this, so that sums of squares fit 64 bits.
LIMIT = 1 << 26
# Relative error allowed for stored distances (float32).
SLACK = 1e-6


class VectorCodes(NamedTuple):
    """`codes` has one row per vector: `vec_id`, `label`, `code` (an entry number
    per part) and `error` (squared distances to these entries, summed);
    `codebooks` holds the entries by part, entry and component."""

    codes: DataFrame
    codebooks: np.ndarray


def _fits(vector: str, scale: int) -> Column:
    in_range = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT / scale))
    return F.coalesce(in_range, F.lit(False))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Integer vectors as an array by row, part and component."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), parts, -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances from the points a[i] to the points b[j]."""
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2).astype(np.float64))


def spread_out(entries: np.ndarray, n: int) -> np.ndarray:
    """Up to `n` of the entries, each as far as possible from those before it."""
    chosen = [0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(_distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest entry for each point (ties: the lowest), the squared
    distance to it, and how many distances were computed."""
    from_pivots = _distances(entries, pivots)
    bound = np.zeros((len(points), len(entries)))
    for p in range(len(pivots)):
        near, far = to_pivots[:, p, None].astype(np.float64), from_pivots[None, :, p]
        np.maximum(bound, np.abs(near - far) - SLACK * (near + far), out=bound)
    bound *= bound * (1 - SLACK)
    order = np.argsort(bound, axis=1)
    best = np.full(len(points), np.iinfo(np.int64).max)
    code, rows, computed = np.zeros(len(points), dtype=np.int64), np.arange(len(points)), 0
    for j in range(len(entries)):
        entry = order[rows, j]
        open_ = bound[rows, entry] <= best[rows]
        rows, entry = rows[open_], entry[open_]
        if not len(rows):
            break
        gap = points[rows] - entries[entry]
        distance = (gap * gap).sum(axis=1)
        computed += len(rows)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < code[rows]))
        best[rows[better]], code[rows[better]] = distance[better], entry[better]
    return code, best, computed


def _with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    parts = len(pivots)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = _parts(batch.column("point"), parts)
            far = np.stack([_distances(own[:, k], pivots[k]) for k in range(parts)], axis=1).astype(np.float32)
            size = far.shape[1] * far.shape[2]
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(far) + 1, dtype=np.int32) * size), pa.array(far.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "to_pivots"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema.fields)
    return points.mapInArrow(measured, f"{fields}, to_pivots array<float>")


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of a batch, and entry and squared distance of each part."""
    own = _parts(batch.column("point"), len(books))
    far = pc.list_flatten(batch.column("to_pivots")).to_numpy(zero_copy_only=False).reshape(len(own), len(books), -1)
    found = [nearest_entries(own[:, k], far[:, k], books[k], pivots[k]) for k in range(len(books))]
    return own, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _refined(points: DataFrame, books: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, dtype=np.int64), np.zeros((parts * entries, width), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                own, code, _ = _assigned(batch, books, pivots)
                place = (code + np.arange(parts) * entries).reshape(-1)
                count += np.bincount(place, minlength=len(count))
                np.add.at(total, place, own.reshape(-1, width))
        used = np.flatnonzero(count)
        column = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * width), pa.array(total[used].reshape(-1)))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), column], names=["place", "n", "total"])

    sums = points.mapInArrow(summed, "place long, n long, total array<long>").groupBy("place")
    refined = books.reshape(-1, width).copy()
    # One row per codebook entry, whatever the size of the table.
    for row in sums.agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")).collect():
        refined[row["place"]] = [value // row["n"] for value in row["total"]]
    return refined.reshape(books.shape)


def _codes(points: DataFrame, books: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, code, distance = _assigned(batch, books, pivots)
                column = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(code) + 1, dtype=np.int32) * len(books)), pa.array(code.astype(np.int32).reshape(-1))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), column, pa.array(distance.sum(axis=1))], names=["vec_id", "label", "code", "error"]
                )

    kinds = [f"{c} {points.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]
    return points.mapInArrow(coded, ", ".join([*kinds, "code array<int>", "error long"]))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, n_pivots: int = 3) -> VectorCodes:
    """Fit a codebook for each of `parts` equal parts of the vectors and encode all of them.

    `vectors` needs `vec_id`, `embedding` and `label`; other columns are ignored.
    Components become the integers floor(scale * x). Codebooks start as the parts of
    the vectors with the `entries` smallest vec_ids; in each round, every entry
    moves to the rounded-down mean of the parts nearest to it, and an entry without
    parts stays. Equal distances go to the lower entry.

    Left out are vectors that are null, hold a null or non-finite component or one
    beyond 2^26 / scale, or differ in length from the vector with the smallest
    vec_id. Vectors that `parts` doesn't divide are filled up with zeros. With fewer
    vectors than `entries` there are as many entries as vectors; an empty table
    has no codes and no codebooks. Repeated rows each keep their row.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where(_fits("embedding", scale) & (F.size("embedding") > 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")
    )
    first = usable.orderBy("vec_id", "point").limit(1).collect()
    size = len(first[0]["point"]) if first else parts
    missing = -size % parts
    usable = usable.where(F.size("point") == size)
    if missing:
        usable = usable.withColumn("point", F.concat("point", F.array_repeat(F.lit(0), missing)))
    start = [r["point"] for r in usable.orderBy("vec_id", "point").limit(entries).select("point").collect()]
    books = np.array(start, dtype=np.int64).reshape(len(start), parts, -1 if start else 1).transpose(1, 0, 2)
    if not start:
        return VectorCodes(usable.select("vec_id", "label", F.col("point").alias("code"), F.lit(0).cast("long").alias("error")), books)
    pivots = np.stack([spread_out(book, n_pivots) for book in books])
    path = scratch_path(spark, "vector-parts")
    _with_pivot_distances(usable, pivots).write.parquet(path)
    points = spark.read.parquet(path)
    for _ in range(rounds):
        books = _refined(points, books, pivots)
    return VectorCodes(checkpoint(_codes(points, books, pivots)), books)
