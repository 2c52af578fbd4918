"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of the unit vectors, form a grid of cells. A
vector is listed in the cell of its two nearest codewords. It then visits the
cells around it in the order of the least distance that a vector listed there
can have, the sum of one bound per half, and stops where that exceeds the
threshold's distance: every pair is found, from both sides. Each visit compares
it with the listed vectors exactly. Full cells are cut into blocks, and a block
meets its visitors as a stream, so that no group of copies has to fit a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.neighbours import keyed_runs
from marquee.llm.vectors import matrix, usable
from marquee.runtime import broadcast_if_small, checkpoint, ship_package

BLOCK_ROWS = 4000
VISITORS = 1000


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)[None, :] - 2 * points @ centres.T).clip(0)


def _codebook(points: np.ndarray, n: int, steps: int = 12) -> np.ndarray:
    """k-means centres, started from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)]
    for _ in range(steps):
        near = _squares(points, centres).argmin(axis=1)
        count = np.bincount(near, minlength=len(centres))
        total = np.stack([np.bincount(near, weights=x, minlength=len(centres)) for x in points.T], axis=1)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return np.unique(centres, axis=0)


class MultiIndex:
    """The grid of cells for unit vectors of one length."""

    def __init__(self, sample: np.ndarray, codewords: int):
        self.half = sample.shape[1] // 2
        self.books = [_codebook(sample[:, : self.half], codewords), _codebook(sample[:, self.half :], codewords)]

    def _bounds(self, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest codeword, and the square of the least distance from each
        point to the region of each codeword: that to the farthest of the
        planes that separate the region from the others."""
        square = _squares(points, book)
        gap = np.sqrt(_squares(book, book))
        np.fill_diagonal(gap, np.inf)
        bound = np.zeros_like(square)
        for other in range(len(book)):
            np.maximum(bound, (square - square[:, other, None]) / (2 * gap[:, other])[None, :], out=bound)
        return square.argmin(axis=1), bound**2

    def cells(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell that lists each point, and (point, cell) for all cells that
        can hold points within the distance `reach`."""
        (first, a), (second, b) = (
            self._bounds(p, book) for p, book in zip((points[:, : self.half], points[:, self.half :]), self.books, strict=True)
        )
        point, cell = np.nonzero((a[:, :, None] + b[:, None, :] <= reach**2 + 1e-9).reshape(len(points), -1))
        return first * len(self.books[1]) + second, point, cell


def _unit(column: pa.Array) -> np.ndarray:
    data = matrix(column)
    data /= np.abs(data).max(axis=1, keepdims=True)
    return data / np.sqrt((data**2).sum(axis=1, keepdims=True))


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a link matrix, a column number that is equal
    for all of them that are connected within the matrix."""
    column = np.arange(linked.shape[1])
    while True:
        row = np.where(linked, column[None, :], linked.shape[1]).min(axis=1)
        new = np.minimum(column, np.where(linked, row[:, None], linked.shape[1]).min(axis=0))
        if (new == column).all():
            return row, column
        column = new


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, sample_rows: int = 20_000) -> DataFrame:
    """Links and classes of vectors with a cosine of `threshold` or more.

    `vectors` needs `vec_id` (unique), `embedding` and `label`; only vectors
    with equal, non-null labels are compared, in double precision. Vectors that
    are null or zero, or hold null or non-finite components, link with nothing,
    and neither do vectors of different lengths. The codebooks are fitted on at
    most `sample_rows` vectors. Returns one row per input row: `vec_id`,
    `n_links`, `component_id` (smallest id reachable by links) and `kept`.
    """
    ship_package(vectors.sparkSession)
    every = vectors.select("vec_id")
    good = vectors.where(usable("embedding") & F.col("label").isNotNull()).select("vec_id", "label", "embedding")
    n = good.count()
    sample = good.select("embedding", F.size("embedding").alias("n")).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    codewords = int(np.clip(np.ceil(np.sqrt(n / 4000)), 2, 64))
    index = {
        int(size): MultiIndex(_unit(pa.array(rows["embedding"].tolist())), codewords) for size, rows in sample.groupby("n") if size > 1
    }
    grid, reach = vectors.sparkSession.sparkContext.broadcast(index), float(np.sqrt(2 - 2 * threshold))
    label = good.schema["label"].dataType.simpleString()

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (size,), batch in keyed_runs(batches, ["size"]):
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                home, point, cell = np.zeros(part.num_rows, dtype=np.int64), np.arange(part.num_rows), np.zeros(part.num_rows, dtype=np.int64)
                if size in grid.value:
                    home, point, cell = grid.value[size].cells(_unit(part.column("embedding")), reach)
                row = pa.array(np.r_[np.arange(len(home)), point])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(row) for c in ("vec_id", "label", "size", "embedding")), pa.array(np.r_[home, cell]), pa.array(np.r_[np.zeros(len(home)), np.ones(len(point))].astype(np.int32))],
                    names=["vec_id", "label", "size", "embedding", "cell", "role"],
                )

    rows = good.withColumn("size", F.size("embedding")).select("vec_id", "label", "size", "embedding")
    visiting = rows.mapInArrow(visits, f"vec_id long, label {label}, size int, embedding {good.schema['embedding'].dataType.simpleString()}, cell long, role int")
    sizes = visiting.where("role = 0").groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    sizes = broadcast_if_small(checkpoint(sizes))
    own_block = F.array(F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    met = (
        visiting.join(sizes, ["label", "size", "cell"])
        .withColumn("block", F.explode(F.when(F.col("role") == 0, own_block).otherwise(all_blocks)))
        .withColumn("group", F.xxhash64("label", "size", "cell", "block"))
        .repartition("label", "size", "cell", "block")
        .sortWithinPartitions("group", "label", "size", "cell", "block", "role")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for (*key, role), run in keyed_runs(batches, ["group", "label", "size", "cell", "block", "role"]):
            if key != current:
                current, parts = key, []
            ids, data = run.column("vec_id").to_numpy(), _unit(run.column("embedding"))
            if role == 0:
                parts.append((ids, data))
                continue
            if not parts:
                continue
            own_ids, own = (np.concatenate(x) for x in zip(*parts, strict=True))
            parts = [(own_ids, own)]
            for a in range(0, len(ids), VISITORS):
                visitor = ids[a : a + VISITORS]
                linked = (data[a : a + VISITORS] @ own.T >= threshold) & (visitor[:, None] != own_ids[None, :])
                x, y = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(x):
                    continue
                linked = linked[np.ix_(x, y)]
                row, column = _spanning(linked)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.r_[visitor[x], own_ids[y]]),
                        pa.array(np.r_[linked.sum(axis=1), np.zeros(len(y), dtype=np.int64)]),
                        pa.array(own_ids[y][np.r_[row, column]]),
                    ],
                    names=["vec_id", "links", "other"],
                )

    found = checkpoint(met.mapInArrow(compare, "vec_id long, links long, other long"))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    classes = components(found.select("vec_id", "other")).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        every.join(counts, "vec_id", "left")
        .join(classes, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )
