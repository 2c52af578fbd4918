"""Approximate nearest neighbours by one small-world graph per shard.

Vectors are hashed into shards of bounded size. A task collects one shard,
builds its graph (`hnsw`), then reads the queries as a stream and searches the
graph with a block of them at a time. The shards' results are merged by exact
distance. Memory depends on the shard size only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.hnsw import Graph
from marquee.llm.vectors import matrix, usable
from marquee.runtime import ship_package

SHARD_ROWS = 10_000
BLOCK = 1000


def keyed_runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Cut sorted batches where the key in `columns` changes."""
    for batch in batches:
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in columns]
        change = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            change[1:] |= key[1:] != key[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield tuple(k[a] for k in keys), batch.slice(a, b - a)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, beam: int = 200, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The `k` nearest other vectors found for each row that `is_query` marks.

    `vectors` needs `vec_id` (unique) and `embedding`. Distances are Euclidean,
    in double precision. Vectors that are null or zero or hold null or
    non-finite components take no part, and vectors of different lengths never
    meet. Returns `query_id`, `rank` (from 1; ties to the smaller `vec_id`),
    `vec_id` and `score` (the distance).
    """
    ship_package(vectors.sparkSession)
    good = vectors.where(usable("embedding")).select("vec_id", "embedding", is_query.alias("_query"))
    shards = max(1, -(-good.count() // shard_rows))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    indexed = good.select(place.alias("shard"), F.lit(0).alias("role"), "vec_id", "embedding")
    asked = good.where("_query").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("role"), "vec_id", "embedding"
    )
    rows = (
        indexed.unionByName(asked)
        .withColumn("size", F.size("embedding"))
        .repartition(shards, "shard")
        .sortWithinPartitions("size", "shard", "role", F.xxhash64("vec_id", F.lit(1)))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, graph = None, [], None
        for (size, shard, role), run in keyed_runs(batches, ["size", "shard", "role"]):
            if (size, shard) != current:
                current, parts, graph = (size, shard), [], None
            ids, data = run.column("vec_id").to_numpy(), matrix(run.column("embedding"))
            if role == 0:
                parts.append((ids, data))
                continue
            if not parts:
                continue
            if graph is None:
                own_ids, own = (np.concatenate(x) for x in zip(*parts, strict=True))
                parts = [(own_ids, own)]
                graph = Graph(own.astype(np.float32))
            own_ids, own = parts[0]
            for a in range(0, len(ids), BLOCK):
                query, points = ids[a : a + BLOCK], data[a : a + BLOCK]
                found = graph.search(points.astype(np.float32), k + 1 + beam // 2, beam)[1]
                row, column = np.nonzero(found >= 0)
                node = found[row, column]
                row, node = row[own_ids[node] != query[row]], node[own_ids[node] != query[row]]
                score = np.sqrt(((points[row] - own[node]) ** 2).sum(axis=1))
                order = np.lexsort((own_ids[node], score, row))
                row, node, score = row[order], node[order], score[order]
                first = np.searchsorted(row, np.arange(len(query)))
                best = np.arange(len(row)) - first[row] < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[row[best]]), pa.array(own_ids[node[best]]), pa.array(score[best])], names=["query_id", "vec_id", "score"]
                )

    found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
