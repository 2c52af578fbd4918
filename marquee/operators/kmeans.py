"""K-means over 0/1 feature rows, scaled to unit length unless asked otherwise.

Two fitters share one Lloyd step:

* `fit_kmeans` starts from MLlib's seeded k-means|| solution and then runs
  Lloyd steps until the centres stop moving, so the labels are a converged
  solution (every title sits with its nearest centre, centres are the means
  of their titles) and exactly k clusters are used whenever there are at
  least k distinct rows.
* `fit_kmeans_reproducible` is fully specified: initial centres are the
  distinct rows with the smallest seeded hashes, and a fixed number of steps
  follows. Its labels do not depend on partitioning or row order.

A step is one Spark pass over the cached distinct feature rows, each with the
number of titles that have it, and no shuffle of rows. Each task scores its rows against the k centres (bounded by
parameters, shipped with the task) with a matrix product and emits counts
of (cluster, set size, feature) triples; their sum has at most
k * (D + 1) * (D + 1) rows. Because a unit 0/1 row
has the coordinate 1/sqrt(a) on each of its a features, a centre coordinate
is sum over a of count(a) / sqrt(a) divided by the cluster size: integer
counts, summed on the driver with `math.fsum`, so the result is the same
bit for bit however the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.keys import seeded_hash
from marquee.operators.encoders import with_indices
from marquee.runtime import collect_bounded, ship_package


@dataclass
class KMeansResult:
    """Labels (title_id, cluster), final centres and the names they span."""

    labels: DataFrame
    centres: list[list[float]]
    names: list[str]
    steps: int

    def centre_table(self, spark) -> DataFrame:
        """(cluster, feature, weight) for every centre and feature name."""
        rows = [(j, n, float(c[f])) for j, c in enumerate(self.centres) for f, n in enumerate(self.names)]
        return spark.createDataFrame(rows, "cluster int, feature string, weight double")


def unit_rows(features: DataFrame, names: Sequence[str], unit: bool = True) -> DataFrame:
    """(title_id, idx, a, w, sq): feature positions, set size, coordinate and
    squared length. Without `unit`, rows keep their coordinates of 1."""
    indexed = with_indices(features, names)
    a = F.coalesce(F.size("idx"), F.lit(0))
    w, sq = (F.lit(1.0) / F.sqrt(a.cast("double")), F.lit(1.0)) if unit else (F.lit(1.0), a.cast("double"))
    return indexed.select(
        "title_id",
        "idx",
        a.cast("int").alias("a"),
        F.when(a > 0, w).otherwise(F.lit(0.0)).alias("w"),
        F.when(a > 0, sq).otherwise(F.lit(0.0)).alias("sq"),
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row of `unit_rows` once: `title_id` is the smallest that has
    it, `n` how many titles do."""
    return rows.groupBy("idx", "a", "w", "sq").agg(F.min("title_id").alias("title_id"), F.count("*").alias("n"))


_ASSIGNED = "title_id string, cluster int, sq_dist double"

# Squared distances closer than this are a tie (rounding of |x|^2 - 2x.c + |c|^2
# is about 1e-16 for unit rows; distinct distances differ by far more).
TIE_TOLERANCE = 1e-12
# So are distances closer than this.
DISTANCE_TOLERANCE = 1e-9
_PARTIAL = "cluster int, a int, f int, n long"


def _positions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature position of every active feature of a batch."""
    idx = batch.column("idx")
    sizes = idx.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(idx)), sizes), idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _nearest(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre (ties to the lower number) and squared distance of a
    batch of 0/1 rows given as feature positions."""
    row, feature = _positions(batch)
    m = np.zeros((batch.num_rows, centres.shape[1]))
    m[row, feature] = batch.column("w").to_numpy()[row]
    xx = batch.column("sq").to_numpy()
    cc = (centres * centres).sum(axis=1)
    d = xx[:, None] - 2.0 * (m @ centres.T) + cc[None, :]
    # Distances equal in exact arithmetic can differ in the last bits here;
    # within the tolerances they count as a tie and go to the lower number.
    least = d.min(axis=1, keepdims=True)
    near = (d <= least + TIE_TOLERANCE) | (np.sqrt(np.maximum(d, 0)) <= np.sqrt(np.maximum(least, 0)) + DISTANCE_TOLERANCE)
    j = near.argmax(axis=1)
    return j, d[np.arange(len(j)), j]


def assign(rows: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """(title_id, cluster, sq_dist): nearest centre, ties to the lower number.

    The k centres (bounded by parameters) travel with the task; each batch
    of rows is scored with one matrix product.
    """
    if not centres:
        raise ValueError("k-means needs at least one centre")
    c = np.asarray(centres, dtype=np.float64)
    ship_package(rows.sparkSession)

    def run(batches):
        for batch in batches:
            j, dist = _nearest(batch, c)
            yield pa.RecordBatch.from_arrays(
                [batch.column("title_id"), pa.array(j.astype(np.int32)), pa.array(dist)], names=["title_id", "cluster", "sq_dist"]
            )

    return rows.mapInArrow(run, _ASSIGNED)


def _partial_counts(rows: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Per batch, counts of (cluster, set size, feature) of the assigned rows;
    feature -1 counts the rows themselves. A row counts `n` times, if it has `n`."""
    c = np.asarray(centres, dtype=np.float64)
    base = c.shape[1] + 1
    ship_package(rows.sparkSession)

    def run(batches):
        for batch in batches:
            row, feature = _positions(batch)
            own = (_nearest(batch, c)[0] * base + batch.column("a").to_numpy()) * base
            times = batch.column("n").to_numpy() if "n" in batch.schema.names else np.ones(len(own), dtype=np.int64)
            code, at = np.unique(np.concatenate([own, own[row] + feature + 1]), return_inverse=True)
            n = np.bincount(at, weights=np.concatenate([times, times[row]]), minlength=len(code))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array((code // base**2).astype(np.int32)),
                    pa.array((code // base % base).astype(np.int32)),
                    pa.array((code % base - 1).astype(np.int32)),
                    pa.array(n.astype(np.int64)),
                ],
                names=["cluster", "a", "f", "n"],
            )

    return rows.mapInArrow(run, _PARTIAL)


def centre_update(rows: DataFrame, old: Sequence[Sequence[float]], n_features: int,
                  unit: bool = True) -> tuple[list[list[float]], list[int]]:
    """One Lloyd step: assign rows to `old` and return the means of the
    assigned rows; a centre without rows keeps its value."""
    k = len(old)
    counts = _partial_counts(rows, old).groupBy("cluster", "a", "f").agg(F.sum("n").alias("n"))
    bound = k * (n_features + 1) * (n_features + 1) + 1
    rows_ = collect_bounded(counts, bound, "centre update counts")
    sizes = [0] * k
    terms: dict[tuple[int, int], list[float]] = {}
    for r in rows_:
        j, a, f, n = r["cluster"], r["a"], r["f"], r["n"]
        if f == -1:
            sizes[j] += n
        elif a > 0:
            terms.setdefault((j, f), []).append(n * _coordinate(a, unit))
    new = []
    for j in range(k):
        if sizes[j] == 0:
            new.append(list(old[j]))
            continue
        c = [0.0] * n_features
        for f in range(n_features):
            t = terms.get((j, f))
            if t:
                c[f] = math.fsum(t) / sizes[j]
        new.append(c)
    return new, sizes


def _coordinate(size: int, unit: bool) -> float:
    return 1.0 / math.sqrt(size) if unit else 1.0


def _set_to_row(idx: Sequence[int], n_features: int, unit: bool = True) -> list[float]:
    v = [0.0] * n_features
    if idx:
        w = _coordinate(len(idx), unit)
        for i in idx:
            v[i] = w
    return v


def seeded_initial_sets(rows: DataFrame, k: int, seed: int) -> list[list[int]]:
    """Feature positions of the k distinct rows with the smallest seeded hash.

    Each distinct row is represented by the smallest title_id having it.
    """
    reps = rows.groupBy("idx").agg(F.min("title_id").alias("rep"))
    ranked = reps.select("idx", seeded_hash(seed, F.col("rep")).alias("h"), "rep").orderBy("h", "rep").limit(k)
    return [list(r["idx"]) for r in ranked.collect()]


def fit_kmeans_reproducible(features: DataFrame, names: Sequence[str], k: int = 12, seed: int = 42,
                            steps: int = 20) -> KMeansResult:
    """Seeded-hash initialisation and exactly `steps` Lloyd steps."""
    d = len(names)
    rows = unit_rows(features, names).persist(StorageLevel.MEMORY_AND_DISK)
    sets = distinct_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    centres = reproducible_centres(sets, d, k, seed, steps)
    sets.unpersist()
    return KMeansResult(labels=assign(rows, centres), centres=centres, names=list(names), steps=steps)


def reproducible_centres(sets: DataFrame, n_features: int, k: int = 12, seed: int = 42, steps: int = 20) -> list[list[float]]:
    """Final centres of the reproducible k-means over `distinct_rows`."""
    centres = [_set_to_row(s, n_features) for s in seeded_initial_sets(sets, k, seed)]
    for _ in range(steps):
        centres, _sizes = centre_update(sets, centres, n_features)
    return centres


def _reseed_empty(rows: DataFrame, centres, sizes, d: int, unit: bool):
    """Give each empty cluster the row farthest from its own centre."""
    empty = [j for j, n in enumerate(sizes) if n == 0]
    if not empty:
        return centres, False
    far = assign(rows, centres).orderBy(F.desc("sq_dist"), F.asc("title_id")).limit(len(empty))
    picked = far.join(rows.select("title_id", "idx"), "title_id").orderBy(F.desc("sq_dist"), F.asc("title_id")).collect()
    centres = [list(c) for c in centres]
    for j, r in zip(empty, picked):
        centres[j] = _set_to_row(list(r["idx"]), d, unit)
    return centres, True


def fit_kmeans(features: DataFrame, names: Sequence[str], k: int = 12, seed: int = 42, max_iter: int = 300,
               use_cosine: bool = True, polish_steps: int = 1000) -> KMeansResult:
    """Seeded Euclidean k-means with MLlib, polished to convergence.

    With `use_cosine` (the default) rows are scaled to unit length first, so
    Euclidean k-means on them groups titles by cosine similarity; otherwise
    the 0/1 rows are used as they are. Raises if the centres still move after
    `polish_steps` steps.
    """
    from pyspark.ml.clustering import KMeans

    from marquee.operators.vectors import set_vectors

    d = len(names)
    rows = unit_rows(features, names, use_cosine).persist(StorageLevel.MEMORY_AND_DISK)
    vec = set_vectors(features, names, unit=use_cosine).select("features").persist(StorageLevel.MEMORY_AND_DISK)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, initMode="k-means||").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    vec.unpersist()
    if len(centres) < k:
        # MLlib can return fewer centres than asked; top up with seeded rows.
        for s in seeded_initial_sets(rows, k, seed):
            if len(centres) >= k:
                break
            u = _set_to_row(s, d, use_cosine)
            if u not in centres:
                centres.append(u)
    sets = distinct_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    steps = 0
    while steps < polish_steps:
        new, sizes = centre_update(sets, centres, d, use_cosine)
        steps += 1
        new, reseeded = _reseed_empty(rows, new, sizes, d, use_cosine)
        if not reseeded and new == centres:
            break
        centres = new
    else:
        raise RuntimeError(f"k-means did not settle in {polish_steps} steps")
    sets.unpersist()
    labels = assign(rows, centres)
    return KMeansResult(labels=labels, centres=centres, names=list(names), steps=steps)


def cluster_cost(result: KMeansResult) -> DataFrame:
    """(cluster, n, sse): titles and squared error per non-empty cluster."""
    return result.labels.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.greatest(F.col("sq_dist"), F.lit(0.0))).alias("sse"),
    )


def label_rows(features: DataFrame, names: Sequence[str], known: DataFrame, max_centres: int = 10_000) -> DataFrame:
    """(title_id, cluster, distance, is_new): a label for every feature row.

    `known` has (title_id, cluster). Rows found there keep their cluster; a
    cluster's centre is the mean of their unit rows. Every other row is new and
    gets the nearest centre's cluster, ties to the lowest number. Without any
    known row, clusters and distances are null.
    """
    rows = unit_rows(features, names).join(known, "title_id", "left").persist(StorageLevel.MEMORY_AND_DISK)
    labelled = rows.where(F.col("cluster").isNotNull())
    sizes = {r["cluster"]: r["count"] for r in collect_bounded(labelled.groupBy("cluster").count(), max_centres, "centres")}
    if not sizes:
        return rows.select("title_id", "cluster", F.lit(None).cast("double").alias("distance"), F.lit(True).alias("is_new"))
    # Rows of equal size have equal coordinates, so integer counts give exact sums.
    counts = labelled.select("cluster", "a", F.explode("idx").alias("f")).groupBy("cluster", "a", "f").count()
    order = sorted(sizes)
    terms: dict[tuple[int, int], list[float]] = {}
    for r in collect_bounded(counts, len(order) * (len(names) + 1) ** 2, "centre counts"):
        terms.setdefault((r["cluster"], r["f"]), []).append(r["count"] * _coordinate(r["a"], True))
    centres = [[math.fsum(terms.get((c, f), [])) / sizes[c] for f in range(len(names))] for c in order]
    numbers = F.array(*[F.lit(c) for c in order])
    nearest = assign(rows.where(F.col("cluster").isNull()).select("title_id", "idx", "a", "w", "sq"), centres)
    new = nearest.select("title_id", F.element_at(numbers, F.col("cluster") + 1).alias("_nearest"))
    every = rows.join(new, "title_id", "left").withColumn("is_new", F.col("cluster").isNull())
    every = every.withColumn("cluster", F.coalesce("cluster", "_nearest"))
    table = features.sparkSession.createDataFrame(
        [(c, v, math.fsum(x * x for x in v)) for c, v in zip(order, centres, strict=True)], "cluster int, _centre array<double>, _cc double"
    )
    dot = F.aggregate("idx", F.lit(0.0), lambda total, i: total + F.element_at("_centre", i + 1)) * F.col("w")
    distance = F.sqrt(F.greatest(F.col("sq") - 2 * dot + F.col("_cc"), F.lit(0.0)))
    return every.join(F.broadcast(table), "cluster").select(
        "title_id", "cluster", F.when(distance < 1e-6, 0.0).otherwise(distance).alias("distance"), "is_new"
    )


def dense_centres(vectors: DataFrame, vec_col: str, label_col: str, max_centres: int = 10_000) -> list[tuple[int, list[float]]]:
    """(label, mean vector) of each distinct non-null label."""
    exploded = vectors.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).alias("label"), F.posexplode(vec_col).alias("pos", "v")
    )
    means = exploded.groupBy("label", "pos").agg(F.avg("v").alias("m"))
    per_label = means.groupBy("label").agg(F.array_sort(F.collect_list(F.struct("pos", "m"))).alias("c"))
    rows = collect_bounded(per_label.orderBy("label"), max_centres, "centres")
    return [(r["label"], [float(x["m"]) for x in r["c"]]) for r in rows]


def assign_dense(vectors: DataFrame, vec_col: str, centres: Sequence[tuple[int, Sequence[float]]],
                 tolerance: float = 0.0) -> DataFrame:
    """Add `cluster` (label of the nearest centre, ties to the smallest label)
    and `distance` (Euclidean distance to it); a null vector gets neither.
    Distances within `tolerance` of the least count as ties."""
    ordered = sorted(centres, key=lambda t: t[0])
    dists = []
    for _, c in ordered:
        lit_c = F.array(*[F.lit(float(v)) for v in c])
        diff = F.zip_with(F.col(vec_col), lit_c, lambda x, y: (x - y) * (x - y))
        dists.append(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    labels = F.array(*[F.lit(int(l)) for l, _ in ordered])
    d = F.array(*dists)
    tmp = vectors.withColumn("_d", d)
    pos = F.array_position(F.col("_d"), F.array_min("_d"))
    if tolerance:
        least = F.sqrt(F.array_min("_d")) + tolerance
        pos = F.array_position(F.transform("_d", lambda x: F.sqrt(x) <= least), True)
    present = F.col(vec_col).isNotNull()
    return tmp.withColumn("cluster", F.when(present, F.element_at(labels, pos.cast("int")).cast("int"))).withColumn(
        "distance", F.when(present, F.sqrt(F.array_min("_d")))
    ).drop("_d")


def fit_dense_reproducible(vectors: DataFrame, id_col: str, vec_col: str, k: int = 12, seed: int = 42, steps: int = 20) -> DataFrame:
    """(id, cluster): the reproducible k-means over dense vectors. It starts at
    the k distinct vectors whose smallest ids have the smallest seeded hashes
    and takes `steps` steps; a centre without rows keeps its place."""
    rows = vectors.select(id_col, vec_col).persist(StorageLevel.MEMORY_AND_DISK)
    first = rows.groupBy(vec_col).agg(F.min(id_col).alias("rep"))
    first = first.withColumn("h", seeded_hash(seed, F.col("rep").cast("string"))).orderBy("h", "rep").limit(k)
    centres = {j: [float(x) for x in r[vec_col]] for j, r in enumerate(first.collect())}
    for _ in range(steps):
        labelled = assign_dense(rows, vec_col, list(centres.items()), tolerance=1e-9)
        centres |= dict(dense_centres(labelled, vec_col, "cluster", k))
    return assign_dense(rows, vec_col, list(centres.items()), tolerance=1e-9).select(id_col, "cluster")


def dense_cost(vectors: DataFrame, vec_col: str, cluster_col: str) -> DataFrame:
    """(cluster, n, sse): rows of each cluster and their squared error about its mean."""
    parts = vectors.select(F.col(cluster_col).alias("cluster"), F.posexplode(vec_col).alias("_pos", "_v"))
    per_place = parts.groupBy("cluster", "_pos").agg(F.count("*").alias("n"), F.var_pop("_v").alias("_var"))
    sse = F.sum(F.col("n") * F.col("_var"))
    return per_place.groupBy("cluster").agg(F.max("n").alias("n"), F.when(sse < 1e-9, 0.0).otherwise(sse).alias("sse"))
