"""Silhouette, quartiles, normalisation, k-means and dense search on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.operators.encoders import with_indices
from marquee.operators.kmeans import assign, centre_update, distinct_rows, fit_kmeans, fit_kmeans_reproducible, unit_rows
from marquee.operators.profiling import numeric_summary
from marquee.plans import cluster_jobs
from marquee.plans.inputs import core_inputs


def test_quartiles(spark):
    df = spark.createDataFrame([(v, None, None) for v in (1, 2, 3, 10)], "release_year bigint, duration_mins bigint, duration_seasons bigint")
    row = {r["column"]: r for r in numeric_summary(df).collect()}
    y = row["release_year"]
    assert (y["q25"], y["q50"], y["q75"]) == (1.75, 2.5, 4.75)
    assert row["duration_mins"]["count"] == 0 and row["duration_mins"]["mean"] is None


def test_kmeans_is_converged(spark, sf0001):
    inp = core_inputs(spark, sf0001)
    names = inp.space.names
    res = fit_kmeans(inp.features, names, k=12, seed=42)
    labels = res.labels.collect()
    assert len({r["cluster"] for r in labels}) == 12
    # Centres as means of the final labels; every row must sit with its nearest one.
    rows = unit_rows(inp.features, names)
    means, _ = centre_update(rows, res.centres, len(names))
    check = assign(rows, means).join(res.labels.select("title_id", F.col("cluster").alias("own")), "title_id")
    assert check.where(F.col("cluster") != F.col("own")).count() == 0


def test_kmeans_on_raw_rows_is_converged(spark, sf0001):
    inp = core_inputs(spark, sf0001)
    names = inp.space.names
    own = {r["title_id"]: r["cluster"] for r in cluster_jobs.kmeans_raw_rows(spark, sf0001).collect()}
    sets = {r["title_id"]: r["idx"] for r in with_indices(inp.features, names).select("title_id", "idx").collect()}
    ids = sorted(sets)
    x = np.zeros((len(ids), len(names)))
    for i, t in enumerate(ids):
        x[i, sets[t]] = 1.0
    label = np.array([own[t] for t in ids])
    assert set(label) == set(range(12)) and len(own) == len(ids)
    centres = np.stack([x[label == j].mean(axis=0) for j in range(12)])
    dist = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (dist[np.arange(len(ids)), label] <= dist.min(axis=1) + 1e-6).all()


def test_reproducible_kmeans_ignores_partitioning(spark, sf0001):
    inp = core_inputs(spark, sf0001)
    names = inp.space.names
    a = fit_kmeans_reproducible(inp.features.repartition(1), names)
    b = fit_kmeans_reproducible(inp.features.repartition(7, "title_id"), names)
    assert a.centres == b.centres
    la = {r["title_id"]: r["cluster"] for r in a.labels.collect()}
    lb = {r["title_id"]: r["cluster"] for r in b.labels.collect()}
    assert la == lb


def _numpy_reproducible_kmeans(ids, sets, names, k=12, seed=42, steps=20):
    """Brute-force replay of the reproducible k-means on collected rows."""
    import hashlib

    pos = {n: i for i, n in enumerate(names)}
    x = np.zeros((len(ids), len(names)))
    for r, s in enumerate(sets):
        if s:
            x[r, [pos[f] for f in s]] = 1.0 / math.sqrt(len(s))
    reps = {}
    for tid, s in sorted(zip(ids, sets)):
        reps.setdefault(tuple(s), tid)
    by_hash = sorted(reps.items(), key=lambda kv: (hashlib.sha1(f"{seed}|{kv[1]}".encode()).hexdigest(), kv[1]))[:k]
    row_of = {tid: r for r, tid in enumerate(ids)}
    centres = np.array([x[row_of[tid]] for _, tid in by_hash])

    def nearest(c):
        # Ties (equal up to rounding) go to the lower number.
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        return (d <= d.min(axis=1, keepdims=True) + 1e-12).argmax(axis=1)

    for _ in range(steps):
        lab = nearest(centres)
        for j in range(len(centres)):
            if (lab == j).any():
                centres[j] = x[lab == j].mean(axis=0)
    return dict(zip(ids, nearest(centres).tolist()))


def test_reproducible_kmeans_matches_brute_force(spark, sf0001):
    inp = core_inputs(spark, sf0001)
    names = inp.space.names
    rows = inp.features.collect()
    expected = _numpy_reproducible_kmeans([r["title_id"] for r in rows], [list(r["active"]) for r in rows], names)
    got = {r["title_id"]: r["cluster"] for r in fit_kmeans_reproducible(inp.features, names).labels.collect()}
    assert got == expected


def test_steps_over_distinct_rows_equal_steps_over_all(spark):
    names = ["a", "b", "c"]
    active = [["a"], ["a", "b"], ["a"], [], ["b", "c"], ["a"], []]
    features = spark.createDataFrame([(f"t{i}", x) for i, x in enumerate(active)], "title_id string, active array<string>")
    rows = unit_rows(features, names)
    sets = distinct_rows(rows)
    assert {(r["title_id"], r["n"]) for r in sets.collect()} == {("t0", 3), ("t1", 1), ("t3", 2), ("t4", 1)}
    centres = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0]]
    assert centre_update(sets, centres, 3) == centre_update(rows, centres, 3)


def test_sweep_agrees_with_the_single_jobs(spark, sf0001):
    row = cluster_jobs.cluster_count_sweep(spark, sf0001, ks=(12,)).first()
    costs = cluster_jobs.kmeans_cost(spark, sf0001).collect()
    assert row["n_clusters"] == len(costs)
    assert math.isclose(row["cost"], sum(r["sse"] for r in costs), rel_tol=1e-9)
    assert math.isclose(row["silhouette"], cluster_jobs.silhouette_reproducible(spark, sf0001).first()["silhouette"], rel_tol=1e-9)
