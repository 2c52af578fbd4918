"""Vector operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.near_vectors import near_duplicate_vectors
from marquee.llm.neighbours import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    data = rng.normal(size=(600, 16)).astype(np.float32)
    data[100:200] = data[0] + rng.normal(size=(100, 16)).astype(np.float32) * 0.1
    return data


def _table(spark, data):
    rows = [(i, x.tolist(), i % 2, "z") for i, x in enumerate(data)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    return spark.createDataFrame(rows + [(1000 + i, x, 0, "z") for i, x in enumerate(odd)], SCHEMA)


def test_links_equal_brute_force(spark, vectors):
    found = {r["vec_id"]: r for r in near_duplicate_vectors(_table(spark, vectors)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    linked &= (np.arange(600) % 2)[:, None] == (np.arange(600) % 2)[None, :]
    np.fill_diagonal(linked, False)
    assert [found[i]["n_links"] for i in range(600)] == linked.sum(axis=1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1005))
    component = np.arange(600)
    for _ in range(600):
        new = np.minimum(component, np.where(linked, component[None, :], 600).min(axis=1))
        if (new == component).all():
            break
        component = new
    assert [found[i]["component_id"] for i in range(600)] == component.tolist()


def test_neighbours_have_high_recall(spark, vectors):
    found = nearest(_table(spark, vectors), F.col("vec_id") % 20 == 0, shard_rows=200).collect()
    hits = 0
    for q in range(0, 600, 20):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == q)
        assert [r for r, _ in own] == list(range(1, 11))
        hits += len({v for _, v in own} & set(np.argsort(far, kind="stable")[:10].tolist()))
    assert hits >= 0.95 * 300


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0
    assert nearest(none, F.lit(True)).count() == 0
