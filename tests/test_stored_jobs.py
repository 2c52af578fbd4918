"""Jobs that answer from stored tables, against plain Python on small rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.operators import kmeans as km
from marquee.operators.labels import label_agreement
from marquee.plans import cluster_jobs, feature_jobs, stored_jobs
from marquee.sources import storage
from tests.conftest import data_root

CATALOG = "title_id string, title string, type string, release_year long, platform string, genres array<string>"


@pytest.mark.parametrize("left, right", [("aabbc", "aabbc"), ("aabbcc", "ababab"), ("aaaa", "bbbb"), ("aaab", "abbb"), ("a", "b"), ("", "")])
def test_agreement_equals_counting_pairs(spark, left, right):
    tables = [spark.createDataFrame([(str(i), ord(c)) for i, c in enumerate(side)], "title_id string, cluster int") for side in (left, right)]
    row = label_agreement(*tables).first()
    pairs = list(combinations(range(len(left)), 2))
    a, b = ({p for p in pairs if side[p[0]] == side[p[1]]} for side in (left, right))
    assert (row["n_titles"], row["n_prior"], row["n_fresh"]) == (len(left), len(set(left)), len(set(right)))
    if len(left) < 2:
        assert row["adjusted_rand_index"] is None
        return
    expected = len(a) * len(b) / len(pairs)
    divisor = (len(a) + len(b)) / 2 - expected
    assert row["adjusted_rand_index"] == pytest.approx((len(a & b) - expected) / divisor if divisor else 1.0)


def test_new_titles_get_the_nearest_centre(spark):
    names = ["x", "y", "z"]
    rows = {"a": ["x"], "b": ["x", "y"], "c": ["z"], "d": ["y", "z"], "e": [], "f": ["x"]}
    known = {"a": 7, "b": 7, "c": 3}
    features = spark.createDataFrame(list(rows.items()), "title_id string, active array<string>")
    found = km.label_rows(features, names, spark.createDataFrame(list(known.items()), "title_id string, cluster int")).collect()

    def unit(active):
        return [(n in active) / math.sqrt(len(active) or 1) for n in names]

    centres = {c: [sum(v) / len(v) for v in zip(*[unit(rows[t]) for t in known if known[t] == c])] for c in (3, 7)}
    assert len(found) == len(rows)
    for r in found:
        gaps = {c: math.dist(unit(rows[r["title_id"]]), v) for c, v in centres.items()}
        own = known.get(r["title_id"], min(gaps, key=lambda c: (gaps[c], c)))
        assert (r["cluster"], r["is_new"]) == (own, r["title_id"] not in known)
        assert r["distance"] == pytest.approx(gaps[own], abs=1e-6)
    none = km.label_rows(features, names, spark.createDataFrame([], "title_id string, cluster int")).collect()
    assert all(r["cluster"] is None and r["distance"] is None and r["is_new"] for r in none)


def test_stored_features_answer_like_brute_force(spark, sf0001, workdir):
    found = defaultdict(list)
    for r in stored_jobs.search_stored_features(spark, sf0001, workdir).orderBy("rank").collect():
        found[r["query_title_id"]].append((r["neighbor_title_id"], r["cosine_similarity"]))
    sets = {r["title_id"]: set(r["active"]) for r in storage.load_features(spark, workdir, "X_core").collect()}
    assert found
    for query, answers in found.items():
        a = sets[query]
        scores = [(-math.sqrt(len(a & b) ** 2 / (len(a) * len(b))) if a and b else 0.0, t) for t, b in sets.items() if t != query]
        assert answers == [(t, pytest.approx(-s)) for s, t in sorted(scores)[:10]]


def test_missing_stored_tables_are_errors(spark, workdir):
    with pytest.raises(storage.MissingTableError):
        stored_jobs.search_stored(spark, workdir, spark.createDataFrame([("a",)], "title_id string"))


def test_wide_counts_sum_to_the_active_features(spark, sf0001, workdir):
    columns = stored_jobs.wide_matrix_store(spark, sf0001, workdir).collect()
    total = feature_jobs.core_features(spark, sf0001).agg(F.sum("n_active")).first()[0]
    assert sum(r["n_titles"] for r in columns) == total
    assert len({r["column_name"].lower() for r in columns}) == len(columns)


def test_null_vectors_take_no_part(spark):
    rows = cluster_jobs.null_vector_rules(spark, os.path.join(data_root(), "odd")).collect()
    nulls = [tuple(r)[1:] for r in rows if r["norm"] is None]
    assert nulls and set(nulls) == {(None, None, None, 0, 0, False)}
    assert all(r["n_neighbors"] == min(10, len(rows) - len(nulls) - 1) for r in rows if r["norm"] is not None)


def test_dense_cost_is_the_error_about_the_mean(spark):
    rows = [(1, 0, [0.0, 0.0]), (2, 0, [2.0, 0.0]), (3, 1, [5.0, 5.0])]
    cost = km.dense_cost(spark.createDataFrame(rows, "id int, c int, v array<double>"), "v", "c")
    assert {tuple(r) for r in cost.collect()} == {(0, 2, 2.0), (1, 1, 0.0)}


def test_dense_kmeans_settles_on_separate_groups(spark):
    rows = [(i, [float(i % 2) * 10 + i / 100, 1.0]) for i in range(20)]
    labels = km.fit_dense_reproducible(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", k=2, steps=5)
    groups = {(r["id"] % 2, r["cluster"]) for r in labels.collect()}
    assert len(groups) == 2 and len({c for _, c in groups}) == 2
