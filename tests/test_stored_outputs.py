"""What jobs store beside the rows they return."""

from __future__ import annotations

import os
from marquee.plans import feature_jobs, stored_jobs
from marquee.sources import storage


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_features_are_stored_with_their_vocabularies(spark, sf0001, workdir):
    for job, name, schema, field in (
        (feature_jobs.core_features, "X_core", storage.CORE_META_SCHEMA, "top_genres"),
        (feature_jobs.cast_features, "X_cast", storage.CAST_META_SCHEMA, "top_actors"),
    ):
        found = job(spark, sf0001, workdir)
        assert found.columns == ["title_id", "active", "n_active"] and found.where("size(active) <> n_active").isEmpty()
        assert storage.load_meta(spark, workdir, name, schema).first()[field]


def test_clusters_of_a_stored_table(spark, sf0001, workdir):
    rows = {r["cluster"]: r for r in stored_jobs.cluster_stored_features(spark, sf0001, workdir).collect()}
    labels = {r["title_id"]: r["cluster"] for r in storage.load_labels(spark, workdir, storage.labels_name(12)).collect()}
    active = {r["title_id"]: r["active"] for r in storage.load_features(spark, workdir, "X_core").collect()}
    assert labels.keys() == active.keys() and set(labels.values()) == rows.keys()
    names = sorted({f for a in active.values() for f in a})
    for cluster, row in rows.items():
        own = sorted(t for t, c in labels.items() if c == cluster)
        assert (row["n"], row["example_ids"]) == (len(own), own[:10])
        share = {f: -sum(f in active[t] for t in own) for f in names}
        assert row["top_features"] == sorted(names, key=lambda f: (share[f], f))[:12]
        assert row["silhouette"] is None or -1 <= row["silhouette"] <= 1
