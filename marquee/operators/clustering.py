"""One entry point for clustering feature sets by method name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import ClusterConfig
from marquee.operators import kmeans as km
from marquee.operators import ward as wd
from marquee.operators.encoders import with_indices
from marquee.operators.silhouette import seeded_sample, set_silhouette
from marquee.runtime import checkpoint

METHODS = ("kmeans", "agglom")


@dataclass
class Clustering:
    """Labels (title_id, cluster), the fitted k-means result if any, and the
    silhouette when it was asked for."""

    labels: DataFrame
    model: km.KMeansResult | None
    silhouette: float | None
    config: ClusterConfig


def fit_clusters(features: DataFrame, names: Sequence[str], cfg: ClusterConfig = ClusterConfig(),
                 score: bool = False) -> Clustering:
    """Cluster feature sets with k-means or Ward ('agglom'), on unit rows
    or, without `use_cosine`, on the 0/1 rows as they are.

    An unknown method is an error. With `score`, the silhouette of the seeded
    sample is computed as well (null when it is undefined).
    """
    if cfg.method not in METHODS:
        raise ValueError(f"unknown clustering method {cfg.method!r}; use one of {list(METHODS)}")
    model = None
    if cfg.method == "kmeans":
        model = km.fit_kmeans(features, names, cfg.k, cfg.random_state, cfg.max_iter, cfg.use_cosine)
        labels = model.labels.select("title_id", "cluster")
    else:
        indexed = with_indices(features, names).select(F.conv("title_id", 16, 10).cast("long").alias("tid"), "idx")
        clusters, members = wd.set_groups(checkpoint(indexed), "tid", "idx", len(names), cfg.use_cosine)
        cut = wd.ward(clusters, members, cfg.k)
        labels = cut.select(F.lpad(F.lower(F.conv(F.col("member").cast("string"), 10, 16)), 12, "0").alias("title_id"), "cluster")
    value = None
    if score:
        picked = seeded_sample(labels.select("title_id"), "title_id", cfg.sample_size, cfg.random_state)
        sample = picked.join(labels, "title_id").join(with_indices(features, names).select("title_id", "idx"), "title_id")
        value = set_silhouette(sample.select("cluster", "idx"), len(names), cfg.sample_size).first()["silhouette"]
    return Clustering(labels=labels, model=model, silhouette=value, config=cfg)
