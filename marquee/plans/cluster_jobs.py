"""Clustering jobs: k-means (MLlib and reproducible), costs, centres,
assignment of new rows, seeded samples and silhouettes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import ClusterConfig
from marquee.operators import kmeans as km
from marquee.operators import labels as lab
from marquee.operators import reports
from marquee.operators.encoders import with_indices
from marquee.operators.silhouette import dense_silhouette, seeded_sample as sample_ids, set_silhouette
from marquee.operators.vectors import l2_normalize_arrays
from marquee.plans.inputs import CoreInputs, core_inputs
from marquee.plans.similarity_jobs import knn_join_dense
from marquee.runtime import checkpoint, scratch_path
from marquee.sources import storage
from marquee.sources.exports import read_table


def _reproducible(inp: CoreInputs, cfg: ClusterConfig = ClusterConfig()) -> km.KMeansResult:
    return km.fit_kmeans_reproducible(inp.features, inp.space.names, cfg.k, cfg.random_state)


def _stored_labels(labels: DataFrame, out: str, k: int) -> DataFrame:
    storage.save_labels(labels, out, storage.labels_name(k))
    return storage.load_labels(labels.sparkSession, out, storage.labels_name(k))


def kmeans(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """(title_id, cluster): seeded k-means on unit core feature rows, stored as a
    label table and read back."""
    inp = core_inputs(spark, tables_dir)
    res = km.fit_kmeans(inp.features, inp.space.names, cfg.k, cfg.random_state, cfg.max_iter, cfg.use_cosine)
    return _stored_labels(res.labels, out_dir or scratch_path(spark, "labels"), cfg.k)


def kmeans_raw_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 12, seed: int = 42) -> DataFrame:
    """(title_id, cluster): seeded k-means on core feature rows that are not
    scaled, stored as a label table and read back."""
    out = out_dir or scratch_path(spark, "raw-labels")
    inp = core_inputs(spark, tables_dir)
    res = km.fit_kmeans(inp.features, inp.space.names, k, seed, use_cosine=False)
    return _stored_labels(res.labels, out, k)


def kmeans_reproducible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title_id, cluster): the fully specified, partition-independent k-means."""
    return _reproducible(core_inputs(spark, tables_dir)).labels.select("title_id", "cluster")


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cluster, n, sse) of the reproducible k-means."""
    return km.cluster_cost(_reproducible(core_inputs(spark, tables_dir)))


def cluster_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cluster, feature, weight): final centres of the reproducible k-means."""
    return _reproducible(core_inputs(spark, tables_dir)).centre_table(spark)


def _unit_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = read_table(spark, tables_dir, "embeddings")
    vec = emb.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    return l2_normalize_arrays(vec, "v")


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(vec_id, cluster, distance): nearest label centre of every vector."""
    unit = _unit_embeddings(spark, tables_dir)
    centres = km.dense_centres(unit, "unit", "label")
    return km.assign_dense(unit, "unit", centres).select("vec_id", "cluster", "distance")


def seeded_sample(spark: SparkSession, tables_dir: str, cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """(title_id, rank): the reproducible silhouette sample of titles."""
    inp = core_inputs(spark, tables_dir)
    return sample_ids(inp.features.select("title_id"), "title_id", cfg.sample_size, cfg.random_state)


def _set_sample(inp: CoreInputs, labels: DataFrame, cfg: ClusterConfig) -> DataFrame:
    """(cluster, idx) of the seeded sample of labelled titles."""
    picked = sample_ids(labels.select("title_id"), "title_id", cfg.sample_size, cfg.random_state)
    indexed = with_indices(inp.features, inp.space.names).select("title_id", "idx")
    return picked.join(labels.select("title_id", "cluster"), "title_id").join(indexed, "title_id").select("cluster", "idx")


def silhouette(spark: SparkSession, tables_dir: str, cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """Mean silhouette of the stored labels on the seeded sample."""
    inp = core_inputs(spark, tables_dir)
    labelled = lab.labelled_titles(inp.catalog, read_table(spark, tables_dir, "prior_labels"))
    sample = _set_sample(inp, labelled, cfg)
    return set_silhouette(sample, len(inp.space.names), cfg.sample_size)


def silhouette_reproducible(spark: SparkSession, tables_dir: str, cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """Mean silhouette of the reproducible k-means on the seeded sample."""
    inp = core_inputs(spark, tables_dir)
    labels = _reproducible(inp, cfg).labels
    sample = _set_sample(inp, labels, cfg)
    return set_silhouette(sample, len(inp.space.names), cfg.sample_size)


def scored_vectors(spark: SparkSession, tables_dir: str, cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """The embeddings in the seeded silhouette sample. Rows without a label or
    without a vector cannot be scored and are left out before sampling."""
    emb = read_table(spark, tables_dir, "embeddings").where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    return emb.join(sample_ids(emb.select("vec_id"), "vec_id", cfg.sample_size, cfg.random_state), "vec_id")


def silhouette_dense(spark: SparkSession, tables_dir: str, cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """Mean silhouette of the embeddings' own labels, Euclidean distance."""
    sample = scored_vectors(spark, tables_dir, cfg).select(
        F.col("label").alias("cluster"), F.col("embedding").cast("array<double>").alias("vec")
    )
    return dense_silhouette(sample, cfg.sample_size)


def null_vector_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What normalising, cluster assignment, the neighbour join and the
    silhouette make of every vector, null ones included."""
    norms = _unit_embeddings(spark, tables_dir).select("vec_id", "norm")
    near = checkpoint(knn_join_dense(spark, tables_dir))
    own = near.groupBy("vec_id").agg(F.count("*").alias("_own"))
    named = near.groupBy(F.col("neighbor_vec_id").alias("vec_id")).agg(F.count("*").alias("_named"))
    scored = scored_vectors(spark, tables_dir).select("vec_id", F.lit(True).alias("_scored"))
    every = norms.join(assign_clusters(spark, tables_dir), "vec_id")
    for part in (own, named, scored):
        every = every.join(part, "vec_id", "left")
    return every.select(
        "vec_id", "norm", "cluster", "distance",
        F.coalesce("_own", F.lit(0)).alias("n_neighbors"), F.coalesce("_named", F.lit(0)).alias("n_named"),
        F.coalesce("_scored", F.lit(False)).alias("scored"),
    )


def cluster_count_sweep(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = (4, 8, 12, 16, 20)) -> DataFrame:
    """(k, n_clusters, cost, silhouette) of the reproducible k-means for each
    number of clusters, to choose one before a full run.

    Titles with the same features share a cluster and a distance. So features are
    encoded once, and each fit works on the distinct sets with their numbers of titles."""
    inp, cfg = core_inputs(spark, tables_dir), ClusterConfig()
    d = len(inp.space.names)
    titles = km.unit_rows(inp.features, inp.space.names).persist(StorageLevel.MEMORY_AND_DISK)
    sets = checkpoint(km.distinct_rows(titles))
    picked = sample_ids(titles.select("title_id"), "title_id", cfg.sample_size, cfg.random_state)
    sample = picked.join(titles.select("title_id", "idx"), "title_id").select("idx")
    sample = checkpoint(sample.join(sets.select("title_id", F.col("idx").alias("_set")), F.col("idx").eqNullSafe(F.col("_set"))).select("title_id", "idx"))
    titles.unpersist()
    rows = []
    for k in ks:
        labels = km.assign(sets, km.reproducible_centres(sets, d, k, cfg.random_state))
        labels = labels.join(sets.select("title_id", "n"), "title_id").persist(StorageLevel.MEMORY_AND_DISK)
        used, cost = labels.agg(F.countDistinct("cluster"), F.sum(F.col("n") * F.greatest("sq_dist", F.lit(0.0)))).first()
        score = set_silhouette(sample.join(labels, "title_id").select("cluster", "idx"), d, cfg.sample_size).first()
        labels.unpersist()
        rows.append((k, used, cost if cost and cost >= 1e-9 else 0.0, score["silhouette"]))
    return spark.createDataFrame(rows, "k int, n_clusters int, cost double, silhouette double")


def run_summary_reproducible(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top twelve features per reproducible k-means cluster, also written as a
    CSV report next to the label table."""
    out, inp = out_dir or scratch_path(spark, "summary"), core_inputs(spark, tables_dir)
    labels = _stored_labels(_reproducible(inp).labels, out, ClusterConfig().k)
    return storage.reported(reports.cluster_profiles(reports.cluster_means(labels, inp.features, inp.space.names)), out, "cluster_summary")


def run_examples_reproducible(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First ten titles of each reproducible k-means cluster, also written as a
    CSV report."""
    inp = core_inputs(spark, tables_dir)
    examples = reports.cluster_examples(lab.labelled_titles(inp.catalog, _reproducible(inp).labels))
    return storage.reported(examples, out_dir or scratch_path(spark, "examples"), "cluster_examples")
