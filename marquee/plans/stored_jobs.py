"""Jobs that store what they build and answer from the stored tables.

Each takes an optional output folder; without one, a fresh folder under the
shared checkpoint folder is used. A missing or empty stored table is an error.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import ClusterConfig
from marquee.functions.keys import stable_title_id
from marquee.operators import encoders as enc
from marquee.operators import kmeans as km
from marquee.operators import labels as lab
from marquee.operators import reports
from marquee.operators.listing_ranks import listing_ranks
from marquee.operators.renumber import continued_numbers
from marquee.operators.silhouette import seeded_sample, set_silhouette_by_cluster
from marquee.operators.similarity import blocked_set_topk
from marquee.operators.works import merge_works
from marquee.plans.feature_jobs import encode_with_stored_vocab
from marquee.plans.inputs import catalog, core_inputs
from marquee.runtime import checkpoint, collect_bounded, scratch_path
from marquee.sources import storage
from marquee.sources.exports import read_table

FEATURES = "X_core"


def _stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(root, "catalog")
    stored = storage.load_catalog(spark, path)
    if stored.isEmpty():
        raise storage.MissingTableError(f"catalog at {path} is empty")
    return stored


def stored_names(features: DataFrame) -> list[str]:
    """The features that occur in a stored table, in code-point order. Encoders
    keep a fixed number of tokens per field, so there are few."""
    used = features.select(F.explode("active").alias("name")).distinct()
    return sorted(r["name"] for r in collect_bounded(used, 10_000, "the feature space"))


def search_stored(spark: SparkSession, root: str, titles: DataFrame, k: int = 10) -> DataFrame:
    """The k titles most like each of `titles` (column `title_id`), from the
    catalog and core features stored under `root`. Unknown titles give no rows."""
    stored = _stored_catalog(spark, root)
    features = storage.load_features(spark, root, FEATURES)
    names = stored_names(features)
    indexed = enc.with_indices(features, names)
    queries = indexed.join(titles.select("title_id").distinct(), "title_id", "left_semi").select(
        F.col("title_id").alias("qid"), "idx", F.col("title_id").alias("self_id"),
        F.lit(k).alias("k"), F.lit("cosine").alias("metric"), F.lit(False).alias("include_self"),
    )
    top = blocked_set_topk(queries, indexed.select(F.col("title_id").alias("cid"), "idx"), len(names))
    named = stored.select(F.col("title_id").alias("neighbor"), "title", "platform", "type", "release_year")
    return top.join(named, "neighbor").select(
        F.col("qid").alias("query_title_id"), "rank", F.col("neighbor").alias("neighbor_title_id"),
        F.col("score").alias("cosine_similarity"), "title", "platform", "type", "release_year",
    )


def _store_for_search(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Store the catalog, and its core features under the stored vocabularies."""
    storage.save_catalog(catalog(spark, tables_dir), os.path.join(root, "catalog"))
    active = encode_with_stored_vocab(spark, tables_dir).select("title_id", F.col("core_active").alias("active"))
    storage.save_features(active.withColumn("n_active", F.size("active")), root, FEATURES)


def search_stored_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten neighbours of every title that users have asked about, looked up in
    a stored catalog and in features stored under the stored vocabularies."""
    root = out_dir or scratch_path(spark, "search")
    _store_for_search(spark, tables_dir, root)
    asked = read_table(spark, tables_dir, "similarity_requests").select(
        stable_title_id("platform", "title", "release_year", "type").alias("title_id")
    )
    return search_stored(spark, root, asked)


def cluster_stored(spark: SparkSession, root: str, k: int = 12, seed: int = 42, sample_size: int = 5000) -> DataFrame:
    """Cluster the titles of the features stored under `root`, with nothing else
    but the catalog stored there.

    Stores the labels, and the cluster summary and examples as CSV reports. Returns
    one row per cluster: `cluster`, `n`, `silhouette` (mean of its titles in the
    seeded sample), `top_features` (twelve) and `example_ids` (ten).
    """
    stored = _stored_catalog(spark, root)
    features = storage.load_features(spark, root, FEATURES)
    names = stored_names(features)
    storage.save_labels(km.fit_kmeans_reproducible(features, names, k, seed).labels, root, storage.labels_name(k))
    labels = storage.load_labels(spark, root, storage.labels_name(k))
    summary = storage.reported(reports.cluster_profiles(reports.cluster_means(labels, features, names)), root, "cluster_summary")
    examples = storage.reported(reports.cluster_examples(lab.labelled_titles(stored, labels)), root, "cluster_examples")

    picked = seeded_sample(labels.select("title_id"), "title_id", sample_size, seed)
    sample = picked.join(labels, "title_id").join(enc.with_indices(features, names), "title_id").select("cluster", "idx")
    ordered = F.array_sort(F.collect_list(F.struct("rank", "feature")))
    tops = summary.groupBy("cluster").agg(F.transform(ordered, lambda x: x["feature"]).alias("top_features"))
    first = examples.groupBy("cluster").agg(F.array_sort(F.collect_list("title_id")).alias("example_ids"))
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("n"))
    scores = set_silhouette_by_cluster(sample, len(names), sample_size)
    found = sizes.join(scores, "cluster", "left").join(tops, "cluster").join(first, "cluster")
    return found.select("cluster", "n", "silhouette", "top_features", "example_ids")


def cluster_stored_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve clusters of the titles in a stored feature table, encoded under the
    stored vocabularies, with score, leading features and examples."""
    root = out_dir or scratch_path(spark, "stored-clusters")
    _store_for_search(spark, tables_dir, root)
    return cluster_stored(spark, root)


def label_new_titles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(title_id, cluster, distance, is_new): titles keep their stored label;
    the others get the cluster whose centre is nearest, without refitting."""
    root = out_dir or scratch_path(spark, "all-labels")
    inp = core_inputs(spark, tables_dir)
    storage.save_features(inp.features, root, FEATURES)
    features = storage.load_features(spark, root, FEATURES)
    known = lab.one_label_per_title(read_table(spark, tables_dir, "prior_labels"))
    return storage.stored(km.label_rows(features, inp.space.names, known), os.path.join(root, "labels"))


def wide_matrix_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the core features with one 0/1 column each, and the map from
    features to columns; returns the map with the titles counted per column."""
    root = out_dir or scratch_path(spark, "wide")
    inp = core_inputs(spark, tables_dir)
    names = inp.space.names
    wide = storage.stored(enc.wide_form(inp.features, names), os.path.join(root, "X_core_wide"))
    if wide.isEmpty():
        raise storage.MissingTableError(f"wide matrix under {root} is empty")
    columns = spark.createDataFrame(
        [(i, n, c) for i, (n, c) in enumerate(enc.wide_columns(names).items())], "index int, feature string, column_name string"
    )
    columns = storage.stored(columns, os.path.join(root, "X_core_columns"))
    sums = [F.sum(F.col("`" + c.replace("`", "``") + "`").cast("long")) for c in enc.wide_columns(names).values()]
    counts = wide.agg(F.array(*sums).alias("n")).select(F.posexplode("n").alias("index", "n_titles"))
    return columns.join(counts, "index").select("index", "feature", "column_name", "n_titles")


def work_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per film or series with all its platforms; also stores which
    work each title belongs to."""
    root = out_dir or scratch_path(spark, "works")
    works, members = merge_works(storage.stored(catalog(spark, tables_dir), os.path.join(root, "catalog")))
    storage.stored(members, os.path.join(root, "work_titles"))
    return storage.stored(works, os.path.join(root, "works"))


def cluster_drift(spark: SparkSession, tables_dir: str, cfg: ClusterConfig = ClusterConfig()) -> DataFrame:
    """Agreement of a fresh reproducible k-means with the stored labels."""
    inp = core_inputs(spark, tables_dir)
    fresh = km.fit_kmeans_reproducible(inp.features, inp.space.names, cfg.k, cfg.random_state).labels
    known = lab.one_label_per_title(read_table(spark, tables_dir, "prior_labels"))
    return lab.label_agreement(known, fresh.select("title_id", "cluster"))


def keep_cluster_numbers(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cfg: ClusterConfig = ClusterConfig(),
                         max_stored: int = 10_000) -> DataFrame:
    """(title_id, fresh_cluster, cluster): a fresh reproducible k-means whose
    clusters keep the numbers of the stored clusters that they continue.

    Stores the table, and a CSV report of the titles shared by each matched pair.
    Only counts of pairs of clusters reach the driver, for up to `max_stored`
    stored clusters.
    """
    root, inp = out_dir or scratch_path(spark, "kept-numbers"), core_inputs(spark, tables_dir)
    fit = km.fit_kmeans_reproducible(inp.features, inp.space.names, cfg.k, cfg.random_state).labels
    fresh = storage.stored(fit.select("title_id", F.col("cluster").alias("fresh_cluster")), os.path.join(root, "fresh_labels"))
    known = lab.one_label_per_title(read_table(spark, tables_dir, "prior_labels"))
    cells = fresh.join(known, "title_id", "left").groupBy("fresh_cluster", "cluster").agg(F.count("*").alias("n_titles"))
    shared = {(r[0], r[1]): r[2] for r in collect_bounded(cells, cfg.k * (max_stored + 1), "pairs of clusters")}
    numbers = continued_numbers(
        {pair: n for pair, n in shared.items() if pair[1] is not None}, {f for f, _ in shared}, {s for _, s in shared if s is not None}
    )
    matched = [(f, c, shared[f, c]) for f, c in numbers.items() if (f, c) in shared]
    storage.save_report_csv(spark.createDataFrame(matched, "fresh_cluster int, cluster int, n_titles long"), os.path.join(root, "matched_clusters"))
    table = F.broadcast(spark.createDataFrame(list(numbers.items()), "fresh_cluster int, cluster int"))
    return storage.stored(fresh.join(table, "fresh_cluster").select("title_id", "fresh_cluster", "cluster"), os.path.join(root, "labels"))


def feature_space_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(features, title_id, match_title_id, rank, cosine_similarity): at which rank a
    search by core or by cast features finds another listing of the same work.

    Stores the table, and a CSV report of the share of titles with rank 10 or better.
    """
    root, inp = out_dir or scratch_path(spark, "validation"), core_inputs(spark, tables_dir)
    cast, members = enc.fit_cast_space(inp.catalog), checkpoint(merge_works(inp.catalog)[1])
    core_ranks = listing_ranks(inp.features, inp.space.names, members).select(F.lit("core").alias("features"), "*")
    cast_ranks = listing_ranks(enc.cast_features(inp.catalog, cast), cast.names, members).select(F.lit("cast").alias("features"), "*")
    ranks = storage.stored(core_ranks.unionAll(cast_ranks), os.path.join(root, "listing_ranks"))
    share = F.avg((F.col("rank") <= 10).cast("double")).alias("share_in_top_10")
    storage.save_report_csv(ranks.groupBy("features").agg(F.count("*").alias("n_titles"), share), os.path.join(root, "found_listings"))
    return ranks
