"""Cluster labels stored by a clustering run, attached to catalog titles.

Labels are always carried with their title key and joined on it, never
paired with feature rows by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("title_id", "title", "platform", "type", "release_year", "cluster")


class LabelAlignmentError(ValueError):
    """Raised when feature rows lack a cluster label."""


def one_label_per_title(labels: DataFrame) -> DataFrame:
    """(title_id, cluster): non-null labels, the smallest when a title has several."""
    return labels.where(F.col("cluster").isNotNull()).groupBy("title_id").agg(F.min("cluster").cast("int").alias("cluster"))


def attach_labels(catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Every catalog title with its label, or null."""
    lab = one_label_per_title(labels)
    return catalog.select("title_id", "title", "platform", "type", "release_year").join(lab, "title_id", "left").select(*REPORT_COLUMNS)


def labelled_titles(catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Catalog titles that carry a label, with the report columns."""
    return attach_labels(catalog, labels).where(F.col("cluster").isNotNull())


def unlabelled_titles(features: DataFrame, catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows with no label: (title_id, platform, title)."""
    lab = one_label_per_title(labels)
    missing = features.select("title_id").join(lab, "title_id", "left_anti")
    return missing.join(catalog.select("title_id", "platform", "title"), "title_id", "left")


def alignment_report(features: DataFrame, catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: feature rows, labelled rows, missing rows, unknown label ids."""
    lab = one_label_per_title(labels)
    per_row = features.select("title_id").join(lab, "title_id", "left")
    counts = per_row.agg(F.count(F.lit(1)).alias("n_features"), F.count("cluster").alias("n_labelled")).first()
    unknown = labels.select("title_id").distinct().join(catalog.select("title_id"), "title_id", "left_anti").count()
    n_features, n_labelled = counts["n_features"], counts["n_labelled"]
    row = (n_features, n_labelled, n_features - n_labelled, unknown, n_features == n_labelled)
    return features.sparkSession.createDataFrame(
        [row], "n_features bigint, n_labelled bigint, n_missing bigint, n_unknown_labels bigint, aligned boolean"
    )


def require_alignment(features: DataFrame, labels: DataFrame) -> None:
    """Fail when any feature row has no label, naming a few of them."""
    lab = one_label_per_title(labels)
    missing = features.select("title_id").join(lab, "title_id", "left_anti")
    sample = missing.orderBy("title_id").limit(5).collect()
    if sample:
        n = missing.count()
        ids = ", ".join(r["title_id"] for r in sample)
        raise LabelAlignmentError(f"{n} feature rows have no cluster label, e.g. {ids}")


def label_agreement(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: titles with both labels, the clusters on either side, and the
    adjusted Rand index (1 for equal groupings, about 0 for unrelated ones,
    null for fewer than two titles). Both inputs are (title_id, cluster)."""
    both = left.select("title_id", F.col("cluster").alias("a")).join(right.select("title_id", F.col("cluster").alias("b")), "title_id")
    cells = both.groupBy("a", "b").agg(F.count("*").alias("n"))

    def pairs(n: Column) -> Column:
        return n.cast("double") * (n - 1) / 2

    # Totals per left cluster, per right cluster and per cell, from the few cells.
    sides = cells.groupingSets([["a"], ["b"], ["a", "b"]], "a", "b").agg(F.sum("n").alias("n"), F.grouping_id().alias("side"))
    per_side = [F.coalesce(F.sum(F.when(F.col("side") == s, pairs(F.col("n")))), F.lit(0.0)).alias(c) for s, c in ((1, "_a"), (2, "_b"), (0, "_i"))]
    totals = sides.agg(
        F.coalesce(F.sum(F.when(F.col("side") == 0, F.col("n"))), F.lit(0)).alias("n_titles"),
        F.count(F.when(F.col("side") == 1, 1)).cast("int").alias("n_prior"),
        F.count(F.when(F.col("side") == 2, 1)).cast("int").alias("n_fresh"),
        *per_side,
    )
    expected = F.col("_a") * F.col("_b") / F.nullif(pairs(F.col("n_titles")), F.lit(0.0))
    divisor = (F.col("_a") + F.col("_b")) / 2 - expected
    index = F.when(F.col("n_titles") < 2, None).when(divisor == 0, 1.0).otherwise((F.col("_i") - expected) / F.nullif(divisor, F.lit(0.0)))
    return totals.select("n_titles", "n_prior", "n_fresh", index.alias("adjusted_rand_index"))
