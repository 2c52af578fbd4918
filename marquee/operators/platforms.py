"""Comparison of platforms by the works they show and by their content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_platforms(catalog: DataFrame, features: DataFrame, works: DataFrame) -> DataFrame:
    """One row for each pair of platforms, those that share nothing included.

    `overlap` is the share of the works of either platform that both show.
    `profile_similarity` is the cosine of the shares of titles having each
    feature. Works are counted by their set of platforms first, so that only the
    few distinct sets are taken apart into pairs.
    """
    sets = works.groupBy("platforms").agg(F.count("*").alias("n"))
    shown = sets.select(F.explode("platforms").alias("platform"), "n").groupBy("platform").agg(F.sum("n").alias("works"))
    one = sets.select("platforms", "n", F.explode("platforms").alias("platform_a"))
    both = one.select("platform_a", "n", F.explode("platforms").alias("platform_b")).where("platform_a < platform_b")
    shared = both.groupBy("platform_a", "platform_b").agg(F.sum("n").alias("works_shared"))

    # A cosine does not change with the scale of either side, so counts stand for shares.
    active = features.select("title_id", "active").join(catalog.select("title_id", "platform"), "title_id")
    counts = active.select("platform", F.explode("active").alias("feature")).groupBy("platform", "feature").agg(F.count("*").cast("double").alias("n"))
    norms = counts.groupBy("platform").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    a, b = counts.toDF("platform_a", "feature", "n_a"), counts.toDF("platform_b", "feature", "n_b")
    dots = a.join(b, "feature").where("platform_a < platform_b").groupBy("platform_a", "platform_b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("dot"))

    sides = catalog.select("platform").distinct().join(shown, "platform", "left").join(norms, "platform", "left").fillna(0, ["works"])
    left, right = sides.toDF("platform_a", "works_a", "norm_a"), sides.toDF("platform_b", "works_b", "norm_b")
    pairs = left.join(right, F.col("platform_a") < F.col("platform_b"))  # every pair is a row of the result
    every = pairs.join(shared, ["platform_a", "platform_b"], "left").join(dots, ["platform_a", "platform_b"], "left").fillna(0, ["works_shared"])
    divisor = F.nullif(F.col("works_a") + F.col("works_b") - F.col("works_shared"), F.lit(0))
    return every.select(
        "platform_a", "platform_b", "works_a", "works_b", "works_shared",
        F.coalesce(F.col("works_shared") / divisor, F.lit(0.0)).alias("overlap"),
        F.coalesce(F.col("dot") / (F.col("norm_a") * F.col("norm_b")), F.lit(0.0)).alias("profile_similarity"),
    )
