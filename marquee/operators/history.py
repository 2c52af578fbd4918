"""How titles change from one delivery to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import duration_minutes, duration_seasons
from marquee.operators.catalog import keyed_lines
from marquee.sources.exports import accepted_lines

DETAILS = ("duration_mins", "duration_seasons", "listed_in", "country", "cast")
_RAW = ("duration", "listed_in", "country", "cast")


def title_versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of every title's details, with the time it was valid.

    A title's deliveries are the accepted files that hold it, in order of
    `delivered_at` and `file_id`; the first line of a file counts. Successive
    deliveries with equal details (null equals null) are one version. `valid_to`
    is null for the last version of a title.
    """
    kept = keyed_lines(accepted_lines(lines, files)).groupBy("title_id", "file_id").agg(*[F.min_by(c, "line_no").alias(c) for c in _RAW])
    details = F.struct(
        duration_minutes("duration").alias("duration_mins"), duration_seasons("duration").alias("duration_seasons"), "listed_in", "country", "cast"
    )
    deliveries = kept.select("title_id", "file_id", details.alias("details")).join(files.select("file_id", "delivered_at"), "file_id")
    in_time = Window.partitionBy("title_id").orderBy("delivered_at", "file_id")
    same = F.col("details").eqNullSafe(F.lag("details").over(in_time))
    numbered = deliveries.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("_new").over(in_time).cast("int"))
    versions = numbered.groupBy("title_id", "version").agg(
        F.first("details").alias("details"), F.min("delivered_at").alias("valid_from"), F.count("*").alias("n_deliveries")
    )
    following = F.lead("valid_from").over(Window.partitionBy("title_id").orderBy("version"))
    return versions.select("title_id", "version", *[F.col(f"details.{c}") for c in DETAILS], "valid_from", following.alias("valid_to"), "n_deliveries")
