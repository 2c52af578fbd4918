"""Tables published as releases, each complete and readable for good.

A release's rows go to a folder of their own. Only when they are all written, a
line in the list of releases names that folder. A job that stops halfway leaves
a folder that nobody reads, and every earlier release as it was; publishing a
release again adds a line, and the latest line counts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.buckets import Buckets
from marquee.sources.storage import MissingTableError

_LIST = "release string, folder string, published_at timestamp"


def _list_path(root: str) -> str:
    return os.path.join(root, "releases")


def releases(spark: SparkSession, root: str) -> DataFrame:
    """(release, folder, published_at) of every complete release under `root`."""
    try:
        lines = spark.read.schema(_LIST).parquet(_list_path(root))
    except AnalysisException as exc:
        raise MissingTableError(f"no release was published at {root}") from exc
    return lines.groupBy("release").agg(F.max_by("folder", "published_at").alias("folder"), F.max("published_at").alias("published_at"))


def load_release(spark: SparkSession, root: str, release: str | None = None) -> DataFrame:
    """The rows of a release; without a name, of the one whose name is last."""
    found = releases(spark, root)
    named = found.where(F.col("release") == release) if release is not None else found.orderBy(F.desc("release")).limit(1)
    row = named.first()
    if row is None:
        raise MissingTableError(f"release {release} was not published at {root}")
    return spark.read.parquet(os.path.join(root, row["folder"]))


def publish(table: DataFrame, root: str, release: str, buckets: Buckets | None = None) -> DataFrame:
    """Publish `table` as `release` and read it back. With `buckets`, its files are
    bucketed, so that joins with tables of the same buckets do not shuffle it."""
    spark, folder = table.sparkSession, f"{release}-{uuid.uuid4().hex[:12]}"
    path = os.path.join(root, folder)
    stored = buckets.store(table, path) if buckets else None
    if stored is None:
        table.write.parquet(path)
    line = spark.range(1).select(F.lit(release).alias("release"), F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at"))
    line.coalesce(1).write.mode("append").parquet(_list_path(root))
    return stored if stored is not None else spark.read.schema(table.schema).parquet(path)
