"""Jobs that follow the catalog over time, delivery by delivery."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import monthly
from marquee.operators.history import title_versions
from marquee.plans.inputs import exports
from marquee.runtime import scratch_path
from marquee.sources import releases, storage
from marquee.sources.buckets import Buckets

BUCKET_LINES = 100_000  # Export lines for each bucket of titles.


def title_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every title's details, stored as a table."""
    root = out_dir or scratch_path(spark, "history")
    return storage.stored(title_versions(*exports(spark, tables_dir)), os.path.join(root, "title_history"))


def catalog_releases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(release, title_id, change): what each monthly release of the catalog adds
    or changes.

    The export lines are read once. Each release then comes from the one before
    it and the rows of its own month, and is published under `out_dir` as a whole
    catalog; `releases.load_release` reads it. All are bucketed by title, so the
    catalog is not shuffled again for each month.
    """
    root = out_dir or scratch_path(spark, "releases")
    lines, files = exports(spark, tables_dir)
    months = files.select(monthly.month_of("delivered_at").alias("month")).distinct().orderBy("month").collect()
    changes = []
    with Buckets(spark, "title_id", max(1, -(-lines.count() // BUCKET_LINES))) as buckets:
        rows = monthly.monthly_rows(lines, files).repartition(buckets.number, "title_id")
        rows = buckets.store(rows, scratch_path(spark, "monthly-rows"), "month")
        catalog = rows.where(F.lit(False))
        for (month,) in months:
            catalog = releases.publish(monthly.advance(catalog, rows.where(F.col("month") == month)), root, month, buckets)
            published = releases.load_release(spark, root, month)
            changes.append(published.where("change IS NOT NULL").select(F.lit(month).alias("release"), "title_id", "change"))
    return reduce(DataFrame.unionAll, changes) if changes else spark.createDataFrame([], "release string, title_id string, change string")
