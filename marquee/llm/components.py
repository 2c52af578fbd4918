"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.runtime import checkpoint


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    `links` has two columns of ids. Returns `id` and `component`, one row per id
    that has a link to another one and is not itself the smallest. Each round
    links every node's larger neighbours to its smallest one, then its smaller
    neighbours likewise, until every component is a star; long chains shrink
    exponentially. Rounds are stored in the shared checkpoint folder.
    """
    a, b = links.columns
    edges = checkpoint(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    )
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        state = new
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        large = both.join(lowest, F.col("u") == F.col("w")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest.withColumnRenamed("u", "w"), F.col("u") == F.col("w")).where("v <> m").select("v", "m")
        edges = checkpoint(smallest.union(small).toDF("u", "v").distinct())
