"""Jobs that follow or compare the catalog, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from marquee.operators.renumber import continued_numbers
from marquee.plans import stored_jobs
from marquee.sources import releases
from marquee.sources.buckets import Buckets
from marquee.sources.storage import MissingTableError, load_report_csv
from tests.conftest import data_root


def _best_numbers(shared, fresh, stored):
    """Try every matching. Without a match (None), a cluster comes last."""
    fresh, last, best = sorted(fresh), 99, None
    for pick in itertools.product([*sorted(stored), last], repeat=len(fresh)):
        used = [p for p in pick if p != last]
        if len(set(used)) == len(used) and all(p == last or shared[f, p] for f, p in zip(fresh, pick)):
            key = (-sum(shared[f, p] for f, p in zip(fresh, pick) if p != last), pick)
            best = min(best or key, key)
    free = (n for n in itertools.count() if n not in stored)
    return {f: next(free) if p == last else p for f, p in zip(fresh, best[1])}


def test_continued_numbers_equal_trying_every_matching():
    rng = random.Random(3)
    for _ in range(500):
        fresh, stored = set(rng.sample(range(6), rng.randint(0, 4))), set(rng.sample(range(7), rng.randint(0, 4)))
        shared = {(f, s): rng.randint(0, 3) for f in fresh for s in stored}
        assert continued_numbers(shared, fresh, stored) == _best_numbers(shared, fresh, stored)


def test_clusters_keep_their_numbers(spark, workdir):
    found = stored_jobs.keep_cluster_numbers(spark, os.path.join(data_root(), "odd"), workdir).toPandas()
    assert found["title_id"].is_unique and len(found)
    assert (found.groupby("fresh_cluster")["cluster"].nunique() == 1).all() and (found.groupby("cluster")["fresh_cluster"].nunique() == 1).all()
    report = load_report_csv(spark, os.path.join(workdir, "matched_clusters"), [("fresh_cluster", "int"), ("cluster", "int"), ("n_titles", "bigint")])
    assert {tuple(r)[:2] for r in report.collect()} <= set(zip(found["fresh_cluster"], found["cluster"]))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(left[j - 1] + (x != y), left[j] + 1, row[-1] + 1))
    return row[-1]


def test_interrupted_release_leaves_the_last_one_readable(spark, workdir):
    with pytest.raises(MissingTableError):
        releases.load_release(spark, workdir)
    releases.publish(spark.range(3), workdir, "2026-01")
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        releases.publish(broken, workdir, "2026-02")
    assert releases.load_release(spark, workdir).count() == 3
    releases.publish(spark.range(4), workdir, "2026-02")
    releases.publish(spark.range(2), workdir, "2026-01")
    assert (releases.load_release(spark, workdir).count(), releases.load_release(spark, workdir, "2026-01").count()) == (4, 2)
    with pytest.raises(MissingTableError):
        releases.load_release(spark, workdir, "2026-03")


def test_tables_of_the_same_buckets_are_joined_without_a_shuffle(spark, workdir):
    rows = spark.range(50).select(F.col("id").cast("string").alias("title_id"), (F.col("id") % 2).alias("month"))
    with Buckets(spark, "title_id", 3) as buckets:
        months = buckets.store(rows.repartition(3, "title_id"), f"{workdir}/months", "month")
        first = releases.publish(months.where("month = 0").select("title_id"), workdir, "2026-01", buckets)
        both = first.join(months.where("month = 1").select("title_id", "month"), "title_id", "full")
        assert "Exchange" not in both._jdf.queryExecution().executedPlan().toString()
        assert both.count() == 50
    assert releases.load_release(spark, workdir).count() == 25
