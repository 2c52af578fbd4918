"""The blocked top-k join and the join for skewed keys against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marquee.operators.catalog import build_catalog


def _score(metric, a, b):
    i, x = len(a & b), len(a ^ b)
    if metric == "cosine":
        return math.sqrt(i * i / (len(a) * len(b))) if a and b else 0.0
    return 0.0 - (x / len(a | b) if a | b else 0.0)


def test_jobs_read_only_the_fields_they_use(spark, sf0001):
    # A key length of its own, as Spark may hold the usual catalog in memory.
    catalog = build_catalog(*(spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("title_exports", "export_files")), key_length=11)
    plan = catalog.select("title_id", "release_year")._jdf.queryExecution().executedPlan().toString()
    assert "release_year:string" in plan and "cast:string" not in plan and "listed_in:string" not in plan
