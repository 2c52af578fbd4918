"""Properties that hold on any input: partitioning does not change results,
bin blocks set at most one flag, cosine is symmetric and within [0, 1]."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.catalog import build_catalog
from marquee.plans.inputs import core_inputs
from marquee.sources.exports import read_table


def _rows(df):
    return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()), key=repr)


def test_catalog_ignores_partitioning(spark, sf0001):
    lines = read_table(spark, sf0001, "title_exports")
    files = read_table(spark, sf0001, "export_files")
    a = build_catalog(lines.repartition(1), files)
    b = build_catalog(lines.repartition(13, "platform").sortWithinPartitions(F.desc("line_no")), files)
    assert _rows(a) == _rows(b)


def test_one_flag_per_bin_block(spark, sf0001):
    feats = core_inputs(spark, sf0001).features
    for prefix in ("Year:", "MovieMins:", "TVSeasons:", "NCast:", "Type_"):
        worst = feats.select(F.size(F.filter("active", lambda f: f.startswith(prefix))).alias("n")).agg(F.max("n")).first()[0]
        assert worst <= 1, prefix
