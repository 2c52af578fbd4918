"""Streams give whole results wherever they were stopped. Rows are invented."""

from __future__ import annotations

import datetime as dt
import os

from marquee.operators.catalog import build_catalog
from marquee.streaming.catalog_upsert import compact, read_catalog_table, upsert_batch
from tests.rows import EDGE_FILES, EDGE_ROWS, export_lines, manifest


def _sorted(df):
    return sorted(df.collect(), key=lambda r: r["title_id"])


def test_replay_after_half_written_base_keeps_every_key(spark, workdir):
    files = manifest(spark, EDGE_FILES)
    batches = [export_lines(spark, [r for r in EDGE_ROWS if r["file_id"] == f]) for f in (3, 1, 2)]
    table, aside = os.path.join(workdir, "table"), os.path.join(workdir, "aside")
    whole = build_catalog(export_lines(spark, EDGE_ROWS), files)

    upsert_batch(batches[0], 0, files, table, aside, compact_every=0)
    upsert_batch(batches[1], 1, files, table, aside, compact_every=0)
    # Stopped while writing the base of batch 1: some of its rows, no marker.
    delta = spark.read.parquet(os.path.join(table, "delta", "batch=1"))
    delta.limit(1).write.parquet(os.path.join(table, "base", "upto=1"))
    upsert_batch(batches[1], 1, files, table, aside, compact_every=2)
    upsert_batch(batches[2], 2, files, table, aside, compact_every=2)
    assert _sorted(read_catalog_table(spark, table)) == _sorted(whole.select(*read_catalog_table(spark, table).columns))

    compact(spark, table, 1)  # a finished base stays as it is
    assert read_catalog_table(spark, table).count() == whole.count()
