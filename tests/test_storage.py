"""Sinks and scans: round trips, overwrites and missing locations."""

from __future__ import annotations

import os

import pytest

from marquee.operators.catalog import build_catalog
from marquee.sources import storage
from tests.rows import EDGE_FILES, EDGE_ROWS, export_lines, manifest


def test_catalog_roundtrip(spark, workdir):
    catalog = build_catalog(export_lines(spark, EDGE_ROWS), manifest(spark, EDGE_FILES))
    path = os.path.join(workdir, "catalog")
    storage.save_catalog(catalog, path)
    storage.save_catalog(catalog, path)
    back = storage.load_catalog(spark, path)
    assert back.schema.simpleString() == catalog.schema.simpleString().replace("NOT NULL", "")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, catalog.collect()), key=repr)
    assert all(r["genres"] is not None for r in back.collect())


def test_missing_locations(spark, workdir):
    with pytest.raises(storage.MissingTableError, match="nowhere"):
        storage.load_catalog(spark, os.path.join(workdir, "nowhere"))
    with pytest.raises(storage.MissingTableError):
        storage.load_features(spark, workdir, "X_core")


def test_empty_features_fail(spark, workdir):
    empty = spark.createDataFrame([], "title_id string, active array<string>, n_active int")
    storage.save_features(empty, workdir, "X_core")
    with pytest.raises(storage.MissingTableError, match="empty"):
        storage.load_features(spark, workdir, "X_core")


def test_report_csv_keeps_awkward_titles(spark, workdir):
    # Invented titles with commas, doubled quotes, newlines, edge blanks and non-ASCII text.
    rows = [
        ("000000000001", 'Say "Hi", Again', "P", "Movie", 2001, 0),
        ("000000000002", "Line one\nline two", "P", "TV Show", None, 1),
        ("000000000003", "  padded  ", "P", None, 1999, 1),
        ("000000000004", "Océans, Été", "P", "Movie", 2010, 2),
        ("000000000005", None, "P", "Movie", 2011, 2),
    ]
    df = spark.createDataFrame(rows, "title_id string, title string, platform string, type string, release_year bigint, cluster int")
    path = storage.save_report_csv(df, os.path.join(workdir, "report"))
    back = storage.load_report_csv(spark, path, storage.REPORT_SCHEMAS["cluster_examples"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
