"""Parsing, key and encoding rules on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.config import CoreFeatureConfig
from marquee.functions.keys import stable_title_id
from marquee.functions.text import coerce_year, duration_minutes, duration_seasons, null_markers, split_labels
from marquee.operators.catalog import build_catalog
from marquee.operators.encoders import core_features, fit_core_space
from tests.rows import EDGE_FILES, EDGE_ROWS, export_lines, manifest


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_years(spark):
    values = ["2019", "2019.0", " 2019 ", " 2019\t", "2019.5", "unknown", "19xx", None, "2030", "+2019", "99999999999999999999"]
    assert _one_col(spark, values, coerce_year) == [2019, 2019, 2019, 2019, None, None, None, None, 2030, 2019, None]


def test_durations(spark):
    values = ["90 min", "45 MINS", "100min", "1 Season", "2 Seasons", "1h 30m", "TBD", "-5 min", "90 min approx",
              "93\tmin", " 92 Minute ", None]
    mins = _one_col(spark, values, duration_minutes)
    seasons = _one_col(spark, values, duration_seasons)
    assert mins == [90, 45, 100, None, None, None, None, None, None, 93, 92, None]
    assert seasons == [None, None, None, 1, 2, None, None, None, None, None, None, None]


def test_split(spark):
    values = ["Drama,, Drama", " Arts, Entertainment, and Culture", "A. One, Ph.D.", "a ,\tb\x1c", None, "", " , "]
    got = _one_col(spark, values, split_labels)
    assert got == [["Drama", "Drama"], ["Arts", "Entertainment", "and Culture"], ["A. One", "Ph.D."], ["a", "b"], [], [], []]


def test_null_markers(spark):
    values = ["NA", "N/A", "", "None", "nan", "#N/A N/A", " NA", "Drama"]
    assert _one_col(spark, values, null_markers) == [None, None, None, None, None, None, " NA", "Drama"]


@pytest.mark.parametrize(
    "platform,title,year,type_,key",
    [
        ("Amazon Prime", "Mr. Robot", 2019, "TV Show", "0007715f4696"),
        ("Netflix", "Chatô: The King of Brazil", 2015, "Movie", "00199170abee"),
        ("Disney+", "The Swap", 2016, "Movie", "003b17bac38a"),
        ("Netflix", "Chef's Table", 2019, "TV Show", "02eddc9a1c85"),
        ("Quillstream", "Midnight Orchard", 2019, "Movie", "12090b313b68"),
        ("Velvet Box", "Signal Lost", None, "TV Show", "6bc43f961ead"),
        ("Nimbus+", None, 2020, "Movie", "c3c8b2319f9f"),
    ],
)
def test_golden_keys(spark, platform, title, year, type_, key):
    df = spark.createDataFrame([(platform, title, year, type_)], "p string, t string, y bigint, ty string")
    assert df.select(stable_title_id("p", "t", "y", "ty")).first()[0] == key


@pytest.fixture(scope="module")
def edge(spark):
    lines = export_lines(spark, EDGE_ROWS)
    files = manifest(spark, EDGE_FILES)
    catalog = build_catalog(lines, files).cache()
    space = fit_core_space(catalog, CoreFeatureConfig(top_genres=2, top_countries=2))
    return catalog, space, core_features(catalog, space).cache()


def test_edge_catalog_keys(edge):
    catalog, _, _ = edge
    ids = sorted(r[0] for r in catalog.select("title_id").collect())
    assert ids == sorted(
        ["61d8581b83a6", "2f84d35bdd5b", "0b58b238f91c", "8b212b35defe", "ed55a52f1ca4", "180f1ed24210", "7048e933d284"]
    )
    kept = catalog.where(F.col("title_id") == "8b212b35defe").first()
    assert kept["duration_mins"] == 90 and kept["listed_in"] == "Drama, Comedy"


def test_edge_vocabularies(edge):
    _, space, _ = edge
    assert space.genres == ("Drama", "Comedy")
    assert space.countries == ("United States", "India")
    assert len(space.names) == 32


def test_edge_features(edge):
    _, _, feats = edge
    got = {r["title_id"]: list(r["active"]) for r in feats.collect()}
    assert got["61d8581b83a6"] == sorted(["Genre:Other", "Type_TV Show", "NCast:0_1"])
    assert got["2f84d35bdd5b"] == sorted(["Genre:Drama", "Country:India", "Type_Movie", "Year:1980_1990", "MovieMins:0_60", "NCast:1_3"])
    assert got["180f1ed24210"] == sorted(["Type_Movie", "Year:0_1980", "MovieMins:0_60", "NCast:0_1"])
    assert got["ed55a52f1ca4"] == sorted(["Genre:Drama", "Country:Other", "Type_TV Show", "Year:2020_2030", "TVSeasons:1_2", "NCast:0_1"])


def test_rejected_file_left_out(spark):
    rows = [dict(file_id=1, line_no=1, platform="P", title="A", type="Movie", release_year="2001"),
            dict(file_id=2, line_no=1, platform="P", title="B", type="Movie", release_year="2002")]
    header_without_cast = [c for c in EDGE_FILES[0][3] if c != "cast"]
    files = manifest(spark, [(1, "P", "a.csv", EDGE_FILES[0][3]), (2, "P", "b.csv", header_without_cast)])
    got = build_catalog(export_lines(spark, rows), files).select("title").collect()
    assert [r[0] for r in got] == ["A"]


def test_catalog_plan_has_no_python(edge):
    catalog, _, feats = edge
    for df in (catalog, feats):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
