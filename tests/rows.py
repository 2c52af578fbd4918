"""Small hand-built export tables for rule tests. All titles, names and
values here are invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.config import RAW_COLUMNS

HEADER = list(RAW_COLUMNS)

LINE_SCHEMA = (
    "file_id bigint, line_no bigint, platform string, ingested_at timestamp, "
    + ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
)


def export_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Export lines from dicts holding file_id, line_no, platform and any raw fields."""
    ts = dt.datetime(2026, 1, 1)
    data = [
        (r["file_id"], r["line_no"], r["platform"], ts, *[r.get(c) for c in RAW_COLUMNS])
        for r in rows
    ]
    return spark.createDataFrame(data, LINE_SCHEMA)


def manifest(spark: SparkSession, files: list[tuple[int, str, str, list[str]]]) -> DataFrame:
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(f, p, n, ts, h) for f, p, n, h in files],
        "file_id bigint, platform string, file_name string, delivered_at timestamp, header array<string>",
    )


# The edge-case catalog: eight lines over three platforms.
EDGE_ROWS = [
    dict(file_id=1, line_no=1, platform="Amazon Prime", title="Future", type="TV Show", release_year="2030",
         duration="100 Seasons", listed_in="Arts, Entertainment, and Culture", country=None, cast=None),
    dict(file_id=1, line_no=2, platform="Amazon Prime", title="Odd", type="Movie", release_year="1980",
         duration="1h 30m", listed_in="Drama,, Drama", country="India,", cast="A. One"),
    dict(file_id=2, line_no=1, platform="Disney+", title="Alpha", type="Movie", release_year="2019",
         duration="60 MINS", listed_in="Comedy", country="United States", cast="A. One, B Two, C Three"),
    dict(file_id=3, line_no=1, platform="Netflix", title="Alpha", type="Movie", release_year="2019",
         duration="90 min", listed_in="Drama, Comedy", country="United States, India", cast="A. One, B Two"),
    dict(file_id=3, line_no=2, platform="Netflix", title="Alpha", type="Movie", release_year="2019",
         duration="95 min", listed_in="Horror", country="France", cast=None),
    dict(file_id=3, line_no=3, platform="Netflix", title="Beta", type="TV Show", release_year="2020",
         duration="1 Season", listed_in="Drama", country="Japan", cast=None),
    dict(file_id=3, line_no=4, platform="Netflix", title="Undated", type="Movie", release_year="unknown",
         duration="2 Seasons", listed_in=None, country=None, cast=None),
    dict(file_id=3, line_no=5, platform="Netflix", title=None, type="Movie", release_year="2020",
         duration=None, listed_in="Comedy", country="United States", cast=None),
]

EDGE_FILES = [
    (1, "Amazon Prime", "amazon.csv", HEADER),
    (2, "Disney+", "disney.csv", HEADER),
    (3, "Netflix", "netflix.csv", HEADER),
]
