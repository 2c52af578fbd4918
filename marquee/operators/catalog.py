"""The canonical catalog: raw export lines to one row per stable title key.

The build is one lazy plan with a single shuffle. Every accepted line gets its
title key; lines are then grouped by key and the earliest line, by
(file_id, line_no), wins. The winner's fields are chosen with `min_by`, an
aggregate that combines map-side, so a title re-exported in thousands of files
collapses to one row per input partition before the shuffle rather than
landing whole in one task as it would under a window. Fields beyond the key have
an aggregate each: a job that needs only some of them reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS
from marquee.functions.keys import stable_title_id
from marquee.functions.text import coerce_year, duration_minutes, duration_seasons, split_labels
from marquee.sources.exports import accepted_lines, distinct_lines, map_null_markers

# Raw fields the catalog keeps from the winning line: those that make up the
# key, which every job reads, and the others.
_KEY_FIELDS = ("platform", "title", "type", "release_year")
_OTHER_FIELDS = ("duration", "listed_in", "country", "cast")


def keyed_lines(lines: DataFrame, key_length: int = 12) -> DataFrame:
    """Accepted lines with their coerced year and title key, raw fields kept."""
    year = coerce_year("release_year")
    return lines.select(
        "file_id",
        "line_no",
        stable_title_id("platform", "title", year, "type", key_length).alias("title_id"),
        "platform",
        "title",
        "type",
        year.alias("release_year"),
        "duration",
        "listed_in",
        "country",
        "cast",
    )


def derive_columns(rows: DataFrame) -> DataFrame:
    """Parsed duration and label lists from the raw fields, in catalog order."""
    genres = split_labels("listed_in")
    countries = split_labels("country")
    cast_list = split_labels("cast")
    derived = rows.select(
        *[c for c in rows.columns if c not in ("duration",)],
        duration_minutes("duration").alias("duration_mins"),
        duration_seasons("duration").alias("duration_seasons"),
        genres.alias("genres"),
        countries.alias("countries"),
        cast_list.alias("cast_list"),
    )
    return derived.select(
        *[c for c in derived.columns if c not in CATALOG_COLUMNS],
        *[c for c in CATALOG_COLUMNS if c not in ("n_genres", "n_countries", "n_cast")],
        F.size("genres").cast("bigint").alias("n_genres"),
        F.size("countries").cast("bigint").alias("n_countries"),
        F.size("cast_list").cast("bigint").alias("n_cast"),
    )


def catalog_union(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every accepted line as a catalog row, before duplicate keys are removed."""
    rows = distinct_lines(keyed_lines(accepted_lines(lines, files)))
    out = derive_columns(rows)
    return out.select("file_id", "line_no", *CATALOG_COLUMNS)


def build_catalog(lines: DataFrame, files: DataFrame, key_length: int = 12) -> DataFrame:
    """The deduplicated catalog: per title key, the line with the smallest
    (file_id, line_no). Copies of a line are identical, so they fall together.
    """
    keyed = keyed_lines(accepted_lines(lines, files), key_length)
    first = F.struct("file_id", "line_no")
    kept = keyed.groupBy("title_id").agg(
        F.min_by(F.struct(*_KEY_FIELDS), first).alias("key"), *[F.min_by(c, first).alias(c) for c in _OTHER_FIELDS]
    )
    rows = kept.select("title_id", "key.*", *_OTHER_FIELDS)
    return derive_columns(rows).select(*CATALOG_COLUMNS)


def duplicate_title_keys(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Title keys carried by two or more distinct accepted lines.

    Reports how many lines share the key, which line the catalog keeps and how
    many distinct payloads (duration, genres, countries, cast) they carry.
    """
    rows = catalog_union(lines, files)
    payload = F.struct("duration_mins", "duration_seasons", "listed_in", "country", "cast")
    grouped = rows.groupBy("title_id").agg(
        F.min("platform").alias("platform"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.struct("file_id", "line_no")).alias("kept"),
        F.count_distinct(payload).alias("n_payloads"),
    )
    return grouped.where(F.col("n_lines") >= 2).select(
        "title_id",
        "platform",
        "n_lines",
        F.col("kept.file_id").alias("kept_file_id"),
        F.col("kept.line_no").alias("kept_line_no"),
        (F.col("n_lines") - 1).alias("n_dropped"),
        "n_payloads",
    )


def per_line_fields(lines: DataFrame) -> DataFrame:
    """Distinct lines with null markers mapped, for the per-field parsers."""
    return distinct_lines(map_null_markers(lines))
