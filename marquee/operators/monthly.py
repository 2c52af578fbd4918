"""The catalog as it stood after each month of deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import CATALOG_COLUMNS
from marquee.operators.catalog import derive_columns, keyed_lines
from marquee.sources.exports import accepted_lines

_FIELDS = ("platform", "title", "type", "release_year", "duration", "listed_in", "country", "cast")


def month_of(time: str) -> Column:
    """The calendar month in UTC of a timestamp column, such as '2026-03'."""
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM")


def monthly_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """For each `month` and title, the first delivered line of that month as a
    catalog row, with its `file_id` and `line_no`."""
    months = files.select("file_id", month_of("delivered_at").alias("month"))
    first = F.struct("file_id", "line_no")
    kept = keyed_lines(accepted_lines(lines, files)).join(months, "file_id").groupBy("month", "title_id").agg(
        F.min(first).alias("_first"), *[F.min_by(c, first).alias(c) for c in _FIELDS]
    )
    return derive_columns(kept.select("month", "title_id", "_first.*", *_FIELDS))


def advance(before: DataFrame, rows: DataFrame) -> DataFrame:
    """The catalog `before` brought up to date with the rows of one more month.

    Both have the catalog's columns, `file_id` and `line_no`; the smaller of these
    wins. `change` is 'added' for titles that `before` lacks, 'changed' where a
    catalog column differs from it, else null.
    """
    columns = [*CATALOG_COLUMNS, "file_id", "line_no"]
    place, shown = (lambda s: F.struct(f"{s}.file_id", f"{s}.line_no")), (lambda s: F.struct(*[f"{s}.{c}" for c in CATALOG_COLUMNS]))
    old = before.select("title_id", F.struct(*columns).alias("old"))
    new = rows.select("title_id", F.struct(*columns).alias("new"))
    newer = F.col("old").isNull() | (F.col("new").isNotNull() & (place("new") < place("old")))
    change = F.when(F.col("old").isNull(), "added").when(newer & ~shown("new").eqNullSafe(shown("old")), "changed")
    return old.join(new, "title_id", "full").select(F.when(newer, F.col("new")).otherwise(F.col("old")).alias("row"), change.alias("change")).select("row.*", "change")
