"""Column expressions that parse the raw text fields of platform exports.

All parsing is expressed with built-in Spark functions so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.config import NULL_MARKERS

# One whitespace character: Unicode White_Space plus the separators
# U+001C..U+001F, which string stripping in common tooling also removes.
# Written with explicit code points so Java regex and RE2 agree on it.
WS = (
    r"[\t\n\x0b\f\r \x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
EDGE_WS = f"^{WS}+|{WS}+$"

# An integral number as text: sign, ASCII digits, optionally a point and digits.
NUMBER_PATTERN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?$"

MINUTES_PATTERN = f"(?i)^{WS}*([0-9]+){WS}*(?:min|mins|minute|minutes){WS}*$"
SEASONS_PATTERN = f"(?i)^{WS}*([0-9]+){WS}*(?:season|seasons){WS}*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_markers(c: str | Column, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """Null when the field is exactly one of the missing-value spellings."""
    c = _col(c)
    return F.when(c.isin(list(markers)), F.lit(None).cast("string")).otherwise(c)


def strip(c: str | Column) -> Column:
    """Remove Unicode whitespace (and U+001C..U+001F) from both ends."""
    return F.regexp_replace(_col(c), EDGE_WS, "")


def coerce_year(c: str | Column) -> Column:
    """Integer value of a year text, or null unless it is a whole number.

    '2019', ' 2019 ' and '2019.0' give 2019; '2019.', '2019.5', 'unknown' and values
    outside BIGINT give null.
    """
    s = strip(c)
    ok = s.rlike(NUMBER_PATTERN)
    sign = F.regexp_extract(s, NUMBER_PATTERN, 1)
    digits = F.regexp_extract(s, NUMBER_PATTERN, 2)
    fraction = F.regexp_extract(s, NUMBER_PATTERN, 3)
    whole = fraction.rlike("^0*$")
    value = F.concat(sign, digits).try_cast("bigint")
    return F.when(ok & whole, value)


def duration_minutes(c: str | Column) -> Column:
    """Minutes of a duration text such as '90 min', else null."""
    c = _col(c)
    return F.when(
        c.rlike(MINUTES_PATTERN), F.regexp_extract(c, MINUTES_PATTERN, 1).try_cast("bigint")
    )


def duration_seasons(c: str | Column) -> Column:
    """Season count of a duration text such as '2 Seasons', else null."""
    c = _col(c)
    return F.when(
        c.rlike(SEASONS_PATTERN), F.regexp_extract(c, SEASONS_PATTERN, 1).try_cast("bigint")
    )


def split_labels(c: str | Column) -> Column:
    """Comma-separated text as a list of stripped, non-empty tokens.

    Null gives an empty list. Order, case and repeats are kept and there is no
    quoting, so 'Arts, Entertainment, and Culture' is three tokens.
    """
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    stripped = F.transform(parts, lambda p: F.regexp_replace(p, EDGE_WS, ""))
    return F.filter(stripped, lambda p: F.length(p) > 0)
