"""Deterministic keys and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_key_text(platform, title, release_year, type_) -> Column:
    """The text 'platform|title|year|type' that a title key hashes.

    A null title or type is spelled 'nan' and a null year 'None', so that
    missing fields still give a stable key.
    """
    return F.concat_ws(
        "|",
        _col(platform),
        F.coalesce(_col(title), F.lit("nan")),
        F.coalesce(_col(release_year).cast("string"), F.lit("None")),
        F.coalesce(_col(type_), F.lit("nan")),
    )


def stable_title_id(platform, title, release_year, type_, length: int = 12) -> Column:
    """First `length` hex characters of the SHA-1 of the key text.

    Twelve characters are 48 bits; raise `length` for catalogs of tens of
    millions of titles, where a 48-bit collision becomes likely.
    """
    return F.substring(F.sha1(title_key_text(platform, title, release_year, type_)), 1, length)


def seeded_hash(seed: int, c: str | Column) -> Column:
    """Lowercase hex SHA-1 of '<seed>|<value>', a reproducible random order."""
    return F.sha1(F.concat(F.lit(f"{seed}|"), _col(c).cast("string")))
