"""Token frequencies and fitted vocabularies of the catalog's label lists.

Counting is one aggregation per field with map-side combining, so a token
that occurs in a third of all titles costs one partial row per partition.
Only the top-k tokens (k is a parameter) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.runtime import collect_bounded

VOCAB_FIELDS: tuple[str, ...] = ("genres", "countries", "cast_list")


def token_counts(catalog: DataFrame, field: str) -> DataFrame:
    """(token, n, first) per distinct token of a list column.

    n counts occurrences, so a token twice in one list counts twice; first is
    the earliest occurrence as (title_id, position in list).
    """
    exploded = catalog.select("title_id", F.posexplode(field).alias("pos", "token"))
    return exploded.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("title_id", "pos")).alias("first"),
    )


def top_tokens(catalog: DataFrame, field: str, k: int) -> DataFrame:
    """The k most frequent tokens of `field`: (field, rank, token, n).

    Ties go to the token that occurs first in title-key order. The top-k is a
    `TakeOrderedAndProject`, a per-partition top-k merged on one task, so the
    ranking window only ever sees k rows.
    """
    order = [F.desc("n"), F.asc("first")]
    best = token_counts(catalog, field).orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.lit(field).alias("field"), F.col("rank").cast("int"), "token", "n"
    )


def vocabulary_table(catalog: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Top tokens of several fields stacked: (field, rank, token, n)."""
    parts = [top_tokens(catalog, field, k) for field, k in limits.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_vocabulary(catalog: DataFrame, field: str, k: int) -> list[str]:
    """The k most frequent tokens of `field`, in rank order."""
    rows = collect_bounded(top_tokens(catalog, field, k).orderBy("rank"), k, f"{field} vocabulary")
    return [r["token"] for r in rows]


def stored_vocabulary(snapshot: DataFrame, field: str, max_tokens: int = 100_000) -> list[str]:
    """All tokens stored for `field` by an earlier run, rank ignored."""
    rows = collect_bounded(
        snapshot.where(F.col("field") == field).select("token").distinct().orderBy("token"),
        max_tokens,
        f"stored {field} vocabulary",
    )
    return [r["token"] for r in rows]
