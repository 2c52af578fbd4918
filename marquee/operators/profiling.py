"""Catalog profiling: token frequencies, value counts, null rates, numeric
summaries, distinct-token estimates and table shapes.

Each profile is a single aggregation pass with map-side combining; the
results are a handful of rows per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.vocabulary import top_tokens

NUMERIC_COLUMNS: tuple[str, ...] = ("release_year", "duration_mins", "duration_seasons")
LIST_FIELDS: tuple[str, ...] = ("genres", "countries", "cast_list")


def token_frequency(catalog: DataFrame, fields: Sequence[str] = ("genres", "countries"), top_n: int = 20) -> DataFrame:
    """(field, rank, token, n): the most common tokens of each field."""
    parts = [top_tokens(catalog, f, top_n) for f in fields]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(catalog: DataFrame, columns: Sequence[str] = ("platform", "type")) -> DataFrame:
    """(column, value, n): titles per distinct non-null value of each column."""
    stacked = catalog.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("s")
    ).select("s.column", "s.value")
    return stacked.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def null_rates(catalog: DataFrame, top_n: int = 15) -> DataFrame:
    """(rank, column, null_rate): the columns with the largest share of nulls.

    One aggregation computes every rate; ties keep the column order.
    """
    cols = catalog.columns
    rates = catalog.agg(
        *[F.avg(F.col(c).isNull().cast("double")).alias(f"r{i}") for i, c in enumerate(cols)]
    )
    stacked = rates.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"), F.col(f"r{i}").alias("null_rate")) for i, c in enumerate(cols)])
        ).alias("s")
    ).select("s.pos", "s.column", F.coalesce("s.null_rate", F.lit(0.0)).alias("null_rate"))
    w = Window.orderBy(F.desc("null_rate"), F.asc("pos"))
    ranked = stacked.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("rank", "column", "null_rate")


def _stack_numeric(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    return catalog.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])).alias("s")
    ).select("s.column", "s.v")


def _summary(catalog: DataFrame, columns: Sequence[str], quartiles) -> DataFrame:
    stacked = _stack_numeric(catalog, columns)
    names = F.array(*[F.lit(c) for c in columns])
    all_columns = catalog.sparkSession.range(1).select(F.explode(names).alias("column"))
    stats = stacked.where(F.col("v").isNotNull()).groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        quartiles(F.col("v")).alias("q"),
        F.max("v").alias("max"),
    )
    out = all_columns.join(stats, "column", "left")
    return out.select(
        "column",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
        "max",
    )


def numeric_summary(catalog: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    `percentile` keeps a count per distinct value, which stays small for
    years, minutes and season counts however many titles there are.
    """
    return _summary(catalog, columns, lambda v: F.percentile(v, [0.25, 0.5, 0.75]))


def numeric_summary_approx(catalog: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """As numeric_summary, with quartiles from a mergeable quantile sketch.

    Rank error is at most count / accuracy, and each quartile is a value
    present in the column.
    """
    return _summary(catalog, columns, lambda v: F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy))


def distinct_tokens_approx(catalog: DataFrame, fields: Sequence[str] = LIST_FIELDS, rsd: float = 0.01) -> DataFrame:
    """(field, n_tokens, n_distinct): exact occurrences and a HyperLogLog++
    estimate of distinct tokens per field."""
    stacked = catalog.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("tokens")) for f in fields])).alias("s")
    ).select("s.field", F.explode("s.tokens").alias("token"))
    stats = stacked.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.approx_count_distinct("token", rsd).cast("double").alias("n_distinct"),
    )
    all_fields = catalog.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    return all_fields.join(stats, "field", "left").select(
        "field",
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_distinct", F.lit(0.0)).alias("n_distinct"),
    )
