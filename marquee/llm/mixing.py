"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no more
than `max_epochs` times its own size; what a capped source cannot take is
reshared among the others by weight. The mix then takes whole repetitions of
each source and, of one more repetition, documents in a seeded order until the
target is met; the last of these contributes only its first words.

Only DataFrame functions are used. Sums run over (source, bucket), with
documents hashed into buckets, so that a source with a third of all documents
is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.runtime import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float, total: float = 1.0) -> DataFrame:
    """Target words of each source.

    `sizes` has one row per source: `source` and `source_size`. Sources in
    code-point order (null last) get the weights in turn, repeating. They
    share `total` times all words. Returns `source`, `source_size`, `target`.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.element_at(cycle, F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1))
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    # A source is capped if the level reached when all sources before it (by
    # cap per weight) are capped would give it more than its cap.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * F.lit(float(total)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighted.withColumn("level", level)
    open_level = F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("level"))
    reached = F.first(open_level, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * F.col("reached"), F.col("cap")))
    return levels.withColumn("reached", reached).select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 17,
    total: float = 1.0,
) -> DataFrame:
    """How much of each document the mix takes.

    `docs` needs `doc_id`, `text` and `source`; other columns are ignored. A
    document's size is its number of words (null text: 0). Returns one row
    per input row: `doc_id`, `source`, `size`, `source_size`, `target` (words
    wanted from its source), `repeats` (whole copies taken), `part` (words of
    one more, partial copy) and `taken` = repeats * size + part. A source's
    `taken` adds up to its target, rounded to whole words. Equal inputs give
    equal results. Empty tables give empty results.
    """
    sized = checkpoint(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", F.lit(seed)).alias("_order"),
        ).withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)))
    )
    buckets = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_bucket_size"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("_bucket_size").alias("source_size")), weights, max_epochs, total)
    goal = F.least(F.round("target").cast("long"), F.col("source_size") * max_epochs)
    targets = targets.withColumn("_goal", goal).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.expr("_goal div source_size")).otherwise(F.lit(0).cast("long"))
    )
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        buckets.withColumn("_bucket_start", F.coalesce(F.sum("_bucket_size").over(before), F.lit(0)))
        .withColumnRenamed("source", "_source")
        .withColumnRenamed("_bucket", "_b")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .drop("source", "_bucket_size")
    )
    earlier = Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = sized.withColumn("_start", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    left = F.col("_goal") - F.col("_whole") * F.col("source_size") - F.col("_bucket_start") - F.col("_start")
    extra = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), left))
    full = (F.col("size") > 0) & (extra == F.col("size"))
    return (
        ordered.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("repeats", F.col("_whole") + full.cast("long"))
        .withColumn("part", F.when(full, F.lit(0).cast("long")).otherwise(extra))
        .select(
            "doc_id", "source", "size", "source_size", "target", "repeats", "part",
            (F.col("repeats") * F.col("size") + F.col("part")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed collection itself, with the columns of `docs`: each document as
    often as `mix_sources` says. The one that would be taken in part is taken
    whole if that is at least half of it, and else not at all. Documents without
    words are not part of any mix and are left out. `doc_id` must name one text."""
    copies = (F.col("repeats") + (2 * F.col("part") >= F.greatest("size", F.lit(1))).cast("long")).cast("int")
    share = mix_sources(docs, **options).select("doc_id", copies.alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    repeated = rows.join(share, "doc_id").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col(f"row.`{c}`") for c in docs.columns])
