"""A Katz backoff language model over runs of up to `order` words.

Counts are discounted after Good and Turing. What the discounts free after a
context goes to the words not seen there, in proportion to their probability
after the context without its first word, and so on down to single words; what
they free among single words goes to one class for all unknown words. Weights
are normalised exactly: the probabilities after every context add up to 1.

The model is one distributed table for each length of run. A table has every
run that occurs in the documents, those the model does not learn from included,
so each distinct run is evaluated once and texts only look up their own runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.long_matches import stored
from marquee.runtime import broadcast_if_small, ship_package

LARGEST = 5  # Counts above this are not discounted.
START, END = 1, 2  # Stand for the places before the first word and after the last one.


def _run_id(words: list[str]) -> Column:
    """A run's 64-bit id, made of the ids of the run without its last and
    without its first word."""
    return F.col(words[0]) if len(words) == 1 else F.xxhash64(_run_id(words[:-1]), _run_id(words[1:]))


def word_runs(docs: DataFrame, order: int) -> DataFrame:
    """The runs of `order` words that end at each word of each text: `doc_id`,
    `learn`, `context` and `tail` (ids of the run without its last and without
    its first word) and `n`. Words are ASCII-lower-cased. A text ends with one
    end token; null texts are empty."""
    ship_package(docs.sparkSession)
    names = [f"w{i}" for i in range(order)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch.column("text")):
                starts, ends, text = part.runs(texts.SPACE)
                word = texts.hashes(part.prefix(texts.BYTES_LOWER), starts, ends)
                sizes = np.bincount(text, minlength=len(part))
                text, word = np.insert(text, np.cumsum(sizes), np.arange(len(part))), np.insert(word, np.cumsum(sizes), END)
                place = texts.spread(np.zeros(len(part), dtype=np.int64), sizes + 1)
                words, key = [word], word
                for back in range(1, order):
                    before = np.full(len(word), START, dtype=np.uint64)
                    before[back:] = word[:-back]
                    before[place < back] = START
                    words.insert(0, before)
                    key = texts.mix(key) ^ before
                by_run = np.lexsort((key, text))
                text, key = text[by_run], key[by_run]
                new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (key[1:] != key[:-1])])
                row = pa.array(text[new] + part.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(row),
                        batch.column("learn").take(row),
                        *(pa.array(w[by_run[new]].view(np.int64)) for w in words),
                        pa.array(np.diff(np.r_[new, len(text)]).astype(np.int32)),
                    ],
                    names=["doc_id", "learn", *names, "n"],
                )

    schema = f"doc_id long, learn boolean, {', '.join(f'{w} long' for w in names)}, n int"
    runs = docs.select("doc_id", "text", "learn").mapInArrow(run, schema)
    return runs.select("doc_id", "learn", _run_id(names[:-1]).alias("context"), _run_id(names[1:]).alias("tail"), "n")


def _discounted(counts: DataFrame) -> Column:
    """Good-Turing counts: `c` times its discount, for counts up to LARGEST.
    Where counts of counts are too few to give a discount between 0 and 1, half
    an occurrence is taken off."""
    few = counts.where(F.col("c").between(1, LARGEST + 1)).groupBy("c").count().collect()  # at most LARGEST + 1 rows
    number = {r["c"]: r["count"] for r in few}
    out = F.col("c").cast("double")
    tail = (LARGEST + 1) * number.get(LARGEST + 1, 0) / number.get(1, 1)
    for r in range(1, LARGEST + 1):
        share = -1.0
        if number.get(r) and tail < 1:
            share = ((r + 1) * number.get(r + 1, 0) / (r * number[r]) - tail) / (1 - tail)
        out = F.when(F.col("c") == r, F.lit(r * share if 0 < share < 1 else r - 0.5)).otherwise(out)
    return out


@dataclass
class KatzModel:
    docs: DataFrame  # doc_id, text, learn
    words: DataFrame  # id, c, known, p
    levels: list[DataFrame]  # For runs of 2, 3, ... words: context, tail, c, known, p
    tokens: int
    types: int
    unknown: float  # probability of the class of unknown words


def _counts(docs: DataFrame, order: int) -> DataFrame:
    """`context`, `tail` and `c`, how often the documents to learn from have the run."""
    learned = F.when(F.col("learn"), F.col("n")).otherwise(0)
    return stored(word_runs(docs, order).groupBy("context", "tail").agg(F.sum(learned).alias("c")))


def _words(pairs: DataFrame) -> tuple[DataFrame, int, int, float]:
    """Probabilities of single words, number of tokens and types, and the
    probability of the class of unknown words."""
    words = stored(pairs.groupBy(F.col("tail").alias("id")).agg(F.sum("c").alias("c")))
    words = words.withColumn("d", _discounted(words))
    total = words.agg(F.sum("c"), F.count_if(F.col("c") > 0), F.sum("d")).first()
    tokens, types, kept = total[0] or 0, total[1], total[2] or 0.0
    unknown = max(1 - kept / tokens, 1 / (tokens + 1)) if tokens else 1.0
    p = F.when(F.col("c") > 0, F.col("d") * F.lit((1 - unknown) / (kept or 1.0))).otherwise(F.lit(unknown))
    return words.select("id", "c", F.col("c").alias("known"), p.alias("p")), tokens, types, unknown


def _level(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Probability of the last word of each run after the others. `shorter` has
    those of the runs without their first word, to which unseen runs back off."""
    seen = F.col("c") > 0
    lower = broadcast_if_small(shorter.select(F.col("id").alias("tail"), "known", F.col("p").alias("_lower")))
    rows = stored(counts.join(lower, "tail"))
    contexts = rows.where(seen).withColumn("_d", _discounted(counts)).groupBy("context").agg(
        F.sum("c").alias("_c"), F.sum("_d").alias("_kept"), F.sum("_lower").alias("_seen")
    )
    # A context of frequent runs only frees nothing; one more event is added there.
    size = F.when(F.col("_kept") > F.col("_c") - 1e-6, F.col("_c") + 1).otherwise(F.col("_c")).cast("double")
    weight = (1 - F.col("_kept") / size) / F.greatest(1 - F.col("_seen"), F.lit(1e-12))
    contexts = broadcast_if_small(contexts.select("context", size.alias("_size"), weight.alias("_weight")))
    p = F.when(seen, _discounted(counts) / F.col("_size")).otherwise(F.coalesce("_weight", F.lit(1.0)) * F.col("_lower"))
    return stored(rows.join(contexts, "context", "left").select("context", "tail", "c", "known", p.alias("p")))


def fit_katz(docs: DataFrame, learn: Column | None = None, order: int = 3) -> KatzModel:
    """Learn from the documents for which `learn` holds (all by default) and
    evaluate every run of up to `order` words (2 or more) of all documents."""
    docs = docs.select("doc_id", "text", F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"))
    counts = _counts(docs, 2)
    words, tokens, types, unknown = _words(counts)
    levels = [_level(counts, words)]
    for size in range(3, order + 1):
        shorter = levels[-1].select(F.xxhash64("context", "tail").alias("id"), "known", "p")
        levels.append(_level(_counts(docs, size), shorter))
    return KatzModel(docs, words, levels, tokens, types, unknown)


def score_texts(model: KatzModel) -> DataFrame:
    """Log10 probability of each text of the model's documents, next to an
    add-one score of single words: `doc_id`, `n_tokens`, `n_known` (tokens that
    the model learned), `base_score`, `score`. Documents with the same `doc_id`
    are scored as one; an empty table gives no rows."""
    run = F.xxhash64("context", "tail").alias("run")
    base = F.log10((F.col("known") + 1) / F.lit(float(model.tokens + model.types + 1)))
    table = model.levels[-1].select(run, "known", F.log10("p").alias("p"))
    joined = word_runs(model.docs, len(model.levels) + 1).select("doc_id", run, "n").join(table, "run")
    return joined.groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"),
        F.sum(F.when(F.col("known") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("n") * base).alias("base_score"),
        F.sum(F.col("n") * F.col("p")).alias("score"),
    )
