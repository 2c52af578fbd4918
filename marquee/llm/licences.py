"""Licence notices in texts: exact phrases, and blocks of words that hold nearly
all words of a known notice.

The search for notices is a set-similarity join between blocks of each text and
templates. Words are ranked by the number of documents that have them, rarest
first. To hold a given share of a template's words, a block must have one of the
template's few rarest words (its prefix), enough words of templates at all, and
enough of them from the shared word on in that ranking. Only pairs that pass are
compared in full.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases and the licences that they name.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Customary notices and the licences that they grant.
NOTICES = [
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license version 3", "gpl-3"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that", "bsd"),
]

# The one letter beyond ASCII that has a small letter within, and another one.
KELVIN, ANGSTROM = "\u212a", "\u212b"
# Everything in ASCII but digits and small letters separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text: str) -> Column:
    """A text whose ASCII words are those with A-Z in lower case; null is empty."""
    return F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(KELVIN), F.lit(ANGSTROM)))


def spaced_words(text: str) -> Column:
    """The words of a text in lower case, each between two blanks of its own."""
    words = F.trim(F.regexp_replace(lowered(text), GAP, "  "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _n_words(spaced: Column) -> Column:
    return ((F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def _spaced(phrase: str) -> str:
    return "".join(f" {word} " for word in phrase.split())


def phrase_places(texts: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """`doc_id`, `n_words`, and number, first and last place and labels of all phrases in `spaced`."""
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        needle, size = F.lit(_spaced(phrase)), len(phrase.split())
        here = F.contains("spaced", needle)
        gone = F.octet_length("spaced") - F.octet_length(F.replace("spaced", needle, F.lit("")))
        counts.append(F.when(here, (gone / len(_spaced(phrase).encode())).cast("long")).otherwise(0))
        firsts.append(F.when(here, _n_words(F.substring_index("spaced", _spaced(phrase), 1))))
        lasts.append(F.when(here, F.col("n_words") - size - _n_words(F.substring_index("spaced", _spaced(phrase), -1))))
        labels.append(F.when(here, F.lit(label)))
    nothing = F.lit(None).cast("long")
    return texts.withColumn("n_words", _n_words(F.col("spaced"))).select(
        "doc_id",
        "n_words",
        reduce(lambda a, b: a + b, counts, F.lit(0).cast("long")).alias("n_places"),
        F.least(nothing, nothing, *firsts).alias("first_word"),
        F.greatest(nothing, nothing, *lasts).alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(F.lit(None).cast("string"), *labels)))).alias("phrase_labels"),
    )


def _ranked_words(texts: DataFrame, notices: list[tuple[str, str]]) -> list[str]:
    """All words of the notices, those in the fewest documents first."""
    words = sorted({word for notice, _ in notices for word in notice.split()})
    known = F.array(*[F.lit(word) for word in words])
    found = texts.select(F.explode(F.array_intersect(F.split("lowered", GAP), known)).alias("word"))
    # At most one row for each word of the notices.
    count = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return sorted(words, key=lambda word: (count.get(word, 0), word))


def _prefix_index(texts: DataFrame, notices: list[tuple[str, str]], rank: dict[str, int], share: float) -> DataFrame:
    """One row for each word in the prefix of a notice."""
    rows = []
    for notice, label in notices:
        words = sorted(set(notice.split()), key=rank.get)
        needed = max(1, math.ceil(share * len(words) - 1e-9))
        for word in words[: len(words) - needed + 1]:
            fields = {"word": word, "label": label, "needed": needed, "words": F.array(*[F.lit(w) for w in words])}
            rows.append(F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in fields.items()]))
    return texts.sparkSession.range(1).select(F.inline(F.array(*rows)))


def notice_blocks(texts: DataFrame, notices: list[tuple[str, str]], share: float) -> DataFrame:
    """`doc_id`, `label` and `share` for all blocks of the texts and notices of which
    the block has at least `share` of the different words; pairs may repeat.
    `texts` has each text `lowered` and as `spaced` words.

    A block has 2n words and begins at every n-th word, n being the length of the
    longest notice, so any n words in a row lie whole in some block.
    """
    step = max(len(notice.split()) for notice, _ in notices)
    order = _ranked_words(texts, notices)
    index = _prefix_index(texts, notices, {word: i for i, word in enumerate(order)}, share)
    word = r"(?: [^ ]++ )"
    blocks = texts.select("doc_id", F.explode(F.regexp_extract_all("spaced", F.lit(f"(?=({word}{{1,{2 * step}}}+)){word}{{1,{step}}}+"), F.lit(1))).alias("block"))
    # The block's words that notices have, in the order of their ranks.
    known = blocks.select("doc_id", F.array_intersect(F.array(*[F.lit(w) for w in order]), F.split("block", " +")).alias("known"))
    shared = known.select("doc_id", "known", F.posexplode("known").alias("place", "word"))
    pairs = shared.join(F.broadcast(index), "word").where(F.size("known") - F.col("place") >= F.col("needed"))
    common = F.size(F.array_intersect("known", "words"))
    return pairs.where(common >= F.col("needed")).select("doc_id", "label", (common / F.size("words")).alias("share"))


def find_licences(docs: DataFrame, phrases: dict[str, str] | None = None, notices: list[tuple[str, str]] | None = None, share: float = 0.9) -> DataFrame:
    """Licences that every whole text names.

    `docs` needs `doc_id` and `text` (null: empty); other columns are ignored.
    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    Phrases must not overlap themselves; notices are compared as sets of words.

    Returns one row per input row: `doc_id`, `n_words`, `n_places` (places where a
    phrase's words stand in a row), `first_word` and `last_word` (the first and last
    place, counted in words from 0; null without any), `phrase_labels`, `labels`
    (those and the ones of notices; both sorted arrays, maybe empty) and `score`: 1
    with a phrase, else the greatest share of a notice's words in one block, and 0
    if none reaches `share`. Rows with one `doc_id` share the labels of notices.
    An empty table gives an empty table.
    """
    texts = docs.select("doc_id", lowered("text").alias("lowered"), spaced_words("text").alias("spaced"))
    exact = phrase_places(texts, PHRASES if phrases is None else phrases)
    found = notice_blocks(texts, NOTICES if notices is None else notices, share)
    per_text = found.groupBy("doc_id").agg(F.collect_set("label").alias("notice_labels"), F.max("share").alias("share"))
    none = F.array().cast("array<string>")
    return exact.join(per_text, "doc_id", "left").select(
        *exact.columns,
        F.array_sort(F.array_union("phrase_labels", F.coalesce("notice_labels", none))).alias("labels"),
        F.when(F.col("n_places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
