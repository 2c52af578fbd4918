"""Language identification, words first.

A known word counts with its log frequency in each language. A word that was
never seen is judged by its character 5-grams, if any of them is known, else by
its 4-grams, and so on down to single characters. The language with the highest
sum over the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.runtime import ship_package

UNKNOWN = "und"
LONGEST = 5

# Words are runs of ASCII letters and of all bytes beyond ASCII.
NO_LETTER = np.ones(256, dtype=bool)
NO_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class LanguageModel:
    """Log frequencies by language: `tables[0]` of words, `tables[n]` of
    character n-grams, each as sorted hashes and one row of values per hash."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]


def _grams(part: texts.TextSlice, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and word number of the character n-grams inside words."""
    characters = np.r_[np.flatnonzero((part.data & 0xC0) != 0x80), len(part.data)]
    first, last = np.searchsorted(characters, starts), np.searchsorted(characters, ends)
    count = np.maximum(last - first - n + 1, 0)
    at = texts.spread(first, count)
    return characters[at], characters[at + n], np.repeat(np.arange(len(starts)), count)


def _count(part: texts.TextSlice, language: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(n, language, hash, count) of all words (n = 0) and n-grams of a slice."""
    prefix = part.prefix(texts.BYTES)
    starts, ends, text = part.runs(NO_LETTER)
    for n in range(LONGEST + 1):
        a, b, word = (starts, ends, np.arange(len(starts))) if n == 0 else _grams(part, starts, ends, n)
        key, of = texts.hashes(prefix, a, b), language[text[word]]
        order = np.lexsort((key, of))
        key, of = key[order], of[order]
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (of[1:] != of[:-1])]) if len(key) else np.zeros(0, dtype=np.int64)
        yield n, of[new], key[new], np.diff(np.r_[new, len(key)])


def fit_languages(labelled: DataFrame, per_language: int = 1000, entries: int = 50_000) -> LanguageModel:
    """Learn from a sample of at most `per_language` documents per language.

    `labelled` needs `doc_id`, `text` and `lang`; rows without text or language
    are ignored, as are other columns. The sample is the same for equal inputs,
    and copies of a text have no more than their share of it. The model keeps the
    `entries` most frequent words and n-grams of each length per language, so
    its size depends on these two parameters and the number of languages only.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy("_order", "doc_id")
    sample = (
        usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("_order"))
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= per_language)
        .select(F.col("doc_id").alias("_id"))
        .distinct()
    )
    chosen = usable.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            codes = names.indices.to_numpy()
            for part in texts.slices(pc.utf8_lower(batch.column("text"))):
                for n, language, key, total in _count(part, codes[part.first : part.first + len(part)]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), n, dtype=np.int32)), names.dictionary.take(pa.array(language)), pa.array(key.view(np.int64)), pa.array(total)],
                        names=["n", "lang", "key", "total"],
                    )

    counts = chosen.mapInArrow(count, "n int, lang string, key long, total long").groupBy("n", "lang", "key").agg(F.sum("total").alias("total"))
    frequent = Window.partitionBy("n", "lang").orderBy(F.desc("total"), "key")
    rows = counts.withColumn("_rank", F.row_number().over(frequent)).where(F.col("_rank") <= entries).drop("_rank")
    # Arrow keeps the model's numbers as they are; as Python rows they take ten times the memory.
    found = rows.toArrow()
    names = found["lang"].combine_chunks().dictionary_encode()
    languages, tables = sorted(names.dictionary.to_pylist()), []
    place = np.array([languages.index(name) for name in names.dictionary.to_pylist()], dtype=np.int64)
    length, key, times = (found[c].to_numpy() for c in ("n", "key", "total"))
    code = place[names.indices.to_numpy()]
    for n in range(LONGEST + 1):
        own = length == n
        keys, row = np.unique(key[own].view(np.uint64), return_inverse=True)
        total = np.full((len(keys), len(languages)), 0.5)
        total[row, code[own]] += times[own]
        tables.append((keys, np.log(total / total.sum(axis=0)) if len(keys) else total))
    return LanguageModel(languages, tables)


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the known keys, and which keys these are."""
    if not len(table[0]):
        return np.zeros((0, table[1].shape[1])), np.zeros(len(keys), dtype=bool)
    at = np.searchsorted(table[0], keys)
    at[at == len(table[0])] = 0
    known = table[0][at] == keys
    return table[1][at[known]], known


def judge(model: LanguageModel, part: texts.TextSlice) -> np.ndarray:
    """Log likelihood of each text (row) in each language (column)."""
    out = np.zeros((len(part), len(model.languages)))
    starts, ends, text = part.runs(NO_LETTER)
    if not len(starts):
        return out
    prefix = part.prefix(texts.BYTES)
    keys, example, word = np.unique(texts.hashes(prefix, starts, ends), return_index=True, return_inverse=True)
    value = np.zeros((len(keys), out.shape[1]))
    rows, known = _find(model.tables[0], keys)
    value[known] = rows
    left = np.flatnonzero(~known)
    for n in range(LONGEST, 0, -1):
        a, b, owner = _grams(part, starts[example[left]], ends[example[left]], n)
        rows, known = _find(model.tables[n], texts.hashes(prefix, a, b))
        owner = owner[known]
        found = np.bincount(owner, minlength=len(left))
        judged = found > 0
        for k in range(out.shape[1]):
            value[left[judged], k] = texts.sums(rows[:, k], owner, len(left))[judged] / found[judged]
        left = left[~judged]
    for k in range(out.shape[1]):
        out[:, k] = texts.sums(value[word, k], text, len(part))
    return out


def _has_letter(column: pa.Array) -> np.ndarray:
    found = pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False).to_numpy(zero_copy_only=False).copy()
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, column[int(i)].as_py() or ""))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document's whole text.

    `docs` needs `doc_id` and `text`; no other column is read. Returns one row
    per input row: `doc_id`, `lang_pred` and `score`, the winner's probability
    among the model's languages. A null text, a text without any letter, and
    every text if the model knows no language get `und` and 0. Of equally likely
    languages, the first by name wins.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            column = batch.column("text")
            usable = _has_letter(column) & bool(known.languages)
            likely = [judge(known, part) for part in texts.slices(pc.utf8_lower(column))]
            likely = np.concatenate(likely) if likely else np.zeros((0, len(known.languages)))
            best, score = np.zeros(len(column), dtype=np.int64), np.zeros(len(column))
            if known.languages and len(column):
                best = likely.argmax(axis=1)
                score = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
            names = pa.array([*known.languages, UNKNOWN]).take(pa.array(np.where(usable, best, len(known.languages))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, pa.array(np.where(usable, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
