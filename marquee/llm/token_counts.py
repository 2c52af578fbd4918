"""Exact token counts under a byte-level BPE vocabulary.

A text is cut into units, each a run of white space and the word after it.
Pre-tokens never cross units, so a unit always has the same count; it is found
by its hash among the units that the worker has met before. New units are split
into pre-tokens, and their pairs merge together on ragged arrays (`merges`).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import texts
from marquee.llm.merges import Memo, MergeTable
from marquee.runtime import ship_package

# White space as tokenizers see it: ASCII controls, U+0085 and Unicode spaces.
GAP = r"\t-\r \x85\xa0  -     　"
PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{GAP}\p{{L}}\p{{N}}]+|[{GAP}]+(?![^{GAP}])|[{GAP}]+"
)
# New units are merged in groups of this many, which bounds the arrays.
GROUP = 100_000


def _ends_in_wide_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the byte runs end in white space beyond ASCII (in UTF-8)."""
    a, b, c = (data[np.maximum(ends - k, 0)] for k in (3, 2, 1))
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0)) & (ends >= 2)
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    rest = ((a == 0xE1) & (b == 0x9A) & (c == 0x80)) | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80))
    return two | ((general | rest) & (ends >= 3))


def _units(part: texts.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the units of all texts in a slice."""
    _, ends, _ = part.runs(texts.SPACE)
    ends = ends[~_ends_in_wide_space(part.data, ends)] if len(ends) else ends
    mark = np.zeros(len(part.data) + 1, dtype=bool)
    mark[part.bounds] = True
    mark[ends] = True
    marks = np.flatnonzero(mark)
    return marks[:-1], marks[1:]


class Counter:
    """Counts tokens of texts as the tokenizer file `tokenizer_json` gives them,
    strings of special tokens inside texts being those tokens."""

    def __init__(self, tokenizer_json: str):
        self.table, self.memo = MergeTable(tokenizer_json), Memo()
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def count_units(self, units: list[str]) -> np.ndarray:
        """Tokens of each unit."""
        known: dict[str, int] = {}
        owner, piece = [], []
        total = np.zeros(len(units), dtype=np.int64)
        for i, unit in enumerate(units):
            parts = [unit]
            if "<" in unit or self.special.search(unit):
                total[i] = len(self.special.findall(unit))
                parts = self.special.split(unit)
            for text in parts:
                for token in PRE_TOKENS.findall(text):
                    owner.append(i)
                    piece.append(known.setdefault(token, len(known)))
        _, sizes = self.table.encode([t.encode() for t in known])
        if piece:
            total += np.bincount(owner, weights=sizes[piece], minlength=len(units)).astype(np.int64)
        return total

    def count(self, part: texts.TextSlice) -> np.ndarray:
        """Tokens of each text of a slice."""
        starts, ends = _units(part)
        if not len(starts):
            return np.zeros(len(part), dtype=np.int64)
        keys = texts.hashes(part.prefix(texts.BYTES), starts, ends)
        keys, example, unit = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.memo.keys) + len(keys) > self.memo.limit:
            self.memo.clear()
        new = np.flatnonzero(~self.memo.find(keys)[1])
        data, found = part.data.tobytes(), []
        for i in range(0, len(new), GROUP):
            chosen = example[new[i : i + GROUP]]
            found.append(self.count_units([data[a:b].decode() for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)]))
        if found:
            self.memo.add(keys[new], np.concatenate(found))
        sizes = self.memo.values[0][self.memo.find(keys)[0]]
        return texts.sums(sizes[unit], part.text_of(starts), len(part)).astype(np.int64)


_counters: dict[int, Counter] = {}


def _counter(tokenizer_json: str) -> Counter:
    """This worker's counter for a tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters.clear()
        _counters[key] = Counter(tokenizer_json)
    return _counters[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in `folder` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Tokens of every document's whole text.

    `docs` needs `doc_id` and `text` (null: empty); other columns are ignored.
    Returns one row per input row: `doc_id`, `n_bytes` (UTF-8), `n_tokens` and
    `over_limit` (more than `limit` tokens).
    """
    ship_package(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer.value)
        for batch in batches:
            column = batch.column("text")
            tokens, sizes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for part in texts.slices(column):
                tokens.append(counter.count(part))
                sizes.append(np.diff(part.bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(tokens))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
