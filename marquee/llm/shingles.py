"""Word shingles of texts as arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm import texts

WORDS = 5


def word_hashes(part: texts.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every white-space separated word."""
    starts, ends, text = part.runs(texts.SPACE)
    return texts.hashes(part.prefix(texts.BYTES), starts, ends), text


def shingle_hashes(words: np.ndarray, text: np.ndarray, n_texts: int, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of all runs of `size` words, in order; a shorter
    text has one shingle of all its words, and a text without words none."""
    count = np.bincount(text, minlength=n_texts)
    first = np.cumsum(count) - count
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = texts.spread(first, n)
    owner = np.repeat(np.arange(n_texts), n)
    end = (first + count)[owner]
    padded = np.r_[words, np.zeros(size, dtype=np.uint64)]
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(size):
        total = texts.mix(total + np.uint64(j + 1)) + np.where(at + j < end, padded[at + j], np.uint64(0))
    return texts.mix(total), owner


def weighted_shingles(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct shingles of lower-cased texts, slice by slice: first row,
    number of rows, and text number, hash and number of occurrences of each."""
    for part in texts.slices(pc.utf8_lower(column)):
        key, text = shingle_hashes(*word_hashes(part), len(part))
        order = np.lexsort((key, text))
        key, text = key[order], text[order]
        new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])]) if len(key) else np.zeros(0, dtype=np.int64)
        yield part.first, len(part), text[new], key[new], np.diff(np.r_[new, len(key)])
