"""Byte-pair merging of many short sequences at once, on ragged numpy arrays.

All sequences of a batch lie behind one another in one symbol array. Each round
finds every sequence's lowest-ranked adjacent pair and merges it in all
sequences simultaneously; a sequence leaves when no pair of it can merge. The
number of rounds is that of the longest merge chain, not of the sequences.
"""

from __future__ import annotations

import heapq
import json
from functools import cached_property

import numpy as np

_NONE = np.int64(1) << 40
# Longer sequences would keep all others waiting; they merge one by one.
LONG = 1000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: visible Latin-1 characters stand for themselves, all other
    bytes for the characters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


class MergeTable:
    """The vocabulary and ranked merges of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], dtype=np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in characters], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocabulary[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], dtype=np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int64), merged[order]

    @cached_property
    def by_pair(self) -> dict[int, tuple[int, int]]:
        """Rank and merged symbol of each pair."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """One long sequence, merged pair by pair from a heap of ranks."""
        size, pairs = len(symbols), self.by_pair
        behind, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(pairs[k][0], i, k) for i in range(size - 1) if (k := symbols[i] << 32 | symbols[i + 1]) in pairs]
        heapq.heapify(heap)
        while heap:
            _, i, key = heapq.heappop(heap)
            j = behind[i]
            if j >= size or symbols[i] << 32 | symbols[j] != key:
                continue  # One of the two has merged with another one.
            symbols[i], symbols[j], behind[i] = pairs[key][1], -1, behind[j]
            if behind[i] < size:
                before[behind[i]] = i
            for a, b in ((before[i], i), (i, behind[i])):
                if a >= 0 and b < size and (k := symbols[a] << 32 | symbols[b]) in pairs:
                    heapq.heappush(heap, (pairs[k][0], a, k))
        return [s for s in symbols if s >= 0]

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces behind one another, and how many each has."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        ids, owners = [], []
        for i in np.flatnonzero(lengths > LONG):
            own = owner == i
            ids.append(np.array(self._merge_long(symbols[own].tolist()), dtype=np.int64))
            owners.append(np.full(len(ids[-1]), i))
            symbols, owner = symbols[~own], owner[~own]
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[first, len(symbols)])
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.searchsorted(self.keys, pair)
            at[at == len(self.keys)] = 0
            rank = np.full(len(symbols), _NONE)
            rank[:-1] = np.where((self.keys[at] == pair) & (owner[1:] == owner[:-1]), self.ranks[at], _NONE)
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            ready = lowest == _NONE
            if ready.any():
                ids.append(symbols[ready])
                owners.append(owner[ready])
            chosen = np.flatnonzero((rank == lowest) & ~ready)
            # Of overlapping equal pairs (aaa), the first, third, ... merge.
            if len(chosen):
                run = np.r_[True, np.diff(chosen) != 1]
                start = np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0))
                chosen = chosen[(np.arange(len(chosen)) - start) % 2 == 0]
            symbols[chosen] = self.merged[at[chosen]]
            stay = ~ready
            stay[chosen + 1] = False
            symbols, owner = symbols[stay], owner[stay]
        if not ids:
            return np.zeros(0, dtype=np.int64), np.zeros(len(pieces), dtype=np.int64)
        ids, owners = np.concatenate(ids), np.concatenate(owners)
        return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(pieces))


class Memo:
    """Values by 64-bit key, kept sorted. It empties itself when full, which
    bounds its memory; what is missing is computed again."""

    def __init__(self, values: int = 1, limit: int = 3_000_000):
        self.limit, self.n_values = limit, values
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.values = [np.zeros(0, dtype=np.int64) for _ in range(self.n_values)]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key, and whether it is there."""
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return at, (self.keys[at] == keys) if len(self.keys) else np.zeros(len(keys), dtype=bool)

    def add(self, keys: np.ndarray, *values: np.ndarray) -> None:
        """Add sorted new keys."""
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.values = [np.insert(old, at, new) for old, new in zip(self.values, values, strict=True)]
