"""Pack tokenized documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are cut. What is packed is known by its
length alone, and there are at most `capacity` lengths, so the whole packing is
planned on a table of counts by length, however many documents there are:

1. Linear grouping: the large lengths are cut into groups of equal cardinality
   and rounded up to the largest length of their group.
2. Configurations (which groups share a sequence) are optimised over these few
   sizes, each starting with the largest group left, and used as often as the
   groups allow.
3. Actual lengths take the places of the rounded ones, which frees some room.
4. Small lengths are placed by best fit, longest first.

Every piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from marquee.llm import texts
from marquee.llm.merges import Memo, MergeTable
from marquee.runtime import checkpoint, ship_package

CAPACITY = 2048
BUCKETS = 256

# Words of these characters only need lower case and this split; the tokenizer
# library handles all others.
PLAIN = regex.compile(r"[!-~À-ÖØ-öø-ÿ]+")
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
GROUP = 100_000


class WordTokenizer:
    """Token ids of white-space separated words, kept by word hash.

    For vocabularies that drop white space and lower-case text, so that a
    text's ids are those of its words in turn.
    """

    def __init__(self, tokenizer_json: str):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.table, self.memo = MergeTable(tokenizer_json), Memo(values=2)
        self.pool, self.used = np.zeros(1 << 20, dtype=np.uint32), 0

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words behind one another, and how many each has."""
        known: dict[str, int] = {}
        owner, piece, others = [], [], []
        for i, word in enumerate(words):
            if "<|" in word or not PLAIN.fullmatch(word):
                others.append(i)
                continue
            for token in SPLIT.findall(word.lower()):
                owner.append(i)
                piece.append(known.setdefault(token, len(known)))
        ids, sizes = self.table.encode([t.encode() for t in known])
        piece = np.array(piece, dtype=np.int64)
        ids = ids[texts.spread((np.cumsum(sizes) - sizes)[piece], sizes[piece])]
        owner = np.repeat(np.array(owner, dtype=np.int64), sizes[piece])
        rest = [e.ids for e in self.library.encode_batch_fast([words[i] for i in others], add_special_tokens=False)]
        ids = np.concatenate([ids, *[np.array(x, dtype=np.int64) for x in rest]])
        owner = np.concatenate([owner, np.repeat(np.array(others, dtype=np.int64), [len(x) for x in rest])]).astype(np.int64)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids, sizes = self.encode_words(words)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(ids)] = ids
        self.memo.add(keys, self.used + np.cumsum(sizes) - sizes, sizes)
        self.used += len(ids)

    def encode(self, part: texts.TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice behind one another, and how many each has."""
        starts, ends, text = part.runs(texts.SPACE)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(part), dtype=np.int64)
        keys, example, word = np.unique(texts.hashes(part.prefix(texts.BYTES), starts, ends), return_index=True, return_inverse=True)
        if len(self.memo.keys) + len(keys) > self.memo.limit:
            self.memo.clear()
            self.used = 0
        new, data = np.flatnonzero(~self.memo.find(keys)[1]), part.data.tobytes()
        for i in range(0, len(new), GROUP):
            some = new[i : i + GROUP]
            at = example[some]
            self._learn(keys[some], [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        at = self.memo.find(keys)[0][word]
        first, sizes = self.memo.values[0][at], self.memo.values[1][at]
        return self.pool[texts.spread(first, sizes)], texts.sums(sizes, text, len(part)).astype(np.int64)


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    """This worker's tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(tokenizer_json)
    return _tokenizers[key]


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize documents and cut only those longer than `capacity`.

    `docs` needs `doc_id` and `text` (null: empty). A document is its token ids
    followed by `end_id`. Returns one row per piece: `doc_id`, `piece` (from 0),
    `start` (ids of the document before it), `length` and `ids` (little-endian
    unsigned 32-bit integers).
    """
    ship_package(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(tokenizer.value)
        for batch in batches:
            for part in texts.slices(batch.column("text")):
                ids, sizes = words.encode(part)
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = texts.spread(np.zeros(len(sizes), dtype=np.int64), pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                at = np.r_[0, np.cumsum(length)] * 4
                binary = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + part.first)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), binary.cast(pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class Plan:
    """Places for lengths: runs of equal places, as columns `length`, `rank`
    (first rank of that length), `count`, `sequence` (first one) and `offset`."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY, groups: int = 128, large: int = 4):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        # Sequences with room left: by free room, runs (first sequence, count).
        self.room: dict[int, list[tuple[int, int]]] = {}
        lengths = sorted((n for n, c in counts.items() if c and n < capacity), reverse=True)
        if counts.get(capacity):
            self._place(capacity, 0, counts[capacity], self._open(counts[capacity]), 0)
        self._large([[n, 0, counts[n]] for n in lengths if n > capacity // large], groups)
        for n in lengths:
            if n <= capacity // large:
                self._best_fit(n, counts[n])

    def _open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _place(self, length: int, rank: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, rank, count, sequence, offset))

    def _large(self, members: list[list[int]], n_groups: int) -> None:
        """Place lengths (length, next rank, count; longest first) by configurations."""
        total = sum(m[2] for m in members)
        groups, share = [], -(-total // n_groups) if total else 0
        for length, rank, count in members:
            while count:
                if not groups or groups[-1]["left"] == share:
                    groups.append({"size": length, "left": 0, "members": []})
                taken = min(count, share - groups[-1]["left"])
                groups[-1]["left"] += taken
                groups[-1]["members"].append([length, rank, taken])
                rank, count = rank + taken, count - taken
        while groups := [g for g in groups if g["left"]]:
            use = self._configuration(groups)
            times = min(g["left"] // n for g, n in zip(groups, use, strict=True) if n)
            open_runs = [(self._open(times), times, 0)]
            for group, n in zip(groups, use, strict=True):
                for _ in range(n):
                    open_runs = self._substitute(group, open_runs)
                group["left"] -= n * times
            for first, count, used in open_runs:
                self.room.setdefault(self.capacity - used, []).append((first, count))

    def _configuration(self, groups: list[dict]) -> list[int]:
        """How many of each group (largest first) fill a sequence best, with
        at least one of the first."""
        space = self.capacity - groups[0]["size"]
        came = np.full(space + 1, -1)
        came[0] = len(groups)
        for g, group in enumerate(groups):
            size = group["size"]
            for _ in range(min(group["left"] - (g == 0), space // size)):
                new = np.flatnonzero((came[:-size] >= 0) & (came[size:] < 0)) + size if size <= space else []
                # A sum may be reached again only from sums of this round's start.
                if not len(new):
                    break
                came[new] = g
        use, at = [0] * len(groups), int(np.flatnonzero(came >= 0)[-1])
        while at:
            use[came[at]] += 1
            at -= groups[came[at]]["size"]
        use[0] += 1
        return use

    def _substitute(self, group: dict, open_runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Put one actual member of the group into each open sequence."""
        out = []
        for first, count, used in open_runs:
            while count:
                member = group["members"][0]
                taken = min(count, member[2])
                self._place(member[0], member[1], taken, first, used)
                out.append((first, taken, used + member[0]))
                member[1], member[2] = member[1] + taken, member[2] - taken
                if not member[2]:
                    group["members"].pop(0)
                first, count = first + taken, count - taken
        return out

    def _best_fit(self, length: int, count: int) -> None:
        """Fill the fullest sequences that have room for this length first."""
        rank = 0
        while count:
            free = min((f for f in self.room if f >= length), default=None)
            if free is None:
                free, n = self.capacity, -(-count // (self.capacity // length))
                self.room[free] = [(self._open(n), n)]
            first, n = self.room[free].pop()
            if not self.room[free]:
                del self.room[free]
            each = min(free // length, count)
            times = min(n, count // each)
            for i in range(each):
                self._place(length, rank, times, first, self.capacity - free + i * length)
                rank += times
            count -= each * times
            for left, run in ((free - each * length, (first, times)), (free, (first + times, n - times))):
                if left and run[1]:
                    self.room.setdefault(left, []).append(run)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys (length, rank) of the runs, their sequences and offsets."""
        runs = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 5)
        return runs[:, 0] << 44 | runs[:, 1], runs[:, 3], runs[:, 4]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a place in a sequence.

    `pieces` needs `doc_id`, `piece` and `length` (1 to `capacity`); all its
    columns are kept, and `sequence_id` and `offset` are added. Each sequence
    is filled without gaps from 0. The input is stored once in the shared
    folder, as it is read twice.
    """
    ship_package(pieces.sparkSession)
    pieces = checkpoint(pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS))))
    buckets = pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    # One row per length: bounded by the capacity.
    counts = {r["length"]: r["n"] for r in buckets.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(Plan(counts, capacity).arrays())

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, sequence, offset = plan.value
        key = length.to_numpy() << 44 | rank.to_numpy()
        at = np.searchsorted(keys, key, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + key - keys[at], "offset": offset[at]})

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("_rank", within - 1).join(starts, ["length", "_bucket"])
    placed = ranked.withColumn("_place", place("length", (F.col("_rank") + F.col("_before")).cast("long")))
    kept = [c for c in pieces.columns if c not in ("_bucket", "sequence_id", "offset")]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")
