"""Text operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import collections
import functools
import math
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm import katz, language, long_matches, mixing, near_texts, packing, texts, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, size long, class_id string, _id string, `a.b` string"


def _words(rng, n):
    return [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, near copies, a shared passage, nulls,
    texts without words, and columns named like the operators' own."""
    rng = random.Random(5)
    base, shared = _words(rng, 150), " ".join(_words(rng, 70))
    near = base.copy()
    near[60] = "changed"
    rows = [" ".join(base), " ".join(base), " ".join(near), None, "", " \n", "one", "Ünï ¿qué? 123", "x" * 450]
    rows += [" ".join(_words(rng, 40)) + " " + shared + "\n" + " ".join(_words(rng, 30)) for _ in range(3)]
    rows += [" ".join(_words(rng, 3000))]
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 4 else None, 7, "z", "z", "z") for i, t in enumerate(rows)], SCHEMA).persist()


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def _odd_texts(n):
    rng = random.Random(2)
    parts = [*"aabE 'sd  \n\t\x85\xa0　É中9½.!<|>ß", "<|endoftext|>", "'ll", "ing", "́", " the"]
    return ["", None, " "] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(n)]


def test_token_counts_equal_the_library():
    config = token_counts.tokenizer_file("byte_bpe_50k.json")
    counter, library, values = token_counts.Counter(config), Tokenizer.from_str(config), _odd_texts(3000)
    found = np.concatenate([counter.count(p) for p in texts.slices(pa.array(values), 500)])
    assert found.tolist() == [len(library.encode(t or "", add_special_tokens=False).ids) for t in values]


def test_token_ids_equal_the_library():
    config = token_counts.tokenizer_file("word_bpe_49k.json")
    words, library, values = packing.WordTokenizer(config), Tokenizer.from_str(config), _odd_texts(3000)
    ids, sizes = zip(*[words.encode(p) for p in texts.slices(pa.array(values), 500)], strict=True)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in values]
    assert np.concatenate(sizes).tolist() == [len(e) for e in expected]
    assert np.concatenate(ids).tolist() == [i for e in expected for i in e]


def test_long_words_merge_in_time():
    config, rng = token_counts.tokenizer_file("byte_bpe_50k.json"), random.Random(8)
    counter, library = token_counts.Counter(config), Tokenizer.from_str(config)
    values = ["".join(rng.choices("etaoinshrdlu", k=80_000)), "a" * 3001, "the cat " * 3]
    start = time.perf_counter()
    found = np.concatenate([counter.count(p) for p in texts.slices(pa.array(values))])
    assert time.perf_counter() - start < 3
    assert found.tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in values]


def test_similar_texts_equal_plain_comparison(spark):
    """Made-up texts with random changes, all pairs compared by their weighted shingles."""
    rng, rows = random.Random(12), []
    for _ in range(40):
        base = _words(rng, rng.randint(20, 120))
        for _ in range(4):
            rows.append([w if rng.random() > 0.02 else "edit" for w in base] + base[: rng.randrange(12)])
    sets = [collections.Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in rows]
    parent = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = sets[i].keys() & sets[j].keys()
            alike = sum(1 / sum(max(sets[i][y] / sets[i][x], sets[j][y] / sets[j][x]) for y in sets[i].keys() | sets[j].keys()) for x in common)
            if common and alike >= 0.8:
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_texts.near_duplicate_texts(docs).collect()}
    assert [found[i] for i in range(len(rows))] == parent


def test_packing_fills_sequences_without_gaps(docs):
    pieces = packing.token_pieces(docs, token_counts.tokenizer_file("word_bpe_49k.json"), capacity=256)
    rows = packing.pack(pieces, capacity=256).collect()
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows)
    assert {r["doc_id"] for r in rows} == set(_texts(docs))
    places = collections.defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 256
    assert len(places) <= 1.1 * sum(r["length"] for r in rows) / 256 + 1


def test_near_duplicates(docs):
    classes = {r["doc_id"]: r["class_id"] for r in near_texts.near_duplicate_texts(docs).collect()}
    assert classes == {i: 0 if i < 3 else i for i in _texts(docs)}


def test_long_matches_equal_brute_force(docs):
    found = {r["doc_id"]: r for r in long_matches.remove_repeats(docs).collect()}
    data = {i: t.encode() for i, t in _texts(docs).items()}
    count = collections.Counter(b[p : p + 200] for b in data.values() for p in range(len(b) - 199))
    for i, b in data.items():
        gone = np.zeros(len(b), dtype=bool)
        for p in range(len(b) - 199):
            if count[b[p : p + 200]] > 1:
                gone[p : p + 200] = True
        assert bytes(found[i]["rest"]) == np.frombuffer(b, dtype=np.uint8)[~gone].tobytes()


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    mixed = collections.Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    for r in rows:
        assert mixed[r["doc_id"]] - r["repeats"] == (r["size"] > 0 and 2 * r["part"] >= r["size"])


def _discounts(counts):
    """Good-Turing discounted counts of a plain dictionary."""
    number = collections.Counter(counts.values())
    tail = 6 * number[6] / (number[1] or 1)
    out = {}
    for key, c in counts.items():
        share = ((c + 1) * number[c + 1] / (c * number[c]) - tail) / (1 - tail) if tail < 1 else -1
        out[key] = c if c > 5 else c * share if 0 < share < 1 else c - 0.5
    return out


def _plain_katz(learned, order):
    """The log10 probability of a list of words, by recursion over dictionaries."""
    grams = [collections.Counter() for _ in range(order + 1)]
    for words in learned:
        padded = ["<s>"] * (order - 1) + words
        for i in range(order - 1, len(padded)):
            for k in range(1, order + 1):
                grams[k][tuple(padded[i - k + 1 : i + 1])] += 1
    kept = [_discounts(g) for g in grams]
    tokens, total = sum(grams[1].values()), sum(kept[1].values())
    unknown = max(1 - total / tokens, 1 / (tokens + 1))
    after = collections.defaultdict(list)
    for k in range(2, order + 1):
        for gram in grams[k]:
            after[gram[:-1]].append(gram)

    @functools.cache
    def context(words):
        seen = after[words]
        c, d = (sum(t[len(words) + 1][g] for g in seen) for t in (grams, kept))
        size = c + 1 if d > c - 1e-6 else c
        return size, (1 - d / size) / (1 - sum(p(g[1:]) for g in seen))

    @functools.cache
    def p(gram):
        k = len(gram)
        if k == 1:
            return kept[1][gram] * (1 - unknown) / total if gram in grams[1] else unknown
        if gram in grams[k]:
            return kept[k][gram] / context(gram[:-1])[0]
        return (context(gram[:-1])[1] if after[gram[:-1]] else 1.0) * p(gram[1:])

    def score(words):
        padded = ["<s>"] * (order - 1) + words
        return sum(math.log10(p(tuple(padded[i - order + 1 : i + 1]))) for i in range(order - 1, len(padded)))

    vocabulary = [g[0] for g in grams[1]] + ["never seen"]
    for words in [w for w in after if len(w) == order - 1][:50]:
        assert abs(sum(p((*words, w)) for w in vocabulary) - 1) < 1e-9
    return score


@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_scores_equal_plain_recursion(spark, order):
    rng = random.Random(order)
    rows = [" ".join(rng.choices(["A", "a", "b", "c", "dé", "e", "f"], [9, 9, 5, 3, 2, 1, 1], k=rng.randint(0, 60))) for _ in range(60)]
    rows += [None, "", " \n", "new words a b", rows[0], rows[0], "a " * 500]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["</s>"] for t in rows]
    learned = [t for i, t in enumerate(tokens) if i % 3]
    counts = collections.Counter(w for t in learned for w in t)
    score = _plain_katz(learned, order)
    found = {r["doc_id"]: r for r in katz.score_texts(katz.fit_katz(docs, F.col("doc_id") % 3 > 0, order)).collect()}
    assert len(found) == len(rows)
    for i, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(words), sum(w in counts for w in words))
        assert found[i]["base_score"] == pytest.approx(base, rel=1e-9)
        assert found[i]["score"] == pytest.approx(score(words), rel=1e-9)


def test_language_of_held_out_documents(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.fit_languages(table.where("doc_id % 4 <> 2"))
    found = language.identify_languages(table.where("doc_id % 4 = 2"), model).join(table, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_fitting_languages_takes_little_memory(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    tracemalloc.start()
    try:
        model = language.fit_languages(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    size = sum(keys.nbytes + values.nbytes for keys, values in model.tables)
    assert peak < 4 * size


def test_texts_without_letters_have_no_language(docs):
    model = language.fit_languages(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(docs, model).collect()}
    assert {i for i, value in found.items() if value == "und"} == {3, 4, 5}


def test_unlabelled_documents_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.with_language(spark, unlabelled, "")
    assert kept.columns == docs.columns
    assert set(_texts(docs)) - set(_texts(kept)) == {3, 4, 5}
