"""Periodic runs, vector codes and licence scans against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from marquee.llm.licences import NOTICES, PHRASES, find_licences
from marquee.llm.periodic import find_runs, periodic_runs
from marquee.llm.vector_codes import compress, nearest_entries, spread_out

SCHEMA = "doc_id long, text string, runs string, spaced int"


def _plain_runs(symbols, least):
    found = {}
    for period in range(1, len(symbols) // 2 + 1):
        start = 0
        while start + period < len(symbols):
            stop = start
            while stop + period < len(symbols) and symbols[stop] == symbols[stop + period]:
                stop += 1
            if stop + period - start >= max(least, 2 * period):
                found.setdefault((start, stop + period), period)
            start = max(stop, start + 1)
    return sorted((start, period, end) for (start, end), period in found.items())


def test_runs_equal_plain_search():
    rng = random.Random(1)
    for case in range(400):
        symbols = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 60))]
        if case % 3 == 0 and len(symbols) > 4:
            period = rng.randint(1, len(symbols) // 2)
            symbols = (symbols[:period] * len(symbols))[: len(symbols)]
        start, end, period = find_runs(np.array(symbols, dtype=np.uint64), 3)
        assert list(zip(start.tolist(), period.tolist(), end.tolist(), strict=True)) == _plain_runs(symbols, 3)


def test_repeats_of_a_run_leave_the_text(spark):
    rows = ["a b " * 8 + "end", "a\tb\n" * 5, None, "", "é", "x " * 300_000, "start " + "long line here " * 4]
    docs = spark.createDataFrame([(i, t, "z", 0) for i, t in enumerate([*rows, rows[0]])], SCHEMA)
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [found[i]["collapsed"] for i in range(8)] == ["a b end", "a b " * 4 + "a b", "", "", "é", "x", "start long line here", "a b end"]
    assert [tuple(r) for r in found[5]["runs"]] == [(0, 300_000, 1)]
    assert [tuple(r) for r in found[6]["runs"]] == [(1, 12, 3)]
    assert periodic_runs(docs.where("false")).count() == 0


def _plain_codes(points, entries, rounds):
    books = points[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        far = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = far.argmin(axis=2)
        if not last:
            for part in range(len(books)):
                for entry in range(books.shape[1]):
                    own = points[code[:, part] == entry, part]
                    if len(own):
                        books[part, entry] = own.sum(axis=0) // len(own)
    return code, far.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("n", [3, 500])
def test_codes_equal_plain_rounds(spark, n):
    data = np.random.default_rng(4).normal(size=(n, 16)).astype(np.float32)
    data[n // 2 :: 7] = data[0]
    odd = [None, [float("nan")] * 16, [None] * 16, [1e30] * 16, [1.0]]
    rows = [(i, x.tolist(), None if i % 3 else i % 2, "z") for i, x in enumerate(data)] + [(1000 + i, x, 1, "z") for i, x in enumerate(odd)]
    found = compress(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5))
    codes = sorted(found.codes.collect())
    code, error, books = _plain_codes(np.floor(data.astype(float) * 4096).astype(np.int64).reshape(n, 8, 2), 16, 6)
    assert found.codebooks.tolist() == books.tolist()
    assert [(r["vec_id"], r["code"], r["error"]) for r in codes] == list(zip(range(n), code.tolist(), error.tolist(), strict=True))
    assert compress(found.codes.selectExpr("vec_id", "label", "cast(code as array<float>) embedding").where("false")).codes.count() == 0


def test_pivots_save_distances():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4000, 4000, size=(16, 4))
    points = entries[rng.integers(0, 16, 1000)] + rng.integers(-100, 100, size=(1000, 4))
    pivots = spread_out(entries, 3)
    far = np.sqrt(((points[:, None] - pivots[None]) ** 2).sum(axis=2)).astype(np.float32)
    code, _, computed = nearest_entries(points, far, entries, pivots)
    assert code.tolist() == ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1).tolist()
    assert computed < 4000


def _plain_licences(text, share):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
    labels, best = {label for _, label in places}, 0.0
    step = max(len(notice.split()) for notice, _ in NOTICES)
    for start in range(0, len(words), step):
        for notice, label in NOTICES:
            wanted = set(notice.split())
            reached = len(wanted & set(words[start : start + 2 * step])) / len(wanted)
            if reached >= share:
                labels.add(label)
                best = max(best, reached)
    first, last = (places[0][0], places[-1][0]) if places else (None, None)
    return len(words), len(places), first, last, sorted({label for _, label in places}), sorted(labels), 1.0 if places else best


def test_licences_equal_plain_search(spark):
    rng, rows = random.Random(3), [None, "", "...", "CC BY-NC cc by/nc", "Ünder the MIT license", "K Å İ \u212a under the MİT license", "under the MIT-License!" * 2000]
    vocabulary = [*"the of mit license under by nc cc 2 0 4 version É".split(), *(word for notice, _ in NOTICES for word in notice.split())]
    for _ in range(300):
        before, after = (" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(2))
        notice = rng.choice(NOTICES)[0].split()
        if rng.random() < 0.5:
            notice[rng.randrange(len(notice))] = "other"
        rows.append(f"{before}\n{' '.join(notice).title()}. {after}")
    docs = spark.createDataFrame([(i, t, "z", 0) for i, t in enumerate(rows)], SCHEMA)
    found = {r["doc_id"]: tuple(r)[1:] for r in find_licences(docs).collect()}
    assert [found[i] for i in range(len(rows))] == [_plain_licences(t, 0.9) for t in rows]
    assert find_licences(docs.where("false")).count() == 0
