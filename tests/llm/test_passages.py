"""Repeated passages against a plain set of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubops.llm.passages import Wavelet, without_repeats
from tests.llm.corpus import documents, sentence


def plain(rows, window):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    place = lambda i: (i is None, i or 0)
    for i, words in split:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, place(i)), place(i))
    out = []
    for (i, text), (_, words) in zip(rows, split):
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < place(i):
                gone.update(range(k, k + window))
        kept = None if text is None else " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, kept, len(words), len(gone)))
    return sorted(out, key=str)


def found(docs, **options):
    rows = without_repeats(docs, **options).select("doc_id", "text", "n_words", "n_removed").collect()
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("window, crowd, shard", [(50, 4000, 10**6), (50, 3, 500), (7, 4000, 300), (9, 1, 10**6), (1, 4000, 100)])
def test_same_as_a_set_of_all_windows(spark, window, crowd, shard):
    rng = random.Random(window + crowd)
    shared = [sentence(rng, n) for n in (window - 1, window, window + 1, 3 * window, 400)] + ["a b " * 60, "a " * 90]
    rows = []
    for i in rng.sample(range(10**6), 150):
        parts = [rng.choice(shared) if rng.random() < 0.4 else sentence(rng, rng.randint(0, 80)) for _ in range(rng.randint(0, 5))]
        rows.append((i, rng.choice([" ", "\n", "\u00a0 "]).join(parts)))
    rows += [(i + 10**6, t) for i, t in rows[:20]] + [(i + 2 * 10**6, t.replace("e", "E", 1)) for i, t in rows[:20]]
    expected = plain(rows, window)
    assert sum(r[3] for r in expected) > 1000
    assert found(documents(spark, rows).repartition(4), window=window, crowd=crowd, shard=shard) == expected


def test_odd_rows(spark):
    text = sentence(random.Random(1), 70)
    long = sentence(random.Random(2), 60_000)
    rows = [(None, text), (None, text), (1, None), (2, ""), (3, " \n"), (4, text), (4, text), (4, f"x {text}"), (5, f"{text} y"), (6, long), (7, f"{long} {text}")]
    docs = documents(spark, rows).withColumns({c: F.lit(1) for c in ("id", "copy", "ranges", "n_words", "a.b")})
    assert found(docs) == plain(rows, 50)
    assert without_repeats(docs).columns == [*docs.columns, "n_removed"]
    assert found(docs.limit(0)) == []


def test_ranks_of_a_wavelet_matrix():
    rng = np.random.default_rng(3)
    for largest, size in ((1, 64), (5, 1), (300, 1000), (0, 3)):
        symbols = rng.integers(0, largest + 1, size)
        wavelet = Wavelet(symbols, largest)
        symbol, at = rng.integers(0, largest + 1, 200), rng.integers(0, size + 1, 200)
        assert wavelet.rank(symbol, at).tolist() == [int((symbols[:a] == s).sum()) for s, a in zip(symbol, at)]
