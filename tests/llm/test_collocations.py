"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clubops.llm import collocations
from tests.llm.corpus import SCHEMA, sentence


def plain(rows, least, longest, most, explained):
    """Every phrase of every text counted, and every longer candidate looked through."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    candidates = [p for p, a in counts.items() if len(p) > 2 and a >= least]
    out = []
    for phrase in candidates:
        lang, *words = phrase
        a, n = counts[phrase], totals[lang]
        inside = lambda long: any(long[1 + i : 1 + i + len(words)] == phrase[1:] for i in range(len(long) - len(words)))
        if any(len(x) > len(phrase) and x[0] == lang and 100 * counts[x] >= explained * a and inside(x) for x in candidates):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, " ".join(words), a, l, r, n, score))
    ranked = []
    for lang in totals:
        mine = sorted((x for x in out if x[0] == lang), key=lambda x: (-x[6], -x[2], x[1].encode()))
        ranked += [(x[0], i, *x[1:]) for i, x in enumerate(mine[:most], 1)]
    return ranked


def corpus(seed):
    rng = random.Random(seed)
    words = ["The", "a", "Été", "of", "x", "New", "york", "city", " ", "ß", "THE"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choices([" ", "\t ", ", ", "\n", ".", "  "], [20, 2, 1, 1, 1, 1])[0] for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "fr", None]), text + rng.choice(["", "New York city hall", "a a a a a a"])))
    return rows + [("en", None), (None, ""), ("de", "!?"), ("en", rows[0][1])]


@pytest.mark.parametrize("least, longest, most, explained", [(20, 5, 2000, 100), (5, 4, 7, 60), (1, 3, None, 100)])
def test_same_as_counting_everything(spark, least, longest, most, explained):
    rows = corpus(least)
    docs = spark.createDataFrame([(i, t, lang, "a", 1) for i, (lang, t) in enumerate(rows)], SCHEMA).repartition(3)
    docs = docs.withColumns({c: F.lit(1) for c in ("phrase", "n", "hash")})
    found = collocations.collocations(docs, least=least, longest=longest, most=most, explained=explained)
    expected = plain(rows, least, longest, most, explained)
    assert len(expected) > 10 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_full_bit_map_changes_nothing(spark, monkeypatch):
    rows = [("en", t) for _, t in corpus(3)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    expected = sorted(map(tuple, collocations.collocations(docs, least=10).collect()))
    monkeypatch.setattr(collocations.Known, "has", lambda self, hashes: hashes == hashes)
    assert expected and sorted(map(tuple, collocations.collocations(docs, least=10).collect())) == expected


def test_counts_beyond_64_bits_are_exact(spark):
    wide = spark.range(1).select(*(F.lit(v).cast(collocations.WIDE).alias(n) for n, v in (("a", 10**13), ("n", 3 * 10**13 + 1), ("l", 10**13), ("r", 2 * 10**13))))
    assert wide.select(F.expr("(1000 * a * n) div (l * r)")).first()[0] == 1000 * (3 * 10**13 + 1) // (2 * 10**13)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counting_many_texts_needs_little_memory(monkeypatch):
    monkeypatch.setattr(collocations.Known, "has", lambda self, hashes: hashes == hashes)
    known = collocations.Known(1 << 15, [])
    rng = random.Random(1)
    texts = [sentence(rng, 1000) for _ in range(600)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    tracemalloc.start()
    try:
        for _ in collocations._phrase_counts(5, known, known)(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()
