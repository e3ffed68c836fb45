"""Jaccard components against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from clubops.llm import ngram_jaccard
from tests.llm.corpus import documents, sentence


def shingle_set(text: str | None) -> frozenset:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if 0 < len(words) < 5:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force(texts: list[tuple[int, str | None]]) -> list[tuple]:
    sets = [(i, shingle_set(t)) for i, t in texts]
    label = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] > label[j]:
                    label[i], changed = label[j], True
    return sorted((i, len(s), label[i]) for i, s in sets)


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


def corpus(rng: random.Random) -> list[tuple[int, str | None]]:
    common = sentence(rng, 30)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "a b c d e", "A b c d E", "x" * 50_000]
    for _ in range(12):
        base = sentence(rng, rng.randint(20, 120))
        texts += [base, base.upper()] + [edited(rng, base, rng.randint(1, 6)) for _ in range(rng.randint(0, 9))]
    texts += [common + " " + sentence(rng, rng.randint(2, 40)) for _ in range(30)]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "BLOCK", 4)
    for seed in (1, 2):
        texts = corpus(random.Random(seed))
        found = ngram_jaccard.jaccard_components(documents(spark, texts).repartition(3))
        assert sorted(tuple(r) for r in found.collect()) == brute_force(texts)


def test_rows_without_id_repeated_rows_and_clashing_columns(spark):
    text = "a b c d e f g h"
    docs = documents(spark, [(None, text), (4, text), (4, text), (9, text), (2, "other words")])
    docs = docs.withColumn("id", F.lit(0)).withColumn("node", F.lit("x")).withColumn("n", F.lit(1))
    found = ngram_jaccard.jaccard_components(docs).collect()
    assert sorted(map(tuple, found), key=str) == [(2, 1, 2), (4, 4, 4), (4, 4, 4), (9, 4, 4), (None, 4, None)]


def test_empty_table(spark):
    assert ngram_jaccard.jaccard_components(documents(spark, [])).collect() == []


def test_overlaps_equal_a_plain_product():
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(0, 60, size)).astype(np.uint64) for size in rng.integers(0, 50, 70)]
    dense = np.zeros((len(rows), 60), dtype=np.int64)
    for i, row in enumerate(rows):
        dense[i, row.astype(int)] = 1
    assert (ngram_jaccard.overlaps(rows) == dense @ dense.T).all()


def test_a_common_shingle_is_not_gathered_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "cut_lineage", lambda df, label: df)
    classes = spark.createDataFrame([(3, [7, 8]), (1, [7]), (2, [7, 9]), (4, [5])], "node long, grams array<long>")
    groups = ngram_jaccard._groups(classes)
    assert sorted(map(tuple, groups.collect())) == [(1, 1), (1, 2), (1, 3)]
    assert "Window" not in groups._jdf.queryExecution().toString()


def test_rare_shingles_are_dealt_once_and_common_ones_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "cut_lineage", lambda df, label: df)
    lists = [(3, [7, 8]), (1, [7]), (2, [7, 9]), (4, [5]), (6, [5, 9])]
    common = ngram_jaccard.COMMON << ngram_jaccard.RANK_SHIFT
    for mark in (common, 0):
        rows = [(node, [gram | mark for gram in grams]) for node, grams in lists]
        groups = ngram_jaccard._groups(spark.createDataFrame(rows, "node long, grams array<long>"))
        assert sorted(map(tuple, groups.collect())) == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 6), (4, 4), (4, 6)]
    assert "ReusedExchange" in groups._jdf.queryExecution().executedPlan().toString()


def test_counting_shingles_holds_few_of_them():
    rng = np.random.default_rng(5)
    sets = (np.unique(rng.integers(0, 1 << 40, 10_000)).astype(np.uint64) for _ in range(500))
    tracemalloc.start()
    for _ in ngram_jaccard.repeated(sets):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60_000_000


def test_documents_meet_only_under_shingles_that_leave_enough_to_share(spark):
    lists = [
        (1, 100, [10, 20, 30]),
        (2, 100, [20, 40]),
        (3, 40, [50]),  # too few shingles for the next
        (4, 100, [50]),
        (5, 20, [61, 62, 63, 64, 70]),  # had they another one in common, it would come earlier
        (6, 20, [65, 66, 67, 68, 70]),
        (7, 40, [80]),
        (8, 100, [80]),
        (9, 90, [80]),
        (10, 20, [91, 92, 93, 94, 95, 99]),  # too late for both others
        (11, 20, [99]),
        (12, 20, [99]),
    ]
    classes = spark.createDataFrame(lists, "node long, n long, grams array<long>")
    found = {tuple(r) for r in ngram_jaccard._groups(classes, 75).collect()}
    assert found == {(1, 1), (1, 2), (7, 7), (7, 8), (7, 9), (10, 11), (10, 12)}
