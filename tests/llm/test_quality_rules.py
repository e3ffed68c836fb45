"""Counts against plain Python, and cutoffs against the exact binomial distribution."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from clubops.llm import quality_rules
from tests.llm.corpus import documents, sentence


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen: dict[tuple, int] = {}
    for run in runs:
        seen[run] = seen.get(run, 0) + 1
    inside = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_match_plain_python(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "a a a a a", "x\n\nx\n x\ny#\n", "\x85 \xa0 b", "é|ü <b>\r\n"]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 60))) + rng.choice(["", "\n"]) for _ in range(80)]
    texts += [("one two three\n" * 30_000), sentence(rng, 5000)]
    rows = list(enumerate([*texts, "same", "same"]))
    found = quality_rules.measure(documents(spark, rows).withColumn("lines", F.lit(1))).collect()
    assert sorted(tuple(r)[:6] for r in found) == [(i, *counts(t)) for i, t in rows]


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 10), (0, 3000), (12, 3000), (40, 9000)]
    frame = spark.createDataFrame(cases, "k long, n long")
    p = 0.01
    found = frame.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), p).alias("t"))
    for k, n, tail in found.collect():
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(math.exp(tail), exact, rel_tol=1e-9)


def test_rules_reject_junk_and_keep_good_texts(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(6000):
        words = rng.choices(["tree", "House", "runs", "over", "blue", "stone", "Lamp", "few"], k=60)
        junk = i % 10 == 0
        rows.append((i, " ".join(w + "#%" * junk for w in words)))
        labels.append((i, int(not junk), 0))
    labels += [(None, 1, 0), (99_999, 1, 0), (3, None, None)]
    frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = quality_rules.judge(documents(spark, rows), frame).where("NOT base_failed").collect()
    assert all(not r.kept for r in found if r.doc_id % 10 == 0)
    good = [r.kept for r in found if r.doc_id % 10]
    assert len(good) > 500 and sum(good) >= 0.99 * len(good)


def test_good_texts_are_seldom_rejected_too_often(spark):
    """Many made-up samples of good texts: cutoffs that reject over 1 % of them are rarer than the permitted error."""
    samples, texts = 300, 1800
    rows = spark.range(samples * texts).select(F.col("id").alias("doc_id"), (F.col("id") % samples).alias("length_class"))
    draws = [(-F.log(F.rand(i + 1)) / 20).alias(s) for i, s in enumerate(quality_rules.SHARES)]
    found = quality_rules.cutoffs(rows.select("*", *draws)).collect()
    rejected = [1 - math.prod(1 - math.exp(-20 * r[s]) for s in quality_rules.SHARES) for r in found]
    assert len(found) > 0.9 * samples
    assert sum(x > 0.01 for x in rejected) <= 0.05 * samples


def test_rules_are_found_with_the_labels_of_a_small_corpus(spark, data_root):
    tables = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    found = quality_rules.judge(*tables).join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    counts = {r.quality: (r.n, r.kept) for r in found.where("NOT base_failed").groupBy("quality").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept")).collect()}
    assert counts[1][1] >= 0.98 * counts[1][0]
    assert counts[0][1] < counts[0][0], counts


def test_few_labels_make_no_rule_and_an_empty_table_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rng = random.Random(9)
    row = quality_rules.judge(documents(spark, [(None, sentence(rng, 60) + " ###")]), none).first()
    assert row.doc_id is None and row.kept
    assert quality_rules.judge(documents(spark, []), none).collect() == []
