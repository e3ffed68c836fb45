"""Items found in documents against a plain edit distance over every place."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clubops.llm.decontamination import find_items, plain
from tests.llm.corpus import documents, sentence


def least_edits(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(before + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def edited(rng: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at] = rng.choice(["", "x", chars[at] + "y"])
    return "".join(chars)


def test_same_as_an_alignment_of_everything(spark):
    rng = random.Random(11)
    items = [(i, sentence(rng, rng.randint(4, 25))) for i in range(12)]
    texts = []
    for i in range(90):
        item = rng.choice(items)[1]
        middle = edited(rng, item, rng.choice([0, 1, 3, len(item) // 10, len(item) // 7])) if i % 3 else ""
        texts.append((i, f"{sentence(rng, rng.randint(0, 20))} {middle.upper()}, {sentence(rng, rng.randint(0, 20))}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for i, text in texts:
        for j, item in items:
            wanted = plain(item)
            budget = min(len(wanted) // 10, (len(wanted) - 8) // 8)
            edits = least_edits(wanted, plain(text))
            if edits <= budget:
                expected.append((i, j, edits))
    found = find_items(documents(spark, texts).repartition(3), benchmark).collect()
    assert len(expected) > 20 and sorted(map(tuple, found)) == expected


def test_odd_rows(spark):
    item = "A passage: that nobody should, ever, train on!"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "tiny"), (None, item)], "item_id long, text string")
    texts = [(None, item), (1, None), (2, ""), (3, "x" * 300_000 + " " + item), (5, item), (5, item), (6, "tiny"), (7, item[:20])]
    docs = documents(spark, texts).withColumn("item_id", F.lit("a")).withColumn("id", F.lit(1))
    found = sorted(map(tuple, find_items(docs, benchmark).collect()), key=str)
    assert found == sorted([(i, j, 0) for i in (None, 3, 5, 5) for j in (1, None)], key=str)
    assert find_items(docs.limit(0), benchmark).collect() == []
    assert find_items(docs, benchmark.limit(0)).collect() == []
