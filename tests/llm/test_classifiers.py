"""Held-out accuracy of the classifiers on made-up texts, and their behaviour on odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clubops.llm import nearest_quality, toxicity
from clubops.llm.labelled import fold
from tests.llm.corpus import documents, sentence

#: Made-up insults, which only the toxic texts contain.
INSULTS = ["vilegrub", "mudbrain", "rotsnout"]


def labels_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def corpus(rng: random.Random, size: int):
    common = [sentence(rng, 1) for _ in range(200)]
    texts, labels = [], []
    for i in range(size):
        words = rng.choices(common, k=rng.randint(20, 80))
        good, toxic = rng.random() < 0.8, rng.random() < 0.3
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", ",", "!"]))
        text = " ".join(words)
        texts.append((i, text if good else text.upper().replace(" ", "!! ")))
        labels.append((i, int(good), int(toxic)))
    return texts, labels


def test_held_out_accuracy(spark):
    texts, rows = corpus(random.Random(1), 1200)
    docs, labels = documents(spark, texts), labels_of(spark, rows)
    truth = {i: (good, toxic) for i, good, toxic in rows}
    for module, column, at in ((nearest_quality, 0, 0.5), (toxicity, 1, 0.3)):
        keep = fold("doc_id", 3) != 1
        found = module.score(docs, module.train(docs, labels, keep)).where(~keep).collect()
        right = [(r.score >= at) == bool(truth[r.doc_id][column]) for r in found]
        assert len(right) > 300 and np.mean(right) > 0.95


def test_odd_rows_have_a_score(spark):
    texts, rows = corpus(random.Random(2), 200)
    labels = labels_of(spark, [*rows, (None, 1, 1), (3, None, None), (999_999, 0, 1), rows[5]])
    odd = [(None, "x"), (1, None), (1, ""), (2, "a " * 200_000), (2, "\\x00"), (7, "7"), (7, "7")]
    docs = documents(spark, odd).withColumn("id", F.lit("z")).withColumn("score", F.lit("z"))
    keep = F.lit(True)
    for module in (nearest_quality, toxicity):
        model = module.train(documents(spark, texts), labels, keep)
        found = module.score(docs, model).collect()
        assert sorted(str(r.doc_id) for r in found) == ["1", "1", "2", "2", "7", "7", "None"]
        assert all(0 <= r.score <= 1 for r in found)
        assert module.score(documents(spark, []), model).collect() == []


def test_without_labels(spark):
    docs, none = documents(spark, [(1, "some text")]), labels_of(spark, [])
    good = nearest_quality.score(docs, nearest_quality.train(docs, none, F.lit(True))).first()
    toxic = toxicity.score(docs, toxicity.train(docs, none, F.lit(True))).first()
    assert good.score > 0.5 > 0.3 > toxic.score


def test_the_fold_of_a_null_id_is_known(spark):
    row = spark.range(1).select(fold(F.lit(None).cast("long"), 3).alias("f")).first()
    assert row.f == 0
