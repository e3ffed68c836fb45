"""The whole pipeline over a small made-up corpus with one case for each stage."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from tests.llm.corpus import documents, sentence


def test_each_stage_takes_effect_and_clean_documents_stay(spark):
    rng = random.Random(5)
    shared, item = sentence(rng, 14), sentence(rng, 40)
    clean = {i: sentence(rng, 80) for i in range(1, 21)}
    texts = dict(clean)
    texts[30] = clean[1] + " end"  # a near copy
    texts[31] = sentence(rng, 40) + " " + item + " " + sentence(rng, 40)  # holds a benchmark item
    texts[32], texts[33] = (sentence(rng, 60) + "\n" + shared for _ in range(2))
    bad = {i: "BUY NOW!!! $$$ CLICK >>> " * 30 + str(i) for i in range(40, 60)}
    folder = tempfile.mkdtemp(prefix="pipeline-")
    docs = documents(spark, [*texts.items(), *bad.items(), (70, None), (71, "")])
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in clean] + [(i, 0, 0) for i in bad]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(clean) <= set(found)
    assert not {30, 31} & set(found) and not set(bad) & set(found)
    assert {32, 33} <= set(found)
    assert shared in found[32].decoded and shared not in found[33].decoded
