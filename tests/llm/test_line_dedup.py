"""Removed lines against a plain comparison of all lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clubops.llm import line_dedup, ngram_jaccard
from clubops.llm.line_dedup import LENGTH, _shingles, dedup_lines
from tests.llm.corpus import documents, sentence


def shingles(line: str) -> set[str]:
    return {line.lower()[k : k + LENGTH] for k in range(max(len(line) - LENGTH, 0) + 1)}


def brute_force(texts: list[tuple[int, str]]) -> list[tuple[int, str]]:
    lines = [(i, k, x) for i, t in sorted(texts) for k, x in enumerate(t.split("\n")) if x.strip()]
    sets = [shingles(x) for *_, x in lines]
    label = list(range(len(lines)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if label[i] != label[j] and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    drop = {lines[i][:2] for i in range(len(lines)) if label[i] != i}
    return [(i, "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in drop)) for i, t in sorted(texts)]


def test_equal_and_similar_lines_go(spark):
    rng = random.Random(3)
    shared = [sentence(rng, rng.randint(8, 40)) for _ in range(6)]
    texts = []
    for i in range(60):
        lines = [sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(0, 4))] + [""] * (i % 3)
        for line in rng.sample(shared, 2):
            words = line.split()
            if i % 2:
                words[rng.randrange(len(words))] = "changed"
            lines.append(" ".join(words))
        rng.shuffle(lines)
        texts.append((i, "\n".join(lines)))
    found = dedup_lines(documents(spark, texts).repartition(3))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == brute_force(texts)


def test_odd_rows(spark):
    line = "the same line of words"
    texts = [(None, line), (1, None), (2, ""), (3, f"{line}\n\n{line}\nother"), (4, line), (4, line), (5, "漢字漢字の文章です")]
    docs = documents(spark, texts).withColumn("key", F.lit("k")).withColumn("places", F.lit(7))
    found = dedup_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"]
    rows = sorted(((r.doc_id, r.text, r.lines_removed, r.key, r.places) for r in found.collect()), key=str)
    expected = [(1, None, 0), (2, "", 0), (3, f"{line}\n\nother", 1), (4, "", 1), (4, "", 1), (5, "漢字漢字の文章です", 0), (None, "", 1)]
    assert rows == [(*r, "k", 7) for r in expected]
    assert dedup_lines(documents(spark, [])).collect() == []


def test_lines_that_share_only_their_beginning_stay(spark):
    # Made-up addresses, a token and Thai text.
    lines = [
        "https://example.com/reports/2021",
        "https://example.com/about-us",
        "See https://example.org/data/alpha.csv",
        "See https://example.org/contact",
        "0123456789abcdef" + "x7" * 20,
        "0123456789abcdef" + "q3" * 20,
        "ภาษาไทยเขียนติดกันโดยไม่เว้นวรรคระหว่างคำ",
        "ภาษาไทยเขียนติดกันและอ่านจากซ้ายไปขวาเสมอ",
    ]
    found = dedup_lines(documents(spark, list(enumerate(lines))))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == list(enumerate(lines))


def test_every_character_of_a_long_line_begins_a_shingle(spark):
    for size in (1, LENGTH - 1, LENGTH, 64, 63 + LENGTH, 64 + LENGTH, 1000):
        line = "".join(chr(0x4E00 + k) if k % 3 else "𝒳" for k in range(size))
        row = spark.createDataFrame([(line,)], "line string").select(F.size(_shingles(F.col("line"))))
        assert row.first()[0] == len(shingles(line))


def test_many_lines_of_one_template(spark):
    rng = random.Random(5)
    template = sentence(rng, 30).split()
    lines = []
    for _ in range(300):
        words = [sentence(rng, 1) if k % 7 == 0 else word for k, word in enumerate(template)]
        other = words.copy()
        other[2] = "changed"
        lines += [" ".join(words), " ".join(other)]
    rng.shuffle(lines)
    texts = list(enumerate(lines))
    expected = brute_force(texts)
    assert sum(text == "" for _, text in expected) == 300
    found = dedup_lines(documents(spark, texts))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == expected


def test_lines_of_a_band_meet_in_blocks_and_not_in_a_table_of_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_jaccard, "BLOCK", 8)
    rng = random.Random(7)
    lines = [sentence(rng, 20) for _ in range(20)]
    lines += [line + " more" for line in lines]
    texts = spark.createDataFrame(list(enumerate(lines)), "key long, line string")
    links = line_dedup._alike_in_bands(texts, texts.selectExpr("1L AS band", "key"), 75)
    assert sorted(sorted(r) for r in links.distinct().collect()) == [[i, i + 20] for i in range(20)]


def test_bands_of_more_hashes_for_crowded_ones(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 4)
    rng = random.Random(11)
    template = sentence(rng, 30).split()
    lines = []
    for _ in range(40):
        words = [sentence(rng, 1) if k % 7 == 0 else word for k, word in enumerate(template)]
        lines += [" ".join(words), " ".join(words[:-1])]
    texts = list(enumerate(lines))
    found = dedup_lines(documents(spark, texts))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == brute_force(texts)
