"""Merkle manifests against a plain tree built row by row."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clubops.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings level by level."""
    siblings = [[] for _ in leaves]
    members = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for node in run:
                for i in members[node]:
                    siblings[i] += [leaves[j] for j in run if j != node]
        members = [[i for node in run for i in members[node]] for run in runs]
        leaves = [digest(*(leaves[i] for i in run)) for run in runs]
    return leaves[0], siblings


def expected(rows) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is None, r[0] or 0, leaf(r)))
        trees[name] = ordered, *plain_tree([leaf(r) for r in ordered])
    root, above = plain_tree([trees[n][1] for n in names])
    return [
        (r[0], leaf(r), subroot, root, digest(*siblings, *above[i]))
        for i, name in enumerate(names)
        for ordered, subroot, proofs in [trees[name]]
        for r, siblings in zip(ordered, proofs)
    ]


def made_up(sizes: dict) -> list[tuple]:
    rng = random.Random(5)
    ids = rng.sample(range(10**9), sum(sizes.values()))
    return [(ids.pop(), s, rng.choice(["en", None]), None, rng.choice(["", None, "Zoë\nsaid 😀", "x" * 2000])) for s, n in sizes.items() for _ in range(n)]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize(
    "sizes", [{"a": 1}, {"a": 2500, "b": 1, None: 3, "": 4, "é": 28, "z": 27}, {f"s{i}": i % 3 + 1 for i in range(800)}]
)
def test_same_as_a_plain_tree(spark, sizes):
    rows = made_up(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.manifest(docs, FIELDS, "doc_id", "source")
    found = found.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof")))
    assert found.where("folded != root").count() == 0
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_odd_rows(spark):
    rows = [(1, "a", None, 1, "one"), (1, "a", None, 1, "one"), (None, "a", "", 0, ""), (None, None, None, None, None), (1, "a", "x", 1, "two")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("tree", "low", "size", "a.b")})
    found = merkle.manifest(docs, FIELDS, "doc_id", "source")
    got = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)
    assert merkle.manifest(docs.limit(0), FIELDS, "doc_id", "source").collect() == []


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame(made_up({"a": 40, "b": 2}), SCHEMA)
    other = merkle.row_digest(*map(F.col, FIELDS[:-1]), F.concat(F.coalesce("text", F.lit("")), F.lit(".")))
    found = merkle.manifest(docs, FIELDS, "doc_id", "source", {"other": other})
    assert found.where(merkle.folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0
