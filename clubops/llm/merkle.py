"""A Merkle manifest: one root digest for a whole dataset, and for every row the proof that it is in it.

Rows are the leaves of one tree per group (for instance per source), and the groups' roots are the
leaves of a last tree. Every node carries the interval of leaf ranks that it covers. Levels are
built and searched in buckets of six: a block holds the nodes over at most 729 neighbours, and its
top node is a leaf of the bucket above, found again by its interval. So no group gathers in one
task, however many rows it has, and the number of jobs grows only with the logarithm of its size.
Within a block, a node's siblings are the nodes in its parent's interval that lie outside its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.functions.rank import global_rank
from clubops.session import cut_lineage

#: Neighbours that one parent has at most.
FANOUT = 3
#: Levels of a bucket, and so many nodes that a block starts from at most.
LEVELS = 6
BLOCK = FANOUT**LEVELS

_PROOF = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """A leaf: each field as its length in bytes, `:` and its text; `-` stands for a null."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda x: x["digest"]), "")


def _parents(nodes: Column) -> Column:
    """The next level: a node for every three neighbours, the last one for what is left."""

    def parent(i: Column) -> Column:
        children = F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))
        return F.struct(
            children[0]["low"].alias("low"),
            F.element_at(children, -1)["high"].alias("high"),
            digest(_joined(children)).alias("digest"),
        )

    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")), parent)


def _grown(size: str, level: int) -> Column:
    """Whether a tree over `size` nodes has still several of them after `level` levels."""
    return F.col(size) > FANOUT**level


def _siblings(at: Column, width: int) -> Column:
    """For each level of a block, the digests before and after the ancestor of the node `at`.

    `width` is the number of leaf ranks that a node of the block's lowest level covers.
    """
    steps = []
    for level in range(LEVELS):
        run = F.floor((at["low"] - F.col("low")) / (width * FANOUT ** (level + 1))).cast("int")
        children = F.slice(f"level{level}", run * FANOUT + 1, F.lit(FANOUT))
        before = _joined(F.filter(children, lambda x: x["high"] <= at["low"]))
        after = _joined(F.filter(children, lambda x: x["low"] >= at["high"]))
        steps.append(F.when(_grown("size", level), F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*steps))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of each bucket of levels, from the leaves up, until every tree has one top node.

    `nodes` has the columns tree, low, high, size (nodes of the tree), digest and row (anything).
    """
    buckets = []
    while not buckets or not nodes.isEmpty():
        # Dealt anew by block, as rows may still lie together by tree, however large it is.
        dealt = nodes.withColumn("block", F.floor(F.col("low") / BLOCK ** (len(buckets) + 1))).repartition("tree", "size", "block")
        entry = F.struct("low", "high", "digest", "row")
        blocks = dealt.groupBy("tree", "size", "block").agg(F.array_sort(F.collect_list(entry)).alias("nodes"))
        level = F.transform("nodes", lambda x: F.struct(*(x[c].alias(c) for c in ("low", "high", "digest"))))
        blocks = blocks.withColumn("level0", level)
        for k in range(LEVELS):
            blocks = blocks.withColumn(f"level{k + 1}", F.when(_grown("size", k), _parents(F.col(f"level{k}"))))
        top = F.coalesce(*(F.col(f"level{k}") for k in range(LEVELS, -1, -1)))[0]
        blocks = blocks.select("*", top["low"].alias("low"), top["high"].alias("high"), top["digest"].alias("top"))
        buckets.append(cut_lineage(blocks, "merkle-blocks"))
        unfinished = buckets[-1].where(F.col("size") > BLOCK)
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = unfinished.select("tree", "low", "high", size, F.col("top").alias("digest"), F.lit("").alias("row"))
    return buckets


def _tops(buckets: list[DataFrame]) -> DataFrame:
    """(tree, top): the root digest of every tree."""
    return reduce(DataFrame.union, (b.where(F.col("size") <= BLOCK).select("tree", "top") for b in buckets))


def _attach(buckets: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with the digests beside it and its ancestors, from the bucket at the top down.

    `roots` gives for each tree the columns `subroot`, `root` and `path`, the proof of the tree itself.
    """
    below = None
    for k in range(len(buckets) - 1, -1, -1):
        above = buckets[k].where(F.col("size") <= BLOCK).select("tree", "low").join(roots, "tree")
        if below is not None:
            above = above.unionByName(below.select("tree", "low", "subroot", "root", F.col("proof").alias("path")))
        found = buckets[k].join(above, ["tree", "low"]).select("*", F.explode("nodes").alias("at"))
        proof = F.concat(_siblings(F.col("at"), BLOCK**k), "path").alias("proof")
        below = found.select("tree", "at.low", "at.digest", "at.row", "subroot", "root", proof)
    return below


def _leaves(rows: DataFrame, order: list[Column]) -> DataFrame:
    """`rows` (tree, digest, row) with the interval [low, high) of their rank in their tree, and its size."""
    ranked = global_rank(rows, order, "rank")
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    low = F.col("rank") - F.col("first")
    return ranked.join(trees, "tree").select("tree", low.alias("low"), (low + 1).alias("high"), "size", "digest", "row")


def manifest(
    docs: DataFrame, columns: list[str], id_col: str, group_col: str, keep: dict[str, Column] | None = None
) -> DataFrame:
    """For every row its `leaf`, the `subroot` of its group, the `root` of everything, and its `proof`.

    `columns` go into the leaf, in this order. Leaves are ordered by id within their group and groups
    by their text in UTF-8, a null group first. Rows without an id come after the others, and rows
    with an equal id in the order of their leaves, so the roots never depend on the order of the
    input; equal rows are leaves of their own. A null field differs from an empty one. An empty table
    gives no rows. `keep` names columns to carry along, by default the id; `docs` may have any others.
    """
    kept = keep or {id_col: F.col(f"`{id_col}`")}
    group = F.col(f"`{group_col}`").cast("string")
    # "0" for a null group sorts before "1" with any text.
    tree = F.coalesce(F.concat(F.lit("1"), group), F.lit("0")).alias("tree")
    carried = F.struct(F.col(f"`{id_col}`").alias("id"), F.struct(*(c.alias(n) for n, c in kept.items())).alias("kept"))
    leaf = row_digest(*(F.col(f"`{c}`") for c in columns)).alias("digest")
    leaves = cut_lineage(docs.select(tree, leaf, carried.alias("row")), "merkle-leaves")
    buckets = _grow(_leaves(leaves, [F.col("tree"), F.col("row.id").asc_nulls_last(), F.col("digest")]))

    groups = _tops(buckets).select(F.lit("").alias("tree"), F.col("top").alias("digest"), F.col("tree").alias("row"))
    of_groups = _grow(_leaves(groups, [F.col("row")]))
    top = _tops(of_groups).select("tree", F.lit("").alias("subroot"), F.col("top").alias("root"), F.array().cast(_PROOF).alias("path"))
    roots = _attach(of_groups, top).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("path"))
    return _attach(buckets, cut_lineage(roots, "merkle-roots")).select("row.kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, level by level and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a proof: the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, x: digest(x["before"], node, x["after"]))
