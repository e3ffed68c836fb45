"""Documents that share most of their word n-grams, found by blocked sparse matrix products.

Two documents link when their sets of n-word shingles have a Jaccard similarity of at least the
threshold. The work is arranged so that only documents which can link ever meet:

1. Documents with equal shingle sets form one class, and one of each class goes on.
2. Each class is listed under the first shingles of its set, rarest first. The list is so long
   that two sets which link must share one of them, whatever the order of the shingles.
3. Classes under a shared shingle join the group of the smallest of them, unless too little of their
   sets is left from that shingle on. Large groups are cut into blocks, and each pair of blocks is
   worked on by itself.
4. A block multiplies its document by n-gram incidence matrix with its transpose, which gives every
   overlap, and drops pairs below the bound that their sizes set. It does so first with the listed
   shingles alone, which shows most pairs to be too different, then with the whole sets of the
   documents that are left. It returns one link for each document rather than all pairs.
5. Links become components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.llm.components import connected_components
from clubops.llm.words import distinct, pieces, shingles, word_hashes
from clubops.session import cut_lineage

#: Shingles known to be frequent, which only settle the order in which shingles are listed.
FREQUENT = 500_000
#: Shingles a task holds while it looks for frequent ones.
HELD = 1_000_000
#: A listed shingle has the logarithm of its count, if it is known to be frequent, from this bit on.
RANK_SHIFT = 57
#: From this logarithm on, the documents under a shingle may be too many for one task.
COMMON = 10
#: Documents of a block; a task multiplies two blocks.
BLOCK = 1024
#: Bits of the map of documents that share a shingle; as a power of two.
MAP_BITS = 23
#: Up to so many documents with an n-gram, their pairs are counted one by one.
FEW = 16


def jaccard_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Return (id, n_shingles, component_id) for every row of `docs`.

    A-Z count as a-z, and words end at ASCII white space. A text with fewer than `words` words is
    one shingle; a text that is null or has no word has none, and links with nothing. Documents
    link from `percent` percent similarity on. `component_id` is the smallest id that links reach,
    the document's own included. Rows without an id keep their count, get no component and link
    nothing. Rows that repeat an id are each judged by their own text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = spark.sparkContext.broadcast(_frequent(texts, words))
    listed = cut_lineage(
        texts.mapInArrow(
            _lister(order, words, percent), "id long, n long, digest binary, grams array<long>"
        ),
        "shingle-lists",
    )
    named = listed.where("id IS NOT NULL AND n > 0")
    classes = named.groupBy("digest", "n").agg(
        F.min("id").alias("node"), F.min_by("grams", "id").alias("grams")
    )
    classes = cut_lineage(classes, "classes")
    # Only the classes need the listed shingles from here on.
    listed = cut_lineage(listed.drop("grams"), "shingle-counts", replaces=[listed])
    links = _links(texts, classes, _groups(classes, percent), words, percent)
    linked = connected_components(links)
    of_class = (
        classes.select("digest", "node")
        .join(linked, "node", "left")
        .select("digest", F.coalesce("component", "node").alias("class_component"))
    )
    found = listed.select("id", "n", "digest").join(of_class, "digest", "left")
    return found.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("class_component", "id")).alias("component_id"),
    )


def _sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    for part in pieces(texts):
        found = shingles(word_hashes(texts[part]), words)
        for start, end in zip(found.bounds[:-1], found.bounds[1:], strict=True):
            yield distinct(found.hashes[start:end])


def repeated(sets: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingles that several sets have, with their number, of about HELD shingles at a time."""

    def found() -> tuple[np.ndarray, np.ndarray]:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 1
        return grams[often], counts[often]

    held, size = [], 0
    for grams in sets:
        held.append(grams)
        size += len(grams)
        if size >= HELD:
            yield found()
            held, size = [], 0
    if held:
        yield found()


def _frequent(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in ascending order of hash, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = (grams for batch in batches for grams in _sets(batch.column(0).to_pylist(), words))
        for grams, counts in repeated(sets):
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "copies"])

    counted = (
        texts.select("text")
        .mapInArrow(count, "gram long, copies long")
        .groupBy("gram")
        .agg(F.sum("copies").alias("copies"))
        .orderBy(F.desc("copies"), "gram")
        .limit(FREQUENT)
        .toArrow()
    )
    grams = counted["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], counted["copies"].to_numpy()[order]


def _lister(order, words: int, percent: int) -> Callable:
    """For each text: the size and digest of its shingle set, and the shingles to list it under.

    A listed shingle is a number that rises with how frequent it is, then with its hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, copies = order.value
        for batch in batches:
            sizes, digests, listed = [], [], []
            for grams in _sets(batch.column(1).to_pylist(), words):
                n = len(grams)
                sizes.append(n)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                own = (grams >> np.uint64(7)).view(np.int64)
                if n and len(frequent):
                    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
                    rank = np.where(frequent[at] == grams, np.log2(copies[at]), 0)
                    own = np.sort(own | (rank.astype(np.int64) << RANK_SHIFT))
                # A set that links has at least `percent` of these shingles: one is in the rest.
                listed.append(own[: n - -(-percent * n // 100) + 1] if n else own)
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in listed]))).astype(np.int32)
            grams = pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(np.concatenate([*listed, np.zeros(0, np.int64)]))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), grams],
                ["id", "n", "digest", "grams"],
            )

    return run


def _groups(classes: DataFrame, percent: int = 0) -> DataFrame:
    """(hub, node): the smallest class under every shared shingle, with those that may link there.

    Without their `n`, the lists count as whole sets.
    """
    n = F.col("n").cast("int") if "n" in classes.columns else F.size("grams")
    postings = classes.select("node", n.alias("n"), F.posexplode("grams").alias("place", "gram"))
    # Shingles of the set from this one on.
    postings = postings.select("node", "gram", "n", (F.col("n") - F.col("place")).alias("rest"))
    common = F.shiftright("gram", RANK_SHIFT) >= COMMON
    # Dealt by shingle once, for counting as well as for the join that follows.
    rare = _under_shared(postings.where(~common).repartition("gram"), percent)
    # Counted before the shuffle and joined back, so that a very common shingle can be split.
    found = rare.union(_under_shared(postings.where(common), percent))
    return cut_lineage(found.distinct(), "groups")


def _under_shared(postings: DataFrame, percent: int) -> DataFrame:
    """(hub, node) for the classes that may link with another under the same shingle.

    The first shingle that two sets share bounds their overlap by what is left of either from there
    on. Where that is too little for a link, the two need not meet: under their first shared
    shingle, sets that link have enough left.
    """
    shared = postings.groupBy("gram").agg(
        F.min("node").alias("hub"),
        F.max("node").alias("last"),
        F.count("*").alias("classes"),
        F.min("n").alias("least"),
        F.max("n").alias("most"),
        F.min("rest").alias("least_rest"),
        F.max("rest").alias("most_rest"),
    )
    two = F.col("classes") == 2
    overlap = F.when(two, F.col("least_rest")).otherwise(F.least("rest", "most_rest")).cast("long")
    sizes = F.col("least").cast("long") + F.when(two, F.col("most")).otherwise(F.col("n"))
    found = postings.join(shared.where("hub < last"), "gram")
    return found.where(100 * overlap >= percent * (sizes - overlap)).select("hub", "node")


def likely(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows of `texts` whose id may be among `nodes`, so that the others need not be shuffled.

    The ids are marked in a map of 2 ** MAP_BITS bits, which is all that is broadcast. With very
    many nodes more rows pass, never fewer; an exact join follows.
    """
    place = lambda column: F.shiftrightunsigned(F.xxhash64(column), 64 - MAP_BITS)
    mark = F.expr("shiftleft(1L, cast(place & 63 AS int))")
    marks = (
        nodes.select(place("node").alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(mark).alias("marks"))
    )
    placed = texts.withColumn("place", place("id")).withColumn("word", F.shiftright("place", 6))
    near = placed.join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(mark) != 0)
    return near.select(*texts.columns)


def in_blocks(
    groups: DataFrame, rows: DataFrame, kind: type, work: Callable, schema: str
) -> DataFrame:
    """Call `work(hub, nodes, sizes, grams)` for each pair of blocks of each group.

    `rows` has (node, n, grams), the grams as packed numbers of a kind.
    """
    cuts = groups.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        groups.join(cuts, "hub")
        .select("hub", "node", "blocks", own.alias("own"), other.alias("other"))
        .where("blocks = 1 OR own != other")
        .select(
            "hub", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
        )
    )
    keys = ["hub", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, keys):
            grams = [np.frombuffer(x, dtype=kind) for x in block.column("grams").to_pylist()]
            nodes, sizes = (block.column(c).to_numpy() for c in ("node", "n"))
            yield from work(block.column("hub")[0].as_py(), nodes, sizes, grams).to_batches()

    return (
        dealt.join(rows, "node")
        .select(*keys, "node", "n", "grams")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(run, schema)
    )


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys, also where they go on in the next batch."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(table)], strict=True):
            if start == end:
                continue
            if held and tuple(values[:, start]) != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = tuple(values[:, start])
    if held:
        yield pa.concat_tables(held)


def _links(
    texts: DataFrame, classes: DataFrame, groups: DataFrame, words: int, percent: int
) -> DataFrame:
    """(a, b): links that connect all documents of a group which similarity connects."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_sets(batch.column(1).to_pylist(), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, found)), pa.array(x.tobytes() for x in found)],
                ["node", "n", "grams"],
            )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Half of each number is enough to tell that documents are different.
            found = [
                (x.values.to_numpy() >> 32).astype(np.int32).tobytes() for x in batch.column(2)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.binary())], ["node", "n", "grams"]
            )

    def near(hub: int, nodes: np.ndarray, sizes: np.ndarray, grams: list[np.ndarray]) -> pa.Table:
        left = nodes[may_link(sizes, grams, percent)]
        return pa.table({"hub": np.full(len(left), hub), "node": left})

    def link(_: int, nodes: np.ndarray, sizes: np.ndarray, grams: list[np.ndarray]) -> pa.Table:
        a, b = spanning_links(nodes, grams, percent)
        return pa.table({"a": a, "b": b})

    schema = "node long, n long, grams binary"
    grouped = likely(classes.select(F.col("node").alias("id"), "n", "grams"), groups.select("node"))
    listed = grouped.mapInArrow(packed, schema)
    near_groups = in_blocks(groups, listed, np.int32, near, "hub long, node long").distinct()
    groups = cut_lineage(near_groups, "near-groups", replaces=[groups])
    nodes = groups.select("node").distinct()
    wanted = likely(texts, nodes).join(nodes, F.col("id") == F.col("node"), "left_semi")
    return in_blocks(groups, wanted.mapInArrow(sets, schema), np.int64, link, "a long, b long")


def may_link(sizes: np.ndarray, listed: list[np.ndarray], percent: int) -> np.ndarray:
    """Which documents can link with another of the block, judged by their listed shingles.

    Below the end of the shorter of two lists, both are complete. So what two sets share is at most
    what their lists share and all that one of them has left after that point.
    """
    last = np.array([x[-1] for x in listed])
    known = np.stack([np.searchsorted(x, last) for x in listed])
    left = sizes[:, None] - known
    most = overlaps(listed) + np.minimum(left, left.T)
    can = 100 * most >= percent * (sizes[:, None] + sizes[None, :] - most)
    np.fill_diagonal(can, False)
    return can.any(axis=1)


def spanning_links(
    nodes: np.ndarray, rows: list[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each document to the first of those that it is connected with in this block."""
    overlap = overlaps(rows)
    n = np.array([len(x) for x in rows], dtype=np.int64)
    linked = 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
    label, before = np.arange(len(rows)), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[None, :], len(rows)).min(axis=1, initial=len(rows))
        label = np.minimum(label, before)
        label = label[label]
    moved = label != np.arange(len(rows))
    return nodes[moved], nodes[label[moved]]


def overlaps(rows: list[np.ndarray]) -> np.ndarray:
    """The product of the rows' incidence matrix with its transpose: n-grams that rows share."""
    size = len(rows)
    owner = np.repeat(np.arange(size), [len(x) for x in rows])
    grams = np.concatenate(rows)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    first = np.flatnonzero(np.concatenate((grams[:1] == grams[:1], grams[1:] != grams[:-1])))
    counts = np.diff(np.append(first, len(grams)))
    column = np.repeat(np.arange(len(first)), counts)
    total = np.diag(np.bincount(owner, minlength=size)).astype(np.int64)
    few = (counts > 1) & (counts <= FEW)
    col, row = column[few[column]], owner[few[column]]
    for step in range(1, FEW):
        same = col[step:] == col[:-step]
        if not same.any():
            break
        pairs = row[:-step][same] * size + row[step:][same]
        found = np.bincount(pairs, minlength=size * size).reshape(size, size)
        total += found + found.T
    many = np.flatnonzero(counts > FEW)
    for start in range(0, len(many), BLOCK):
        block = many[start : start + BLOCK]
        inside = np.isin(column, block)
        dense = np.zeros((size, len(block)), dtype=np.float32)
        dense[owner[inside], np.searchsorted(block, column[inside])] = 1
        product = dense @ dense.T
        np.fill_diagonal(product, 0)
        total += product.astype(np.int64)
    return total

