"""Remove lines that repeat across documents, also when a few words differ.

Lines are compared by their character shingles: runs of eight characters, one from each character
of the line, so that every part of a line counts. MinHash bands find lines that may be alike, the
exact Jaccard similarity of their shingles decides, and connected lines form a group of which only
the first line stays. Spark deals out and joins the lines; numpy hashes the shingles of a batch.

All lines of a band are compared, unless others connect them already: first with the smallest, then
those that are still apart in blocks, so that no table of all their pairs is made. A band with very
many lines apart is split before: its lines get new bands of more hashes, and so many of them that
as few pairs are lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.llm.components import connected_components
from clubops.llm.ngram_jaccard import in_blocks, likely, spanning_links
from clubops.llm.words import BASE, MASK, distinct, mix, pieces
from clubops.session import cut_lineage

#: Characters of a shingle. A shorter line is one shingle.
LENGTH = 8
#: Smallest hashes that are taken in one turn.
HASHES = 48
#: Hashes computed for a shingle. Each gives HASHES / FAMILIES orders of the shingles, by how near the
#: hash comes to different numbers, at the price of an exclusive or instead of another hash.
FAMILIES = 6
#: (hashes of a band, turns): 12 bands of 4 hashes, then 48 bands of 8 for lines of crowded bands.
#: Each finds 99 % of the pairs with a similarity of 0.75, and more of those above.
LEVELS = ((4, 1), (8, 8))
#: Lines of a band from which on it is split.
CROWD = 1024


def _let(value: Column, use) -> Column:
    """`use(value)` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _hashes(lines: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines, and the bounds of each line's among them."""
    # What follows a line keeps a shingle that begins in it from reaching the next one.
    end = "\n" * (LENGTH - 1)
    text = end.join([*(x or "" for x in lines), "\n"])
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    size = 1
    while size < LENGTH:
        h = h[:-size] * np.uint64(pow(BASE, size, MASK + 1)) + h[size:]
        size *= 2
    lengths = np.fromiter((len(x or "") for x in lines), dtype=np.int64, count=len(lines))
    starts = np.cumsum(lengths + len(end)) - lengths - len(end)
    number = np.maximum(lengths - (LENGTH - 1), 1)
    bounds = np.concatenate(([0], np.cumsum(number)))
    return mix(h[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], number)]), bounds


def _shingles(line: Column) -> Column:
    """The set of a line's shingles, as all comparisons see it."""

    def run(lines: pa.Array) -> pa.Array:
        h, bounds = _hashes(lines.to_pylist())
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(h.view(np.int64)))

    return F.array_distinct(F.arrow_udf(run, "array<long>")(F.lower(line)))


def _spread(i: int) -> int:
    """The i-th of a sequence of numbers that lie evenly among the 32-bit ones."""
    return (i + 1) * 0x9E3779B9 % 2**32


def _smallest(h: np.ndarray, starts: np.ndarray, turn: int) -> list[np.ndarray]:
    """HASHES smallest hashes of the shingles of each line; every turn has its own."""
    h = mix(h + np.uint64(turn)) if turn else h
    # Odd factors; the upper half of a product depends on all bits of a hash.
    factors = [np.uint64(pow(BASE, 2 * i + 1, MASK + 1)) for i in range(FAMILIES)]
    families = [(h * factor >> np.uint64(32)).astype(np.uint32) for factor in factors]
    return [np.minimum.reduceat(families[i % FAMILIES] ^ np.uint32(_spread(i)), starts) for i in range(HASHES)]


def _bands(lines: DataFrame, rows: int, turns: int) -> DataFrame:
    """(key, bands): a number for each band; lines with equal shingles agree in all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in pieces(texts):
                h, bounds = _hashes(texts[part])
                bands = []
                for turn in range(turns):
                    smallest = _smallest(h, bounds[:-1], turn)
                    for first in range(0, HASHES, rows):
                        band = np.full(len(bounds) - 1, turn * HASHES + first, dtype=np.uint64)
                        for values in smallest[first : first + rows]:
                            band = mix(band * np.uint64(BASE) + values)
                        bands.append(band.view(np.int64))
                keys = batch.column(0).slice(part.start, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, bands)], ["key", *names])

    names = [f"b{i}" for i in range(turns * HASHES // rows)]
    found = lines.select("key", F.lower("line")).mapInArrow(run, ", ".join(f"{c} long" for c in ["key", *names]))
    # Equal lines have equal bands.
    found = found.groupBy("key").agg(*(F.min(c).alias(c) for c in names))
    return found.select("key", F.array(*names).alias("bands"))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Lines with a word, each with its document, its place and a hash of its text."""
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("copy"),
        F.posexplode(F.split(text_col, "\n", -1)).alias("place", "line"),
    )
    return rows.where(F.ltrim("line", F.lit(" \t\n\x0b\f\r")) != "").withColumn("key", F.xxhash64("line"))


def _texts(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, line): the line of each of the `keys`."""
    near = likely(lines.select(F.col("key").alias("id"), "line"), keys.withColumnRenamed("key", "node"))
    return near.withColumnRenamed("id", "key").dropDuplicates(["key"]).join(keys, "key", "left_semi")


def _overlaps(lines: Sequence[str], others: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of a line and another: how many shingles both have, and how many either has."""
    bits = np.uint64(len(lines).bit_length())
    rest = np.uint64(64) - bits

    def sets(h: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pair = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(bounds))
        return distinct(pair << rest | h >> bits)

    def number(h: np.ndarray) -> np.ndarray:
        return np.bincount((h >> rest).astype(np.int64), minlength=len(lines))

    both = np.sort(np.concatenate((sets(*_hashes(lines)), sets(*_hashes(others)))))
    shared = number(both[1:][both[1:] == both[:-1]])
    return shared, number(both) - shared


def _alike(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of hashes whose lines are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, others = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for part in pieces([x + y for x, y in zip(lines, others, strict=True)]):
                shared, either = _overlaps(lines[part], others[part])
                found = batch.select([0, 1]).slice(part.start, len(shared))
                yield found.filter(pa.array(100 * shared >= percent * either))

    texts = texts.select("key", F.lower("line"))
    both = pairs.distinct().join(texts.toDF("a", "line"), "a").join(texts.toDF("b", "other"), "b")
    return cut_lineage(both.select("a", "b", "line", "other").mapInArrow(run, "a long, b long"), "line-links")


def _alike_in_bands(texts: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """(a, b): links that connect all lines of a band, given as (band, key), which similarity connects."""

    def link(_: int, keys: np.ndarray, __: np.ndarray, lines: list[np.ndarray]) -> pa.Table:
        h, bounds = _hashes([x.tobytes().decode("utf-8", "replace") for x in lines])
        sets = [distinct(h[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
        a, b = spanning_links(keys, sets, percent)
        return pa.table({"a": a, "b": b})

    line = F.lower("line")
    rows = texts.select(F.col("key").alias("node"), F.length(line).cast("long").alias("n"), line.cast("binary").alias("grams"))
    found = in_blocks(bands.toDF("hub", "node"), rows, np.uint8, link, "a long, b long")
    return cut_lineage(found, "line-links")


def _groups(lines: DataFrame, percent: int) -> DataFrame:
    """(node, component): the hash of each line that is like another, and the smallest of its group.

    The lines of a band are compared with its smallest, which connects most of them, and then those
    that are still in different groups with each other. Bands too crowded for that are split; what
    the last bands leave is compared whatever its size.
    """
    banded, texts, links = lines, None, None
    for rows, turns in LEVELS:
        bands = cut_lineage(_bands(banded, rows, turns), "line-bands")
        # Dealt by band once, for finding the smallest line as well as for the join that follows.
        postings = bands.select("key", F.explode("bands").alias("band")).repartition("band")
        shared = postings.groupBy("band").agg(F.min("key").alias("hub"), F.max("key").alias("last"))
        shared = shared.where("hub < last").drop("last")
        members = cut_lineage(postings.join(shared.hint("shuffle_hash"), "band"), "line-members", replaces=[bands])
        if texts is None:
            texts = cut_lineage(_texts(lines, members.select("key").distinct()), "line-texts")
        found = _alike(texts, members.where("hub != key").select(F.col("hub").alias("a"), F.col("key").alias("b")), percent)
        groups = connected_components(found if links is None else links.union(found))
        links = groups.toDF("a", "b")
        grouped = members.join(groups.withColumnRenamed("node", "key"), "key", "left")
        # The smallest line has been compared with all others.
        rest = grouped.where("hub != key").select("band", "key", F.coalesce("component", "key").alias("group"))
        apart = rest.groupBy("band").agg(
            F.min("group").alias("first"), F.max("group").alias("last"), F.count("*").alias("size"), F.bit_xor("key").alias("lines")
        )
        # Of bands with the same lines, one is enough.
        apart = apart.where("first < last").groupBy("lines", "size").agg(F.min("band").alias("band"))
        rest = cut_lineage(rest.join(apart, "band").select("band", "key", "size"), "line-rest", replaces=[members])
        if rest.isEmpty():
            return groups
        crowded = F.col("size") >= CROWD if (rows, turns) != LEVELS[-1] else F.lit(False)
        links = links.union(_alike_in_bands(texts, rest.where(~crowded).select("band", "key"), percent))
        split = rest.where(crowded).select("key").distinct()
        if split.isEmpty():
            break
        banded = texts.join(split, "key", "left_semi")
    return connected_components(links)


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75
) -> DataFrame:
    """`docs` without repeated lines, and with `lines_removed`, the number of lines taken out.

    Of each group of equal or similar lines, the one in the document with the smallest id stays, and
    there the first. Lines without a word always stay, and so do all rows, even if no line is left.
    A null text stays null. Rows without an id come last; rows with equal id and text stay equal.
    """
    lines = _lines(docs, id_col, text_col)
    # Places compare as (rows without id last, id, text, line).
    at = F.struct(F.col("id").isNull().alias("last"), "id", "copy", "place")
    placed = cut_lineage(lines.select("key", at.alias("at")), "lines")
    groups = _groups(lines, percent)
    first = placed.groupBy("key").agg(F.min("at").alias("first"), F.max("at").alias("final"))
    grouped = first.join(groups.withColumnRenamed("node", "key"), "key", "left")
    grouped = grouped.where("component IS NOT NULL OR first != final")
    group = F.coalesce("component", "key").alias("group")
    grouped = cut_lineage(grouped.select("key", group, "first"), "line-groups")
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"))
    repeated = grouped.select("key", "group").join(kept, "group").select("key", "kept")
    removed = (
        placed.join(repeated, "key")
        .where("at != kept")
        .groupBy(F.col("at.id").alias("id"), F.col("at.copy").alias("copy"))
        .agg(F.collect_set("at.place").alias("places"))
    )
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col(f"doc.`{id_col}`").eqNullSafe(F.col("id")) & (F.xxhash64(f"doc.`{text_col}`") == F.col("copy"))
    found = rows.join(removed, same, "left")
    parts = F.split(f"doc.`{text_col}`", "\n", -1)
    left = lambda x: F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("places"))
    text = _let(parts, lambda x: F.array_join(F.transform(left(x), lambda i: F.get(x, i)), "\n"))
    columns = [
        F.when(F.col("places").isNull(), F.col(f"doc.`{c}`")).otherwise(text).alias(c)
        if c == text_col
        else F.col(f"doc.`{c}`").alias(c)
        for c in docs.columns
    ]
    number = F.coalesce(F.size("places"), F.lit(0))
    return found.select(*columns, F.when(F.col("places").isNull(), 0).otherwise(number).alias("lines_removed"))
