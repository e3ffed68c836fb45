"""Phrases whose words occur together more often than their parts would make one expect.

Only frequent phrases can be collocations, and every part of a frequent phrase is frequent. So the
texts are read three times: for the frequent words, then for pairs of these, then for all phrases
made of frequent pairs, which are counted exactly. What is frequent is handed on as a bit map of
hashes with a bounded size. A hash that happens to be set lets a phrase through to the exact count,
where it drops out, so the map's size affects the work and never the result.

The counted phrases are then kept in two orders: by how they begin and by how they end. Merging each
cut of a candidate with the first stream gives the count of its left part, with the second that of
its right part, and the longest run of each stream tells whether a longer phrase explains it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.functions.rank import global_rank
from clubops.llm.words import BASE, mix, pieces, word_hashes
from clubops.session import cut_lineage

#: Marks and line ends that no phrase goes across.
BREAKS = re.compile("[.,;:!?\n-\r]+")
#: Stands for them among the words; no word contains it.
BREAK = "."
#: Characters that are counted together before anything is shuffled.
CHUNK = 500_000
#: A bit map has sixteen bits for each frequent phrase, and at most this many (32 MB).
MOST_BITS = 1 << 28
WIDE = "decimal(38,0)"


def _runs(hashes: np.ndarray, size: int, seed: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Where a run of `size` words without a break begins, and the runs' hashes."""
    number = max(len(hashes) - size + 1, 0)
    broken = np.concatenate(([0], np.cumsum(hashes == word_hashes([BREAK]).hashes[0])))
    at = np.flatnonzero(broken[size : size + number] == broken[:number])
    out = np.full(len(at), seed, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + hashes[at + k]
    return at, mix(out)


class Known:
    """A bit map of hashes."""

    def __init__(self, bits: int, parts: list[tuple[int, bytes]]):
        self.bits = bits
        self.map = np.zeros(bits // 8, dtype=np.uint8)
        for bucket, part in parts:
            part = np.frombuffer(part, dtype=np.uint8)[: len(self.map)]
            self.map[(bucket - 1) * 4096 :][: len(part)] = part

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.uint64(self.bits - 1)
        return (self.map[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _known(frequent: DataFrame) -> Known:
    """The bit map of a table of hashes; each bucket of 32,768 bits is put together where it is found."""
    bits = 1 << 15
    while bits < min(16 * frequent.count(), MOST_BITS):
        bits *= 2
    # Spark numbers bits from 1.
    bit = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)))
    return Known(bits, [(row[0], bytes(row[1])) for row in parts.collect()])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, str, np.ndarray]]:
    """(language, its hash, text, word hashes) of texts that are counted together."""
    for batch in batches:
        groups = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            if text:
                groups.setdefault(lang, []).append(text)
        for lang, texts in groups.items():
            seed = word_hashes([f"{lang}\n"]).hashes
            seed = seed[0] if len(seed) else np.uint64(0)
            for part in pieces(texts, CHUNK):
                text = BREAKS.sub(f" {BREAK} ", f" {BREAK} ".join(texts[part]))
                yield lang, seed, text, word_hashes([text]).hashes


def _hash_counts(size: int, words: Known | None) -> Callable:
    """Counts of the hashes of all runs of `size` words that are all in `words`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, seed, _, hashes in _chunks(batches):
            at, runs = _runs(hashes, size, seed)
            if words:
                one, singles = _runs(hashes, 1, seed)
                good = np.zeros(len(hashes), dtype=bool)
                good[one] = words.has(singles)
                runs = runs[np.all([good[at + k] for k in range(size)], axis=0)]
            found, number = np.unique(runs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(number)], ["hash", "n"])

    return count


def _phrase_counts(longest: int, words: Known, pairs: Known) -> Callable:
    """Counts of all phrases of known words and pairs; the empty phrase counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, seed, text, hashes in _chunks(batches):
            spelled = text.encode("utf-8", "surrogatepass").lower().split()
            one, singles = _runs(hashes, 1, seed)
            phrases, numbers = [b""], [len(one)]
            paired = np.zeros(len(hashes), dtype=bool)
            two, doubles = _runs(hashes, 2, seed)
            paired[two] = pairs.has(doubles)
            for size in range(1, longest + 1):
                at, runs = (one, singles) if size == 1 else _runs(hashes, size, seed)
                good = words.has(singles) if size == 1 else np.all([paired[at + k] for k in range(size - 1)], axis=0)
                _, first, number = np.unique(runs[good], return_index=True, return_counts=True)
                phrases += [b" ".join(spelled[i : i + size]) for i in at[good][first].tolist()]
                numbers += number.tolist()
            table = [pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())]
            yield pa.RecordBatch.from_arrays(table, ["lang", "phrase", "n"])

    return count


def _frequent(texts: DataFrame, count: Callable, least: int) -> DataFrame:
    counted = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return cut_lineage(counted.where(F.col("n") >= least).select("hash"), "frequent-phrases")


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 100,
    longest: int = 5,
    most: int | None = 2000,
    explained: int = 100,
) -> DataFrame:
    """The strongest phrases of 2 to `longest` words of each language, best first.

    With n words in a language, a phrase found `a` times whose two parts are found `l` and `r` times
    scores `1000 * a * n / (l * r)`, rounded down, at the cut where this is lowest (the first such
    cut). Only phrases found `least` times count. One that lies in a longer candidate which is found
    at least `explained` percent as often is left out. Each language gives its first `most` phrases
    (all, if None) by score, count and text.

    A-Z count as a-z. Words end at blanks and tabs, phrases at `.,;:!?` and line ends. A null text
    has no words, and a null language is `und`. Repeated rows count each time.
    """
    lang = F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang")
    texts = docs.select(lang, F.col(f"`{text_col}`").alias("text"))
    words = _known(_frequent(texts, _hash_counts(1, None), least))
    pairs = _known(_frequent(texts, _hash_counts(2, words), least))
    found = texts.mapInArrow(_phrase_counts(longest, words, pairs), "lang string, phrase string, n long")
    counted = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
    counted = cut_lineage(counted, "phrase-counts")

    parts = F.when(F.col("phrase") == "", F.array()).otherwise(F.split("phrase", " ")).alias("words")
    spelled = counted.select("lang", "phrase", F.col("n").alias("a"), parts)
    candidates = spelled.where(F.size("words") >= 2)
    size = F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(F.col("words"), 1, F.col("cut")).alias("head"),
        _part(F.col("words"), F.col("cut") + 1, size).alias("tail"),
    )
    by_start = counted.toDF("lang", "head", "l").hint("merge")
    by_end = counted.toDF("lang", "tail", "r").hint("merge")
    total = counted.where("phrase = ''").select("lang", F.col("n").alias("total"))
    merged = cuts.join(by_start, ["lang", "head"]).join(by_end, ["lang", "tail"]).join(total, "lang")
    wide = {c: F.col(c).cast(WIDE) for c in ("a", "l", "r", "total")}
    score = F.expr("(1000 * a * total) div (l * r)").cast("long").alias("score")
    scored = merged.select("lang", "phrase", "cut", *(c.alias(n) for n, c in wide.items())).select("*", score)
    worst = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "total")).alias("cut"))

    longer = candidates.where(size >= 3)
    extended = longer.select("lang", _part(F.col("words"), 1, size - 1).alias("phrase"), "a")
    extended = extended.union(longer.select("lang", _part(F.col("words"), 2, size), "a"))
    extended = extended.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = worst.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < explained * F.col("cut.a"))
    )
    best = alone.select("lang", "phrase", *(F.col(f"cut.{c}").cast("long").alias(c) for c in ("a", "l", "r")), F.col("cut.total").cast("long").alias("n"), "cut.score")
    placed = global_rank(best, [F.col("lang"), F.desc("score"), F.desc("a"), F.col("phrase")], "place")
    first = placed.groupBy("lang").agg(F.min("place").alias("first"))
    ranked = placed.join(first, "lang").withColumn("rank", F.col("place") - F.col("first") + 1)
    ranked = ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    return ranked if most is None else ranked.where(F.col("rank") <= most)
