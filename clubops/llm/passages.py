"""Remove passages that an earlier document has word for word.

Two texts share a passage of `window` words only if they share the run of words in it whose hash is
smallest: its anchor. So every text is cut into segments, each holding all windows with one anchor,
and only segments whose anchor is in several documents go on. Equal segments count as one with the
smallest id. They are dealt to shards by their anchors, and each shard gets a compressed full-text
index of its segments (an FM-index whose last column is kept in a wavelet matrix). All segments are
then read backwards through the index of their shard, word by word: the interval of the index that
matches the last `window` words holds every document with that window, also the first.

An anchor within very many different segments, such as the edge of a passage that a large share of
all documents quote, would overfill a shard. Its segments are cut again, into single windows, of
which equal ones are one segment; what is then left in several documents goes to the index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.llm.words import BASE, mix, pieces, word_hashes
from clubops.session import cut_lineage

#: Words of an anchor.
ANCHOR = 8
#: Different segments from which on those of one anchor are cut into single windows.
CROWD = 4000
#: Words of a shard's index, about.
SHARD = 1_000_000
#: Stands for a missing id, so that rows without one come last.
LAST = (1 << 63) - 1


# ---- cutting texts into segments ---------------------------------------------------------------


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each `width` neighbours is, of equal ones the last."""
    at = np.arange(len(values))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        a, b = at[:-step], at[step:]
        at = np.where(values[b] <= values[a], b, a)
        covered += step
    return at


def _segments(hashes: np.ndarray, window: int, single: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first word, number of windows) of each segment of one text's words."""
    windows = len(hashes) - window + 1
    if windows < 1:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    size = window if single else min(ANCHOR, window)
    runs = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + hashes[k : k + len(runs)]
    runs = mix(runs)
    at = _smallest(runs, window - size + 1)
    start = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return runs[at[start]], start, np.diff(np.append(start, windows))


def _cut(window: int, single: bool) -> Callable:
    """Segments of texts (id, copy, text, ranges of words to look at, or null for all)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, ranges = batch["id"].to_numpy(), batch["copy"].to_numpy(), batch["ranges"].to_pylist()
            texts = batch["text"].to_pylist()
            for part in pieces(texts, 1_000_000):
                words = word_hashes(texts[part], lower=False)
                power = np.multiply.accumulate(np.full(len(words.hashes) + 1, BASE, dtype=np.uint64))
                inverse = np.multiply.accumulate(np.full(len(words.hashes) + 1, pow(BASE, -1, 1 << 64), dtype=np.uint64))
                sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words.hashes * power[:-1], dtype=np.uint64)))
                found = []
                for i in range(len(words.bounds) - 1):
                    low, high = words.bounds[i : i + 2].tolist()
                    row = part.start + i
                    for start, stop in [(0, high - low)] if ranges[row] is None else [(r["start"], r["stop"]) for r in ranges[row]]:
                        anchors, first, number = _segments(words.hashes[low + start : low + stop], window, single)
                        found.append((np.full(len(first), row), anchors, first + start, number, first + start + low))
                if not found:
                    continue
                row, anchor, first, number, at = map(np.concatenate, zip(*found))
                # A hash of the segment's words in their order, wherever it lies.
                content = mix((sums[at + number + (window - 1)] - sums[at]) * inverse[at] + number.astype(np.uint64))
                arrays = [anchor.view(np.int64), content.view(np.int64), ids[row], copies[row], first, number]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["anchor", "content", "id", "copy", "first", "windows"])

    return cut


_SEGMENT = "anchor long, content long, id long, copy long, first long, windows long"


def _several(segments: DataFrame) -> DataFrame:
    """Segments whose anchor is in several documents, each with the number of different ones around it."""
    anchors = segments.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.approx_count_distinct("content").alias("crowd"))
    # Written first, so that Spark can split the join where an anchor is very frequent.
    shared = cut_lineage(anchors.where("low < high").select("anchor", "crowd"), "shared-anchors")
    return segments.join(shared, "anchor")


# ---- the index of a shard ----------------------------------------------------------------------


class Wavelet:
    """Symbols as one packed bit vector per bit, with counts of ones before every 64 of them."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        #: Where each symbol's own places begin after the last level.
        self.base = np.zeros(int(largest) + 1, dtype=np.int64)
        for bit in range(int(largest).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.base = self.rank(np.arange(int(largest) + 1), self.base)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol is among the first `at` ones."""
        base = self.base[symbol]
        for bit, packed, before, zeros in self.levels:
            word, below = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            at = np.where((symbol >> bit) & 1 == 1, zeros + ones, at - ones)
        return at - base


def _sorted_places(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of `text` by what follows them, and whether each begins another run of `window` symbols."""
    size, depth, rank = len(text), 1, text.astype(np.int64)
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -depth)
        order = np.argsort(key)
        changed = np.concatenate(([False], key[order][1:] != key[order][:-1]))
        doubled = np.empty(size, dtype=np.int64)
        doubled[order] = np.cumsum(changed)
        if depth <= window < 2 * depth:
            tail = rank[(order + window - depth) % size]
            new = np.concatenate(([True], (rank[order][1:] != rank[order][:-1]) | (tail[1:] != tail[:-1])))
            return order, new
        depth, rank = 2 * depth, doubled


class Index:
    """An FM-index of segments that finds the smallest id with each window."""

    def __init__(self, segments: list[np.ndarray], ids: np.ndarray, window: int):
        lengths = np.array([len(s) for s in segments])
        words, symbols = np.unique(np.concatenate(segments), return_inverse=True)
        self.window, self.lengths = window, lengths
        self.ends = np.cumsum(lengths + 1) - 1
        # Symbol 0 ends every segment.
        self.text = np.zeros(len(symbols) + len(segments), dtype=np.int64)
        self.text[np.delete(np.arange(len(self.text)), self.ends)] = symbols + 1
        order, new = _sorted_places(self.text, window)
        self.wavelet = Wavelet(self.text[order - 1], len(words))
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(self.text, minlength=len(words) + 1))))
        self.group = np.cumsum(new) - 1
        self.starts = np.append(np.flatnonzero(new), len(order))
        self.first = np.minimum.reduceat(np.repeat(ids, lengths + 1)[order], self.starts[:-1])

    def firsts(self) -> list[np.ndarray]:
        """For each segment the smallest id with each of its windows, found from its end backwards."""
        out = np.zeros(len(self.text), dtype=np.int64)
        lanes = np.argsort(-self.lengths, kind="stable")
        ends, lengths = self.ends[lanes], self.lengths[lanes]
        start, stop = np.zeros(len(lanes), dtype=np.int64), np.full(len(lanes), len(self.text), dtype=np.int64)
        for matched in range(1, int(lengths[0]) + 1):
            active = int(np.searchsorted(-lengths, -matched, side="right"))
            place = ends[:active] - matched
            symbol = self.text[place]
            start = self.smaller[symbol] + self.wavelet.rank(symbol, start[:active])
            stop = self.smaller[symbol] + self.wavelet.rank(symbol, stop[:active])
            if matched >= self.window:
                # Forget the word after the window: all places that begin with the window match.
                group = self.group[start]
                start, stop = self.starts[group], self.starts[group + 1]
                out[place] = self.first[group]
        return [out[e - n : e - self.window + 1] for e, n in zip(self.ends.tolist(), self.lengths.tolist())]


def _search(window: int, shard: int) -> Callable:
    """Stretches of windows of each segment with the first document that has them.

    Segments come sorted, so that equal ones meet and a shard ends only where an anchor does.
    """

    def stretches(keys: list, ids: list, texts: list) -> pa.RecordBatch:
        words = word_hashes(texts, lower=False)
        segments = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        rows = []
        for key, firsts in zip(keys, Index(segments, np.array(ids), window).firsts()):
            cuts = np.flatnonzero(np.concatenate(([True], firsts[1:] != firsts[:-1], [True])))
            rows += [(*key, a, b, int(firsts[a])) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        names = ["anchor", "content", "start", "stop", "earliest"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, texts, held = [], [], [], 0
        for batch in batches:
            for anchor, content, first, text in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "id", "text"))):
                if keys and keys[-1] == (anchor, content):
                    continue
                if held >= shard and anchor != keys[-1][0]:
                    yield stretches(keys, ids, texts)
                    keys, ids, texts, held = [], [], [], 0
                keys.append((anchor, content))
                ids.append(first)
                texts.append(text)
                held += text.count(" ") + 1
        if keys:
            yield stretches(keys, ids, texts)

    return search


def _spell(window: int) -> Callable:
    """The words of segments (anchor, content, first, windows) of each text."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"].to_pylist()):
                words = text.encode("utf-8", "surrogatepass").split()
                wanted = batch["segments"][i].as_py()
                spelled = [b" ".join(words[s["first"] : s["first"] + s["windows"] + window - 1]) for s in wanted]
                columns = [[s[c] for s in wanted] for c in ("anchor", "content")]
                ids = pa.array([batch["id"][i].as_py()] * len(wanted), pa.int64())
                arrays = [*(pa.array(c, pa.int64()) for c in columns), ids, pa.array(spelled, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "content", "id", "text"])

    return spell


# ---- whole documents ---------------------------------------------------------------------------


def _key(id_col: str, text_col: str) -> list[Column]:
    """What tells texts apart: the id, and a hash of the text, as an id can repeat."""
    return [F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(f"`{text_col}`").alias("copy")]


def repeated_words(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 50,
    crowd: int = CROWD,
    shard: int = SHARD,
) -> DataFrame:
    """(id, copy, ranges): words [start, stop) of each text within a window that a smaller id has too.

    `copy` is the text's xxhash64, as an id can repeat. Anchors in at least about `crowd` different
    segments are cut into single windows, and an index holds about `shard` words; neither changes
    the result.
    """
    texts = docs.select(*_key(id_col, text_col), F.col(f"`{text_col}`").alias("text"))
    whole = texts.withColumn("ranges", F.lit(None).cast("array<struct<start:long,stop:long>>"))
    segments = cut_lineage(_several(cut_lineage(whole.mapInArrow(_cut(window, False), _SEGMENT), "segments")), "shared-segments")
    crowded = segments.where(F.col("crowd") >= crowd)
    segments = segments.where(F.col("crowd") < crowd)
    if not crowded.isEmpty():
        place = F.struct(F.col("first").alias("start"), (F.col("first") + F.col("windows") + window - 1).alias("stop"))
        places = crowded.groupBy("id", "copy").agg(F.collect_set(place).alias("ranges"))
        again = texts.join(places, ["id", "copy"])
        segments = segments.unionByName(_several(cut_lineage(again.mapInArrow(_cut(window, True), _SEGMENT), "windows")))
    segments = cut_lineage(segments.drop("crowd"), "segments")

    # One document spells each different segment for its shard.
    first = F.min(F.struct("id", "copy", "first", "windows")).alias("at")
    different = segments.groupBy("anchor", "content").agg(first)
    wanted = different.groupBy("at.id", "at.copy").agg(F.collect_list(F.struct("anchor", "content", "at.first", "at.windows")).alias("segments"))
    spelled = texts.join(wanted, ["id", "copy"]).select("id", "text", "segments")
    spelled = spelled.mapInArrow(_spell(window), "anchor long, content long, id long, text string")
    dealt = spelled.repartition("anchor").sortWithinPartitions("anchor", "content")
    schema = "anchor long, content long, start long, stop long, earliest long"
    found = cut_lineage(dealt.mapInArrow(_search(window, shard), schema), "earliest-windows")

    repeated = segments.join(found, ["anchor", "content"]).where("earliest < id")
    covered = F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop") + window - 1).alias("stop"))
    return repeated.groupBy("id", "copy").agg(F.array_sort(F.collect_set(covered)).alias("ranges"))


def _without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """Each text's words that lie in none of its ranges."""
    rows = []
    for text, repeated in zip(texts, ranges):
        words = [] if text is None else text.encode("utf-8", "surrogatepass").split()
        kept, at = [], 0
        for start, stop in [] if repeated is None else sorted((r["start"], r["stop"]) for r in repeated):
            kept += words[at:start]
            at = max(at, stop)
        kept += words[at:]
        rows.append((None if text is None else b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """`docs` without the words that lie in a window that a document with a smaller id has too.

    Words end at ASCII white space and count as they are written; those left are joined by one blank.
    The columns `n_words` and `n_removed` (replaced if there) count the words before and those taken
    out. All windows are judged on the texts as given. Texts shorter than a window only lose extra
    blanks; a null text stays null, with no words. Rows with an equal id take nothing from each other,
    and rows without an id count as one document after all others. `options` are those of
    `repeated_words`.
    """
    found = repeated_words(docs, id_col, text_col, **options)
    rows = docs.select(F.struct("*").alias("doc"), *_key(id_col, text_col))
    remaining = F.pandas_udf(_without, "text string, n_words long, n_removed long")
    left = rows.join(found, ["id", "copy"], "left").withColumn("left", remaining(F.col(f"doc.`{text_col}`"), "ranges"))
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns}
    columns |= {text_col: F.col("left.text"), "n_words": F.col("left.n_words"), "n_removed": F.col("left.n_removed")}
    return left.select(*(c.alias(name) for name, c in columns.items()))
