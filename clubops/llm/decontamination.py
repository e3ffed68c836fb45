"""Find documents that contain benchmark items, also with some characters changed.

An item and a copy of it with few edits must share many q-grams that lie at nearly the same distance
from each other (the q-gram lemma). So for each document and item the shared q-grams are counted in
overlapping bands of diagonals, bands that reach the bound of the edit budget are retained, and a
banded alignment of the retained regions gives the exact number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.llm.words import MARKS, pieces

#: Bytes of a q-gram, which is read as one number.
Q = 8
FILTER_BITS = 22


def plain(text: str | None) -> bytes:
    """Small letters, with one space for each run of ASCII marks and white space."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    mark = MARKS[data]
    data = np.where(mark, np.uint8(0x20), data + (data - np.uint8(0x41) < 26) * np.uint8(32))
    return data[~mark | np.concatenate((~mark[:1], ~mark[:-1]))].tobytes().strip()


def grams(data: bytes) -> np.ndarray:
    """The q-gram that begins at each byte."""
    out = np.zeros(max(len(data) - Q + 1, 0), dtype=np.uint64)
    for k in range(min(Q, len(out))):
        own = out[k::Q]
        own[:] = np.frombuffer(data, dtype="<u8", offset=k, count=len(own))
    return out


def _slot(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


@dataclass
class Items:
    """Benchmark items by their q-grams."""

    ids: list
    texts: list[bytes]
    budget: np.ndarray  # edits that each item allows

    def __post_init__(self):
        own = [grams(t) for t in self.texts]
        gram = np.concatenate([*own, np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(own)), [len(g) for g in own])
        place = np.concatenate([*[np.arange(len(g)) for g in own], np.zeros(0, np.int64)]).astype(int)
        order = np.argsort(gram, kind="stable")
        self.item, self.place = item[order], place[order]
        self.gram, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.seen[_slot(self.gram)] = True
        self.size = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.least = self.size - Q + 1 - Q * self.budget

    def regions(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and first diagonal of every band with enough shared q-grams."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.gram):
            return none, none, none
        gap = b"\0" * Q
        starts = np.cumsum([0, *[len(t) + Q for t in texts]])
        found = grams(gap.join(texts) + gap)
        at = np.flatnonzero(self.seen[_slot(found)])
        known = np.minimum(np.searchsorted(self.gram, found[at]), len(self.gram) - 1)
        right = self.gram[known] == found[at]
        at, known = at[right], known[right]
        count = self.count[known]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        entry = np.repeat(self.first[known], count) + offset
        at, item = np.repeat(at, count), self.item[entry]
        diagonal = at - self.place[entry]
        text = np.searchsorted(starts, at, side="right") - 1
        # A copy's diagonals spread by at most the budget, so one of two overlapping bands has all.
        width = self.budget[item] + 1
        low = (diagonal - starts[text] + self.size[item]) // width
        bits = int(low.max(initial=0) + 1).bit_length()
        key = ((text * len(self.size) + item) << bits) + low
        key, hits = np.unique(np.concatenate((key, key + 1)), return_counts=True)
        band = (key & ((1 << bits) - 1)) - 1
        text, item = np.divmod(key >> bits, len(self.size))
        enough = hits >= self.least[item]
        text, item, band = text[enough], item[enough], band[enough]
        return text, item, band * (self.budget[item] + 1) - self.size[item]


def align(items: list[bytes], texts: list[bytes], first: np.ndarray, width: int) -> np.ndarray:
    """Least edits that turn each item into a part of its text, over `width` diagonals from `first`."""
    size = np.array([len(x) for x in items])
    padded = np.zeros((len(items), size.max()), dtype=np.int16)
    window = np.full((len(items), size.max() + width), -1, dtype=np.int16)
    for row, (item, text, start) in enumerate(zip(items, texts, first.tolist(), strict=True)):
        padded[row, : len(item)] = np.frombuffer(item, dtype=np.uint8)
        part = text[max(start, 0) : max(start + window.shape[1], 0)]
        window[row, max(-start, 0) : max(-start, 0) + len(part)] = np.frombuffer(part, dtype=np.uint8)[: window.shape[1] - max(-start, 0)]
    steps = np.arange(width, dtype=np.int32)
    cost = np.zeros((len(items), width), dtype=np.int32)
    best = np.zeros(len(items), dtype=np.int32)
    for i in range(size.max()):
        new = cost + (window[:, i : i + width] != padded[:, i : i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        done = size == i + 1
        best[done] = cost[done].min(axis=1)
    return best


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    percent: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(id, item id, edits) for every row of `docs` that contains an item of `benchmark`.

    Case, marks and white space do not count. An item is found if at most `percent` percent of its
    bytes are edited; items of under 20 bytes allow fewer edits or none, and items of under eight
    bytes or without text are never found. Documents without text contain nothing. Repeated rows
    and rows without an id are reported like any other. The benchmark is sent to every executor,
    so it must be of a size for that: at most `10 ** 8` bytes of text.
    """
    held = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    if held > 10**8:
        raise ValueError("the benchmark is too large to send to every executor; search it in parts")
    rows = [(r[0], plain(r[1])) for r in benchmark.select(item_id, item_text).distinct().collect()]
    rows = [r for r in rows if len(r[1]) >= Q]
    size = np.array([len(t) for _, t in rows], dtype=np.int64)
    budget = np.minimum(size * percent // 100, (size - Q) // Q)
    items = docs.sparkSession.sparkContext.broadcast(Items([i for i, _ in rows], [t for _, t in rows], budget))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = items.value
        for batch in batches:
            texts = batch["text"].tolist()
            for part in pieces(texts):
                clean = [plain(t) for t in texts[part]]
                text, item, first = known.regions(clean)
                found: dict[tuple[int, int], int] = {}
                for start in range(0, len(text), 256):
                    some = slice(start, start + 256)
                    spread = known.budget[item[some]]
                    edits = align(
                        [known.texts[i] for i in item[some]],
                        [clean[t] for t in text[some]],
                        first[some] - spread,
                        int(4 * spread.max() + 3),
                    )
                    for t, i, e in zip(text[some].tolist(), item[some].tolist(), edits.tolist(), strict=True):
                        if e <= known.budget[i]:
                            found[t, i] = min(e, found.get((t, i), e))
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[[part.start + t for t, _ in found]].to_numpy(),
                        "item": pd.Series([known.ids[i] for _, i in found], dtype=object),
                        "edits": np.array([*found.values()], dtype=np.int64),
                    }
                )

    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInPandas(run, f"id {kinds[0]}, item {kinds[1]}, edits long")
    return found.toDF(id_col, item_id, "edits")
