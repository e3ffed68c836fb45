"""Text quality by the labels of the most similar labelled texts.

A text is described by how often each run of three kinds of characters occurs (capitals, small
letters, digits, marks and so on) and by how often words return at once, which tells prose from
shouting, tables, symbols and stuttering in any language. A truncated singular value decomposition
of the labelled texts turns this into short latent vectors. The labelled vectors are sent to every
executor, and each document takes the labels of its nearest ones, weighted by cosine.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.llm.labelled import labelled_sample
from clubops.llm.words import distinct, pieces, word_hashes

KINDS = 10
FEATURES = KINDS**3 + 2


def _kind(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80:
        return 0
    found = (
        char.islower(),
        char.isupper(),
        char.isdigit(),
        char == " ",
        char == "\n",
        char in ".,;:'\"()-",
        char in "!?",
        char in "|#*$%&<>",
    )
    return found.index(True) + 1 if any(found) else 9


KIND = np.array([_kind(b) for b in range(256)], dtype=np.int16)


def describe(texts: list[str | None]) -> np.ndarray:
    """Square roots of the shares of each run of three kinds, and of repeated words, by text."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for part in pieces(texts):
        words = word_hashes(texts[part])
        again = np.concatenate((words.hashes[1:] == words.hashes[:-1], [False]))
        for row, text in enumerate(texts[part], start=part.start):
            raw = (text or "").encode("utf-8", "surrogatepass")
            start, end = words.bounds[row - part.start : row - part.start + 2]
            if len(raw) > 2:
                kind = KIND[np.frombuffer(raw, dtype=np.uint8)]
                runs = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
                out[row, :-2] = np.bincount(runs, minlength=KINDS**3) / len(runs)
            if end > start + 1:
                out[row, -2] = again[start : end - 1].mean()
                fresh = len(distinct(words.hashes[start:end]))
                out[row, -1] = 1 - fresh / (end - start)
    return np.sqrt(out)


@dataclass
class LabelledVectors:
    """Latent vectors of labelled texts, with what turns a description into such a vector."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, described: np.ndarray) -> np.ndarray:
        found = (described - self.mean) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None], block: int = 512) -> np.ndarray:
        """The share of good labels among the nearest labelled texts, weighted by cosine."""
        latent = self.latent(describe(texts))
        out = np.empty(len(texts))
        for start in range(0, len(texts), block):
            cosine = latent[start : start + block] @ self.vectors.T
            near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6) ** 4
            out[start : start + block] = (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)
        return np.clip(out, 0, 1)


def fit(described: np.ndarray, labels: np.ndarray, size: int = 48, neighbours: int = 15) -> LabelledVectors:
    """Latent axes and vectors of labelled texts. Without any, every text scores 1."""
    if not len(described):
        described, labels = np.zeros((1, FEATURES), dtype=np.float32), np.ones(1)
    mean = described.mean(axis=0)
    centred = (described - mean).astype(np.float64)
    _, axes = np.linalg.eigh(centred.T @ centred)
    axes = axes[:, ::-1][:, :size].astype(np.float32)
    model = LabelledVectors(mean, axes, None, labels.astype(np.float32), min(neighbours, len(labels)))
    model.vectors = model.latent(described)
    return model


def train(docs: DataFrame, labels: DataFrame, keep: Column, most: int = 6000) -> LabelledVectors:
    """Fit on at most `most` labelled documents, from rows of `labels` for which `keep` holds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x.tobytes() for x in describe(batch["text"].tolist())]
            yield pd.DataFrame({"label": batch["label"], "described": found})

    chosen = labelled_sample(docs, labels, "quality", most, keep)
    rows = chosen.select("text", F.col("label").cast("double")).mapInPandas(run, "label double, described binary").collect()
    described = np.array([np.frombuffer(r.described, dtype=np.float32) for r in rows])
    return fit(described.reshape(-1, FEATURES), np.array([r.label for r in rows]))


def score(docs: DataFrame, model: LabelledVectors, id_col: str = "doc_id") -> DataFrame:
    """(id, score) for every row: how likely its whole text is good, from 0 to 1.

    Null and empty texts are described by zeros and scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": shared.value.score(batch["text"].tolist())})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col("text"))
    return rows.mapInPandas(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: LabelledVectors, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all of their columns, whose text scores at least `least`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score_of(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(text.tolist()))

    return docs.where(score_of("text") >= least)
