"""Toxic texts, learned from confirmed toxic examples and unlabelled text.

A linear model over the words and word beginnings that a text contains is trained with the non-negative risk for
positive and unlabelled examples: unlabelled texts count as clean, less the share of toxic texts
among them, and that difference is kept from turning negative, which would be fitting to noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubops.llm.labelled import labelled_sample, text_sample
from clubops.llm.words import distinct, pieces, word_hashes

#: Buckets for words, as a power of two.
BITS = 20
#: Bytes at the start of a word that count as a word of their own, so that other forms are known.
STEM = 5
#: A word is weighed if so many toxic examples contain it, and so many times the share of others.
LEAST, TIMES = 4, 2.5


@dataclass
class ToxicWords:
    """Weights by bucket of word hash, and the value of a text without any known word."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each whole text is toxic; an empty or null text has no words."""
        found = []
        for part in pieces(texts):
            words = word_hashes(texts[part], letters_only=True, stem=STEM)
            bucket = (words.hashes >> np.uint64(64 - BITS)).astype(np.int64)
            # Only words with a weight matter, and each counts once a text.
            known = np.flatnonzero(self.weights[bucket])
            owner = np.searchsorted(words.bounds, known, side="right") - 1
            once = distinct(((owner << BITS) | bucket[known]).astype(np.uint64)).astype(np.int64)
            weight = self.weights[once & ((1 << BITS) - 1)]
            size = len(words.bounds) - 1
            found.append(np.bincount(once >> BITS, weights=weight, minlength=size)[:size])
        total = np.concatenate([*found, np.zeros(0)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def buckets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct buckets of each text's words."""
    found = []
    for part in pieces(texts):
        words = word_hashes(texts[part], letters_only=True, stem=STEM)
        bucket = words.hashes >> np.uint64(64 - BITS)
        found += [distinct(bucket[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return found


def fit(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 120,
    penalty: float = 1e-4,
) -> ToxicWords:
    """Minimise the non-negative positive-unlabelled risk of a logistic model by Adam.

    `penalty` weighs the sum of absolute weights, which leaves most words without one.
    Without toxic examples every text scores near zero.
    """
    weights = np.zeros(1 << BITS)
    if not toxic or not unlabelled:
        return ToxicWords(weights, -10.0)
    counts, others = (
        np.bincount(np.concatenate(rows).astype(np.int64), minlength=1 << BITS)
        for rows in (toxic, unlabelled)
    )
    often = counts / len(toxic) > TIMES * (others + 1) / (len(unlabelled) + 1)
    known = np.flatnonzero((counts >= LEAST) & often)
    place = np.full(1 << BITS, -1)
    place[known] = np.arange(len(known))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        column = place[np.concatenate(rows).astype(np.int64)]
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return row[column >= 0], column[column >= 0]

    parts = [(*matrix(rows), len(rows)) for rows in (toxic, unlabelled)]
    w, bias = np.zeros(len(known)), np.log(prior / (1 - prior))
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        value = [np.bincount(r, weights=w[c], minlength=n) + bias for r, c, n in parts]
        chance = [1 / (1 + np.exp(-np.clip(v, -30, 30))) for v in value]
        as_clean = [np.logaddexp(0, v).mean() for v in value]
        # Slopes of each text's loss, called toxic and called clean.
        called_toxic = prior * (chance[0] - 1) / parts[0][2]
        clean = [-prior * chance[0] / parts[0][2], chance[1] / parts[1][2]]
        if as_clean[1] - prior * as_clean[0] >= 0:
            slopes = [called_toxic + clean[0], clean[1]]
        else:
            slopes = [-clean[0], -clean[1]]
        slope = np.zeros(len(known) + 1)
        for (r, c, _), s in zip(parts, slopes, strict=True):
            slope[:-1] += np.bincount(c, weights=s[r], minlength=len(known))
            slope[-1] += s.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = 0.2 * (1 - (step - 1) / steps)
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
        shrink = penalty * rate / (np.sqrt(square[:-1] / (1 - 0.99**step)) + 1e-8)
        w = np.sign(w) * np.maximum(np.abs(w) - shrink, 0)
    weights[known] = w
    return ToxicWords(weights, float(bias))


def train(
    docs: DataFrame,
    labels: DataFrame,
    keep: Column,
    most_toxic: int = 2000,
    most_unlabelled: int = 6000,
) -> ToxicWords:
    """Fit on at most `most_toxic` documents that `labels.toxic` confirms, from rows for which
    `keep` holds, and `most_unlabelled` documents of any kind, whose labels are not read.

    The share of toxic texts is taken from the labelled rows for which `keep` holds.
    """
    found = labels.where(keep).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    prior = min(max(found or 0.0, 0.001), 0.9)

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = buckets(batch["text"].tolist())
            yield pd.DataFrame({"words": [r.astype(np.int32).tobytes() for r in rows]})

    confirmed = labelled_sample(docs, labels.where("toxic = 1"), "toxic", most_toxic, keep)
    toxic, unlabelled = (
        [np.frombuffer(r.words, dtype=np.int32) for r in rows.mapInPandas(words, "words binary").collect()]
        for rows in (confirmed.select("text"), text_sample(docs, most_unlabelled))
    )
    return fit(toxic, unlabelled, prior)


def score(docs: DataFrame, model: ToxicWords, id_col: str = "doc_id") -> DataFrame:
    """(id, score) for every row: the chance that its whole text is toxic, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": shared.value.score(batch["text"].tolist())})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col("text"))
    return rows.mapInPandas(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
