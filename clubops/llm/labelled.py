"""Bounded samples of labelled and unlabelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds; null as ''."""
    return F.crc32(F.coalesce((F.col(id_col) if isinstance(id_col, str) else id_col).cast("string"), F.lit(""))) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, most: int, keep: Column, id_col: str = "doc_id"
) -> DataFrame:
    """(text, label) of at most `most` labelled documents for which `keep` holds.

    The sample goes by a hash of the id, so it is the same in every run. Labels that are null or
    repeated, and labels of unknown documents, are left out.
    """
    chosen = (
        labels.where(keep & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("chosen"))
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("chosen"), "chosen")
        .limit(most)
    )
    texts = docs.select(F.col(id_col).alias("chosen"), F.col("text"))
    return texts.join(F.broadcast(chosen), "chosen").select("text", "label")


def text_sample(docs: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """The texts of at most `most` documents, chosen by a hash of the id."""
    ids = docs.select(F.col(id_col).alias("chosen")).where("chosen IS NOT NULL")
    chosen = ids.orderBy(F.xxhash64("chosen", F.lit(1)), "chosen").limit(most).distinct()
    texts = docs.select(F.col(id_col).alias("chosen"), F.col("text"))
    return texts.join(F.broadcast(chosen), "chosen").select("text")
