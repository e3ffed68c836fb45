"""Turn the raw documents of a folder into clean, unique and tokenised training data.

Each stage takes (spark, docs, folder) and returns a DataFrame. `run` writes what a stage returns as
Parquet in the shared checkpoint folder and gives it to the next stage, so a lost executor or a
failed stage costs no earlier work. All stages but the last return the columns of `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubops.llm import decontamination, line_dedup, nearest_quality, ngram_jaccard, sentencepiece_bpe
from clubops.llm.queries import piece_model_path
from clubops.session import cut_lineage


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled texts are good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = nearest_quality.train(docs, labels, F.lit(True))
    return nearest_quality.keep_good(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that others have; those left without a word go."""
    found = line_dedup.dedup_lines(docs)
    found = found.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-equal ones."""
    groups = ngram_jaccard.jaccard_components(docs)
    others = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontamination.find_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The ids of every document, with the text that they decode to."""
    return sentencepiece_bpe.tokenize(docs, piece_model_path())


STAGES = [
    ("quality", good_documents),
    ("lines", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name)
    return docs
