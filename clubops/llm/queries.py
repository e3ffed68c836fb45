"""Ready-to-run entry points (spark, folder) -> DataFrame with the parameters meant for production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubops.llm import (
    collocations,
    decontamination,
    html_text,
    line_dedup,
    merkle,
    nearest_quality,
    ngram_jaccard,
    passages,
    quality_rules,
    sentencepiece_bpe,
    toxicity,
    url_filter,
    warc,
)
from clubops.llm.labelled import fold
from clubops.llm.url_filter import Rule
from clubops.session import fresh_dir

#: Hosts with paths that are judged without the model.
URL_RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return ngram_jaccard.jaccard_components(_table(spark, folder, "documents"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text that they decode to."""
    tokens = sentencepiece_bpe.tokenize(_table(spark, folder, "documents"), piece_model_path())
    return sentencepiece_bpe.token_digests(tokens)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by its nearest labelled texts; a third of the labels is held out."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = nearest_quality.train(docs, _table(spark, folder, "labels"), ~held_out)
    scored = nearest_quality.score(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, called toxic from 0.3 on; a quarter of the labels is held out."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = toxicity.train(docs, _table(spark, folder, "labels"), ~held_out)
    scored = toxicity.score(docs, model)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep it."""
    return quality_rules.judge(
        _table(spark, folder, "documents"), _table(spark, folder, "labels")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has, exactly or nearly."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the model."""
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES, url_filter.train(spark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with up to a tenth of it edited."""
    benchmark = _table(spark, folder, "benchmark")
    return decontamination.find_items(_table(spark, folder, "documents"), benchmark)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(_table(spark, folder, "pages"), html_text.train())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from the archives that it was written to."""
    archives = fresh_dir(spark, "archives")
    index = warc.write_archives(_table(spark, folder, "pages"), archives, "2024-01-31T00:00:00Z")
    found = warc.read_archives(index, archives, with_payload=False)
    page = lambda name: F.expr(f"try_cast({name} AS long)")
    return found.select(
        page("record").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "url",
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy that lost its line breaks.

    Every second document, by the checksum of its id, is checked as if the copy had joined its lines.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = merkle.row_digest(*map(F.col, fields[:-1]), F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    keep = {"doc_id": F.col("doc_id"), "copy": copy}
    rows = merkle.manifest(_table(spark, folder, "documents"), fields, "doc_id", "source", keep)
    rows = rows.withColumn("folded_root", merkle.folded(F.col("copy"), F.col("proof")))
    return rows.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words outside the passages of 50 words or more that an earlier one has."""
    kept = passages.without_repeats(_table(spark, folder, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_words", "n_removed", digest)
