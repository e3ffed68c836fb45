"""Judge web addresses by rules for hosts and paths, and the rest by a learned model.

The model is a logistic regression on hashed runs of characters of host and path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubops.llm.labelled_urls import ALLOWED, BLOCKED


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host and its subdomains, where the path begins with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, with A-Z as a-z, and the path of an address; both empty without `://`."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _runs(host: Column, path: Column) -> Column:
    """Runs of three to five characters, marked by whether they are from the host or the path."""

    def of(text: Column, mark: str, size: int) -> Column:
        every = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1))
        return F.transform(every, lambda x: F.concat(F.lit(mark), x))

    ends = F.concat(F.lit("."), host, F.lit("/"))
    return F.concat(*[of(t, m, n) for t, m in ((ends, "h:"), (path, "p:")) for n in (3, 4, 5)])


def train(spark: SparkSession, blocked: Sequence[str] = BLOCKED, allowed: Sequence[str] = ALLOWED) -> PipelineModel:
    """Fit on a small table of labelled addresses."""
    rows = [(url, 1.0) for url in blocked] + [(url, 0.0) for url in allowed]
    urls = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    stages = [
        HashingTF(inputCol="runs", outputCol="features", numFeatures=1 << 16, binary=True),
        LogisticRegression(regParam=0.01, maxIter=100, standardization=False),
    ]
    return Pipeline(stages=stages).fit(urls.select(_runs(*host_and_path("url")).alias("runs"), "label"))


def judge(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, blocked_score) for every row.

    The longest rule that fits decides; without one, the model blocks from a score of 0.5 on.
    Addresses that are null or have no `://` have neither host nor path, and are allowed. Other
    columns are not read, and repeated rows are judged alike.
    """
    host, path = host_and_path("url")
    parts = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", host.alias("host"), path.alias("path"))
    fits = [
        F.when(
            F.endswith(F.concat(F.lit("."), F.col("host")), F.lit(f".{r.host}")) & F.startswith("path", F.lit(r.path)),
            F.struct(F.lit(len(r.text)).alias("size"), F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    none = F.lit(None).cast("struct<size:int,text:string,verdict:string>")
    judged = parts.withColumns({"fit": F.greatest(none, none, *fits), "runs": _runs(F.col("host"), F.col("path"))})
    scored = model.transform(judged).withColumn("score", vector_to_array("probability")[1])
    learned = F.when((F.col("score") >= 0.5) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("fit.text").alias("rule"),
        F.coalesce("fit.verdict", learned).alias("verdict"),
        F.col("score").alias("blocked_score"),
    )
