"""Publishing a bulk job's result so that a rerun never applies a request twice.

A job's new tables, its outcome, its `rejected` table and the list of everything judged so far are
written together under one new snapshot folder, published by a single rename. If the run stops
before that rename, nothing was applied and the staging folder is never read. If it stops after,
the next run starts from the new snapshot and `pending` drops every request already judged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clubops.operators.jobs import JobResult
from clubops.sources.schemas import STORED_TABLES
from clubops.sources.sinks import full_path, path_exists, write_tables
from clubops.sources.tables import TABLE_PATHS, table_path

# The tables of judged requests and judged till carts, by the key that names them.
APPLIED = {"seq": "applied_requests", "cart_id": "applied_carts"}


def commit(result: JobResult, target: str, source: str | None = None) -> DataFrame:
    """Write a job's result under `target` (a new folder) as the snapshot that follows `source`.

    `source` is the folder or snapshot that the job read. What it had judged stays judged, and
    `load_tables` reads its unchanged tables through the new snapshot; they are not copied, so keep
    `source` as long as the new snapshot is in use. Without `source`, only the job's own tables are
    in the snapshot.
    """
    spark = result.outcome.sparkSession
    written = {**result.outputs(), "outcome": result.outcome}
    for key, name in APPLIED.items():
        judged = [result.outcome.select(key)] if key == result.key else []
        if source and path_exists(spark, f"{source.rstrip('/')}/{name}"):
            judged.append(spark.read.parquet(f"{source.rstrip('/')}/{name}"))
        if judged:
            written[name] = reduce(DataFrame.unionByName, judged).distinct()
    if source:
        kept = [n for n in STORED_TABLES if n not in result.tables]
        paths = [(n, full_path(spark, table_path(spark, source, n))) for n in kept]
        written[TABLE_PATHS] = spark.createDataFrame(paths, "table_name string, path string")
    return write_tables(written, target)


def pending(spark: SparkSession, requests: DataFrame, snapshot: str | None, key: str = "seq") -> DataFrame:
    """Requests (or, with the key `cart_id`, till clicks) that `snapshot` has not judged yet."""
    if snapshot is None or not path_exists(spark, f"{snapshot.rstrip('/')}/{APPLIED[key]}"):
        return requests
    done = spark.read.parquet(f"{snapshot.rstrip('/')}/{APPLIED[key]}")
    return requests.join(done, key, "left_anti")
