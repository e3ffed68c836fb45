"""Tables kept as a base and the changes since, so that a job writes only what its requests change.

Every batch of requests writes, for each table, the rows that go and the rows that come, and last its
outcome. That last folder publishes the batch for all tables at once: readers take the batches up to
the newest one with a complete outcome. A batch that runs again replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubops.operators.changes import Change
from clubops.sources.sinks import _fs_path, path_exists

BATCH = "batch_id"
#: The column by which rows of a table go: payments and check-ins go with their member.
REMOVED_BY = {
    "members": "member_id",
    "payments": "member_id",
    "checkins": "member_id",
    "products": "product_id",
    "tickets": "sale_id",
    "ticket_lines": "sale_id",
    "activity_log": "activity_id",
}


def write_changes(changes: dict[str, Change], outcome: DataFrame, log: str, batch: int) -> None:
    """Write one batch; it counts once its outcome is complete."""
    for name, change in changes.items():
        change.added.write.mode("overwrite").parquet(f"{log}/{name}/added/{BATCH}={batch}")
        change.removed.write.mode("overwrite").parquet(f"{log}/{name}/removed/{BATCH}={batch}")
    outcome.write.mode("overwrite").parquet(f"{log}/outcome/{BATCH}={batch}")


def published(spark: SparkSession, log: str) -> int:
    """The newest batch that counts, -1 if there is none."""
    fs, outcomes = _fs_path(spark, f"{log}/outcome")
    if not fs.exists(outcomes):
        return -1
    names = [status.getPath().getName() for status in fs.listStatus(outcomes)]
    batches = [int(name.split("=")[1]) for name in names if name.startswith(f"{BATCH}=")]
    return max((b for b in batches if path_exists(spark, f"{log}/outcome/{BATCH}={b}/_SUCCESS")), default=-1)


def read_current(tables: dict[str, DataFrame], log: str, last: int | None = None) -> dict[str, DataFrame]:
    """`tables` with all changes up to the batch `last` (by default the newest published one)."""
    spark = next(iter(tables.values())).sparkSession
    last = published(spark, log) if last is None else last
    return {n: _current(t, n, log, last) if n in REMOVED_BY and last >= 0 else t for n, t in tables.items()}


def _current(table: DataFrame, name: str, log: str, last: int) -> DataFrame:
    key = REMOVED_BY[name]
    read = lambda part, schema: (
        table.sparkSession.read.schema(f"{schema}, {BATCH} long").parquet(f"{log}/{name}/{part}").where(F.col(BATCH) <= last)
    )
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in table.schema)
    removed = read("removed", f"{key} long").groupBy(key).agg(F.max(BATCH).alias("removed"))
    # A batch takes its rows away before it adds its own.
    added = read("added", columns).join(removed, key, "left").where(f"removed IS NULL OR removed <= {BATCH}")
    return Change(added.select(table.columns), removed.select(key)).apply(table)


def read_outcome(spark: SparkSession, log: str) -> DataFrame:
    """What became of every request of the published batches."""
    return spark.read.parquet(f"{log}/outcome").where(F.col(BATCH) <= published(spark, log)).drop(BATCH)
