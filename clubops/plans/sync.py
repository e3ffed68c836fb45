"""What the desk database must change to match the tables after a replayed request log.

Only rows that the log touched are compared, so the work grows with the requests and not with the
tables. The rows to send are written per table, ready for a loader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubops.operators.changes import Change
from clubops.plans.request_replay import replay_requests
from clubops.session import cut_lineage
from clubops.sources import STORED_TABLES
from clubops.sources.sinks import write_tables

#: Tables whose rows have no id of their own: their equal rows are matched one to one.
WITHOUT_ID = ("ticket_lines", "checkins")
INSERT, UPDATE, DELETE = "insert", "update", "delete"


def row_changes(table: DataFrame, change: Change, has_id: bool = True) -> DataFrame:
    """Full rows with `op`: insert and update carry the new row, delete the old one.

    Rows are matched by the table's first column, or without an id as whole rows, of which repeated
    ones count separately. NULL equals NULL; a row that ends as it began is no change.
    """
    before = table.join(change.removed, change.removed.columns, "left_semi").select(*table.columns, F.lit(-1).alias("copies"))
    after = change.added.select(*table.columns, F.lit(1).alias("copies"))
    moved = before.unionByName(after).groupBy(*table.columns).agg(F.sum("copies").alias("copies")).where("copies != 0")
    comes = F.col("copies") > 0
    if not has_id:
        each = moved.withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("copies"))))
        return each.select(F.when(comes, INSERT).otherwise(DELETE).alias("op"), *table.columns)
    moved = cut_lineage(moved, "row-changes")
    key = table.columns[0]
    sides = moved.groupBy(key).agg(F.max(~comes).alias("was"), F.max(comes).alias("stays"))
    op = F.when(comes & F.col("was"), UPDATE).when(comes, INSERT).otherwise(DELETE)
    return moved.join(sides, key).where(comes | ~F.col("stays")).select(op.alias("op"), *table.columns)


def sync_changes(tables: dict[str, DataFrame], requests: DataFrame, target: str) -> DataFrame:
    """Replay `requests` and write what each stored table gains, changes and loses under `target`.

    `<table>_upserts` has the full rows to insert and to update, told apart by `op`;
    `<table>_deletes` the rows to delete. Returns the number of each per table, read from the files.
    """
    spark = requests.sparkSession
    changes = replay_requests(tables, requests).changes
    written = {}
    for name in STORED_TABLES:
        if name in changes:
            rows = cut_lineage(row_changes(tables[name], changes[name], name not in WITHOUT_ID), "sync")
        else:
            rows = spark.createDataFrame([], tables[name].schema).select(F.lit(INSERT).alias("op"), "*")
        written[f"{name}_upserts"] = rows.where(F.col("op") != DELETE)
        written[f"{name}_deletes"] = rows.where(F.col("op") == DELETE).drop("op")
    write_tables(written, target)
    return reduce(DataFrame.unionByName, (_counts(spark, target, name) for name in STORED_TABLES))


def _counts(spark: SparkSession, target: str, name: str) -> DataFrame:
    sent = spark.read.parquet(f"{target.rstrip('/')}/{name}_upserts").select("op")
    gone = spark.read.parquet(f"{target.rstrip('/')}/{name}_deletes").select(F.lit(DELETE).alias("op"))
    number = lambda op, out: F.count_if(F.col("op") == op).alias(out)
    counts = sent.unionByName(gone).agg(number(INSERT, "inserted"), number(UPDATE, "updated"), number(DELETE, "deleted"))
    return counts.select(F.lit(name).alias("table_name"), "*")
