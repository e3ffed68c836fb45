"""Persist job output as a complete new snapshot folder.

Plain Parquet has no multi-table commit and Spark must not overwrite a path it is reading, so a
job writes every table into a staging folder next to the target and renames it to the target only
once all tables are written. Readers switch to the new folder; the input path is never touched.
Event tables are partitioned by the calendar month of their event time, so month filters prune
whole folders.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubops.sources.schemas import EVENT_TIME_COLUMNS

MONTH_COLUMN = "event_month"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def full_path(spark: SparkSession, path: str) -> str:
    """`path` with its file system, so that it means the same from any working folder."""
    fs, hadoop_path = _fs_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _publish(spark: SparkSession, staging: str, target: str) -> None:
    fs, staging_path = _fs_path(spark, staging)
    _, target_path = _fs_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} appeared while the snapshot was being written")
    if not fs.rename(staging_path, target_path):
        raise OSError(f"could not publish {staging} as {target}")


def with_month(df: DataFrame, name: str) -> DataFrame:
    """Add the month partition column (first day of the event's calendar month) to an event table."""
    return df.withColumn(MONTH_COLUMN, F.trunc(F.to_date(F.col(EVENT_TIME_COLUMNS[name])), "month"))


def read_snapshot_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read one table of a written snapshot back with its original columns."""
    df = spark.read.parquet(f"{snapshot.rstrip('/')}/{name}")
    return df.drop(MONTH_COLUMN) if name in EVENT_TIME_COLUMNS else df


def write_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write every table under `target`, which must not exist, and publish it in one rename.

    Returns one row per table: `table_name`, `row_count` written and `month_count`, the number
    of month partitions (0 for tables that are not partitioned), read from the published files.
    """
    if not tables:
        raise ValueError("no tables to write")
    spark = next(iter(tables.values())).sparkSession
    target = target.rstrip("/")
    if path_exists(spark, target):
        raise FileExistsError(f"{target} already exists; a snapshot is always written to a new folder")
    parent, _, leaf = target.rpartition("/")
    staging = f"{parent}/_staging-{leaf}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        if name in EVENT_TIME_COLUMNS:
            # A month's rows meet in few tasks, and large months are split, so files stay few and even.
            by_month = with_month(df, name).hint("rebalance", MONTH_COLUMN)
            by_month.write.partitionBy(MONTH_COLUMN).parquet(f"{staging}/{name}")
        else:
            df.write.parquet(f"{staging}/{name}")
    _publish(spark, staging, target)
    return snapshot_report(spark, target, list(tables))


def snapshot_report(spark: SparkSession, snapshot: str, names: list[str]) -> DataFrame:
    """Rows and month partitions per table of a published snapshot."""
    parts = []
    for name in names:
        df = spark.read.parquet(f"{snapshot}/{name}")
        months = (
            F.count_distinct(F.col(MONTH_COLUMN)) if name in EVENT_TIME_COLUMNS else F.lit(0)
        ).cast("int")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), months.alias("month_count")).select(
                F.lit(name).alias("table_name"), "row_count", "month_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


# The report of a snapshot of the nine stored tables, as a SQL statement over the same tables.
SNAPSHOT_REPORT_SQL = """
SELECT 'staff' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS INTEGER) AS month_count FROM staff
UNION ALL
SELECT 'plans' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS INTEGER) AS month_count FROM plans
UNION ALL
SELECT 'members' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS INTEGER) AS month_count FROM members
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT date_trunc('month', paid_at)) AS INTEGER) AS month_count FROM payments
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS INTEGER) AS month_count FROM products
UNION ALL
SELECT 'tickets' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT date_trunc('month', sold_at)) AS INTEGER) AS month_count FROM tickets
UNION ALL
SELECT 'ticket_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS INTEGER) AS month_count FROM ticket_lines
UNION ALL
SELECT 'checkins' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT date_trunc('month', checked_in_at)) AS INTEGER) AS month_count FROM checkins
UNION ALL
SELECT 'activity_log' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT date_trunc('month', occurred_at)) AS INTEGER) AS month_count FROM activity_log
"""
