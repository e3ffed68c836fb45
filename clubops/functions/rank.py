"""Number rows 1..n in a total order without moving the table into one partition.

`row_number()` over an unpartitioned window sends every row to a single task. Instead the rows
are range-partitioned on the order, sorted within each partition, and numbered locally from the
position that `monotonically_increasing_id` encodes (partition index in the upper bits, position
in the lower 33). Partition sizes are summed in a table with one row per partition, which is
broadcast back. The order must be total (end it with a unique id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubops.session import cut_lineage

_ID = "_rank_id"
_PART = "_rank_part"
_LOCAL = "_rank_local"
_OFFSET = "_rank_offset"
_SIZE = "_rank_size"
_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], rank_col: str, partitions: int | None = None) -> DataFrame:
    """Add `rank_col` (bigint, from 1) numbering all rows of `df` in `order`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    located = cut_lineage(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_ID, F.monotonically_increasing_id())
        .withColumn(_PART, F.shiftright(F.col(_ID), 33))
        .withColumn(_LOCAL, F.col(_ID).bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop(_ID),
        "ranked",
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: its size is bounded by the partition count, so broadcasting is safe.
    offsets = (
        located.groupBy(_PART)
        .agg(F.max(_LOCAL).alias(_SIZE))
        .withColumn(_OFFSET, F.coalesce(F.sum(_SIZE).over(before), F.lit(0)))
        .select(_PART, _OFFSET)
    )
    return (
        located.join(F.broadcast(offsets), _PART)
        .withColumn(rank_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("bigint"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str, rank_type: str = "bigint") -> DataFrame:
    """The first `k` rows in `order`, numbered from 1. Spark plans this as a per-partition top-k."""
    kept = df.orderBy(*order).limit(k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast(rank_type))
