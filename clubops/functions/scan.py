"""Running aggregates per key that stay parallel when one key holds a large share of the rows.

A window partitioned by the key alone puts a hot key (product 1, the walk-in member) in one
task. Here every key's rows are cut into buckets of consecutive order values; each bucket is
scanned on its own, the per-bucket totals are combined with a small window over the bucket
summaries of that key, and the offsets are joined back. Sums, minima, maxima and "previous
value" all combine this way. The order column must be unique within a key (request `seq`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20
# Session setting that overrides the bucket width, e.g. to size buckets for a cluster.
BUCKET_WIDTH_KEY = "spark.clubops.scan.bucketWidth"

_BUCKET = "_scan_bucket"
_ROW = "_scan_row"


def running(
    df: DataFrame,
    key: str,
    order: str | list[Column],
    sums: dict[str, str] | None = None,
    mins: dict[str, str] | None = None,
    maxs: dict[str, str] | None = None,
    previous: dict[str, str] | None = None,
    bucket_width: int | None = None,
    bucket: Column | None = None,
    before: tuple[str, ...] = (),
) -> DataFrame:
    """Add running aggregates per `key` in `order`.

    `order` is a numeric column name, cut into buckets of `bucket_width` values, or a list of
    sort columns together with a `bucket` expression that never decreases along that order.

    `sums`, `mins` and `maxs` map an output column to the input column aggregated over all rows
    up to and including the current one; output columns named in `before` leave the current row
    out, so they are NULL on a key's first row. `previous` maps an output column to the input column's
    value on the row just before the current one (NULL on a key's first row).
    """
    sums, mins, maxs, previous = sums or {}, mins or {}, maxs or {}, previous or {}
    if bucket_width is None:
        bucket_width = int(df.sparkSession.conf.get(BUCKET_WIDTH_KEY, str(DEFAULT_BUCKET_WIDTH)))
    if bucket is None:
        bucket = F.floor(F.col(order) / F.lit(bucket_width))
    order_cols = [F.col(order)] if isinstance(order, str) else list(order)
    if previous and not isinstance(order, str):
        raise ValueError("previous values need a single ascending order column")
    bucketed = df.withColumn(_BUCKET, bucket)
    local_window = Window.partitionBy(key, _BUCKET).orderBy(*order_cols)

    def frame(out: str):
        return local_window.rowsBetween(Window.unboundedPreceding, -1 if out in before else Window.currentRow)

    local_cols = {}
    summary_aggs = []
    for out, src in sums.items():
        local_cols[f"_l_{out}"] = F.sum(src).over(frame(out))
        summary_aggs.append(F.sum(src).alias(f"_b_{out}"))
    for out, src in mins.items():
        local_cols[f"_l_{out}"] = F.min(src).over(frame(out))
        summary_aggs.append(F.min(src).alias(f"_b_{out}"))
    for out, src in maxs.items():
        local_cols[f"_l_{out}"] = F.max(src).over(frame(out))
        summary_aggs.append(F.max(src).alias(f"_b_{out}"))
    if previous:
        local_cols[_ROW] = F.row_number().over(local_window)
    for out, src in previous.items():
        local_cols[f"_l_{out}"] = F.lag(src).over(local_window)
        summary_aggs.append(F.max_by(src, order).alias(f"_b_{out}"))
    local = bucketed.withColumns(local_cols)

    earlier = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = Window.partitionBy(key).orderBy(_BUCKET)
    offsets = {}
    for out in sums:
        offsets[f"_o_{out}"] = F.sum(f"_b_{out}").over(earlier)
    for out in mins:
        offsets[f"_o_{out}"] = F.min(f"_b_{out}").over(earlier)
    for out in maxs:
        offsets[f"_o_{out}"] = F.max(f"_b_{out}").over(earlier)
    for out in previous:
        offsets[f"_o_{out}"] = F.lag(f"_b_{out}").over(by_bucket)
    summary = (
        bucketed.groupBy(key, _BUCKET)
        .agg(*summary_aggs)
        .withColumns(offsets)
        .select(key, _BUCKET, *offsets)
    )

    joined = local.join(summary, [key, _BUCKET], "left")
    results = {}
    for out in sums:
        results[out] = F.when(F.col(f"_o_{out}").isNull(), F.col(f"_l_{out}")).otherwise(
            F.col(f"_o_{out}") + F.coalesce(F.col(f"_l_{out}"), F.lit(0))
        )
    for out in mins:
        results[out] = F.least(F.col(f"_o_{out}"), F.col(f"_l_{out}"))
    for out in maxs:
        results[out] = F.greatest(F.col(f"_o_{out}"), F.col(f"_l_{out}"))
    for out in previous:
        results[out] = F.when(F.col(_ROW) == 1, F.col(f"_o_{out}")).otherwise(F.col(f"_l_{out}"))
    helper = [c for c in joined.columns if c.startswith(("_l_", "_o_"))] + [_BUCKET]
    if previous:
        helper.append(_ROW)
    return joined.withColumns(results).drop(*helper)


def rank_within(
    df: DataFrame,
    key: str,
    order: list[Column],
    bucket: Column,
    rank_col: str,
    rank_type: str = "int",
) -> DataFrame:
    """Number each key's rows from 1 in `order`, splitting hot keys into `bucket`s."""
    counted = running(df.withColumn("_one", F.lit(1)), key, order, sums={rank_col: "_one"}, bucket=bucket)
    return counted.withColumn(rank_col, F.col(rank_col).cast(rank_type)).drop("_one")
