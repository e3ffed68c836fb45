"""New surrogate keys for the rows that creating requests add.

A new row's key is the target table's largest key plus the request's `seq`: above every existing
key, distinct (seq is unique), increasing with seq, and computed without a global window. A new
member and its first payment come from one request, so the payment row carries the member key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubops.operators.jobs import channel


def key_base(table: DataFrame, key: str) -> DataFrame:
    """One row: the table's greatest key, 0 when empty."""
    return table.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_key_base"))


def with_new_key(rows: DataFrame, table: DataFrame, key: str, out: str) -> DataFrame:
    """Add `out` = max(table.key) + seq to `rows` (a one-row cross join with the table's maximum)."""
    return rows.crossJoin(key_base(table, key)).withColumn(out, F.col("_key_base") + F.col("seq")).drop(
        "_key_base"
    )


def assign_ids(requests: DataFrame, members: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (creating request, target table) with the key the new row will get."""
    targets = [
        (channel(requests, "registrar-socio"), "members", members, "member_id"),
        (channel(requests, "registrar-socio"), "payments", payments, "payment_id"),
        (channel(requests, "registrar-pago"), "payments", payments, "payment_id"),
        (channel(requests, "add-producto"), "products", products, "product_id"),
    ]
    parts = [
        with_new_key(rows.select("seq"), table, key, "new_id").select("seq", F.lit(target).alias("target"), "new_id")
        for rows, target, table, key in targets
    ]
    return reduce(DataFrame.unionByName, parts)


ASSIGN_IDS_SQL = """
WITH base AS (
  SELECT (SELECT coalesce(max(member_id), 0) FROM members) AS m,
         (SELECT coalesce(max(payment_id), 0) FROM payments) AS p,
         (SELECT coalesce(max(product_id), 0) FROM products) AS r
)
SELECT seq, 'members' AS target, CAST(m + seq AS BIGINT) AS new_id FROM requests, base WHERE channel = 'registrar-socio'
UNION ALL
SELECT seq, 'payments', CAST(p + seq AS BIGINT) FROM requests, base WHERE channel IN ('registrar-socio', 'registrar-pago')
UNION ALL
SELECT seq, 'products', CAST(r + seq AS BIGINT) FROM requests, base WHERE channel = 'add-producto'
"""
