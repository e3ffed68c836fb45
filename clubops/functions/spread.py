"""Bound the rows that a task groups, sorts or joins, however many there are in all.

Narrow rows compress so well that one partition of a few dozen megabytes can hold tens of millions
of them, which then need gigabytes in a hash table or a sort. So large tables are dealt by number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a task, about.
ROWS = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """`df`, of about so many `rows`, dealt by `keys` in parts of about ROWS rows; a small table stays as it is."""
    if rows <= ROWS:
        return df
    parts = max(-(-rows // ROWS), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)
