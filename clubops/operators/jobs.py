"""The result of a bulk job over a table of requests.

A job reads the current tables and a batch of requests (each with a unique `seq`) and returns
the per-request outcome, the tables as they stand after the batch, and `rejected(seq, reason)`.
A request applies completely or not at all, and the inputs are never modified: persisting the
new tables under a fresh snapshot folder is the commit, so a rerun over the same inputs writes the
same snapshot again instead of applying anything twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class JobResult:
    outcome: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    key: str = "seq"

    @property
    def rejected(self) -> DataFrame:
        return self.outcome.where(F.col("reason").isNotNull()).select(self.key, "reason")

    def outputs(self) -> dict[str, DataFrame]:
        """Every table the job writes, including `rejected`."""
        return {**self.tables, "rejected": self.rejected}


def channel(requests: DataFrame, name: str) -> DataFrame:
    """Requests of one desk channel."""
    return requests.where(F.col("channel") == F.lit(name))


def first_failure(*checks: tuple) -> "F.Column":
    """The reason of the first failing check, in the order given; NULL when all pass."""
    expr = F.lit(None).cast("string")
    for condition, reason in reversed(checks):
        expr = F.when(F.coalesce(condition, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def known_keys(table: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The keys of `wanted` (a request batch) that exist in `table`, one row each.

    The big table is probed with a semi join against the distinct requested keys, so Spark can
    broadcast the request side and scan the table without shuffling it.
    """
    requested = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    return table.select(key).join(requested, key, "left_semi").distinct()
