"""What a job changes in a table: rows that go and rows that come, in proportion to its requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class Change:
    """Rows whose key is in `removed` go, then the rows of `added` come.

    The columns of `removed` are the key: a changed row's own, or for instance the member of all
    payments that a deletion takes along. A row that changes is removed and added.
    """

    added: DataFrame
    removed: DataFrame

    def apply(self, table: DataFrame) -> DataFrame:
        kept = table.join(self.removed, self.removed.columns, "left_anti")
        return kept.select(table.columns).unionByName(self.added)
