"""Reading the desk tables with declared schemas and writing job snapshots."""

from clubops.sources.schemas import SCHEMAS, STORED_TABLES, TABLE_NAMES
from clubops.sources.tables import load_tables, read_table, table_row_counts
from clubops.sources.sinks import write_tables

__all__ = [
    "SCHEMAS",
    "STORED_TABLES",
    "TABLE_NAMES",
    "load_tables",
    "read_table",
    "table_row_counts",
    "write_tables",
]
