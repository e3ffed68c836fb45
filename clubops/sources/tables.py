"""Read the desk tables with their declared schemas.

Each table is one Parquet file or folder named after the table, in English or in the desk
database's Spanish (`socios.parquet`, ...). A snapshot that a job wrote is read the same way; the
tables that the job left as they were are read from where the snapshot says they lie. Columns may carry either spelling. A file that lacks
a declared column fails at once; a value that cannot be read as its declared type fails the job
when it is read (ANSI casts), instead of turning into a silent NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from clubops.sources.schemas import SCHEMAS, SPANISH_COLUMNS, SPANISH_TABLES, TABLE_NAMES
from clubops.sources.sinks import path_exists

_ENGLISH_TO_SPANISH_TABLE = {english: spanish for spanish, english in SPANISH_TABLES.items()}


# In a snapshot: where the tables lie that it did not write anew.
TABLE_PATHS = "table_paths"


class SchemaMismatch(ValueError):
    """A table file does not carry the columns its declared schema requires."""


def _conform_value(column: Column, actual: DataType, declared: DataType, where: str) -> Column:
    if actual == declared:
        return column
    if isinstance(declared, StructType):
        if not isinstance(actual, StructType):
            raise SchemaMismatch(f"{where}: expected a struct, found {actual.simpleString()}")
        present = {f.name: f.dataType for f in actual.fields}
        missing = [f.name for f in declared.fields if f.name not in present]
        if missing:
            raise SchemaMismatch(f"{where}: missing fields {missing}")
        rebuilt = F.struct(
            *(
                _conform_value(column.getField(f.name), present[f.name], f.dataType, f"{where}.{f.name}").alias(
                    f.name
                )
                for f in declared.fields
            )
        )
        return F.when(column.isNull(), F.lit(None).cast(declared)).otherwise(rebuilt)
    if isinstance(declared, ArrayType):
        if not isinstance(actual, ArrayType):
            raise SchemaMismatch(f"{where}: expected an array, found {actual.simpleString()}")
        return F.transform(
            column, lambda x: _conform_value(x, actual.elementType, declared.elementType, f"{where}[]")
        )
    return column.cast(declared)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Rename Spanish columns to English, check the declared columns exist, cast to declared types."""
    declared = SCHEMAS[name]
    renames = SPANISH_COLUMNS.get(name, {})
    actual = {}
    for field in df.schema.fields:
        english = renames.get(field.name, field.name)
        if english in actual and field.name != english:
            continue
        actual[english] = (field.name, field.dataType)
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"table {name}: missing columns {missing}")
    return df.select(
        *(
            _conform_value(F.col(f"`{actual[f.name][0]}`"), actual[f.name][1], f.dataType, f"{name}.{f.name}").alias(
                f.name
            )
            for f in declared.fields
        )
    )


def table_path(spark: SparkSession, source: str, name: str) -> str:
    """Where a table of a folder or snapshot lies."""
    source = source.rstrip("/")
    for spelling in filter(None, (name, _ENGLISH_TO_SPANISH_TABLE.get(name))):
        for path in (f"{source}/{spelling}.parquet", f"{source}/{spelling}"):
            if path_exists(spark, path):
                return path
    if path_exists(spark, f"{source}/{TABLE_PATHS}"):
        listed = spark.read.parquet(f"{source}/{TABLE_PATHS}").where(F.col("table_name") == name).first()
        if listed:
            return listed.path
    raise FileNotFoundError(f"no table {name} under {source}")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table from a folder of Parquet tables and conform it to its declared schema."""
    return conform(spark.read.parquet(table_path(spark, source, name)), name)


def load_tables(spark: SparkSession, source: str, names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Read the named tables (all eleven by default) as a dict of conformed DataFrames."""
    return {name: read_table(spark, source, name) for name in names}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its English name and the number of rows read, repeats included.

    Every value is read as its declared type, so one that cannot be fails the job.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.bit_xor(F.xxhash64(*df.columns)).alias("_values"))
        .where((F.col("row_count") == 0) | F.col("_values").isNotNull())
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


# Rows read per table, as a SQL statement over the same tables.
TABLE_ROW_COUNTS_SQL = """
SELECT 'staff' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staff
UNION ALL
SELECT 'plans' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM plans
UNION ALL
SELECT 'members' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM members
UNION ALL
SELECT 'payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM payments
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM products
UNION ALL
SELECT 'tickets' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM tickets
UNION ALL
SELECT 'ticket_lines' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ticket_lines
UNION ALL
SELECT 'checkins' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM checkins
UNION ALL
SELECT 'activity_log' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM activity_log
UNION ALL
SELECT 'requests' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM requests
UNION ALL
SELECT 'cart_events' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cart_events
"""
