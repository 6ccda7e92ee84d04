"""Typed reads and writes of the payroll tables.

Tables are read with their declared schema (no inference). A folder source
holds one Parquet file or folder per table; a ``jdbc:`` source reads the
database table split into id ranges so that many tasks scan it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payweave import schemas
from payweave.session import apply_defaults


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str, *, num_partitions: int = 0,
               properties: dict | None = None) -> DataFrame:
    """Every stored row of table ``name`` with its declared types.

    ``source`` is a folder of Parquet tables or a JDBC URL. For JDBC the table
    is read in ``num_partitions`` ranges of its ``id`` (default: the session's
    default parallelism), with the bounds taken from the database.
    """
    # Dates, months and JSON maps follow UTC, ANSI and last-key-wins rules.
    apply_defaults(spark)
    schema = schemas.TABLES[name]
    if source.startswith("jdbc:"):
        return _read_jdbc(spark, source, name, schema, num_partitions, properties or {})
    return spark.read.schema(schema).parquet(table_path(source, name))


def _read_jdbc(spark, url, name, schema, num_partitions, properties):
    key = "id" if "id" in schema.fieldNames() else None
    columns = ", ".join(schema.fieldNames())
    query = f"(SELECT {columns} FROM {name}) t"
    if key is None:
        df = spark.read.jdbc(url, query, properties=properties)
    else:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}) b",
            properties=properties).first()
        lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
        parts = num_partitions or spark.sparkContext.defaultParallelism
        df = spark.read.jdbc(url, query, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=max(1, parts), properties=properties)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ledger(spark: SparkSession, source: str, columns: list[str] | None = None,
           where=None) -> DataFrame:
    """The payment ledger, each payment once, restricted to ``columns`` (with ``id`` among them).

    ``where`` is a row filter. Copies of a row agree in all columns, so removing them with
    ``distinct`` lets this and later filters reach the Parquet scan.
    """
    df = read_table(spark, source, "payments")
    if where is not None:
        df = df.where(where)
    return df.select(*(columns or df.columns)).distinct()


def requests(spark: SparkSession, source: str) -> DataFrame:
    """The request log, each logged request once.

    Copies agree in all columns, so a filter on method and path passes below their removal.
    """
    return read_table(spark, source, "api_requests").distinct()


def changes(spark: SparkSession, source: str) -> DataFrame:
    """The ledger change log, each change once."""
    return read_table(spark, source, "payment_changes").distinct()


def write_table(df: DataFrame, target: str, *, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Persist rows to a new location, optionally partitioned."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
