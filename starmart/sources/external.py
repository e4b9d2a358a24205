"""Connectors for inputs that do not live as Parquet tables under one folder.

* :func:`read_sql_source` runs the extract query on the operational database
  over JDBC with a timeout, and can split a table read across tasks by a
  numeric key so the database is read in parallel.
* :func:`load_reference_table` reads one named file (a hand-kept workbook
  export such as the postcode cache) out of a shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources.tables import check_schema


def read_sql_source(
    spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
    timeout_s: int = 1800, properties: dict[str, str] | None = None,
    partition_column: str | None = None, lower_bound: int | None = None,
    upper_bound: int | None = None, num_partitions: int | None = None,
) -> DataFrame:
    """Read from a database over JDBC.

    Pass ``query`` for a native SQL statement (one task reads it), or
    ``table`` with ``partition_column`` and bounds to read a table as
    ``num_partitions`` parallel range scans. ``timeout_s`` bounds each
    statement.
    """
    if (query is None) == (table is None):
        raise ValueError("pass exactly one of query or table")
    reader = spark.read.format("jdbc").option("url", url).option("queryTimeout", str(timeout_s))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def load_reference_table(
    spark: SparkSession, folder: str, file_name: str, schema: T.StructType, fmt: str = "parquet",
) -> DataFrame:
    """Read the one file called ``file_name`` in ``folder`` with a declared schema.

    CSV files are read with a header and the declared schema; Parquet files
    are checked against it, so a renamed or retyped column fails loudly.
    """
    reader = spark.read.option("pathGlobFilter", file_name)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").schema(schema).csv(folder)
    df = reader.parquet(folder)
    check_schema(file_name, df.schema, schema)
    return df.select(*schema.fieldNames())
