"""Relational source tables read over JDBC in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """Minimum and maximum of ``column``, computed by the database (one row comes back)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return row["lo"], row["hi"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 64,
    bounds: tuple | None = None,
    properties: dict | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A full snapshot of one table.

    With ``partition_column`` (a numeric, date or timestamp column) the table is read by
    ``num_partitions`` parallel range queries between ``bounds`` (queried from the
    database when not given); rows outside the bounds still land in the first or last
    range. Without it the table is read by one query. Filters and column pruning applied
    to the result are pushed into the queries.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, partition_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lo,
        upperBound=hi,
        numPartitions=num_partitions,
        properties=props,
    )
