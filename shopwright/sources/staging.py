"""The raw zone: landing sources as Parquet, detecting their schemas, querying them in place."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.sources.csv import CAMPAIGNS_CSV_SCHEMA, read_csv
from shopwright.sources.documents import read_documents
from shopwright.sources.raw import (
    CART_ACTIVITY_SCHEMA,
    CSV_SOURCES,
    DOCUMENT_SOURCES,
    RAW_TABLES,
    WORKBOOK_SOURCES,
    dataset_path,
    scan_parquet,
)
from shopwright.sources.workbooks import read_workbooks

DOCUMENT_ID = "_id"
RAW_DATABASE = "raw"


def land_raw(df: DataFrame, root: str, name: str) -> str:
    """Write one dataset unchanged to ``<root>/<name>.parquet``, replacing the last copy."""
    path = dataset_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def stage_raw(sources: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Land every source in the raw zone and report each copy's rows and columns.

    Document sources lose their ``_id`` field. The report is computed from the written
    copies, in one job over all of them.
    """
    spark = next(iter(sources.values())).sparkSession
    written = {}
    for name, df in sources.items():
        if name in DOCUMENT_SOURCES and DOCUMENT_ID in df.columns:
            df = df.drop(DOCUMENT_ID)
        written[name] = land_raw(df, root, name)
    parts = []
    for name, path in written.items():
        copy = scan_parquet(spark, path)
        parts.append(
            copy.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"), "rows", F.lit(len(copy.columns)).cast("int").alias("columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database if missing; its folder is ``location`` or a new shared folder.

    Only external tables are created in it, so the folder stays empty; naming it keeps the
    catalog from creating folders under the session's default warehouse directory.
    """
    from shopwright.session import shared_dir

    if spark.catalog.databaseExists(database):
        return
    where = location or shared_dir(spark, f"catalog-{database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{where}'")


def register_raw_tables(spark: SparkSession, root: str, names=RAW_TABLES, database: str = RAW_DATABASE) -> list[str]:
    """Register each raw dataset under ``root`` as an external catalog table, replacing any old one.

    A table has every column that any of its files has, null where a file lacks it; all footers are read in a
    distributed job. Nanosecond times, which Spark has no type for, are read as whole numbers.
    """
    ensure_database(spark, database)
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    registered = []
    for name in names:
        path = dataset_path(root, name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.option("mergeSchema", True).parquet(path).schema)
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet LOCATION '{path}'")
        registered.append(f"{database}.{name}")
    return registered


def filled_columns(spark: SparkSession, root: str, names=RAW_TABLES, database: str = RAW_DATABASE) -> DataFrame:
    """Register raw datasets and report each column's type and how many rows have a value: dataset, column, type, filled."""
    register_raw_tables(spark, root, names, database)
    parts = []
    for name in names:
        table = spark.table(f"`{database}`.`{name}`")
        counts = table.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in table.columns])
        each = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(kind).alias("type"), F.col(f"`{c}`").alias("filled")) for c, kind in table.dtypes])
        parts.append(counts.select(F.lit(name).alias("dataset"), F.inline(each)))
    return reduce(DataFrame.union, parts)


def discover_schemas(spark: SparkSession, root: str, names=RAW_TABLES, database: str = RAW_DATABASE) -> DataFrame:
    """Register every raw dataset and list its columns: dataset, column, position, type.

    Schemas come from the Parquet footers; the listing is catalog metadata, not data.
    """
    register_raw_tables(spark, root, names, database)
    rows = []
    for name in names:
        for pos, field in enumerate(spark.table(f"`{database}`.`{name}`").schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "dataset string, column string, position int, type string")


def query_raw(spark: SparkSession, sql: str, root: str | None = None, database: str = RAW_DATABASE) -> DataFrame:
    """Run an ad hoc SQL statement over the registered raw tables, reading them in place.

    With ``root`` the raw datasets there are registered first. Table names in ``sql``
    resolve in ``database``.
    """
    if root is not None:
        register_raw_tables(spark, root, database=database)
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous)


# A typical analyst question asked directly of the raw zone: order rows and distinct
# customers per month and status, with the raw text dates cut to their month.
DEFAULT_ADHOC_SQL = """
SELECT substr(order_date, 1, 7) AS month, order_status, COUNT(*) AS order_rows,
       COUNT(DISTINCT customer_id) AS customers
FROM shop_orders
WHERE order_date IS NOT NULL
GROUP BY substr(order_date, 1, 7), order_status
"""


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The twelve shop sources as stored under ``root`` (every column, ``_id`` included)."""
    from shopwright.sources.raw import read_raw

    return {name: read_raw(spark, root, name, typed=False) for name in RAW_TABLES}


def read_exports(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """The shop's sources, each read from its own kind of file: documents, CSV lists, workbooks or Parquet extracts."""
    found = {}
    for name, path in paths.items():
        if name in DOCUMENT_SOURCES:
            found[name] = read_documents(spark, path)
        elif name in CSV_SOURCES:
            found[name] = read_csv(spark, path, CAMPAIGNS_CSV_SCHEMA)
        elif name in WORKBOOK_SOURCES:
            found[name] = read_workbooks(spark, path, CART_ACTIVITY_SCHEMA)
        else:
            found[name] = scan_parquet(spark, path)
    return found


def run_discover_raw_schemas(spark: SparkSession, root: str, raw_zone: str | None = None) -> DataFrame:
    """Stage the sources under ``root``, then detect and register every staged schema."""
    from shopwright.session import shared_dir

    zone = raw_zone or shared_dir(spark, "raw-zone")
    stage_raw(read_sources(spark, root), zone)
    return discover_schemas(spark, zone)


def run_query_raw_adhoc(spark: SparkSession, root: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """An ad hoc statement over the raw datasets under ``root``, read in place."""
    return query_raw(spark, sql, root=root)


def _stage_sql() -> str:
    from shopwright.sources.raw import RAW_COLUMNS

    parts = []
    for name, cols in RAW_COLUMNS.items():
        width = len([c for c in cols if not (name in DOCUMENT_SOURCES and c == DOCUMENT_ID)])
        parts.append(f"SELECT '{name}' AS dataset, COUNT(*) AS rows, CAST({width} AS INTEGER) AS columns FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _schemas_sql() -> str:
    parts = []
    for name in RAW_TABLES:
        drop = f"WHERE column_name <> '{DOCUMENT_ID}'" if name in DOCUMENT_SOURCES else ""
        parts.append(
            f"SELECT '{name}' AS dataset, column_name AS \"column\", "
            f"CAST(row_number() OVER () AS INTEGER) AS position, "
            f"CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' "
            f"WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS type "
            f"FROM (SELECT * FROM (DESCRIBE {name}) {drop}) d"
        )
    return "\nUNION ALL\n".join(parts)


STAGE_RAW_SOURCES_SQL = _stage_sql()
DISCOVER_RAW_SCHEMAS_SQL = _schemas_sql()
QUERY_RAW_ADHOC_SQL = DEFAULT_ADHOC_SQL
