"""Data checks of the warehouse's declared keys and limits, and of the raw datasets.

The warehouse declares primary keys, foreign keys, text lengths and one NOT NULL column,
but Parquet tables do not enforce them. These audits count violations and keep every row.
Each audit unions one small aggregate per table or column into a single plan, so one job
computes the whole report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import model
from shopwright.functions.rules import is_bad_time_text
from shopwright.plans.curated_sql import with_curated
from shopwright.plans.warehouse import Warehouse
from shopwright.session import shared_dir, use_utc
from shopwright.sources.raw import RAW_TABLES, RawZone

# Raw text time columns validated before curation.
RAW_TIME_COLUMNS = (
    ("shop_orders", "order_date"),
    ("order_items", "order_date"),
    ("products", "created_at"),
    ("customers", "date_of_birth"),
    ("customers", "signup_date"),
    ("order_returns", "return_date"),
    ("shipments", "shipment_date"),
    ("shipments", "delivery_date"),
    ("inventory_logs", "last_updated"),
    ("campaigns", "campaign_start_date"),
    ("campaigns", "campaign_end_date"),
)

DOCUMENT_ID = "_id"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table with a declared key: null keys and non-null key values found twice or more."""
    parts = []
    for name, spec in model.WAREHOUSE_TABLES.items():
        if spec.primary_key is None or name not in tables:
            continue
        key = spec.primary_key
        per_key = tables[name].groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_keys"),
                F.count(F.when(F.col("__k").isNotNull() & (F.col("__n") > 1), True)).alias("duplicate_keys"),
            ).select(F.lit(name).alias("table"), F.lit(key).alias("key_column"), "null_keys", "duplicate_keys")
        )
    return _union(parts)


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared reference: child rows whose non-null value has no parent row.

    Each different value is looked up once with its number of rows, so a value that most rows have isn't sorted in one task.
    """
    parts = []
    for name, spec in model.WAREHOUSE_TABLES.items():
        for column, parent, parent_col in spec.references:
            if name not in tables or parent not in tables:
                continue
            child = tables[name].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
            parents = tables[parent].select(F.col(parent_col).alias("__v")).where(F.col("__v").isNotNull()).distinct()
            orphans = child.join(parents, "__v", "left_anti").agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("orphans"))
            parts.append(orphans.select(F.lit(name).alias("table"), F.lit(column).alias("column"), "orphans"))
    return _union(parts)


def audit_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per length-limited column: values longer than the limit, and nulls where NOT NULL."""
    parts = []
    for name, spec in model.WAREHOUSE_TABLES.items():
        if not spec.max_lengths or name not in tables:
            continue
        aggs = []
        for column, limit in spec.max_lengths:
            aggs.append(F.count(F.when(F.length(F.col(column)) > limit, True)).alias(f"{column}__long"))
            if column in spec.not_null:
                aggs.append(F.count(F.when(F.col(column).isNull(), True)).alias(f"{column}__nulls"))
        row = tables[name].agg(*aggs)
        for column, limit in spec.max_lengths:
            nulls = F.col(f"{column}__nulls") if column in spec.not_null else F.lit(0).cast("bigint")
            parts.append(
                row.select(
                    F.lit(name).alias("table"),
                    F.lit(column).alias("column"),
                    F.lit(limit).cast("int").alias("max_length"),
                    F.col(f"{column}__long").alias("too_long"),
                    nulls.alias("nulls"),
                )
            )
    return _union(parts)


def raw_column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, nulls and exact distinct non-null values."""
    parts = []
    for name, df in raw.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count(F.col(c)).alias(f"__nn{i}"))
            aggs.append(F.countDistinct(F.col(c)).alias(f"__d{i}"))
        row = df.agg(*aggs)
        for i, c in enumerate(df.columns):
            parts.append(
                row.select(
                    F.lit(name).alias("table"),
                    F.lit(c).alias("column"),
                    F.col("__rows").alias("rows"),
                    (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
                    F.col(f"__d{i}").alias("distinct_values"),
                )
            )
    return _union(parts)


def duplicate_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, repeated rows, conflicting ids and null ids.

    The id column is each table's first column; a document ``_id`` is left out.
    """
    parts = []
    for name, df in raw.items():
        df = df.drop(DOCUMENT_ID)
        id_col = df.columns[0]
        totals = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(id_col).isNull(), True)).alias("null_ids"),
        )
        distinct_rows = df.distinct()
        per_id = distinct_rows.groupBy(F.col(id_col).alias("__id")).agg(F.count(F.lit(1)).alias("__n"))
        stats = per_id.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.when(F.col("__id").isNotNull() & (F.col("__n") > 1), True)).alias("conflicting_ids"),
        )
        parts.append(
            totals.withColumn("__one", F.lit(1))
            .join(stats.withColumn("__one", F.lit(1)), "__one")
            .select(
                F.lit(name).alias("table"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "conflicting_ids",
                "null_ids",
            )
        )
    return _union(parts)


def quarantine_bad_dates(raw: dict[str, DataFrame], out_path: str | None = None) -> DataFrame:
    """Per raw text time column: rows whose non-null value does not parse.

    With ``out_path`` the offending rows are written there as Parquet with their table,
    column, value and the whole raw row as JSON, and the counts are read back from that
    copy; the raw datasets are never modified.
    """
    quarantined = []
    for table, column in RAW_TIME_COLUMNS:
        if table not in raw:
            continue
        df = raw[table]
        quarantined.append(
            df.where(is_bad_time_text(column)).select(
                F.lit(table).alias("table"),
                F.lit(column).alias("column"),
                F.col(column).cast("string").alias("value"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
            )
        )
    bad = _union(quarantined)
    if out_path is not None:
        bad.write.mode("overwrite").parquet(out_path)
        bad = raw[next(iter(raw))].sparkSession.read.parquet(out_path)
    counts = bad.groupBy("table", "column").agg(F.count(F.lit(1)).alias("bad_rows"))
    spark = raw[next(iter(raw))].sparkSession
    every = spark.createDataFrame([(t, c) for t, c in RAW_TIME_COLUMNS if t in raw], "table string, column string")
    return every.join(counts, ["table", "column"], "left").select(
        "table", "column", F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows")
    )


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    zone = RawZone(spark, root)
    return {name: zone.untyped(name) for name in RAW_TABLES}


def _warehouse_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = Warehouse(spark, root)
    return {name: w.table(name) for name in model.WAREHOUSE_TABLES}


def catalog_tables(spark: SparkSession, database: str = "dw") -> dict[str, DataFrame]:
    """The fourteen warehouse tables of a loaded warehouse database, read from the catalog.

    Auditing these reads each stored table once instead of recomputing it from raw data,
    which is how the audits should run after a build on a cluster.
    """
    return {name: spark.table(f"`{database}`.`{name}`") for name in model.WAREHOUSE_TABLES}


def audit_warehouse(spark: SparkSession, database: str = "dw") -> dict[str, DataFrame]:
    """All three warehouse audits of a loaded warehouse database."""
    tables = catalog_tables(spark, database)
    return {
        "audit_primary_keys": audit_primary_keys(tables),
        "audit_foreign_keys": audit_foreign_keys(tables),
        "audit_columns": audit_columns(tables),
    }


def run_audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated primary keys of the warehouse built from ``root``."""
    return audit_primary_keys(_warehouse_tables(spark, root))


def run_audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned references of the warehouse built from ``root``."""
    return audit_foreign_keys(_warehouse_tables(spark, root))


def run_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Text length and NOT NULL violations of the warehouse built from ``root``."""
    return audit_columns(_warehouse_tables(spark, root))


def run_raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of every raw dataset."""
    return raw_column_profile(_raw_tables(spark, root))


def run_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and conflicting rows of every raw dataset."""
    return duplicate_report(_raw_tables(spark, root))


def run_quarantine_bad_dates(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Unparsable raw times, with the offending rows written to ``out_path``.

    Without ``out_path`` the rows go to a new folder under the shared checkpoint root.
    """
    use_utc(spark)
    return quarantine_bad_dates(_raw_tables(spark, root), out_path or shared_dir(spark, "quarantine"))


def _pk_sql() -> str:
    parts = []
    for name, spec in model.WAREHOUSE_TABLES.items():
        if spec.primary_key is None:
            continue
        k = spec.primary_key
        parts.append(
            f"SELECT '{name}' AS \"table\", '{k}' AS key_column, "
            f"CAST(coalesce(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys, "
            f"COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys "
            f"FROM (SELECT {k} AS k, COUNT(*) AS n FROM {name} GROUP BY 1) g"
        )
    return "\nUNION ALL\n".join(parts)


def _fk_sql() -> str:
    parts = []
    for name, spec in model.WAREHOUSE_TABLES.items():
        for column, parent, parent_col in spec.references:
            parts.append(
                f"SELECT '{name}' AS \"table\", '{column}' AS \"column\", COUNT(*) AS orphans FROM {name} c "
                f"WHERE c.{column} IS NOT NULL AND c.{column} NOT IN "
                f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL)"
            )
    return "\nUNION ALL\n".join(parts)


def _columns_sql() -> str:
    parts = []
    for name, spec in model.WAREHOUSE_TABLES.items():
        for column, limit in spec.max_lengths:
            nulls = f"COUNT(*) FILTER (WHERE {column} IS NULL)" if column in spec.not_null else "CAST(0 AS BIGINT)"
            parts.append(
                f"SELECT '{name}' AS \"table\", '{column}' AS \"column\", CAST({limit} AS INTEGER) AS max_length, "
                f"COUNT(*) FILTER (WHERE length({column}) > {limit}) AS too_long, {nulls} AS nulls FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


def _profile_sql() -> str:
    from shopwright.sources.raw import RAW_COLUMNS

    parts = []
    for name, cols in RAW_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT '{name}' AS \"table\", '{c}' AS \"column\", COUNT(*) AS rows, "
                f"COUNT(*) - COUNT(\"{c}\") AS nulls, COUNT(DISTINCT \"{c}\") AS distinct_values FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    from shopwright.sources.raw import RAW_COLUMNS

    parts = []
    for name, cols in RAW_COLUMNS.items():
        cols = [c for c in cols if c != DOCUMENT_ID]
        collist = ", ".join(cols)
        parts.append(
            f"SELECT '{name}' AS \"table\", (SELECT COUNT(*) FROM {name}) AS rows, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {collist} FROM {name}) d) AS distinct_rows, "
            f"(SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {collist} FROM {name}) d) "
            f"AS repeated_rows, "
            f"(SELECT COUNT(*) FROM (SELECT {cols[0]} FROM (SELECT DISTINCT {collist} FROM {name}) d "
            f"WHERE {cols[0]} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1) g) AS conflicting_ids, "
            f"(SELECT COUNT(*) FROM {name} WHERE {cols[0]} IS NULL) AS null_ids"
        )
    return "\nUNION ALL\n".join(parts)


def _quarantine_sql() -> str:
    from shopwright.plans.curated_sql import ts

    parts = [
        f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", "
        f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {ts(c)} IS NULL) AS bad_rows FROM {t}"
        for t, c in RAW_TIME_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


AUDIT_PRIMARY_KEYS_SQL = with_curated(_pk_sql())
AUDIT_FOREIGN_KEYS_SQL = with_curated(_fk_sql())
AUDIT_COLUMNS_SQL = with_curated(_columns_sql())
RAW_COLUMN_PROFILE_SQL = _profile_sql()
DUPLICATE_REPORT_SQL = _duplicates_sql()
QUARANTINE_BAD_DATES_SQL = _quarantine_sql()
