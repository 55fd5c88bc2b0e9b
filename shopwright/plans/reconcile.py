"""What became of every raw row: kept in the warehouse, or dropped and why.

The outcomes follow the rules of the curated tables. Copies are not marked one by one: rows are counted by
the values that make them copies, so a row that was extracted very often is one small count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.rules import parse_timestamp
from shopwright.plans.curated_sql import ts, with_curated
from shopwright.plans.warehouse import Warehouse
from shopwright.sources.raw import RAW_TABLES

INCOMPLETE, UNKNOWN_PRODUCT, REPEATED, KEPT = "incomplete", "unknown_product", "repeated", "kept"
# Columns that a row can't do without; None for all of them.
NEEDED = {
    "shop_orders": None,
    "products": None,
    "ad_clicks": None,
    "order_returns": ("return_id", "order_id", "product_id"),
    "shipments": ("shipment_id", "order_id"),
    "campaigns": ("campaign_id",),
    "customers": ("customer_id",),
    "inventory_logs": ("product_id", "warehouse"),
}
# Columns whose values make two rows copies of each other; None for all of them. Other datasets keep every row.
COPIES = {
    "shop_orders": None,
    "products": None,
    "ad_clicks": None,
    "order_returns": None,
    "shipments": None,
    "campaigns": None,
    "order_items": ("order_id", "product_id"),
}


def _incomplete(rows: DataFrame, columns: tuple[str, ...]) -> Column:
    """Whether a row lacks a value, not-a-number included."""
    types = dict(rows.dtypes)
    gaps = [F.col(c).isNull() | (F.isnan(c) if types[c] == "double" else F.lit(False)) for c in columns]
    return reduce(Column.__or__, gaps, F.lit(False))


def outcomes(warehouse: Warehouse, name: str) -> DataFrame:
    """``dataset, outcome, rows`` of one raw dataset."""
    rows = warehouse.raw[name]
    if name == "shop_orders":
        # An order whose date doesn't parse is incomplete, and dates are compared as times.
        rows = rows.withColumn("order_date", parse_timestamp("order_date"))
    needed = NEEDED.get(name, ())
    outcome = F.when(_incomplete(rows, rows.columns if needed is None else needed), INCOMPLETE)
    if name == "inventory_logs":
        known = warehouse.dim_products.select("product_id").distinct().withColumn("known", F.lit(True))
        rows = rows.join(known, "product_id", "left")
        outcome = F.coalesce(outcome, F.when(F.col("known").isNull(), UNKNOWN_PRODUCT))
    if name not in COPIES:
        found = rows.groupBy(F.coalesce(outcome, F.lit(KEPT)).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    else:
        groups = rows.groupBy(outcome.alias("dropped"), *(COPIES[name] or rows.columns)).agg(F.count(F.lit(1)).alias("n"))
        whole = F.col("dropped").isNull()
        each = F.array(
            F.struct(F.coalesce("dropped", F.lit(KEPT)).alias("outcome"), F.when(whole, 1).otherwise(F.col("n")).alias("rows")),
            F.struct(F.lit(REPEATED).alias("outcome"), F.when(whole, F.col("n") - 1).otherwise(0).alias("rows")),
        )
        found = groups.select(F.inline(each)).groupBy("outcome").agg(F.sum("rows").alias("rows")).where("rows > 0")
    return found.select(F.lit(name).alias("dataset"), "outcome", F.col("rows").cast("bigint"))


def reconcile_raw_rows(warehouse: Warehouse) -> DataFrame:
    """``dataset, outcome, rows`` of all raw datasets; the rows of a dataset add up to its raw row count."""
    return reduce(DataFrame.union, [outcomes(warehouse, name) for name in RAW_TABLES])


def run_reconcile_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """An account of every raw row of the raw zone at ``root``."""
    return reconcile_raw_rows(Warehouse(spark, root))


# For each dataset: which rows are incomplete, and the different rows among the others; None if all are kept.
_RULES = {
    "shop_orders": (f"order_id IS NULL OR customer_id IS NULL OR {ts('order_date')} IS NULL OR order_status IS NULL", f"order_id, customer_id, {ts('order_date')}, order_status"),
    "order_items": ("FALSE", "order_id, product_id"),
    "products": ("product_id IS NULL OR name IS NULL OR category IS NULL OR brand IS NULL OR price IS NULL OR rating IS NULL OR created_at IS NULL", "*"),
    "customers": ("customer_id IS NULL", None),
    "order_returns": ("return_id IS NULL OR order_id IS NULL OR product_id IS NULL", "*"),
    "shipments": ("shipment_id IS NULL OR order_id IS NULL", "*"),
    "campaigns": ("campaign_id IS NULL", "*"),
    "ad_clicks": ("click_id IS NULL OR customer_id IS NULL OR campaign_id IS NULL OR click_time IS NULL OR ad_platform IS NULL", "* EXCLUDE (_id)"),
    "reviews": ("FALSE", None),
    "web_sessions": ("FALSE", None),
    "cart_activity": ("FALSE", None),
}


def _outcomes_sql() -> str:
    parts = []
    for name, (gap, same) in _RULES.items():
        parts.append(f"SELECT '{name}' AS dataset, 'incomplete' AS outcome, COUNT(*) AS rows FROM {name} WHERE {gap}")
        kept = f"SELECT COUNT(*) FROM (SELECT DISTINCT {same} FROM {name} WHERE NOT ({gap}))" if same else f"SELECT COUNT(*) FROM {name} WHERE NOT ({gap})"
        parts.append(f"SELECT '{name}', 'kept', ({kept})")
        parts.append(f"SELECT '{name}', 'repeated', COUNT(*) - ({kept}) FROM {name} WHERE NOT ({gap})")
    gap, known = "warehouse IS NULL OR product_id IS NULL", "product_id IN (SELECT product_id FROM dim_products)"
    for outcome, rule in (("incomplete", gap), ("unknown_product", f"NOT ({gap}) AND NOT {known}"), ("kept", f"NOT ({gap}) AND {known}")):
        parts.append(f"SELECT 'inventory_logs', '{outcome}', COUNT(*) FROM inventory_logs WHERE {rule}")
    return with_curated("SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") t WHERE rows > 0")


RECONCILE_RAW_ROWS_SQL = _outcomes_sql()
