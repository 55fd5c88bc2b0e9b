"""Return analytics: return rates per category, reasons per month, refund reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.rules import clean_label, money_sum, parse_timestamp
from shopwright.operators.cleaning import dedupe_rows, require_keys
from shopwright.operators.dimensional import impute_refunds
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import label, msum, ts, with_curated
from shopwright.plans.reports import product_categories


def _returned_lines(items: DataFrame, returns: DataFrame) -> DataFrame:
    per_line = returns.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("__returns"),
        F.sum(F.col("refund_amount").cast("decimal(38,2)")).alias("__refunds"),
    )
    return items.select("order_id", "product_id").join(per_line, ["order_id", "product_id"], "left")


def return_rate_by_category(items: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: lines, returned lines, return rate and refunds of matching returns.

    Returns are reduced to one row per line key and lines to one row per product before
    the category join, so the best-selling product is a single row there. Lines of
    unknown products fall in the null category.
    """
    lines = _returned_lines(items, returns)
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("__lines"),
        F.count("__returns").alias("__returned"),
        F.sum("__refunds").alias("__refunds"),
    )
    with_cat = per_product.join(product_categories(products), "product_id", "left")
    refunds = F.coalesce(F.sum("__refunds"), F.lit(0).cast("decimal(38,2)"))
    return with_cat.groupBy("category").agg(
        F.sum("__lines").cast("bigint").alias("lines"),
        F.sum("__returned").cast("bigint").alias("returned_lines"),
        refunds.alias("__r"),
    ).select(
        "category",
        "lines",
        "returned_lines",
        (F.col("returned_lines") / F.col("lines")).alias("return_rate"),
        F.col("__r").cast("double").alias("refunds"),
    )


def return_reasons_monthly(returns: DataFrame) -> DataFrame:
    """Returns and refunds per month of return and normalised reason."""
    day = F.to_date("return_date")
    return returns.groupBy(
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        clean_label("reason").alias("reason_key"),
    ).agg(
        F.count(F.lit(1)).alias("returns"),
        F.coalesce(money_sum("refund_amount"), F.lit(0.0)).alias("refunds"),
    )


def filtered_returns(raw_returns: DataFrame) -> DataFrame:
    """Raw returns after the id filter and exact dedupe that curation applies."""
    return dedupe_rows(require_keys(raw_returns, ["return_id", "order_id", "product_id"]))


def refund_reconciliation(raw_returns: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of return: refunds given in the source against imputed and missing ones.

    The filtered raw returns are imputed exactly as curation does while the source refund
    is kept beside the result, so each row knows both values without matching the curated
    table back to the raw one.
    """
    raw = filtered_returns(raw_returns).withColumn("return_date", parse_timestamp("return_date"))
    both = impute_refunds(raw.withColumn("__given", F.col("refund_amount")), items)
    given = F.col("__given").isNotNull()
    imputed = F.col("__given").isNull() & F.col("refund_amount").isNotNull()
    day = F.to_date("return_date")
    zero = F.lit(0).cast("decimal(38,2)")
    return both.groupBy(F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.count(F.when(given, True)).alias("given"),
        F.coalesce(F.sum(F.when(given, F.col("__given").cast("decimal(38,2)"))), zero)
        .cast("double")
        .alias("given_amount"),
        F.count(F.when(imputed, True)).alias("imputed"),
        F.coalesce(F.sum(F.when(imputed, F.col("refund_amount").cast("decimal(38,2)"))), zero)
        .cast("double")
        .alias("imputed_amount"),
        F.count(F.when(F.col("refund_amount").isNull(), True)).alias("missing"),
    )


def run_return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of order lines returned, and refunds, per product category."""
    c = Curated(spark, root)
    return return_rate_by_category(c.fact_order_items, c.fact_returns, c.dim_products)


def run_return_reasons_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Returns per month and normalised reason."""
    return return_reasons_monthly(Curated(spark, root).fact_returns)


def run_refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly given, imputed and missing refunds."""
    c = Curated(spark, root)
    return refund_reconciliation(c.raw["order_returns"], c.fact_order_items)


RETURN_RATE_BY_CATEGORY_SQL = with_curated("""
, pl AS (SELECT order_id, product_id, COUNT(*) AS n, SUM(CAST(refund_amount AS DECIMAL(38,2))) AS ref
         FROM fact_returns GROUP BY 1, 2),
  l AS (SELECT i.order_id, i.product_id, pl.n, pl.ref FROM fact_order_items i
        LEFT JOIN pl ON i.order_id = pl.order_id AND i.product_id = pl.product_id),
  lc AS (SELECT l.*, p.category FROM l LEFT JOIN (SELECT DISTINCT product_id, category FROM dim_products) p
         ON l.product_id = p.product_id)
SELECT category, COUNT(*) AS lines, COUNT(n) AS returned_lines, COUNT(n) / COUNT(*) AS return_rate,
       CAST(coalesce(SUM(ref), 0) AS DOUBLE) AS refunds
FROM lc GROUP BY 1
""")

RETURN_REASONS_MONTHLY_SQL = with_curated(f"""
SELECT CAST(year(CAST(return_date AS DATE)) AS INTEGER) AS year, CAST(month(CAST(return_date AS DATE)) AS INTEGER) AS month,
       {label('reason')} AS reason_key, COUNT(*) AS returns, coalesce({msum('refund_amount')}, 0.0) AS refunds
FROM fact_returns GROUP BY 1, 2, 3
""")

REFUND_RECONCILIATION_SQL = with_curated(f"""
, raw AS (SELECT order_id, product_id, return_id, {ts('return_date')} AS return_date, reason, refund_amount
          FROM (SELECT DISTINCT * FROM order_returns
                WHERE return_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL) d),
  m AS (SELECT raw.return_date, raw.refund_amount,
               coalesce(raw.refund_amount,
                        CAST(round(CAST(i.net_amount AS DECIMAL(18,6)) * CAST(0.95 AS DECIMAL(4,2)), 2) AS DOUBLE))
                 AS curated
        FROM raw LEFT JOIN fact_order_items i ON raw.order_id = i.order_id AND raw.product_id = i.product_id)
SELECT CAST(year(CAST(return_date AS DATE)) AS INTEGER) AS year, CAST(month(CAST(return_date AS DATE)) AS INTEGER) AS month,
       COUNT(*) AS returns, COUNT(*) FILTER (WHERE refund_amount IS NOT NULL) AS given,
       CAST(coalesce(SUM(CAST(refund_amount AS DECIMAL(38,2))) FILTER (WHERE refund_amount IS NOT NULL), 0) AS DOUBLE) AS given_amount,
       COUNT(*) FILTER (WHERE refund_amount IS NULL AND curated IS NOT NULL) AS imputed,
       CAST(coalesce(SUM(CAST(curated AS DECIMAL(38,2))) FILTER (WHERE refund_amount IS NULL AND curated IS NOT NULL), 0) AS DOUBLE) AS imputed_amount,
       COUNT(*) FILTER (WHERE curated IS NULL) AS missing
FROM m GROUP BY 1, 2
""")
