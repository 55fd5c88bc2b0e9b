"""Sales analytics over order lines, orders and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.calendar import DEFAULT_CALENDAR, Calendar, dim_date
from shopwright.functions.rules import money_sum
from shopwright.operators.ranking import top_k_with_ties, trailing_mean_by_day
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import msum, with_curated
from shopwright.plans.reports import product_categories

# Order net value bands: (label, lower bound inclusive, upper bound exclusive).
ORDER_VALUE_BANDS = (
    ("lt0", None, 0),
    ("0-25", 0, 25),
    ("25-50", 25, 50),
    ("50-100", 50, 100),
    ("100-250", 100, 250),
    ("250-500", 250, 500),
    ("500-1000", 500, 1000),
    ("1000+", 1000, None),
)

# Discount bands over the defaulted percentage d: 'none' is d = 0, the others are
# (lower exclusive, upper inclusive]; anything else is 'other'.
DISCOUNT_BANDS = (("1-10", 0, 10), ("11-25", 10, 25), ("26-50", 25, 50))

# A product pair is reported when at least this many orders hold both products.
MIN_PAIR_ORDERS = 5


def daily_net_sales(items: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Per calendar day: distinct orders, net amount (0 when none) and trailing 7-day mean."""
    per_day = (
        items.where(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.countDistinct("order_id").alias("orders"), money_sum("net_amount").alias("net_amount"))
    )
    days = calendar_days.select(F.col("date").alias("day"), F.col("date_key"))
    daily = days.join(per_day, "date_key", "left").select(
        "day",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("net_amount"), F.lit(0.0)).alias("net_amount"),
    )
    return trailing_mean_by_day(daily, "day", "net_amount", 7, "avg_7d")


def top_products_monthly(items: DataFrame, k: int = 10) -> DataFrame:
    """Per month, products ranked by net sales; rank <= k with ties included."""
    lines = items.where(F.col("date_key").isNotNull() & F.col("net_amount").isNotNull())
    per_product = lines.groupBy(
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
        "product_id",
    ).agg(money_sum("net_amount").alias("net_amount"), F.sum("quantity").cast("bigint").alias("units"))
    return top_k_with_ties(per_product, ["year", "month"], "net_amount", k).select(
        "year", "month", "product_id", "net_amount", "units", "rank"
    )


def category_yoy_growth(items: DataFrame, products: DataFrame) -> DataFrame:
    """Net sales per category and year with the previous year's sales and the growth.

    Lines are summed per product and year before the category join, so the join sees one
    row per product-year instead of every line (and the best-selling product is one row).
    """
    per_product = (
        items.where(F.col("date_key").isNotNull())
        .groupBy("product_id", F.year("order_date").cast("int").alias("year"))
        .agg(F.sum(F.col("net_amount").cast("decimal(38,2)")).alias("__net"))
    )
    yearly = (
        per_product.join(product_categories(products), "product_id")
        .groupBy("category", "year")
        .agg(F.sum("__net").cast("double").alias("net_amount"))
    )
    prev = yearly.select(
        F.col("category").alias("__cat"),
        (F.col("year") + 1).alias("__year"),
        F.col("net_amount").alias("prev_net_amount"),
    )
    joined = yearly.join(
        prev, yearly["category"].eqNullSafe(prev["__cat"]) & (yearly["year"] == prev["__year"]), "left"
    )
    growth = F.when(
        F.col("prev_net_amount").isNotNull() & (F.col("prev_net_amount") != 0),
        (F.col("net_amount") - F.col("prev_net_amount")) / F.col("prev_net_amount"),
    )
    return joined.select("category", "year", "net_amount", "prev_net_amount", growth.alias("growth"))


def _band(value, bands):
    expr = None
    for label, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value < high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def order_value_histogram(orders: DataFrame) -> DataFrame:
    """Orders and net value per year and fixed net-value band."""
    band = _band(F.col("net_amount"), ORDER_VALUE_BANDS)
    return orders.groupBy(F.year("order_date").cast("int").alias("year"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("net_amount").alias("net_amount")
    )


def discount_band_sales(items: DataFrame) -> DataFrame:
    """Lines, mean quantity, gross and net per discount band."""
    d = F.col("discount_percent")
    band = F.when(d == 0, F.lit("none"))
    for label, low, high in DISCOUNT_BANDS:
        band = band.when((d > low) & (d <= high), F.lit(label))
    band = band.otherwise(F.lit("other"))
    return items.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("quantity").alias("avg_quantity"),
        money_sum("total_amount").alias("gross_amount"),
        money_sum("net_amount").alias("net_amount"),
    )


def basket_pairs(items: DataFrame, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Unordered product pairs held by at least ``min_orders`` orders, with their support.

    A pair can only reach ``min_orders`` if each of its products is in that many orders, so
    lines of rarer products are pruned before the self-join on ``order_id`` (the a-priori
    rule). The join is an equi-join per order: each order contributes only the pairs of its
    own frequent products, and pair counts are combined map-side before the shuffle.
    """
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_orders)
    kept = lines.join(frequent.select("product_id"), "product_id", "left_semi")
    a = kept.select(F.col("order_id"), F.col("product_id").alias("product_a"))
    b = kept.select(F.col("order_id").alias("__o"), F.col("product_id").alias("product_b"))
    pairs = a.join(b, (a["order_id"] == b["__o"]) & (a["product_a"] < b["product_b"]))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    total_orders = (
        items.select("order_id").distinct().agg(F.count(F.lit(1)).alias("__total")).withColumn("__one", F.lit(1))
    )
    return (
        counted.where(F.col("orders") >= min_orders)
        .withColumn("__one", F.lit(1))
        .join(F.broadcast(total_orders), "__one")
        .select("product_a", "product_b", "orders", (F.col("orders") / F.col("__total")).alias("support"))
    )


def run_daily_net_sales(spark: SparkSession, root: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Daily net sales trend of the raw zone at ``root``."""
    c = Curated(spark, root, calendar)
    return daily_net_sales(c.fact_order_items, dim_date(spark, calendar))


def run_top_products_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-selling products per month, ties included."""
    return top_products_monthly(Curated(spark, root).fact_order_items)


def run_category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Category net sales per year with growth over the previous year."""
    c = Curated(spark, root)
    return category_yoy_growth(c.fact_order_items, c.dim_products)


def run_order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Order value distribution per year."""
    return order_value_histogram(Curated(spark, root).fact_orders)


def run_discount_band_sales(spark: SparkSession, root: str) -> DataFrame:
    """Order-line volume and revenue per discount band."""
    return discount_band_sales(Curated(spark, root).fact_order_items)


def run_basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Frequently co-purchased product pairs."""
    return basket_pairs(Curated(spark, root).fact_order_items)


DAILY_NET_SALES_SQL = with_curated(f"""
, per_day AS (SELECT date_key, COUNT(DISTINCT order_id) AS orders, {msum('net_amount')} AS net_amount
              FROM fact_order_items WHERE date_key IS NOT NULL GROUP BY 1),
  daily AS (SELECT d.date AS day, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
                   coalesce(p.net_amount, 0.0) AS net_amount
            FROM dim_date d LEFT JOIN per_day p ON d.date_key = p.date_key)
SELECT day, orders, net_amount,
       AVG(net_amount) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM daily
""")

TOP_PRODUCTS_MONTHLY_SQL = with_curated(f"""
, per_product AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, product_id,
           {msum('net_amount')} AS net_amount, CAST(SUM(quantity) AS BIGINT) AS units
    FROM fact_order_items WHERE date_key IS NOT NULL AND net_amount IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT year, month, product_id, net_amount, units,
         CAST(rank() OVER (PARTITION BY year, month ORDER BY net_amount DESC) AS INTEGER) AS rank
  FROM per_product) r
WHERE rank <= 10
""")

CATEGORY_YOY_GROWTH_SQL = with_curated(f"""
, yearly AS (
    SELECT p.category, CAST(year(i.order_date) AS INTEGER) AS year, {msum('i.net_amount')} AS net_amount
    FROM fact_order_items i JOIN (SELECT DISTINCT product_id, category FROM dim_products) p
      ON i.product_id = p.product_id
    WHERE i.date_key IS NOT NULL GROUP BY 1, 2)
SELECT y.category, y.year, y.net_amount, p.net_amount AS prev_net_amount,
       CASE WHEN p.net_amount IS NOT NULL AND p.net_amount <> 0
            THEN (y.net_amount - p.net_amount) / p.net_amount END AS growth
FROM yearly y LEFT JOIN yearly p ON y.category IS NOT DISTINCT FROM p.category AND p.year = y.year - 1
""")

ORDER_VALUE_HISTOGRAM_SQL = with_curated(f"""
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CASE WHEN net_amount < 0 THEN 'lt0' WHEN net_amount < 25 THEN '0-25' WHEN net_amount < 50 THEN '25-50'
            WHEN net_amount < 100 THEN '50-100' WHEN net_amount < 250 THEN '100-250'
            WHEN net_amount < 500 THEN '250-500' WHEN net_amount < 1000 THEN '500-1000' ELSE '1000+' END AS band,
       COUNT(*) AS orders, {msum('net_amount')} AS net_amount
FROM fact_orders GROUP BY 1, 2
""")

DISCOUNT_BAND_SALES_SQL = with_curated(f"""
SELECT CASE WHEN discount_percent = 0 THEN 'none' WHEN discount_percent > 0 AND discount_percent <= 10 THEN '1-10'
            WHEN discount_percent > 10 AND discount_percent <= 25 THEN '11-25'
            WHEN discount_percent > 25 AND discount_percent <= 50 THEN '26-50' ELSE 'other' END AS band,
       COUNT(*) AS lines, AVG(quantity) AS avg_quantity,
       {msum('total_amount')} AS gross_amount, {msum('net_amount')} AS net_amount
FROM fact_order_items GROUP BY 1
""")

BASKET_PAIRS_SQL = with_curated("""
, lines AS (SELECT DISTINCT order_id, product_id FROM fact_order_items WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders,
       COUNT(*) / (SELECT COUNT(DISTINCT order_id) FROM fact_order_items) AS support
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
""")


def monthly_kpis(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per calendar month of order: orders, customers, net sales, average order value and
    the share of orders with at least one return."""
    returned = returns.select("order_id").distinct().withColumn("__returned", F.lit(1))
    dated = orders.where(F.col("date_key").isNotNull()).join(returned, "order_id", "left")
    grouped = dated.groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum(F.col("net_amount").cast("decimal(38,2)")).alias("__net"),
        F.count("__returned").alias("returned_orders"),
    )
    return grouped.select(
        "year",
        "month",
        "orders",
        "customers",
        F.col("__net").cast("double").alias("net_amount"),
        (F.col("__net").cast("double") / F.col("orders")).alias("avg_order_value"),
        "returned_orders",
        (F.col("returned_orders") / F.col("orders")).alias("return_share"),
    )


def run_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order KPIs for the sales dashboard."""
    c = Curated(spark, root)
    return monthly_kpis(c.fact_orders, c.fact_returns)


MONTHLY_KPIS_SQL = with_curated("""
, r AS (SELECT DISTINCT order_id FROM fact_returns)
SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       COUNT(*) AS orders, COUNT(DISTINCT o.customer_id) AS customers,
       CAST(SUM(CAST(o.net_amount AS DECIMAL(38,2))) AS DOUBLE) AS net_amount,
       CAST(SUM(CAST(o.net_amount AS DECIMAL(38,2))) AS DOUBLE) / COUNT(*) AS avg_order_value,
       COUNT(r.order_id) AS returned_orders, COUNT(r.order_id) / COUNT(*) AS return_share
FROM fact_orders o LEFT JOIN r ON o.order_id = r.order_id
WHERE o.date_key IS NOT NULL GROUP BY 1, 2
""")
