"""Dashboard queries over the warehouse: sales, marketing and customers.

Facts are aggregated per key before they are joined, so each join sees one row per key
and hot keys (the guest account, the best-selling product, the biggest campaign) are
combined map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.rules import money_sum
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import msum, with_curated


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct (product_id, category) pairs; null is a category, text as written."""
    return products.select("product_id", "category").distinct()


def sales_report(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per year, month and category: distinct orders, units, gross and net amount.

    Only lines with a calendar day and a known product count; a line counts once for
    each distinct category its product has.
    """
    lines = items.where(F.col("date_key").isNotNull()).join(product_categories(products), "product_id")
    return lines.groupBy(
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
        "category",
    ).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total_amount").alias("gross_amount"),
        money_sum("net_amount").alias("net_amount"),
    )


def marketing_report(clicks: DataFrame) -> DataFrame:
    """Per campaign, platform, promoted product and discount: clicks and distinct clickers."""
    return clicks.groupBy("campaign_id", "ad_platform", "product_id", "discount_percent").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("customer_id").alias("customers"),
    )


def customer_report(
    customers: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    returns: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Per age group and gender: customers, orders, spend, delays, returns, refunds, rating."""
    order_owner = orders.select("order_id", "customer_id")
    per_orders = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("net_amount").alias("net_spend")
    )
    per_delays = (
        shipments.where(F.col("is_delayed_delivery") == 1)
        .select("order_id")
        .join(order_owner, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("delayed_shipments"))
    )
    per_returns = (
        returns.select("order_id", "refund_amount")
        .join(order_owner, "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("returns"), money_sum("refund_amount").alias("refunds"))
    )
    per_ratings = reviews.groupBy("customer_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n")
    )
    joined = (
        customers.select("customer_id", "age_group", "gender")
        .join(per_orders, "customer_id", "left")
        .join(per_delays, "customer_id", "left")
        .join(per_returns, "customer_id", "left")
        .join(per_ratings, "customer_id", "left")
    )
    rating_n = F.sum("rating_n")
    return joined.groupBy("age_group", "gender").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum(F.col("net_spend").cast("decimal(38,2)")).cast("double"), F.lit(0.0)).alias("net_spend"),
        F.coalesce(F.sum("delayed_shipments"), F.lit(0)).cast("bigint").alias("delayed_shipments"),
        F.coalesce(F.sum("returns"), F.lit(0)).cast("bigint").alias("returns"),
        F.coalesce(F.sum(F.col("refunds").cast("decimal(38,2)")).cast("double"), F.lit(0.0)).alias("refunds"),
        F.when(rating_n > 0, F.sum("rating_sum") / rating_n).cast("double").alias("avg_rating"),
    )


def run_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales dashboard over the raw zone at ``root``."""
    c = Curated(spark, root)
    return sales_report(c.fact_order_items, c.dim_products)


def run_marketing_report(spark: SparkSession, root: str) -> DataFrame:
    """Marketing dashboard over the raw zone at ``root``."""
    return marketing_report(Curated(spark, root).fact_ad_clicks)


def run_customer_report(spark: SparkSession, root: str) -> DataFrame:
    """Customer dashboard over the raw zone at ``root``."""
    c = Curated(spark, root)
    return customer_report(c.dim_customers, c.fact_orders, c.dim_shipments, c.fact_returns, c.dim_reviews)


SALES_REPORT_SQL = with_curated(f"""
SELECT CAST(year(i.order_date) AS INTEGER) AS year, CAST(month(i.order_date) AS INTEGER) AS month, p.category,
       COUNT(DISTINCT i.order_id) AS orders, CAST(SUM(i.quantity) AS BIGINT) AS units,
       {msum('i.total_amount')} AS gross_amount, {msum('i.net_amount')} AS net_amount
FROM fact_order_items i
JOIN (SELECT DISTINCT product_id, category FROM dim_products) p ON i.product_id = p.product_id
WHERE i.date_key IS NOT NULL
GROUP BY 1, 2, 3
""")

MARKETING_REPORT_SQL = with_curated("""
SELECT campaign_id, ad_platform, product_id, discount_percent, COUNT(*) AS clicks,
       COUNT(DISTINCT customer_id) AS customers
FROM fact_ad_clicks GROUP BY 1, 2, 3, 4
""")

CUSTOMER_REPORT_SQL = with_curated(f"""
, per_orders AS (SELECT customer_id, COUNT(*) AS orders, {msum('net_amount')} AS net_spend
                 FROM fact_orders GROUP BY 1),
  per_delays AS (SELECT o.customer_id, COUNT(*) AS delayed_shipments
                 FROM dim_shipments s JOIN fact_orders o ON s.order_id = o.order_id
                 WHERE s.is_delayed_delivery = 1 GROUP BY 1),
  per_returns AS (SELECT o.customer_id, COUNT(*) AS returns, {msum('r.refund_amount')} AS refunds
                  FROM fact_returns r JOIN fact_orders o ON r.order_id = o.order_id GROUP BY 1),
  per_ratings AS (SELECT customer_id, SUM(rating) AS rating_sum, COUNT(rating) AS rating_n
                  FROM dim_reviews GROUP BY 1)
SELECT c.age_group, c.gender, COUNT(*) AS customers,
       CAST(coalesce(SUM(po.orders), 0) AS BIGINT) AS orders,
       coalesce({msum('po.net_spend')}, 0.0) AS net_spend,
       CAST(coalesce(SUM(pd.delayed_shipments), 0) AS BIGINT) AS delayed_shipments,
       CAST(coalesce(SUM(pr.returns), 0) AS BIGINT) AS returns,
       coalesce({msum('pr.refunds')}, 0.0) AS refunds,
       CAST(CASE WHEN SUM(pt.rating_n) > 0 THEN SUM(pt.rating_sum) / SUM(pt.rating_n) END AS DOUBLE) AS avg_rating
FROM dim_customers c
LEFT JOIN per_orders po ON c.customer_id = po.customer_id
LEFT JOIN per_delays pd ON c.customer_id = pd.customer_id
LEFT JOIN per_returns pr ON c.customer_id = pr.customer_id
LEFT JOIN per_ratings pt ON c.customer_id = pt.customer_id
GROUP BY 1, 2
""")
