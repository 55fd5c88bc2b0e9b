"""Customer analytics: RFM, cohorts, repeat buying, lifetime value and sign-up conversion.

Orders are reduced per customer (or per customer and month) before any join, so the
guest-checkout account, which places a large share of all orders, becomes one row per
period instead of a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.rules import money_sum
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import msum, with_curated

RFM_AS_OF = "2025-01-01"
CONVERSION_DAYS = 30


def customer_rfm(orders: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per ordering customer."""
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("net_amount").alias("monetary"),
    )
    recency = F.datediff(F.lit(as_of).cast("date"), F.to_date("last_order")).cast("int")
    return per_customer.select("customer_id", "last_order", recency.alias("recency_days"), "frequency", "monetary")


def _month_index(ts: str) -> F.Column:
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Active customers per first-order month cohort and months since the cohort month."""
    active_months = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", _month_index("order_date").alias("m"))
        .distinct()
    )
    first = active_months.groupBy("customer_id").agg(F.min("m").alias("cohort_m"))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active_months.join(first, "customer_id")
        .groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).cast("int").alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    cohort = F.format_string("%04d-%02d", (F.col("cohort_m") / 12).cast("int"), F.col("cohort_m") % 12 + 1)
    return activity.join(sizes, "cohort_m").select(
        cohort.alias("cohort"),
        "month_offset",
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(orders: DataFrame) -> DataFrame:
    """Per year: ordering customers and the share of them with two or more orders."""
    per_customer_year = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").cast("int").alias("year"), "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_customer_year.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("n") >= 2, True)).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def customer_lifetime_value(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per customer: orders, net spend, returns and refunds on those orders, net value."""
    owned = orders.where(F.col("customer_id").isNotNull())
    per_orders = owned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("net_amount").cast("decimal(38,2)")).alias("__spend")
    )
    per_returns = (
        returns.select("order_id", "refund_amount")
        .join(owned.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("returns"), F.sum(F.col("refund_amount").cast("decimal(38,2)")).alias("__ref"))
    )
    joined = per_orders.join(per_returns, "customer_id", "left")
    refunds = F.coalesce(F.col("__ref"), F.lit(0).cast("decimal(38,2)"))
    return joined.select(
        "customer_id",
        "orders",
        F.col("__spend").cast("double").alias("net_spend"),
        F.coalesce(F.col("returns"), F.lit(0)).cast("bigint").alias("returns"),
        refunds.cast("double").alias("refunds"),
        (F.col("__spend") - refunds).cast("double").alias("value"),
    )


def signup_conversion(customers: DataFrame, orders: DataFrame, days: int = CONVERSION_DAYS) -> DataFrame:
    """Per sign-up month: sign-ups and those ordering within ``days`` days of signing up.

    Each customer row counts on its own (rows are unique), once however many orders follow.
    """
    month = F.date_format(F.col("signup_date"), "yyyy-MM").alias("signup_month")
    signed = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    window_end = F.col("signup_date") + F.make_interval(days=F.lit(days))
    ordered = orders.select(F.col("customer_id").alias("__buyer"), "order_date")
    soon = (F.col("customer_id") == F.col("__buyer")) & (F.col("order_date") >= F.col("signup_date")) & (F.col("order_date") <= window_end)
    converted = signed.join(ordered, soon, "left_semi").groupBy(month).agg(F.count(F.lit(1)).alias("converted"))
    signups = signed.groupBy(month).agg(F.count(F.lit(1)).alias("signups"))
    counts = signups.join(converted, "signup_month", "left").select("signup_month", "signups", F.coalesce("converted", F.lit(0)).cast("long").alias("converted"))
    return counts.withColumn("rate", F.col("converted") / F.col("signups"))


def run_customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return customer_rfm(Curated(spark, root).fact_orders)


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention by first-order month cohort."""
    return cohort_retention(Curated(spark, root).fact_orders)


def run_repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's customers who ordered twice or more."""
    return repeat_purchase_rate(Curated(spark, root).fact_orders)


def run_customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value per customer after refunds."""
    c = Curated(spark, root)
    return customer_lifetime_value(c.fact_orders, c.fact_returns)


def run_signup_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sign-up to first-order conversion per sign-up month."""
    c = Curated(spark, root)
    return signup_conversion(c.dim_customers, c.fact_orders)


CUSTOMER_RFM_SQL = with_curated(f"""
SELECT customer_id, MAX(order_date) AS last_order,
       CAST(datediff('day', CAST(MAX(order_date) AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days,
       COUNT(*) AS frequency, {msum('net_amount')} AS monetary
FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY 1
""")

COHORT_RETENTION_SQL = with_curated("""
, o AS (SELECT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
        FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
  f AS (SELECT customer_id, MIN(m) AS cm FROM o GROUP BY 1),
  s AS (SELECT cm, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT printf('%04d-%02d', CAST(f.cm // 12 AS INTEGER), CAST(f.cm % 12 + 1 AS INTEGER)) AS cohort,
       CAST(o.m - f.cm AS INTEGER) AS month_offset, COUNT(DISTINCT o.customer_id) AS active,
       ANY_VALUE(s.cohort_size) AS cohort_size,
       COUNT(DISTINCT o.customer_id) / ANY_VALUE(s.cohort_size) AS retention
FROM o JOIN f USING (customer_id) JOIN s ON f.cm = s.cm
GROUP BY f.cm, o.m - f.cm
""")

REPEAT_PURCHASE_RATE_SQL = with_curated("""
, y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, COUNT(*) AS n
        FROM fact_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       COUNT(*) FILTER (WHERE n >= 2) / COUNT(*) AS repeat_rate
FROM y GROUP BY 1
""")

CUSTOMER_LIFETIME_VALUE_SQL = with_curated("""
, po AS (SELECT customer_id, COUNT(*) AS orders, SUM(CAST(net_amount AS DECIMAL(38,2))) AS spend
         FROM fact_orders WHERE customer_id IS NOT NULL GROUP BY 1),
  pr AS (SELECT o.customer_id, COUNT(*) AS returns, SUM(CAST(r.refund_amount AS DECIMAL(38,2))) AS ref
         FROM fact_returns r JOIN fact_orders o ON r.order_id = o.order_id
         WHERE o.customer_id IS NOT NULL GROUP BY 1)
SELECT po.customer_id, po.orders, CAST(po.spend AS DOUBLE) AS net_spend,
       CAST(coalesce(pr.returns, 0) AS BIGINT) AS returns,
       CAST(coalesce(pr.ref, 0) AS DOUBLE) AS refunds,
       CAST(po.spend - coalesce(pr.ref, 0) AS DOUBLE) AS value
FROM po LEFT JOIN pr ON po.customer_id = pr.customer_id
""")

SIGNUP_CONVERSION_SQL = with_curated("""
SELECT strftime(c.signup_date, '%Y-%m') AS signup_month, COUNT(*) AS signups,
       COUNT(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM fact_orders o WHERE o.customer_id = c.customer_id
             AND o.order_date >= c.signup_date AND o.order_date <= c.signup_date + INTERVAL 30 DAY)) AS converted,
       COUNT(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM fact_orders o WHERE o.customer_id = c.customer_id
             AND o.order_date >= c.signup_date AND o.order_date <= c.signup_date + INTERVAL 30 DAY)) / COUNT(*) AS rate
FROM dim_customers c WHERE c.signup_date IS NOT NULL GROUP BY 1
""")
