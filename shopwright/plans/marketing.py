"""Marketing analytics: campaign performance, click attribution and click conversion.

Time-window matches (a click within seven days before an order, a checkout within a day
after a click) are equi-joins on the customer (and product) plus a calendar-day bucket:
each row is fanned out to the few days its window touches, so a customer's rows meet only
rows of nearby days and no key carries its whole history into one task. The exact window
is applied after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.rules import clean_label, floor_div
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import label, with_curated

ATTRIBUTION_DAYS = 7
CONVERSION_SECONDS = 86_400


def _day_span(start: F.Column, end: F.Column) -> F.Column:
    """Every calendar day from ``start``'s day to ``end``'s day."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def campaign_performance(campaigns: DataFrame, clicks: DataFrame, items: DataFrame) -> DataFrame:
    """Per distinct campaign row: clicks, clickers, and promoted-product sales while it ran."""
    keys = ["campaign_id", "product_id", "campaign_start_date", "campaign_end_date", "discount_percent"]
    camp = campaigns.select(*keys).distinct()
    click_stats = clicks.groupBy("campaign_id").agg(
        F.countDistinct("click_id").alias("clicks"), F.countDistinct("customer_id").alias("clickers")
    )
    daily_sales = (
        items.where(F.col("order_date").isNotNull())
        .groupBy("product_id", F.to_date("order_date").alias("__day"))
        .agg(F.sum("quantity").alias("__units"), F.sum(F.col("net_amount").cast("decimal(38,2)")).alias("__net"))
    )
    side = camp
    in_window = (
        daily_sales.join(side, "product_id")
        .where(
            (F.col("__day") >= F.to_date("campaign_start_date")) & (F.col("__day") <= F.to_date("campaign_end_date"))
        )
        .groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys])
        .agg(F.sum("__units").alias("__units"), F.sum("__net").alias("__net"))
    )
    out = camp.join(in_window, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys], "left")
    stats = click_stats.withColumnRenamed("campaign_id", "__c_campaign_id")
    out = out.join(stats, F.col("campaign_id").eqNullSafe(F.col("__c_campaign_id")), "left")
    return out.select(
        *keys,
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.col("clickers"), F.lit(0)).cast("bigint").alias("clickers"),
        F.coalesce(F.col("__units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("__net"), F.lit(0)).cast("double").alias("net_amount"),
    )


def click_to_order_attribution(clicks: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order line's last qualifying ad click of the same customer and product.

    A click qualifies when it lies in ``[order_date - 7 days, order_date]``; the latest
    wins, ties to the smallest click id. ``minutes_before`` is floored whole minutes.
    Lines are first reduced to (customer, product) pairs that were ever clicked, so only
    candidate lines are fanned out to the eight days of their window.
    """
    clicked = clicks.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "customer_id", "product_id"
    )
    lines = (
        items.select("order_id", "product_id")
        .join(orders.select("order_id", "customer_id", "order_date"), "order_id")
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
        .join(clicked.distinct(), ["customer_id", "product_id"], "left_semi")
    )
    lines = lines.withColumn(
        "__day", _day_span(F.col("order_date") - F.make_interval(days=F.lit(ATTRIBUTION_DAYS)), F.col("order_date"))
    )
    cl = clicks.where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("click_timestamp").isNotNull()
    ).select(
        F.col("customer_id").alias("__cust"),
        F.col("product_id").alias("__prod"),
        F.to_date("click_timestamp").alias("__cday"),
        "click_id",
        "campaign_id",
        "click_timestamp",
    )
    matched = lines.join(
        cl,
        (lines["customer_id"] == cl["__cust"]) & (lines["product_id"] == cl["__prod"]) & (lines["__day"] == cl["__cday"]),
    ).where(
        (F.col("click_timestamp") >= F.col("order_date") - F.make_interval(days=F.lit(ATTRIBUTION_DAYS)))
        & (F.col("click_timestamp") <= F.col("order_date"))
    )
    best = matched.groupBy("order_id", "product_id").agg(
        F.max(
            F.struct(
                F.col("click_timestamp").alias("t"),
                (-F.col("click_id")).alias("neg_id"),
                F.col("click_id").alias("click_id"),
                F.col("campaign_id").alias("campaign_id"),
                F.col("order_date").alias("order_date"),
            )
        ).alias("__b")
    )
    gap_micros = F.unix_micros(F.col("__b.order_date")) - F.unix_micros(F.col("__b.t"))
    return best.select(
        "order_id",
        "product_id",
        F.col("__b.click_id").alias("click_id"),
        F.col("__b.campaign_id").alias("campaign_id"),
        floor_div(gap_micros, 60_000_000).alias("minutes_before"),
    )


def platform_click_conversion(clicks: DataFrame, cart: DataFrame) -> DataFrame:
    """Per ad platform: distinct clicks and those followed by a checkout within 24 hours."""
    all_clicks = clicks.select("click_id", "ad_platform", "customer_id", "click_timestamp")
    per_platform = all_clicks.groupBy("ad_platform").agg(F.countDistinct("click_id").alias("clicks"))
    checkouts = cart.where(
        (clean_label("activity_type") == F.lit("checkout"))
        & F.col("customer_id").isNotNull()
        & F.col("activity_time").isNotNull()
    ).select(
        F.col("customer_id").alias("__cust"),
        F.col("activity_time"),
        F.to_date("activity_time").alias("__aday"),
    )
    window_end = F.col("click_timestamp") + F.make_interval(secs=F.lit(CONVERSION_SECONDS))
    cl = all_clicks.where(F.col("customer_id").isNotNull() & F.col("click_timestamp").isNotNull()).withColumn(
        "__day", _day_span(F.col("click_timestamp"), window_end)
    )
    converting = (
        cl.join(checkouts, (cl["customer_id"] == checkouts["__cust"]) & (cl["__day"] == checkouts["__aday"]))
        .where((F.col("activity_time") >= F.col("click_timestamp")) & (F.col("activity_time") <= window_end))
        .select("ad_platform", "click_id")
        .distinct()
    )
    conv = converting.groupBy(F.col("ad_platform").alias("__platform")).agg(F.count(F.lit(1)).alias("converted"))
    out = per_platform.join(conv, F.col("ad_platform").eqNullSafe(F.col("__platform")), "left")
    converted = F.coalesce(F.col("converted"), F.lit(0)).cast("bigint")
    return out.select("ad_platform", "clicks", converted.alias("converted"), (converted / F.col("clicks")).alias("rate"))


def run_campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, clickers and promoted-product sales per campaign."""
    c = Curated(spark, root)
    return campaign_performance(c.dim_campaigns, c.fact_ad_clicks, c.fact_order_items)


def run_click_to_order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Last-click attribution of order lines within seven days."""
    c = Curated(spark, root)
    return click_to_order_attribution(c.fact_ad_clicks, c.fact_orders, c.fact_order_items)


def run_platform_click_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Click-to-checkout conversion within 24 hours per ad platform."""
    c = Curated(spark, root)
    return platform_click_conversion(c.fact_ad_clicks, c.fact_cart_activity)


CAMPAIGN_PERFORMANCE_SQL = with_curated("""
, camp AS (SELECT DISTINCT campaign_id, product_id, campaign_start_date, campaign_end_date, discount_percent
           FROM dim_campaigns),
  cs AS (SELECT campaign_id, COUNT(DISTINCT click_id) AS clicks, COUNT(DISTINCT customer_id) AS clickers
         FROM fact_ad_clicks GROUP BY 1),
  sales AS (SELECT c.campaign_id, c.product_id, c.campaign_start_date, c.campaign_end_date, c.discount_percent,
                   SUM(i.quantity) AS units, SUM(CAST(i.net_amount AS DECIMAL(38,2))) AS net
            FROM camp c JOIN fact_order_items i ON i.product_id = c.product_id
             AND CAST(i.order_date AS DATE) >= CAST(c.campaign_start_date AS DATE)
             AND CAST(i.order_date AS DATE) <= CAST(c.campaign_end_date AS DATE)
            GROUP BY 1, 2, 3, 4, 5)
SELECT c.campaign_id, c.product_id, c.campaign_start_date, c.campaign_end_date, c.discount_percent,
       CAST(coalesce(cs.clicks, 0) AS BIGINT) AS clicks, CAST(coalesce(cs.clickers, 0) AS BIGINT) AS clickers,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units, CAST(coalesce(s.net, 0) AS DOUBLE) AS net_amount
FROM camp c
LEFT JOIN cs ON c.campaign_id IS NOT DISTINCT FROM cs.campaign_id
LEFT JOIN sales s ON c.campaign_id IS NOT DISTINCT FROM s.campaign_id AND c.product_id IS NOT DISTINCT FROM s.product_id
  AND c.campaign_start_date IS NOT DISTINCT FROM s.campaign_start_date
  AND c.campaign_end_date IS NOT DISTINCT FROM s.campaign_end_date
  AND c.discount_percent IS NOT DISTINCT FROM s.discount_percent
""")

CLICK_TO_ORDER_ATTRIBUTION_SQL = with_curated("""
, lines AS (SELECT i.order_id, i.product_id, o.customer_id, o.order_date
            FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id),
  m AS (SELECT l.order_id, l.product_id, c.click_id, c.campaign_id, c.click_timestamp, l.order_date,
               row_number() OVER (PARTITION BY l.order_id, l.product_id
                                  ORDER BY c.click_timestamp DESC, c.click_id ASC) AS rn
        FROM lines l JOIN fact_ad_clicks c ON c.customer_id = l.customer_id AND c.product_id = l.product_id
         AND c.click_timestamp >= l.order_date - INTERVAL 7 DAY AND c.click_timestamp <= l.order_date)
SELECT order_id, product_id, click_id, campaign_id,
       CAST(floor((epoch_us(order_date) - epoch_us(click_timestamp)) / 60000000.0) AS BIGINT) AS minutes_before
FROM m WHERE rn = 1
""")

PLATFORM_CLICK_CONVERSION_SQL = with_curated(f"""
, pc AS (SELECT ad_platform, COUNT(DISTINCT click_id) AS clicks FROM fact_ad_clicks GROUP BY 1),
  conv AS (SELECT c.ad_platform, COUNT(DISTINCT c.click_id) AS converted
           FROM fact_ad_clicks c JOIN fact_cart_activity a ON a.customer_id = c.customer_id
            AND {label('a.activity_type')} = 'checkout'
            AND a.activity_time >= c.click_timestamp AND a.activity_time <= c.click_timestamp + INTERVAL 86400 SECOND
           GROUP BY 1)
SELECT pc.ad_platform, pc.clicks, CAST(coalesce(conv.converted, 0) AS BIGINT) AS converted,
       coalesce(conv.converted, 0) / pc.clicks AS rate
FROM pc LEFT JOIN conv ON pc.ad_platform IS NOT DISTINCT FROM conv.ad_platform
""")


def campaign_uplift(campaigns: DataFrame, items: DataFrame) -> DataFrame:
    """Per distinct campaign row: promoted-product sales while it ran against the days before.

    The comparison period has the campaign's own length and ends the day before it starts.
    Order lines are reduced to one row per product and day before the campaign join, and
    the campaign list is broadcast after a checked count. Campaigns with a missing or
    reversed date range get null days, zero sums and null uplift.
    """
    keys = ["campaign_id", "product_id", "campaign_start_date", "campaign_end_date", "discount_percent"]
    camp = campaigns.select(*keys).distinct()
    start, end = F.to_date("campaign_start_date"), F.to_date("campaign_end_date")
    valid = camp.where(start.isNotNull() & end.isNotNull() & (end >= start)).withColumn(
        "__days", F.datediff(end, start) + 1
    )
    daily = (
        items.where(F.col("order_date").isNotNull())
        .groupBy("product_id", F.to_date("order_date").alias("__day"))
        .agg(F.sum("quantity").alias("__units"), F.sum(F.col("net_amount").cast("decimal(38,2)")).alias("__net"))
    )
    side = valid
    during = (F.col("__day") >= start) & (F.col("__day") <= end)
    before = (F.col("__day") >= F.date_sub(start, F.col("__days"))) & (F.col("__day") < start)
    window = daily.join(side, "product_id").where(during | before)
    sums = window.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(
        F.sum(F.when(during, F.col("__units"))).alias("__u_during"),
        F.sum(F.when(before, F.col("__units"))).alias("__u_before"),
        F.sum(F.when(during, F.col("__net"))).alias("__n_during"),
        F.sum(F.when(before, F.col("__net"))).alias("__n_before"),
    )
    out = camp.join(sums, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in keys], "left")
    zero = F.lit(0)
    units_during = F.coalesce(F.col("__u_during"), zero).cast("bigint")
    units_before = F.coalesce(F.col("__u_before"), zero).cast("bigint")
    ok = start.isNotNull() & end.isNotNull() & (end >= start)
    return out.select(
        *keys,
        F.when(ok, F.datediff(end, start) + 1).cast("int").alias("days"),
        units_during.alias("units_during"),
        units_before.alias("units_before"),
        F.coalesce(F.col("__n_during"), zero.cast("decimal(38,2)")).cast("double").alias("net_during"),
        F.coalesce(F.col("__n_before"), zero.cast("decimal(38,2)")).cast("double").alias("net_before"),
        F.when(ok & (units_before > 0), (units_during - units_before) / units_before).alias("unit_uplift"),
    )


def run_campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Promoted-product sales during each campaign against the same number of days before."""
    c = Curated(spark, root)
    return campaign_uplift(c.dim_campaigns, c.fact_order_items)


CAMPAIGN_UPLIFT_SQL = with_curated("""
, camp AS (SELECT DISTINCT campaign_id, product_id, campaign_start_date, campaign_end_date, discount_percent
           FROM dim_campaigns),
  v AS (SELECT *, CAST(campaign_start_date AS DATE) AS s, CAST(campaign_end_date AS DATE) AS e,
               datediff('day', CAST(campaign_start_date AS DATE), CAST(campaign_end_date AS DATE)) + 1 AS n
        FROM camp WHERE campaign_start_date IS NOT NULL AND campaign_end_date IS NOT NULL
          AND CAST(campaign_end_date AS DATE) >= CAST(campaign_start_date AS DATE)),
  d AS (SELECT product_id, CAST(order_date AS DATE) AS day, SUM(quantity) AS u,
               SUM(CAST(net_amount AS DECIMAL(38,2))) AS net
        FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY 1, 2),
  sums AS (SELECT v.campaign_id, v.product_id, v.campaign_start_date, v.campaign_end_date, v.discount_percent,
                  SUM(d.u) FILTER (WHERE d.day BETWEEN v.s AND v.e) AS ud,
                  SUM(d.u) FILTER (WHERE d.day >= v.s - CAST(v.n AS INTEGER) AND d.day < v.s) AS ub,
                  SUM(d.net) FILTER (WHERE d.day BETWEEN v.s AND v.e) AS nd,
                  SUM(d.net) FILTER (WHERE d.day >= v.s - CAST(v.n AS INTEGER) AND d.day < v.s) AS nb
           FROM v JOIN d ON d.product_id = v.product_id GROUP BY 1, 2, 3, 4, 5)
SELECT c.campaign_id, c.product_id, c.campaign_start_date, c.campaign_end_date, c.discount_percent,
       CAST(CASE WHEN CAST(c.campaign_end_date AS DATE) >= CAST(c.campaign_start_date AS DATE)
            THEN datediff('day', CAST(c.campaign_start_date AS DATE), CAST(c.campaign_end_date AS DATE)) + 1 END
            AS INTEGER) AS days,
       CAST(coalesce(s.ud, 0) AS BIGINT) AS units_during, CAST(coalesce(s.ub, 0) AS BIGINT) AS units_before,
       CAST(coalesce(s.nd, 0) AS DOUBLE) AS net_during, CAST(coalesce(s.nb, 0) AS DOUBLE) AS net_before,
       CASE WHEN coalesce(s.ub, 0) > 0 THEN (coalesce(s.ud, 0) - s.ub) / s.ub END AS unit_uplift
FROM camp c LEFT JOIN sums s ON c.campaign_id IS NOT DISTINCT FROM s.campaign_id
 AND c.product_id IS NOT DISTINCT FROM s.product_id
 AND c.campaign_start_date IS NOT DISTINCT FROM s.campaign_start_date
 AND c.campaign_end_date IS NOT DISTINCT FROM s.campaign_end_date
 AND c.discount_percent IS NOT DISTINCT FROM s.discount_percent
""")
