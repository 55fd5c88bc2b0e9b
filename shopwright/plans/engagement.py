"""Engagement analytics: sessions, cart funnels, abandonment, sessionisation and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.functions.rules import clean_label
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import label, with_curated

INACTIVITY_GAP_SECONDS = 1_800


def actions_in_sessions(sessions: DataFrame, actions: DataFrame) -> DataFrame:
    """Pairs of a session and a cart action of the same customer inside its time span.

    Both sides are bucketed by calendar day (a session is fanned out to each day it
    spans), so the equi-join is on (customer, day) and a customer's whole history never
    meets in one task. Sessions with a null end, or an end before the start, match nothing.
    """
    s = sessions.where(
        F.col("customer_id").isNotNull()
        & F.col("session_start").isNotNull()
        & F.col("session_end").isNotNull()
        & (F.col("session_end") >= F.col("session_start"))
    ).select(
        "session_id",
        F.col("customer_id").alias("__s_cust"),
        "session_start",
        "session_end",
        F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("__day"),
    )
    a = actions.where(F.col("customer_id").isNotNull() & F.col("activity_time").isNotNull()).select(
        "activity_id",
        "customer_id",
        "activity_type",
        "activity_time",
        F.to_date("activity_time").alias("__a_day"),
    )
    return s.join(a, (s["__s_cust"] == a["customer_id"]) & (s["__day"] == a["__a_day"])).where(
        (F.col("activity_time") >= F.col("session_start")) & (F.col("activity_time") <= F.col("session_end"))
    ).drop("__s_cust", "__day", "__a_day")


def cart_funnel_by_device(sessions: DataFrame, actions: DataFrame) -> DataFrame:
    """Per device type: sessions, sessions holding an add, a checkout, and the checkout rate."""
    kind = clean_label("activity_type")
    flags = (
        actions_in_sessions(sessions, actions)
        .groupBy("session_id")
        .agg(
            F.max((kind == "add").cast("int")).alias("__add"),
            F.max((kind == "checkout").cast("int")).alias("__checkout"),
        )
    )
    joined = sessions.select("session_id", "device_type").join(flags, "session_id", "left")
    return joined.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("__add") == 1, True)).alias("with_add"),
        F.count(F.when(F.col("__checkout") == 1, True)).alias("with_checkout"),
    ).withColumn("checkout_rate", F.col("with_checkout") / F.col("sessions"))


def cart_abandonment(actions: DataFrame) -> DataFrame:
    """Per month: customer-days with an add, those without a checkout that day, and the rate."""
    kind = clean_label("activity_type")
    per_day = (
        actions.where(F.col("customer_id").isNotNull() & F.col("activity_time").isNotNull())
        .groupBy("customer_id", F.to_date("activity_time").alias("day"))
        .agg(
            F.max((kind == "add").cast("int")).alias("__add"),
            F.max((kind == "checkout").cast("int")).alias("__checkout"),
        )
        .where(F.col("__add") == 1)
    )
    return per_day.groupBy(F.year("day").cast("int").alias("year"), F.month("day").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("add_days"),
        F.count(F.when(F.coalesce(F.col("__checkout"), F.lit(0)) == 0, True)).alias("abandoned_days"),
    ).withColumn("abandon_rate", F.col("abandoned_days") / F.col("add_days"))


def session_duration_stats(sessions: DataFrame) -> DataFrame:
    """Per device type and browser: sessions, valid sessions, mean and exact median length.

    The median is Spark's exact percentile, which keeps one count per distinct duration
    and merges them across partitions, so memory follows distinct lengths, not rows.
    """
    valid = (
        F.col("session_start").isNotNull()
        & F.col("session_end").isNotNull()
        & (F.col("session_end") >= F.col("session_start"))
    )
    seconds = F.when(valid, F.unix_seconds("session_end") - F.unix_seconds("session_start"))
    return sessions.groupBy("device_type", "browser").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(seconds).alias("valid"),
        F.avg(seconds).alias("avg_seconds"),
        F.median(seconds).cast("double").alias("median_seconds"),
    )


def _gap_sessions(df: DataFrame, partition: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """Number gap-separated sessions inside each partition, ordered by ``start``.

    A new session begins at the first row and wherever ``start`` is more than
    ``gap_seconds`` after the latest ``end`` seen before it in the partition.
    """
    order = Window.partitionBy(*partition).orderBy(start, end)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(F.unix_seconds(end)).over(before)
    new = F.when(prev_end.isNull() | (F.unix_seconds(start) - prev_end > gap_seconds), 1).otherwise(0)
    marked = df.withColumn("__new", new)
    return marked.withColumn(
        "__session", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("__new")


def sessionize_cart_activity(actions: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS) -> DataFrame:
    """Split each customer's cart actions into sessions at gaps longer than ``gap_seconds``.

    Sessions are first cut inside (customer, hour) buckets, so no task holds more than one
    hour of one customer's actions; the resulting fragments (far fewer than actions) are
    then stitched per customer with the same gap rule, which merges fragments that a bucket
    boundary split. The result equals cutting each customer's whole timeline at once.
    """
    kind = clean_label("activity_type")
    rows = actions.where(F.col("customer_id").isNotNull() & F.col("activity_time").isNotNull()).select(
        "customer_id",
        "activity_time",
        F.date_trunc("hour", "activity_time").alias("__hour"),
        F.coalesce((kind == "add").cast("int"), F.lit(0)).alias("__add"),
        F.coalesce((kind == "checkout").cast("int"), F.lit(0)).alias("__checkout"),
    )
    cut = _gap_sessions(rows, ["customer_id", "__hour"], "activity_time", "activity_time", gap_seconds)
    fragments = cut.groupBy("customer_id", "__hour", "__session").agg(
        F.min("activity_time").alias("session_start"),
        F.max("activity_time").alias("session_end"),
        F.count(F.lit(1)).alias("actions"),
        F.sum("__add").alias("adds"),
        F.sum("__checkout").alias("checkouts"),
    )
    stitched = _gap_sessions(fragments, ["customer_id"], "session_start", "session_end", gap_seconds)
    return stitched.groupBy("customer_id", F.col("__session").cast("int").alias("session_no")).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("actions").cast("bigint").alias("actions"),
        F.sum("adds").cast("bigint").alias("adds"),
        F.sum("checkouts").cast("bigint").alias("checkouts"),
    )


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: reviews, rated, mean rating, labelled and positive share."""
    grouped = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.count("sentiment").alias("labelled"),
        F.count(F.when(F.col("sentiment") == "Positive", True)).alias("__pos"),
    )
    share = F.when(F.col("labelled") > 0, F.col("__pos") / F.col("labelled"))
    return grouped.select("product_id", "reviews", "rated", "avg_rating", "labelled", share.alias("positive_share"))


def run_cart_funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Session-to-cart-to-checkout funnel per device."""
    c = Curated(spark, root)
    return cart_funnel_by_device(c.fact_web_sessions, c.fact_cart_activity)


def run_cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Monthly abandoned cart customer-days."""
    return cart_abandonment(Curated(spark, root).fact_cart_activity)


def run_session_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Session length statistics per device and browser."""
    return session_duration_stats(Curated(spark, root).fact_web_sessions)


def run_sessionize_cart_activity(spark: SparkSession, root: str) -> DataFrame:
    """Cart-action sessions per customer."""
    return sessionize_cart_activity(Curated(spark, root).fact_cart_activity)


def run_product_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Review volume, mean rating and positive share per product."""
    return product_rating_summary(Curated(spark, root).dim_reviews)


CART_FUNNEL_BY_DEVICE_SQL = with_curated(f"""
, f AS (SELECT s.session_id,
               MAX(CASE WHEN {label('a.activity_type')} = 'add' THEN 1 ELSE 0 END) AS has_add,
               MAX(CASE WHEN {label('a.activity_type')} = 'checkout' THEN 1 ELSE 0 END) AS has_checkout
        FROM fact_web_sessions s JOIN fact_cart_activity a ON a.customer_id = s.customer_id
         AND a.activity_time >= s.session_start AND a.activity_time <= s.session_end
        GROUP BY 1)
SELECT s.device_type, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE f.has_add = 1) AS with_add,
       COUNT(*) FILTER (WHERE f.has_checkout = 1) AS with_checkout,
       COUNT(*) FILTER (WHERE f.has_checkout = 1) / COUNT(*) AS checkout_rate
FROM fact_web_sessions s LEFT JOIN f ON s.session_id = f.session_id GROUP BY 1
""")

CART_ABANDONMENT_SQL = with_curated(f"""
, d AS (SELECT customer_id, CAST(activity_time AS DATE) AS day,
               MAX(CASE WHEN {label('activity_type')} = 'add' THEN 1 ELSE 0 END) AS has_add,
               MAX(CASE WHEN {label('activity_type')} = 'checkout' THEN 1 ELSE 0 END) AS has_checkout
        FROM fact_cart_activity WHERE customer_id IS NOT NULL AND activity_time IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, COUNT(*) AS add_days,
       COUNT(*) FILTER (WHERE has_checkout = 0) AS abandoned_days,
       COUNT(*) FILTER (WHERE has_checkout = 0) / COUNT(*) AS abandon_rate
FROM d WHERE has_add = 1 GROUP BY 1, 2
""")

SESSION_DURATION_STATS_SQL = with_curated("""
, v AS (SELECT device_type, browser,
               CASE WHEN session_start IS NOT NULL AND session_end IS NOT NULL AND session_end >= session_start
                    THEN epoch(session_end) - epoch(session_start) END AS secs
        FROM fact_web_sessions)
SELECT device_type, browser, COUNT(*) AS sessions, COUNT(secs) AS valid, AVG(secs) AS avg_seconds,
       CAST(quantile_cont(secs, 0.5) AS DOUBLE) AS median_seconds
FROM v GROUP BY 1, 2
""")

SESSIONIZE_CART_ACTIVITY_SQL = with_curated(f"""
, a AS (SELECT customer_id, activity_time, activity_type,
               CASE WHEN lag(activity_time) OVER w IS NULL
                      OR epoch(activity_time) - epoch(lag(activity_time) OVER w) > 1800 THEN 1 ELSE 0 END AS new_s
        FROM fact_cart_activity WHERE customer_id IS NOT NULL AND activity_time IS NOT NULL
        WINDOW w AS (PARTITION BY customer_id ORDER BY activity_time)),
  b AS (SELECT *, SUM(new_s) OVER (PARTITION BY customer_id ORDER BY activity_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM a)
SELECT customer_id, CAST(session_no AS INTEGER) AS session_no, MIN(activity_time) AS session_start,
       MAX(activity_time) AS session_end, COUNT(*) AS actions,
       COUNT(*) FILTER (WHERE {label('activity_type')} = 'add') AS adds,
       COUNT(*) FILTER (WHERE {label('activity_type')} = 'checkout') AS checkouts
FROM b GROUP BY 1, 2
""")

PRODUCT_RATING_SUMMARY_SQL = with_curated("""
SELECT product_id, COUNT(*) AS reviews, COUNT(rating) AS rated, AVG(rating) AS avg_rating,
       COUNT(sentiment) AS labelled,
       CASE WHEN COUNT(sentiment) > 0 THEN COUNT(*) FILTER (WHERE sentiment = 'Positive') / COUNT(sentiment) END
         AS positive_share
FROM dim_reviews GROUP BY 1
""")
