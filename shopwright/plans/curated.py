"""The twelve curated datasets, built from raw DataFrames.

Each builder is a pure function of DataFrames; the step order inside each one is part of
its meaning (for example, orders parse their date before dropping incomplete rows, so a bad
date drops the order, while products parse last, so a bad listing time survives as null).
:class:`Curated` wires the builders to a raw zone and shares each plan between dependants,
so order lines and campaigns are defined once for orders, returns and clicks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright import model
from shopwright.functions.calendar import DEFAULT_CALENDAR, Calendar
from shopwright.functions.calendar import dim_date as build_dim_date
from shopwright.functions.rules import (
    age_group,
    age_in_years,
    epoch_to_timestamp,
    epoch_to_whole_seconds,
    gross_amount,
    impute_gender,
    is_delayed,
    net_amount,
    normalize_gender,
    parse_timestamp,
    round_rating,
    shipping_duration,
)
from shopwright.operators.cleaning import (
    conform,
    dedupe_by_key,
    dedupe_rows,
    drop_incomplete,
    fill_defaults,
    require_keys,
)
from shopwright.operators.dimensional import (
    attach_campaign,
    attach_date_key,
    attach_order_totals,
    impute_refunds,
    order_totals,
)
from shopwright.session import shared_dir, use_utc
from shopwright.sources.raw import RawZone

DEFAULT_BIRTH_DATE = "2000-01-01"
AGE_AS_OF = "2025-01-01"


def fact_order_items(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Order lines: parsed date, defaulted discount, one line per (order, product), amounts.

    Lines are hash-partitioned by ``order_id`` once: that partitioning already groups every
    (order, product) key for the dedupe, and it is the one the order totals and the join to
    orders need, so those steps reuse it instead of shuffling again.
    """
    df = raw.repartition("order_id").withColumn("order_date", parse_timestamp("order_date"))
    df = fill_defaults(df, {"discount_percent": 0.0})
    df = dedupe_by_key(
        df,
        keys=["order_id", "product_id"],
        order_by=["order_date", "quantity", "price_each", "discount_percent"],
    )
    df = df.withColumn("total_amount", gross_amount("quantity", "price_each")).withColumn(
        "net_amount", net_amount("quantity", "price_each", "discount_percent")
    )
    df = attach_date_key(df, "order_date", calendar)
    return conform(df, model.FACT_ORDER_ITEMS.columns)


def fact_orders(raw: DataFrame, items: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Orders with a parseable date and no null field, de-duplicated, with line totals.

    Orders are hash-partitioned by ``order_id`` before the exact dedupe, which then needs no
    shuffle of its own and leaves the orders partitioned as the join to the totals needs.
    """
    df = raw.withColumn("order_date", parse_timestamp("order_date"))
    df = dedupe_rows(drop_incomplete(df).repartition("order_id"))
    df = attach_order_totals(df, order_totals(items))
    df = attach_date_key(df, "order_date", calendar)
    return conform(df, model.FACT_ORDERS.columns)


def dim_products(raw: DataFrame) -> DataFrame:
    """Complete, distinct product rows; listing time parsed last; rating to one decimal."""
    df = dedupe_rows(drop_incomplete(raw))
    df = df.withColumn("created_at", parse_timestamp("created_at")).withColumn(
        "rating", round_rating("rating")
    )
    return conform(df, model.DIM_PRODUCTS.columns)


def fact_returns(raw: DataFrame, items: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Returns with all ids, de-duplicated after being dealt out by order, refunds imputed from the returned line."""
    df = dedupe_rows(require_keys(raw, ["return_id", "order_id", "product_id"]).repartition("order_id"))
    df = df.withColumn("return_date", parse_timestamp("return_date"))
    df = impute_refunds(df, items)
    df = attach_date_key(df, "return_date", calendar)
    return conform(df, model.FACT_RETURNS.columns)


def dim_customers(
    raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, as_of: str = AGE_AS_OF, impute_missing_gender: bool = True
) -> DataFrame:
    """Customers with an id: gender normalised and imputed, ages and bands, sign-up key.

    Imputing a missing gender invents a personal attribute; ``impute_missing_gender=False``
    leaves it null instead.
    """
    df = require_keys(raw, ["customer_id"]).withColumn("customer_id", F.col("customer_id").cast("bigint"))
    gender = impute_gender("gender", "customer_id") if impute_missing_gender else normalize_gender("gender")
    df = df.withColumn("gender", gender)
    df = df.withColumn("date_of_birth", F.coalesce(F.col("date_of_birth"), F.lit(DEFAULT_BIRTH_DATE)))
    df = df.withColumn("date_of_birth", parse_timestamp("date_of_birth")).withColumn(
        "signup_date", parse_timestamp("signup_date")
    )
    df = df.withColumn("age", age_in_years("date_of_birth", as_of)).withColumn("age_group", age_group("age"))
    df = attach_date_key(df, "signup_date", calendar)
    return conform(df, model.DIM_CUSTOMERS.columns)


def dim_campaigns(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Campaigns with an id, de-duplicated, dates parsed, start-day key."""
    df = dedupe_rows(require_keys(raw, ["campaign_id"]))
    df = df.withColumn("campaign_start_date", parse_timestamp("campaign_start_date")).withColumn(
        "campaign_end_date", parse_timestamp("campaign_end_date")
    )
    df = attach_date_key(df, "campaign_start_date", calendar)
    return conform(df, model.DIM_CAMPAIGNS.columns)


def clean_clicks(raw: DataFrame) -> DataFrame:
    """Complete, distinct clicks with the nanosecond time converted (microseconds kept).

    Clicks are dealt out by id before the exact dedupe, so tasks don't hold all rows that they read in memory.
    """
    cols = ["click_id", "customer_id", "campaign_id", "click_time", "ad_platform"]
    df = dedupe_rows(drop_incomplete(raw.select(*cols)).repartition("click_id"))
    return df.withColumn("click_timestamp", epoch_to_timestamp("click_time", "ns")).drop("click_time")


def enrich_clicks(clicks: DataFrame, campaigns: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Cleaned clicks joined to every campaign row of their id, with the click-day key."""
    df = attach_campaign(clicks, campaigns)
    df = attach_date_key(df, "click_timestamp", calendar)
    return conform(df, model.FACT_AD_CLICKS.columns)


def fact_ad_clicks(raw: DataFrame, campaigns: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Clicks cleaned and enriched with the promoted product and discount."""
    return enrich_clicks(clean_clicks(raw), campaigns, calendar)


def dim_shipments(raw: DataFrame) -> DataFrame:
    """Shipments with both ids, de-duplicated after being dealt out by order, with duration and delayed flag."""
    df = dedupe_rows(require_keys(raw, ["shipment_id", "order_id"]).repartition("order_id"))
    df = df.withColumn("shipment_date", parse_timestamp("shipment_date")).withColumn(
        "delivery_date", parse_timestamp("delivery_date")
    )
    df = df.withColumn(
        "shipping_duration", shipping_duration("shipment_status", "shipment_date", "delivery_date")
    ).withColumn("is_delayed_delivery", is_delayed("shipment_status", "shipping_duration"))
    return conform(df, model.DIM_SHIPMENTS.columns)


def dim_reviews(raw: DataFrame) -> DataFrame:
    """Review documents typed; review time floored to whole seconds."""
    df = raw.withColumn("review_date", epoch_to_whole_seconds("review_date", "ns"))
    return conform(df, model.DIM_REVIEWS.columns)


def fact_web_sessions(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Web sessions typed; start and end floored to whole seconds; start-day key."""
    df = raw.withColumn("session_start", epoch_to_whole_seconds("session_start", "ns")).withColumn(
        "session_end", epoch_to_whole_seconds("session_end", "ns")
    )
    df = attach_date_key(df, "session_start", calendar)
    return conform(df, model.FACT_WEB_SESSIONS.columns)


def fact_cart_activity(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Cart actions typed; action time floored to whole seconds; day key."""
    df = raw.withColumn("activity_time", epoch_to_whole_seconds("activity_time", "ns"))
    df = attach_date_key(df, "activity_time", calendar)
    return conform(df, model.FACT_CART_ACTIVITY.columns)


class Curated:
    """Curated datasets of one raw zone, each plan defined once and shared by dependants.

    Attributes are lazy DataFrames (plans, not data). ``overrides`` replaces a dataset by an
    already materialised one, so dependants read the written copy instead of recomputing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        calendar: Calendar = DEFAULT_CALENDAR,
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.spark = use_utc(spark)
        self.raw = RawZone(spark, root)
        self.calendar = calendar
        self._overrides = dict(overrides or {})

    def _pick(self, name: str, build):
        return self._overrides[name] if name in self._overrides else build()

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._pick("dim_date", lambda: build_dim_date(self.spark, self.calendar))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._pick("fact_order_items", lambda: fact_order_items(self.raw["order_items"], self.calendar))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._pick(
            "fact_orders", lambda: fact_orders(self.raw["shop_orders"], self.fact_order_items, self.calendar)
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._pick("dim_products", lambda: dim_products(self.raw["products"]))

    @cached_property
    def fact_returns(self) -> DataFrame:
        return self._pick(
            "fact_returns", lambda: fact_returns(self.raw["order_returns"], self.fact_order_items, self.calendar)
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._pick("dim_customers", lambda: dim_customers(self.raw["customers"], self.calendar))

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return self._pick("dim_campaigns", lambda: dim_campaigns(self.raw["campaigns"], self.calendar))

    @cached_property
    def fact_ad_clicks(self) -> DataFrame:
        return self._pick(
            "fact_ad_clicks", lambda: fact_ad_clicks(self.raw["ad_clicks"], self.dim_campaigns, self.calendar)
        )

    @cached_property
    def dim_shipments(self) -> DataFrame:
        return self._pick("dim_shipments", lambda: dim_shipments(self.raw["shipments"]))

    @cached_property
    def dim_reviews(self) -> DataFrame:
        return self._pick("dim_reviews", lambda: dim_reviews(self.raw["reviews"]))

    @cached_property
    def fact_web_sessions(self) -> DataFrame:
        return self._pick("fact_web_sessions", lambda: fact_web_sessions(self.raw["web_sessions"], self.calendar))

    @cached_property
    def fact_cart_activity(self) -> DataFrame:
        return self._pick(
            "fact_cart_activity", lambda: fact_cart_activity(self.raw["cart_activity"], self.calendar)
        )

    def dataset(self, name: str) -> DataFrame:
        """A curated dataset by name."""
        if name not in model.CURATED_DATASETS:
            raise KeyError(name)
        return getattr(self, name)


def write_curated(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write one curated dataset, replacing the last copy; the commit marker appears only on success.

    Tasks write in parallel; ``single_file=True`` funnels the rows through one task to get
    one output file, for consumers that need it (it does not scale and is off by default).
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").parquet(path)
    return path


def _job(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        path = f"{shared_dir(spark, 'curated')}/{name}"
        return spark.read.parquet(write_curated(Curated(spark, root).dataset(name), path))

    run.__name__ = f"run_{name}"
    run.__doc__ = f"Write the curated ``{name}`` dataset of the raw zone at ``root`` to a new shared folder, and read it back."
    return run


run_fact_order_items = _job("fact_order_items")
run_fact_orders = _job("fact_orders")
run_dim_products = _job("dim_products")
run_fact_returns = _job("fact_returns")
run_dim_customers = _job("dim_customers")
run_dim_campaigns = _job("dim_campaigns")
run_fact_ad_clicks = _job("fact_ad_clicks")
run_dim_shipments = _job("dim_shipments")
run_dim_reviews = _job("dim_reviews")
run_fact_web_sessions = _job("fact_web_sessions")
run_fact_cart_activity = _job("fact_cart_activity")
