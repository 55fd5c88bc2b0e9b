"""Everything known of each customer in order of time, for customer support."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.operators.ranking import number_rows
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import with_curated

# Kind of event, the table that it comes from, its id and its time. Those of an order's parcels and returns have no customer.
CUSTOMER_EVENTS = (
    ("order", "fact_orders", "order_id", "order_date"),
    ("click", "fact_ad_clicks", "click_id", "click_timestamp"),
    ("session", "fact_web_sessions", "session_id", "session_start"),
    ("cart", "fact_cart_activity", "activity_id", "activity_time"),
    ("review", "dim_reviews", "review_id", "review_date"),
)
ORDER_EVENTS = (
    ("shipment", "dim_shipments", "shipment_id", "shipment_date"),
    ("delivery", "dim_shipments", "shipment_id", "delivery_date"),
    ("return", "fact_returns", "return_id", "return_date"),
)


def customer_events(warehouse: Curated) -> DataFrame:
    """``customer_id, event_time, kind, id``: one row per event with a customer and a time.

    Events of orders are gathered first, so that orders are joined once. Hardly any event repeats, so events are dealt
    out before repeats are removed; looking for repeats where events are read would hold all that a task reads in memory.
    """

    def events(kinds: tuple, owner: str) -> DataFrame:
        parts = [warehouse.dataset(table).select(owner, F.col(time).alias("event_time"), F.lit(kind).alias("kind"), F.col(key).alias("id")) for kind, table, key, time in kinds]
        return reduce(DataFrame.union, parts).where("event_time IS NOT NULL")

    buyers = warehouse.fact_orders.select("order_id", "customer_id")
    of_orders = events(ORDER_EVENTS, "order_id").join(buyers, "order_id").select("customer_id", "event_time", "kind", "id")
    every = events(CUSTOMER_EVENTS, "customer_id").union(of_orders).where("customer_id IS NOT NULL")
    return every.repartition(*every.columns).distinct()


def customer_timeline(warehouse: Curated) -> DataFrame:
    """Each customer's events numbered by time, then kind, then id; a customer with very many events is shared out."""
    numbered = number_rows(customer_events(warehouse), ["customer_id"], ["event_time", "kind", "id"])
    return numbered.select("customer_id", "position", "event_time", "kind", "id")


def run_customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The timeline of every customer in the raw zone at ``root``, unknown customers included."""
    return customer_timeline(Curated(spark, root))


_OWN = "\nUNION ALL\n".join(f"SELECT customer_id, {time} AS event_time, '{kind}' AS kind, {key} AS id FROM {table}" for kind, table, key, time in CUSTOMER_EVENTS)
_OF_ORDERS = "\nUNION ALL\n".join(f"SELECT o.customer_id, e.{time} AS event_time, '{kind}' AS kind, e.{key} AS id FROM {table} e JOIN fact_orders o USING (order_id)" for kind, table, key, time in ORDER_EVENTS)
CUSTOMER_TIMELINE_SQL = with_curated(f"""
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY event_time, kind, id) AS position, event_time, kind, id
FROM (SELECT DISTINCT * FROM ({_OWN}
UNION ALL
{_OF_ORDERS}) e WHERE customer_id IS NOT NULL AND event_time IS NOT NULL) d
""")
