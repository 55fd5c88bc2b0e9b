"""The raw zone: one Parquet dataset per shop source.

A raw zone is a folder holding ``<name>.parquet`` (a file or a folder of part files) for
each of the twelve sources. Readers here only declare scans; Catalyst prunes columns and
pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve raw datasets of the shop, with the source kind each comes from.
RELATIONAL_SOURCES = (
    "shop_orders",
    "order_items",
    "products",
    "customers",
    "order_returns",
    "shipments",
    "inventory_logs",
)
DOCUMENT_SOURCES = ("ad_clicks", "reviews", "web_sessions")
CSV_SOURCES = ("campaigns",)
WORKBOOK_SOURCES = ("cart_activity",)
RAW_TABLES = RELATIONAL_SOURCES + DOCUMENT_SOURCES + CSV_SOURCES + WORKBOOK_SOURCES

# Declared read schemas of the document and workbook sources: epoch-nanosecond times
# arrive as longs, and the document id is not read.
AD_CLICKS_SCHEMA = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("click_time", T.LongType()),
        T.StructField("ad_platform", T.StringType()),
    ]
)
REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("review_date", T.LongType()),
        T.StructField("rating", T.LongType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)
WEB_SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("browser", T.StringType()),
    ]
)
CART_ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("activity_type", T.StringType()),
        T.StructField("activity_time", T.LongType()),
    ]
)
DECLARED_SCHEMAS = {
    "ad_clicks": AD_CLICKS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "web_sessions": WEB_SESSIONS_SCHEMA,
    "cart_activity": CART_ACTIVITY_SCHEMA,
}


def dataset_path(root: str, name: str) -> str:
    """Location of one raw dataset under a raw-zone root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet dataset with the schema in its footer."""
    return spark.read.parquet(path)


def scan_parquet_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset with a declared schema (only the declared columns are read)."""
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, root: str, name: str, typed: bool = True) -> DataFrame:
    """One raw dataset; document and workbook sources use their declared schema if ``typed``.

    Times staged as timestamps, as exports with real dates give them, stay timestamps.
    """
    path = dataset_path(root, name)
    stored = scan_parquet(spark, path)
    if not typed or name not in DECLARED_SCHEMAS:
        return stored
    times = {f.name: f.dataType for f in stored.schema if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    declared = [T.StructField(f.name, times.get(f.name, f.dataType)) for f in DECLARED_SCHEMAS[name]]
    return scan_parquet_typed(spark, path, T.StructType(declared))


class RawZone:
    """Lazy access to the raw datasets under one root: ``zone["order_items"]``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def untyped(self, name: str) -> DataFrame:
        """The dataset with every stored column, ``_id`` included."""
        return read_raw(self.spark, self.root, name, typed=False)


# Stored columns of each raw dataset, in order, as the shop's extracts deliver them.
RAW_COLUMNS = {
    "shop_orders": ("order_id", "customer_id", "order_date", "order_status"),
    "order_items": ("order_id", "product_id", "order_date", "quantity", "price_each", "discount_percent"),
    "products": ("product_id", "name", "category", "brand", "price", "rating", "created_at"),
    "customers": ("customer_id", "name", "gender", "date_of_birth", "email", "location", "signup_date"),
    "order_returns": ("return_id", "order_id", "product_id", "return_date", "reason", "refund_amount"),
    "shipments": ("shipment_id", "order_id", "shipment_date", "delivery_date", "carrier", "shipment_status"),
    "inventory_logs": ("product_id", "warehouse", "stock_quantity", "last_updated"),
    "campaigns": ("campaign_id", "product_id", "campaign_start_date", "campaign_end_date", "discount_percent"),
    "ad_clicks": ("click_id", "customer_id", "campaign_id", "click_time", "ad_platform", "_id"),
    "reviews": ("review_id", "customer_id", "product_id", "review_date", "rating", "review_text", "sentiment", "_id"),
    "web_sessions": ("session_id", "customer_id", "session_start", "session_end", "device_type", "browser", "_id"),
    "cart_activity": ("activity_id", "customer_id", "product_id", "activity_type", "activity_time"),
}
