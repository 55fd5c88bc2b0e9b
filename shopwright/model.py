"""The warehouse schema as data: typed columns, keys, references and text limits.

Curated datasets are projected onto these columns (``conform``), warehouse tables are
created from them, and the audits check the declared keys and limits against the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    primary_key: str | None = None
    # column -> (parent table, parent column)
    references: tuple[tuple[str, str, str], ...] = ()
    # column -> declared VARCHAR length
    max_lengths: tuple[tuple[str, int], ...] = ()
    not_null: tuple[str, ...] = ()
    notes: str = field(default="", compare=False)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        """Spark SQL column list for ``CREATE TABLE``."""
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


_DATE = ("date_key", "dim_date", "date_key")
_PRODUCT = ("product_id", "dim_products", "product_id")
_ORDER = ("order_id", "fact_orders", "order_id")
_CUSTOMER = ("customer_id", "dim_customers", "customer_id")

DIM_DATE = TableSpec(
    "dim_date",
    (
        ("date_key", "int"),
        ("date", "date"),
        ("day", "int"),
        ("day_name", "string"),
        ("month", "int"),
        ("month_name", "string"),
        ("year", "int"),
        ("week_of_year", "int"),
        ("day_of_week", "int"),
        ("is_weekend", "boolean"),
    ),
    primary_key="date_key",
    max_lengths=(("day_name", 20), ("month_name", 20)),
)
DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    (
        ("customer_id", "bigint"),
        ("name", "string"),
        ("gender", "string"),
        ("date_of_birth", "timestamp"),
        ("email", "string"),
        ("location", "string"),
        ("signup_date", "timestamp"),
        ("age", "int"),
        ("age_group", "string"),
        ("date_key", "int"),
    ),
    primary_key="customer_id",
    references=(_DATE,),
    max_lengths=(("name", 255), ("gender", 10), ("email", 255), ("location", 255), ("age_group", 50)),
)
DIM_PRODUCTS = TableSpec(
    "dim_products",
    (
        ("product_id", "bigint"),
        ("name", "string"),
        ("category", "string"),
        ("brand", "string"),
        ("price", "double"),
        ("rating", "double"),
        ("created_at", "timestamp"),
    ),
    primary_key="product_id",
    max_lengths=(("name", 255), ("category", 100), ("brand", 100)),
)
DIM_CAMPAIGNS = TableSpec(
    "dim_campaigns",
    (
        ("campaign_id", "bigint"),
        ("product_id", "bigint"),
        ("campaign_start_date", "timestamp"),
        ("campaign_end_date", "timestamp"),
        ("discount_percent", "bigint"),
        ("date_key", "int"),
    ),
    primary_key="campaign_id",
    references=(_DATE, _PRODUCT),
)
DIM_SHIPMENTS = TableSpec(
    "dim_shipments",
    (
        ("shipment_id", "bigint"),
        ("order_id", "bigint"),
        ("shipment_date", "timestamp"),
        ("delivery_date", "timestamp"),
        ("carrier", "string"),
        ("shipment_status", "string"),
        ("shipping_duration", "int"),
        ("is_delayed_delivery", "int"),
    ),
    primary_key="shipment_id",
    references=(_ORDER,),
)
DIM_REVIEWS = TableSpec(
    "dim_reviews",
    (
        ("review_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("review_date", "timestamp"),
        ("rating", "bigint"),
        ("review_text", "string"),
        ("sentiment", "string"),
    ),
    primary_key="review_id",
    references=(_PRODUCT,),
    max_lengths=(("sentiment", 255),),
)
DIM_WAREHOUSE = TableSpec(
    "dim_warehouse",
    (("warehouse_id", "int"), ("warehouse_location", "string")),
    primary_key="warehouse_id",
    max_lengths=(("warehouse_location", 255),),
    not_null=("warehouse_location",),
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    (
        ("order_id", "bigint"),
        ("customer_id", "bigint"),
        ("order_date", "timestamp"),
        ("order_status", "string"),
        ("total_amount", "double"),
        ("net_amount", "double"),
        ("date_key", "int"),
    ),
    primary_key="order_id",
    references=(_CUSTOMER, _DATE),
    max_lengths=(("order_status", 50),),
)
FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    (
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("order_date", "timestamp"),
        ("quantity", "bigint"),
        ("price_each", "double"),
        ("discount_percent", "double"),
        ("total_amount", "double"),
        ("net_amount", "double"),
        ("date_key", "int"),
    ),
    references=(_ORDER, _PRODUCT, _DATE),
)
FACT_WEB_SESSIONS = TableSpec(
    "fact_web_sessions",
    (
        ("session_id", "bigint"),
        ("customer_id", "bigint"),
        ("session_start", "timestamp"),
        ("session_end", "timestamp"),
        ("device_type", "string"),
        ("browser", "string"),
        ("date_key", "int"),
    ),
    primary_key="session_id",
    references=(_CUSTOMER, _DATE),
    max_lengths=(("device_type", 255), ("browser", 255)),
)
FACT_AD_CLICKS = TableSpec(
    "fact_ad_clicks",
    (
        ("click_id", "bigint"),
        ("campaign_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("ad_platform", "string"),
        ("click_timestamp", "timestamp"),
        ("discount_percent", "bigint"),
        ("date_key", "int"),
    ),
    primary_key="click_id",
    references=(("campaign_id", "dim_campaigns", "campaign_id"), _CUSTOMER, _PRODUCT, _DATE),
    max_lengths=(("ad_platform", 255),),
)
FACT_RETURNS = TableSpec(
    "fact_returns",
    (
        ("order_id", "bigint"),
        ("product_id", "bigint"),
        ("return_id", "bigint"),
        ("return_date", "timestamp"),
        ("reason", "string"),
        ("refund_amount", "double"),
        ("date_key", "int"),
    ),
    primary_key="return_id",
    references=(_ORDER, _PRODUCT, _DATE),
    max_lengths=(("reason", 255),),
)
FACT_INVENTORY = TableSpec(
    "fact_inventory",
    (
        ("product_id", "bigint"),
        ("warehouse_id", "int"),
        ("stock_quantity", "bigint"),
        ("last_updated", "timestamp"),
    ),
    references=(_PRODUCT, ("warehouse_id", "dim_warehouse", "warehouse_id")),
)
FACT_CART_ACTIVITY = TableSpec(
    "fact_cart_activity",
    (
        ("activity_id", "bigint"),
        ("customer_id", "bigint"),
        ("product_id", "bigint"),
        ("activity_type", "string"),
        ("activity_time", "timestamp"),
        ("date_key", "int"),
    ),
    primary_key="activity_id",
    references=(_CUSTOMER, _PRODUCT, _DATE),
    max_lengths=(("activity_type", 20),),
)

# Warehouse tables in load order (dimensions before the facts that refer to them).
WAREHOUSE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        DIM_DATE,
        DIM_CUSTOMERS,
        DIM_PRODUCTS,
        DIM_CAMPAIGNS,
        DIM_SHIPMENTS,
        DIM_REVIEWS,
        DIM_WAREHOUSE,
        FACT_ORDERS,
        FACT_ORDER_ITEMS,
        FACT_WEB_SESSIONS,
        FACT_AD_CLICKS,
        FACT_RETURNS,
        FACT_INVENTORY,
        FACT_CART_ACTIVITY,
    )
}

# The twelve curated datasets written by the transform job, in dependency order.
CURATED_DATASETS = (
    "dim_date",
    "fact_order_items",
    "fact_orders",
    "dim_products",
    "fact_returns",
    "dim_customers",
    "dim_campaigns",
    "fact_ad_clicks",
    "dim_shipments",
    "dim_reviews",
    "fact_web_sessions",
    "fact_cart_activity",
)

# Tables of the warehouse built from the raw inventory log during the load.
LOAD_DERIVED = ("dim_warehouse", "fact_inventory")
