"""Operations analytics: carriers, current stock and stock cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwright.plans.curated_sql import with_curated
from shopwright.plans.warehouse import Warehouse
from shopwright.sources.raw import dataset_path, scan_parquet

COVER_WINDOW_START = 20241204
COVER_WINDOW_END = 20241231
COVER_WINDOW_DAYS = 28


def carrier_performance(shipments: DataFrame) -> DataFrame:
    """Per carrier and shipping year: volumes, mean duration and delayed share."""
    delivered = F.col("shipment_status") == F.lit("Delivered")
    ok_duration = F.col("shipping_duration") >= 0
    grouped = shipments.groupBy("carrier", F.year("shipment_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(delivered, True)).alias("delivered"),
        F.avg(F.when(ok_duration, F.col("shipping_duration"))).alias("avg_duration"),
        F.count(F.when(F.col("is_delayed_delivery") == 1, True)).alias("delayed"),
    )
    share = F.when(F.col("delivered") > 0, F.col("delayed") / F.col("delivered"))
    return grouped.withColumn("delayed_share", share)


def latest_inventory_snapshot(inventory: DataFrame) -> DataFrame:
    """Per product and warehouse, the latest log row; ties go to the larger stock, null lowest.

    A maximum over a struct, so the choice is combined map-side per key rather than by
    sorting every log row of a key in one window.
    """
    best = (
        inventory.where(F.col("last_updated").isNotNull())
        .groupBy("product_id", "warehouse_id")
        .agg(
            F.max(
                F.struct(
                    F.col("last_updated").alias("t"),
                    F.col("stock_quantity").isNotNull().alias("has"),
                    F.col("stock_quantity").alias("q"),
                )
            ).alias("__best")
        )
    )
    return best.select(
        "product_id",
        "warehouse_id",
        F.col("__best.q").alias("stock_quantity"),
        F.col("__best.t").alias("last_updated"),
    )


def warehouse_stock_by_location(snapshot: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Per warehouse: location, stocked products, units on hand and the latest update."""
    per_wh = snapshot.groupBy("warehouse_id").agg(
        F.count(F.when(F.col("stock_quantity") > 0, True)).alias("products"),
        F.sum("stock_quantity").cast("bigint").alias("units"),
        F.max("last_updated").alias("last_update"),
    )
    return per_wh.join(warehouses, "warehouse_id").select(
        "warehouse_id", "warehouse_location", "products", "units", "last_update"
    )


def stock_cover_days(snapshot: DataFrame, items: DataFrame) -> DataFrame:
    """Per product in the snapshot: stock, units sold in the last 28 days and days of cover."""
    stock = snapshot.groupBy("product_id").agg(F.sum("stock_quantity").cast("bigint").alias("stock"))
    recent = (
        items.where(F.col("date_key").between(COVER_WINDOW_START, COVER_WINDOW_END))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("__units"))
    )
    joined = stock.join(recent, "product_id", "left")
    units = F.coalesce(F.col("__units"), F.lit(0)).cast("bigint")
    daily = units / F.lit(COVER_WINDOW_DAYS)
    return joined.select(
        "product_id",
        "stock",
        units.alias("units_28d"),
        daily.alias("daily_units"),
        F.when(daily != 0, F.col("stock") / daily).alias("cover_days"),
    )


def stock_reorder_alerts(snapshot: DataFrame, items: DataFrame, terms: DataFrame) -> DataFrame:
    """Products whose stock in a warehouse runs out before their supplier can deliver.

    Demand is shared equally among a product's warehouses. Stock and demand are compared in whole numbers.
    """
    demand = stock_cover_days(snapshot, items).where("units_28d > 0").select("product_id", "units_28d", F.col("daily_units").alias("__daily"))
    shares = snapshot.groupBy("product_id").agg(F.count(F.lit(1)).alias("__warehouses"))
    supply = terms.select("product_id", "supplier", "lead_time_days")
    rows = snapshot.join(demand.join(shares, "product_id").join(supply, "product_id"), "product_id")
    short = F.col("stock_quantity") * COVER_WINDOW_DAYS * F.col("__warehouses") < F.col("lead_time_days") * F.col("units_28d")
    daily = F.col("__daily") / F.col("__warehouses")
    return rows.where(short).select(
        "product_id", "warehouse_id", "supplier", "stock_quantity", daily.alias("daily_units"), (F.col("stock_quantity") / daily).alias("cover_days"), "lead_time_days"
    )


STOCK_FROM, STOCK_UNTIL = "2022-01-01", "2025-01-01"
DAY_MICROS = 86_400_000_000


def stockout_days(inventory: DataFrame, since: str = STOCK_FROM, until: str = STOCK_UNTIL) -> DataFrame:
    """Per product, warehouse and year: days with known stock, days out of stock, and stretches without stock.

    A log row holds until the next one of its product and warehouse, and the last one until the end.
    """
    keys = ["product_id", "warehouse_id"]
    first, end = (F.unix_micros(F.lit(day).cast("timestamp")) for day in (since, until))
    at_once = inventory.where("stock_quantity IS NOT NULL AND last_updated IS NOT NULL").groupBy(*keys, "last_updated").agg(F.max("stock_quantity").alias("stock"))
    in_time = Window.partitionBy(*keys).orderBy("last_updated")
    out = F.col("stock") <= 0
    begins = out & ~F.coalesce(F.lag(out).over(in_time), F.lit(False))
    held = at_once.select(
        *keys,
        out.alias("out"),
        F.sum(begins.cast("int")).over(in_time).alias("stretch"),
        F.greatest(F.unix_micros("last_updated"), first).alias("start"),
        F.least(F.coalesce(F.lead(F.unix_micros("last_updated")).over(in_time), end), end).alias("stop"),
    ).where("start < stop")
    year_of = lambda c: F.year(F.timestamp_micros(c))
    years = held.withColumn("year", F.explode(F.sequence(year_of(F.col("start")), year_of(F.col("stop") - 1))))
    new_year = lambda y: F.unix_micros(F.make_timestamp(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    spent = F.least("stop", new_year(F.col("year") + 1)) - F.greatest("start", new_year(F.col("year")))
    return years.groupBy(*keys, "year").agg(
        (F.sum(spent) / DAY_MICROS).alias("known_days"),
        (F.sum(F.when(F.col("out"), spent).otherwise(0)) / DAY_MICROS).alias("out_days"),
        F.countDistinct(F.when(F.col("out"), F.col("stretch"))).alias("outages"),
    )


def run_carrier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivery performance per carrier and year."""
    return carrier_performance(Warehouse(spark, root).dim_shipments)


def run_latest_inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per product and warehouse."""
    return latest_inventory_snapshot(Warehouse(spark, root).fact_inventory)


def run_warehouse_stock_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Current units and stocked products per warehouse."""
    w = Warehouse(spark, root)
    return warehouse_stock_by_location(latest_inventory_snapshot(w.fact_inventory), w.dim_warehouse)


def run_stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock cover per product."""
    w = Warehouse(spark, root)
    return stock_cover_days(latest_inventory_snapshot(w.fact_inventory), w.fact_order_items)


def run_stock_reorder_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products to reorder per warehouse, by the suppliers' lead times stored beside the raw datasets."""
    w = Warehouse(spark, root)
    return stock_reorder_alerts(latest_inventory_snapshot(w.fact_inventory), w.fact_order_items, scan_parquet(spark, dataset_path(root, "supply_terms")))


def run_stockout_days(spark: SparkSession, root: str) -> DataFrame:
    """Time out of stock per product, warehouse and year."""
    return stockout_days(Warehouse(spark, root).fact_inventory)


CARRIER_PERFORMANCE_SQL = with_curated("""
SELECT carrier, CAST(year(shipment_date) AS INTEGER) AS year, COUNT(*) AS shipments,
       COUNT(*) FILTER (WHERE shipment_status = 'Delivered') AS delivered,
       AVG(shipping_duration) FILTER (WHERE shipping_duration >= 0) AS avg_duration,
       COUNT(*) FILTER (WHERE is_delayed_delivery = 1) AS delayed,
       CASE WHEN COUNT(*) FILTER (WHERE shipment_status = 'Delivered') > 0
            THEN COUNT(*) FILTER (WHERE is_delayed_delivery = 1)
                 / COUNT(*) FILTER (WHERE shipment_status = 'Delivered') END AS delayed_share
FROM dim_shipments GROUP BY 1, 2
""")

_SNAPSHOT = """
, snapshot AS (
    SELECT product_id, warehouse_id, stock_quantity, last_updated FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                   ORDER BY last_updated DESC, stock_quantity DESC NULLS LAST) AS rn
      FROM fact_inventory WHERE last_updated IS NOT NULL) r
    WHERE rn = 1)
"""

LATEST_INVENTORY_SNAPSHOT_SQL = with_curated(_SNAPSHOT + "SELECT * FROM snapshot")

WAREHOUSE_STOCK_BY_LOCATION_SQL = with_curated(_SNAPSHOT + """
SELECT s.warehouse_id, w.warehouse_location, COUNT(*) FILTER (WHERE s.stock_quantity > 0) AS products,
       CAST(SUM(s.stock_quantity) AS BIGINT) AS units, MAX(s.last_updated) AS last_update
FROM snapshot s JOIN dim_warehouse w ON s.warehouse_id = w.warehouse_id
GROUP BY 1, 2
""")

STOCK_COVER_DAYS_SQL = with_curated(_SNAPSHOT + """
, st AS (SELECT product_id, CAST(SUM(stock_quantity) AS BIGINT) AS stock FROM snapshot GROUP BY 1),
  u AS (SELECT product_id, SUM(quantity) AS units FROM fact_order_items
        WHERE date_key BETWEEN 20241204 AND 20241231 GROUP BY 1)
SELECT st.product_id, st.stock, CAST(coalesce(u.units, 0) AS BIGINT) AS units_28d,
       coalesce(u.units, 0) / 28 AS daily_units,
       CASE WHEN coalesce(u.units, 0) <> 0 THEN st.stock / (coalesce(u.units, 0) / 28) END AS cover_days
FROM st LEFT JOIN u ON st.product_id = u.product_id
""")

STOCK_REORDER_ALERTS_SQL = with_curated(_SNAPSHOT + """
, u AS (SELECT product_id, SUM(quantity) AS units FROM fact_order_items
        WHERE date_key BETWEEN 20241204 AND 20241231 GROUP BY 1),
  n AS (SELECT product_id, COUNT(*) AS warehouses FROM snapshot GROUP BY 1)
SELECT s.product_id, s.warehouse_id, t.supplier, s.stock_quantity, u.units / 28 / n.warehouses AS daily_units,
       s.stock_quantity / (u.units / 28 / n.warehouses) AS cover_days, t.lead_time_days
FROM snapshot s JOIN u USING (product_id) JOIN n USING (product_id) JOIN supply_terms t USING (product_id)
WHERE u.units > 0 AND s.stock_quantity * 28 * n.warehouses < t.lead_time_days * u.units
""")

STOCKOUT_DAYS_SQL = with_curated("""
, logs AS (SELECT product_id, warehouse_id, last_updated AS t, MAX(stock_quantity) <= 0 AS is_out FROM fact_inventory
           WHERE stock_quantity IS NOT NULL AND last_updated IS NOT NULL GROUP BY 1, 2, 3),
  held AS (SELECT *, coalesce(lead(t) OVER w, TIMESTAMP '2025-01-01') AS until,
                  row_number() OVER w - row_number() OVER (PARTITION BY product_id, warehouse_id, is_out ORDER BY t) AS stretch
           FROM logs WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY t)),
  cut AS (SELECT h.*, y.year, epoch_us(least(until, make_timestamp(y.year + 1, 1, 1, 0, 0, 0)))
                              - epoch_us(greatest(t, make_timestamp(y.year, 1, 1, 0, 0, 0))) AS spent
          FROM held h JOIN (SELECT unnest([2022, 2023, 2024]) AS year) y ON TRUE)
SELECT product_id, warehouse_id, CAST(year AS INTEGER) AS year, SUM(spent) / 86400000000 AS known_days,
       coalesce(SUM(spent) FILTER (WHERE is_out), 0) / 86400000000 AS out_days, COUNT(DISTINCT stretch) FILTER (WHERE is_out) AS outages
FROM cut WHERE spent > 0 GROUP BY 1, 2, 3
""")
