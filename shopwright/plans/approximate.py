"""Approximate aggregates, heavy hitters and reproducible samples.

All are single-pass distributed aggregations: sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles) are built per partition and merged, so no group
is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.rules import clean_label
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import label, with_curated
from shopwright.sources.raw import RawZone

# Relative standard deviation of the distinct-count sketch; 0.01 keeps nearly every
# estimate within a few percent of the exact count.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error is at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_clickers_per_campaign(clicks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per campaign (null a value): estimated distinct non-null clicking customers."""
    return clicks.groupBy("campaign_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers")
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per year: exact order count and approximate 50th, 90th and 99th percentile net value."""
    q = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy)
    per_year = orders.where(F.col("order_date").isNotNull()).groupBy(F.year("order_date").cast("int").alias("year"))
    return per_year.agg(F.count(F.lit(1)).alias("orders"), q.alias("__q")).select(
        "year",
        "orders",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def top_cart_products(cart: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products receiving at least ``share`` of all cart adds, with their add counts.

    Counts per product are combined map-side, so this exact pass costs one shuffle of one
    row per product per partition; the threshold is applied against the total add count.
    """
    adds = cart.where((clean_label("activity_type") == "add") & F.col("product_id").isNotNull())
    per_product = adds.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_adds"))
    total = adds.agg(F.count(F.lit(1)).alias("__n")).withColumn("__one", F.lit(1))
    return (
        per_product.withColumn("__one", F.lit(1))
        .join(F.broadcast(total), "__one")
        .where(F.col("approx_adds") >= F.col("__n") * F.lit(share))
        .select("product_id", "approx_adds")
    )


def keep_with_probability(cols: list[str], fraction: float, seed: int = SAMPLE_SEED):
    """True for a reproducible ``fraction`` of rows, chosen by a hash of ``cols``.

    The hash maps each row to a uniform position in [0, 1); the choice depends only on the
    row's values, so every run and every partitioning keeps the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    position = F.pmod(h, F.lit(1 << 30)) / F.lit(float(1 << 30))
    return position < F.lit(fraction)


def sample_order_lines_by_category(
    items: DataFrame, products: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """About ``fraction`` of the order lines of every category, kept independently per line.

    Each line takes its product's smallest category (null when unknown). A Bernoulli choice
    per line samples every category at the same rate, so large categories are always present.
    """
    category = products.groupBy("product_id").agg(F.min("category").alias("category"))
    lines = items.where(keep_with_probability(["order_id", "product_id"], fraction, seed))
    return lines.join(category, "product_id", "left").select(
        "order_id", "product_id", "category", "quantity", "net_amount"
    )


def run_approx_clickers_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clicking customers per campaign, from the raw clicks."""
    return approx_clickers_per_campaign(RawZone(spark, root)["ad_clicks"])


def run_approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order value quantiles per year."""
    return approx_order_value_quantiles(Curated(spark, root).fact_orders)


def run_approx_top_cart_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least one percent of all cart adds."""
    return top_cart_products(RawZone(spark, root)["cart_activity"])


def run_sample_order_lines_by_category(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of order lines from every category."""
    c = Curated(spark, root)
    return sample_order_lines_by_category(c.fact_order_items, c.dim_products)


# Exact values that the estimates are checked against.
EXACT_CLICKERS_PER_CAMPAIGN_SQL = """
SELECT campaign_id, COUNT(DISTINCT customer_id) AS approx_customers FROM ad_clicks GROUP BY 1
"""

EXACT_ORDER_VALUE_RANKS_SQL = with_curated("""
SELECT CAST(year(order_date) AS INTEGER) AS year, net_amount,
       row_number() OVER (PARTITION BY year(order_date) ORDER BY net_amount) AS rnk,
       COUNT(*) OVER (PARTITION BY year(order_date)) AS n
FROM fact_orders
""")

TOP_CART_PRODUCTS_SQL = f"""
WITH adds AS (SELECT product_id FROM cart_activity
              WHERE {label('activity_type')} = 'add' AND product_id IS NOT NULL)
SELECT product_id, COUNT(*) AS approx_adds FROM adds GROUP BY 1
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM adds)
"""

CATEGORY_LINES_SQL = with_curated("""
SELECT p.category, COUNT(*) AS n
FROM fact_order_items i LEFT JOIN (SELECT product_id, MIN(category) AS category FROM dim_products GROUP BY 1) p
  ON i.product_id = p.product_id
GROUP BY 1
""")
