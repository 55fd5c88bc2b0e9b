"""Connected clusters of frequently co-purchased products.

Products are nodes and frequent pairs (see :func:`shopwright.plans.sales.basket_pairs`) are
edges; a cluster is named after its smallest product id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.operators.components import connected_components
from shopwright.plans.curated import Curated
from shopwright.plans.sales import basket_pairs


def product_copurchase_components(items: DataFrame) -> DataFrame:
    """Per product in any frequent pair: its cluster (smallest reachable product id) and size."""
    pairs = basket_pairs(items)
    comps = connected_components(pairs, "product_a", "product_b")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("product_id"), "component", "size")


def run_product_copurchase_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of frequently co-purchased products."""
    return product_copurchase_components(Curated(spark, root).fact_order_items)
