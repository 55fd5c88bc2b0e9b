"""Sales lines stored so that looking up one customer, one product or one day reads only part of them.

Lines are sorted along a curve that passes through customers, products and days together, and cut into blocks of
equal size, so a block spans a narrow range of each. The lowest and highest values of every block are kept in a
small table beside the lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.operators.ranking import number_rows
from shopwright.plans.curated import Curated
from shopwright.plans.curated_sql import with_curated
from shopwright.session import shared_dir

LOOKUPS = ("customer_id", "product_id", "day")
LEAST_BLOCKS = 128
#: Lines in a block of a large table.
BLOCK_LINES = 20_000_000
#: Each column is cut into this many ranges of about equal size, a power of two.
RANGES = 16


def sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id, product_id, customer_id, day``; of an order with several rows, the smallest customer."""
    buyers = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    return items.join(buyers, "order_id", "left").select("order_id", "product_id", "customer_id", F.to_date("order_date").alias("day"))


def curve_place(lines: DataFrame) -> Column:
    """A row's place on the curve: the bits of its ranges in all columns, taken in turn; nulls are in the first range."""
    number = {c: F.unix_date(c) if c == "day" else F.col(c) for c in LOOKUPS}
    shares = [i / RANGES for i in range(1, RANGES)]
    edges = lines.agg(*[F.percentile_approx(number[c], shares).alias(c) for c in LOOKUPS]).first()
    ranges = [reduce(Column.__add__, [F.coalesce(number[c] > edge, F.lit(False)).cast("int") for edge in edges[c] or []], F.lit(0)) for c in LOOKUPS]
    bits = RANGES.bit_length() - 1
    spread = [F.shiftleft(F.shiftright(r, b).bitwiseAND(F.lit(1)), b * len(LOOKUPS) + k) for k, r in enumerate(ranges) for b in range(bits)]
    return reduce(Column.bitwiseOR, spread)


def write_clustered(lines: DataFrame, path: str) -> None:
    """Store the lines in blocks at ``path``, and each block's number, lowest and highest values beside them."""
    spark = lines.sparkSession
    placed = lines.withColumns({"curve": curve_place(lines), "table": F.lit(0)})
    numbered = number_rows(placed, ["table"], ["curve", *LOOKUPS, "order_id"], "place")
    count = numbered.count()
    blocks = max(LEAST_BLOCKS, -(-count // BLOCK_LINES))
    block = F.floor((F.col("place") - 1) * blocks / max(count, 1)).cast("int")
    numbered.select(*lines.columns, block.alias("block")).repartition("block").write.partitionBy("block").parquet(f"{path}/lines")
    stored = spark.read.schema(f"{_ddl(lines)}, block int").parquet(f"{path}/lines")
    stored.groupBy("block").agg(*[f(c).alias(f"{name}_{c}") for c in LOOKUPS for f, name in ((F.min, "lowest"), (F.max, "highest"))]).coalesce(1).write.parquet(f"{path}/blocks")


def _ddl(lines: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)


def read_clustered(spark: SparkSession, path: str, **wanted: object) -> DataFrame:
    """The stored lines, or those with a value in some columns, as in ``customer_id=7``; other blocks aren't read."""
    lines = spark.read.parquet(f"{path}/lines")
    if not wanted:
        return lines
    ranges = spark.read.parquet(f"{path}/blocks")
    for column, value in wanted.items():
        ranges = ranges.where(F.lit(value).between(F.col(f"lowest_{column}"), F.col(f"highest_{column}")))
        lines = lines.where(F.col(column) == F.lit(value))
    return lines.where(F.col("block").isin(*[r.block for r in ranges.select("block").collect()] or [-1]))


def run_cluster_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """All sales lines with the block that each is stored in, read back from a new shared folder."""
    shop, path = Curated(spark, root), shared_dir(spark, "sales-lines")
    write_clustered(sales_lines(shop.fact_order_items, shop.fact_orders), path)
    return read_clustered(spark, path).select("order_id", "product_id", "customer_id", "day", "block")


#: The lines without their blocks.
SALES_LINES_SQL = with_curated("""
SELECT i.order_id, i.product_id, o.customer_id, CAST(i.order_date AS DATE) AS day
FROM fact_order_items i LEFT JOIN (SELECT order_id, MIN(customer_id) AS customer_id FROM fact_orders GROUP BY 1) o USING (order_id)
""")
