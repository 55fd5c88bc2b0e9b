"""Dimension joins, order totals and surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.calendar import DEFAULT_CALENDAR, Calendar, date_key, date_key_by_lookup
from shopwright.functions.rules import money_sum, refund_at_rate
from shopwright.session import checkpoint_root


def attach_date_key(
    df: DataFrame,
    ts_col: str,
    calendar: Calendar | DataFrame = DEFAULT_CALENDAR,
    out: str = "date_key",
) -> DataFrame:
    """Add the ``date_key`` of a timestamp's UTC day, null outside the calendar.

    For the contiguous shop calendar the key is computed in place (no join); an explicit
    calendar table is joined by day instead. Row counts never change.
    """
    if isinstance(calendar, DataFrame):
        return date_key_by_lookup(df, ts_col, calendar, out)
    return df.withColumn(out, date_key(F.col(ts_col), calendar))


def order_totals(items: DataFrame) -> DataFrame:
    """Per ``order_id``: sums of the rounded line amounts, nulls skipped (partial + final)."""
    return items.groupBy("order_id").agg(
        money_sum("total_amount").alias("total_amount"),
        money_sum("net_amount").alias("net_amount"),
    )


def attach_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Add order totals by ``order_id``; orders without lines (or only null amounts) get 0.0."""
    joined = orders.join(totals, "order_id", "left")
    return joined.withColumn("total_amount", F.coalesce(F.col("total_amount"), F.lit(0.0))).withColumn(
        "net_amount", F.coalesce(F.col("net_amount"), F.lit(0.0))
    )


def impute_refunds(returns: DataFrame, items: DataFrame, rate: str = "0.95") -> DataFrame:
    """Fill a null refund with ``round(line net x rate, 2)`` from the matching order line.

    The line is found by ``(order_id, product_id)``; with no line, or a null line net, the
    refund stays null. Given refunds, 0.0 included, are untouched. Order lines are unique
    on that key, so the join never multiplies returns.
    """
    lines = items.select("order_id", "product_id", F.col("net_amount").alias("__line_net"))
    joined = returns.join(lines, ["order_id", "product_id"], "left")
    filled = F.coalesce(F.col("refund_amount"), refund_at_rate(F.col("__line_net"), rate))
    return joined.withColumn("refund_amount", filled).drop("__line_net")


def attach_campaign(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the campaign's ``product_id`` and ``discount_percent`` to each click.

    Every campaign row with the click's ``campaign_id`` matches (two rows double a click);
    campaign dates are not checked; unmatched clicks keep null enrichment.
    """
    side = campaigns.select("campaign_id", "product_id", "discount_percent")
    return clicks.join(side, "campaign_id", "left")


def resolve_surrogate(df: DataFrame, dim: DataFrame, natural_key: str, dim_natural_key: str, surrogate: str) -> DataFrame:
    """Replace a natural key by the dimension's surrogate id; unmatched rows drop."""
    side = dim.select(F.col(dim_natural_key).alias("__natural"), F.col(surrogate))
    joined = df.join(side, F.col(natural_key) == F.col("__natural"), "inner")
    return joined.drop(natural_key, "__natural")


def keep_known(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` exists in ``dim``; never multiplies rows (semi join)."""
    return df.join(dim.select(key), key, "left_semi")


def distinct_members(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of one column, as written."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


def assign_surrogate_keys(members: DataFrame, order_col: str, key_name: str) -> DataFrame:
    """Number distinct members 1..n in ascending binary string order.

    Members are range-partitioned and sorted, each partition numbers its rows locally, and a
    running offset of the per-partition counts (one small row per partition) shifts them to
    global positions. The locally numbered rows are checkpointed to the shared checkpoint
    folder first, so both uses read the same rows.
    """
    checkpoint_root(members.sparkSession)
    local = (
        members.select(order_col)
        .repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
        .select(
            F.col(order_col),
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().alias("__mid"),
        )
        .checkpoint(eager=True)
    )
    counts = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", "__first", F.sum("__n").over(before).alias("__offset")).fillna(
        {"__offset": 0}
    )
    numbered = local.join(F.broadcast(offsets), "__part")
    key = (F.col("__offset") + (F.col("__mid") - F.col("__first")) + 1).cast("int")
    return numbered.select(key.alias(key_name), F.col(order_col))
