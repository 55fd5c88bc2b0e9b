"""Ranking and windowed aggregates that stay distributed when groups are large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.session import shared_dir


def top_k_with_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    k: int,
    rank_col: str = "rank",
    tie_break_buckets: int = 64,
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ranking by ``order_col`` descending.

    ``rank`` = 1 + number of rows of the group with a strictly greater value, so ties share a
    rank and a group may return more than ``k`` rows. Rows are first ranked inside
    ``tie_break_buckets`` hash sub-groups of each group, keeping rank <= k there: a row of
    global rank r has at most r - 1 strictly greater rows in its sub-group, so no winner is
    lost, and the final window per group sees at most buckets x (k + ties) rows instead of
    the whole group.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(tie_break_buckets))
    sub = Window.partitionBy(*group_cols, "__bucket").orderBy(F.col(order_col).desc())
    survivors = (
        df.withColumn("__bucket", bucket)
        .withColumn("__sub_rank", F.rank().over(sub))
        .where(F.col("__sub_rank") <= k)
        .drop("__sub_rank", "__bucket")
    )
    full = Window.partitionBy(*group_cols).orderBy(F.col(order_col).desc())
    ranked = survivors.withColumn(rank_col, F.rank().over(full).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def trailing_mean_by_day(daily: DataFrame, day_col: str, value_col: str, days: int, out: str) -> DataFrame:
    """Mean of ``value_col`` over each day and the ``days - 1`` days before it.

    Only days present in ``daily`` count (a calendar with zero-filled days gives a plain
    trailing mean; days before its first day are left out). Each row is fanned out to the
    ``days`` target days it contributes to and summed per target, so the computation is a
    distributed aggregation with a fixed fan-out rather than one ordered window task.
    """
    contrib = daily.select(
        F.explode(F.sequence(F.col(day_col), F.date_add(F.col(day_col), days - 1))).alias("__target"),
        F.col(value_col).cast("decimal(38,2)").alias("__v"),
    )
    sums = contrib.groupBy("__target").agg(F.sum("__v").alias("__s"), F.count(F.lit(1)).alias("__n"))
    return daily.join(sums, daily[day_col] == sums["__target"], "left").select(
        *[daily[c] for c in daily.columns],
        (F.col("__s").cast("double") / F.col("__n")).alias(out),
    )


def number_rows(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out: str = "position") -> DataFrame:
    """Number the rows of every group 1, 2, 3 and so on in the order of ``order_cols``, however large a group is.

    Rows are cut into sorted ranges by group and order, so a large group spans many tasks. Each range
    numbers its rows by itself; the counts of a group's earlier ranges, one small row per range and group, move them
    on. The sorted rows are stored in the shared folder first, so both steps read the same ranges. Columns of
    ``group_cols`` hold no nulls.
    """
    keys = [*group_cols, *order_cols]
    path = shared_dir(df.sparkSession, "numbered")
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges.withColumns({"__range": F.spark_partition_id(), "__place": F.monotonically_increasing_id()}).write.parquet(f"{path}/rows")
    rows = df.sparkSession.read.parquet(f"{path}/rows")
    counts = rows.groupBy(*group_cols, "__range").agg(F.count(F.lit(1)).alias("__n"), F.min("__place").alias("__first"))
    earlier = Window.partitionBy(*group_cols).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    moves = counts.select(*group_cols, "__range", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__move"))
    return rows.join(moves, [*group_cols, "__range"]).withColumn(out, F.col("__place") + F.col("__move")).drop("__range", "__place", "__move")
