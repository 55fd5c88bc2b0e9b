"""The shop calendar and its ``yyyyMMdd`` date keys.

The calendar is a contiguous range of days. Because it is contiguous, a row's date key is
computed in place from its timestamp (``yyyyMMdd`` when the UTC day lies inside the range,
null otherwise) instead of by joining every fact to the calendar table; the result is the
same as the lookup join, without a join. :func:`date_key_by_lookup` keeps the join form for
calendars that are not contiguous.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """Every day from ``start`` to ``end``, both included."""

    start: str = "2022-01-01"
    end: str = "2024-12-31"

    @property
    def days(self) -> int:
        first = dt.date.fromisoformat(self.start)
        last = dt.date.fromisoformat(self.end)
        return (last - first).days + 1


DEFAULT_CALENDAR = Calendar()


def key_of_day(day: Column) -> Column:
    """``yyyyMMdd`` integer of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_key(ts: Column | str, calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Date key of a timestamp's UTC day; null when the day is null or outside the calendar."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(ts)
    inside = day.between(F.lit(calendar.start).cast("date"), F.lit(calendar.end).cast("date"))
    return F.when(inside, key_of_day(day)).cast("int")


def dim_date(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The calendar dimension: one row per day with English names and ISO weeks.

    ``day_of_week`` runs from Monday 1 to Sunday 7; Saturday and Sunday are the weekend.
    Generated with ``spark.range`` so it never passes through the driver.
    """
    day = F.date_add(F.lit(calendar.start).cast("date"), F.col("id").cast("int"))
    dow = (F.weekday(F.col("date")) + 1).cast("int")
    return (
        spark.range(calendar.days)
        .select(day.alias("date"))
        .select(
            key_of_day(F.col("date")).alias("date_key"),
            F.col("date"),
            F.dayofmonth("date").cast("int").alias("day"),
            F.date_format("date", "EEEE").alias("day_name"),
            F.month("date").cast("int").alias("month"),
            F.date_format("date", "MMMM").alias("month_name"),
            F.year("date").cast("int").alias("year"),
            F.weekofyear("date").cast("int").alias("week_of_year"),
            dow.alias("day_of_week"),
            (dow >= 6).alias("is_weekend"),
        )
    )


def date_key_by_lookup(df: DataFrame, ts_col: str, calendar_df: DataFrame, out: str = "date_key") -> DataFrame:
    """Attach ``date_key`` by a left join to an arbitrary calendar table (``date``, ``date_key``).

    The calendar holds one row per day, so its size is bounded by the number of days it
    covers and it is broadcast.
    """
    cal = F.broadcast(calendar_df.select(F.col("date").alias("__day"), F.col("date_key").alias(out)))
    joined = df.withColumn("__day_of_row", F.to_date(F.col(ts_col))).join(
        cal, F.col("__day_of_row") == F.col("__day"), "left"
    )
    return joined.drop("__day_of_row", "__day")
