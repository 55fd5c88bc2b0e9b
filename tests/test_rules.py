"""Edge cases of the curation rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopwright.functions import calendar, rules
from shopwright.operators import cleaning, dimensional
from shopwright.plans import curated


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-02-28 10:11:12", dt.datetime(2023, 2, 28, 10, 11, 12)),
        ("2023-02-28T10:11:12", dt.datetime(2023, 2, 28, 10, 11, 12)),
        ("2024-02-29", dt.datetime(2024, 2, 29)),
        ("2023-02-30", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/1990", None),
        ("", None),
        ("N/A", None),
        ("2023-13-01", None),
        ("2023-02-28 10:11:12.5", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, rules.parse_timestamp, text, "string") == expected


def test_line_amounts(spark):
    rows = [(3, 19.99, 10.0), (2, 5.00, 0.0), (None, 5.0, 0.0), (3, 19.995, 10.0), (-1, 2.345, 0.0), (1, 10.0, 150.0)]
    df = spark.createDataFrame(rows, "q long, p double, d double").select(
        rules.gross_amount("q", "p").alias("g"), rules.net_amount("q", "p", "d").alias("n")
    )
    got = [(r.g, r.n) for r in df.collect()]
    assert got == [(59.97, 53.97), (10.0, 10.0), (None, None), (59.99, 53.99), (-2.35, -2.35), (10.0, -5.0)]


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(1704067207179575999,), (None,)], "ns long").select(
        rules.epoch_to_timestamp("ns").alias("click"), rules.epoch_to_whole_seconds("ns").alias("review")
    )
    first, second = df.collect()
    assert first.click == dt.datetime(2024, 1, 1, 0, 0, 7, 179575)
    assert first.review == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert second.click is None and second.review is None


def test_gender_rules(spark):
    rows = [(1.0, "m"), (2.0, "F"), (3.0, "male"), (4.0, ""), (5.0, " F"), (6.0, None), (7.0, "m\n")]
    df = spark.createDataFrame(rows, "id double, g string")
    got = [r.r for r in df.select(rules.impute_gender("g", F.col("id").cast("bigint")).alias("r")).collect()]
    assert got[:5] == ["Male", "Female", "male", "", " F"]
    assert got[5] in ("Male", "Female")
    assert got[6] == "m\n"


def test_age_and_band(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2000, 12, 31),), (None,)], "dob timestamp"
    ).select(rules.age_in_years("dob").alias("age"))
    assert [r.age for r in df.collect()] == [25, None]
    bands = spark.createDataFrame([(a,) for a in (17, 18, 28, 29, 70, 71, None)], "age int").select(
        rules.age_group("age").alias("b")
    )
    assert [r.b for r in bands.collect()] == ["Other", "18-28", "18-28", "29-38", "59-70", "Other", "Other"]


def test_shipping_rules(spark):
    d = dt.datetime
    rows = [
        ("Pending", None, None),
        ("Delivered", d(2024, 1, 5), d(2024, 1, 4)),
        ("Delivered", d(2024, 1, 1), d(2024, 1, 5)),
        ("Delivered", d(2024, 1, 1), d(2024, 1, 6)),
        ("Shipped", d(2024, 1, 1), d(2024, 1, 10)),
        ("Delivered", d(2024, 1, 1), None),
        ("Delivered", d(2024, 1, 1, 23, 59), d(2024, 1, 2, 0, 1)),
        (None, d(2024, 1, 1), d(2024, 1, 3)),
    ]
    df = spark.createDataFrame(rows, "s string, a timestamp, b timestamp")
    dur = rules.shipping_duration("s", "a", "b")
    out = df.select(dur.alias("d"), rules.is_delayed("s", dur).alias("late")).collect()
    assert [(r.d, r.late) for r in out] == [(-1, 0), (-1, 0), (4, 0), (5, 1), (9, 0), (None, 0), (1, 0), (2, 0)]


def test_rating_rounds_half_up(spark):
    assert one(spark, rules.round_rating, 4.25, "double") == 4.3


def test_dedupe_by_key_keeps_first_with_nulls_last(spark):
    rows = [(1, 9, None, 5), (1, 9, dt.datetime(2024, 1, 2), 2), (1, 9, dt.datetime(2024, 1, 2), None), (None, 9, None, 1)]
    df = spark.createDataFrame(rows, "o long, p long, t timestamp, q long")
    got = sorted(
        ((r.o, r.p, r.t, r.q) for r in cleaning.dedupe_by_key(df, ["o", "p"], ["t", "q"]).collect()), key=str
    )
    assert got == sorted([(1, 9, dt.datetime(2024, 1, 2), 2), (None, 9, None, 1)], key=str)


def test_refund_imputation(spark):
    returns = spark.createDataFrame(
        [(1, 1, None), (2, 2, None), (3, 3, 0.0)], "order_id long, product_id long, refund_amount double"
    )
    items = spark.createDataFrame([(1, 1, 100.0), (3, 3, 100.0)], "order_id long, product_id long, net_amount double")
    got = {r.order_id: r.refund_amount for r in dimensional.impute_refunds(returns, items).collect()}
    assert got == {1: 95.0, 2: None, 3: 0.0}


def test_orders_without_lines_get_zero_and_bad_dates_drop(spark):
    raw = spark.createDataFrame(
        [(1, 7, "2024-01-01", "Delivered"), (2, 7, "2024-02-30", "Delivered"), (3, 7, "2024-01-02", "Pending")],
        "order_id long, customer_id long, order_date string, order_status string",
    )
    items = spark.createDataFrame(
        [(1, 5, "2024-01-01", 2, 5.0, None)],
        "order_id long, product_id long, order_date string, quantity long, price_each double, discount_percent double",
    )
    got = {r.order_id: (r.total_amount, r.net_amount) for r in curated.fact_orders(raw, curated.fact_order_items(items)).collect()}
    assert got == {1: (10.0, 10.0), 3: (0.0, 0.0)}


def test_products_keep_bad_listing_time(spark):
    raw = spark.createDataFrame(
        [(1, "a", "c", "b", 1.0, 4.25, "0000-00-00 00:00:00"), (1, "a", "c", "b", 1.0, 4.25, "0000-00-00 00:00:00")],
        "product_id long, name string, category string, brand string, price double, rating double, created_at string",
    )
    rows = curated.dim_products(raw).collect()
    assert len(rows) == 1 and rows[0].created_at is None and rows[0].rating == 4.3


def test_date_key_outside_calendar_is_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 12, 31, 23, 59),), (dt.datetime(2025, 1, 1),), (None,)], "t timestamp"
    ).select(calendar.date_key("t").alias("k"))
    assert [r.k for r in df.collect()] == [20241231, None, None]


def test_dim_date_shape(spark):
    rows = calendar.dim_date(spark).where("date_key IN (20240101, 20241229)").orderBy("date_key").collect()
    assert [(r.day_name, r.day_of_week, r.is_weekend, r.week_of_year) for r in rows] == [
        ("Monday", 1, False, 1),
        ("Sunday", 7, True, 52),
    ]


def test_gender_can_stay_null(spark):
    raw = spark.createDataFrame(
        [(1.0, "n", None, None, "e", "l", "2024-01-01")],
        "customer_id double, name string, gender string, date_of_birth string, email string, location string, signup_date string",
    )
    row = curated.dim_customers(raw, impute_missing_gender=False).collect()[0]
    assert row.gender is None and row.age == 25


def test_typed_times_keep_their_values(spark):
    row = spark.sql("SELECT TIMESTAMP '2024-03-05 06:07:08.123456' AS t, DATE '2024-03-05' AS d, -1L AS n").select(
        rules.parse_timestamp("t").cast("string").alias("text"),
        rules.epoch_to_timestamp("t").cast("string").alias("exact"),
        rules.epoch_to_whole_seconds("t").cast("string").alias("seconds"),
        rules.parse_timestamp("d").cast("string").alias("day"),
        rules.floor_div("n", 1000).alias("floored"),
    ).first()
    assert tuple(row) == ("2024-03-05 06:07:08.123456", "2024-03-05 06:07:08.123456", "2024-03-05 06:07:08", "2024-03-05 00:00:00", -1)


def test_net_amount_is_rounded_once(spark):
    lines = spark.createDataFrame([(1, 1.011, 4.55), (3, 19.99, 12.5), (1, 0.005, 0.0)], "q long, p double, d double")
    assert [r.net for r in lines.select(rules.net_amount("q", "p", "d").alias("net")).collect()] == [0.96, 52.47, 0.01]
