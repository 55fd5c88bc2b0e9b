"""Property tests: the column rules against straightforward Python definitions."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopwright.functions import rules

CENT = Decimal("0.01")

line = st.tuples(
    st.integers(min_value=-5, max_value=2000),
    st.integers(min_value=0, max_value=5_000_000),
    st.integers(min_value=0, max_value=3),
    st.decimals(min_value=-10, max_value=150, places=4),
)


def _price(units: int, decimals: int) -> float:
    return float(Decimal(units).scaleb(-decimals))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=300))
def test_amounts_match_exact_decimal_arithmetic(spark, lines):
    rows = [(q, _price(p, d), float(pct)) for q, p, d, pct in lines]
    df = spark.createDataFrame(rows, "q long, p double, d double").select(
        "q", "p", "d", rules.gross_amount("q", "p").alias("g"), rules.net_amount("q", "p", "d").alias("n")
    )
    for r in df.collect():
        exact = Decimal(r.q) * Decimal(repr(r.p))
        assert r.g == float(exact.quantize(CENT, rounding=ROUND_HALF_UP))
        net = exact * (Decimal(100) - Decimal(repr(r.d))) / Decimal(100)
        assert r.n == float(net.quantize(CENT, rounding=ROUND_HALF_UP))


stamp = st.tuples(
    st.integers(min_value=1899, max_value=2101),
    st.integers(min_value=0, max_value=13),
    st.integers(min_value=0, max_value=32),
    st.integers(min_value=0, max_value=25),
    st.integers(min_value=0, max_value=61),
    st.sampled_from(["date", "space", "t", "slash", "short"]),
)


def _text(y, mo, d, h, mi, layout):
    date = f"{y:04d}-{mo:02d}-{d:02d}"
    return {
        "date": date,
        "space": f"{date} {h:02d}:{mi:02d}:{mi % 60:02d}",
        "t": f"{date}T{h:02d}:{mi:02d}:00",
        "slash": f"{d:02d}/{mo:02d}/{y:04d}",
        "short": f"{y}-{mo}-{d}",
    }[layout]


def _expected(y, mo, d, h, mi, layout):
    if layout in ("slash",):
        return None
    if layout == "short" and (mo < 10 or d < 10):
        return None
    try:
        day = dt.datetime(y, mo, d)
    except ValueError:
        return None
    if layout in ("date", "short"):
        return day
    minute, second = (mi, mi % 60) if layout == "space" else (mi, 0)
    if h > 23 or minute > 59:
        return None
    return day.replace(hour=h, minute=minute, second=second)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stamp, min_size=1, max_size=300))
def test_time_parsing_accepts_exactly_real_times_in_the_three_layouts(spark, stamps):
    rows = [(_text(*s),) for s in stamps]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(rules.parse_timestamp("s").alias("t")).collect()]
    assert got == [_expected(*s) for s in stamps]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40)), min_size=1, max_size=120, unique=True),
    st.integers(1, 6),
    st.integers(1, 5),
)
def test_top_k_with_ties_matches_brute_force(spark, keys, k, buckets):
    from shopwright.operators.ranking import top_k_with_ties

    rows = [(g, p, float((g * 7 + p * 13) % 9)) for g, p in keys]
    got = sorted(
        (r.g, r.p, r.rank)
        for r in top_k_with_ties(spark.createDataFrame(rows, "g int, p int, v double"), ["g"], "v", k, "rank", buckets).collect()
    )
    want = []
    for g, p, v in rows:
        rank = 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 > v)
        if rank <= k:
            want.append((g, p, rank))
    assert got == sorted(want)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 500), min_size=1, max_size=60), st.integers(1, 9))
def test_trailing_mean_matches_brute_force(spark, cents, days):
    from shopwright.operators.ranking import trailing_mean_by_day

    first = dt.date(2024, 1, 1)
    rows = [(first + dt.timedelta(days=i), c / 100) for i, c in enumerate(cents)]
    df = spark.createDataFrame(rows, "day date, v double")
    got = {r.day: r.m for r in trailing_mean_by_day(df, "day", "v", days, "m").collect()}
    for i, (day, _) in enumerate(rows):
        window = [v for _, v in rows[max(0, i - days + 1) : i + 1]]
        assert abs(got[day] - sum(window) / len(window)) < 1e-9
