"""Column rules of the shop's curation, each a ``Column`` built from Spark's own functions.

Everything here stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text layouts of a time, tried in this order. Anything else, impossible dates
# such as 2023-02-30 included, parses to null.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd")

# Inclusive age bands; any other age, null included, falls in OTHER_AGE_GROUP.
AGE_BANDS = (("18-28", 18, 28), ("29-38", 29, 38), ("39-48", 39, 48), ("49-58", 49, 58), ("59-70", 59, 70))
OTHER_AGE_GROUP = "Other"

# A delivered shipment is late when it took more than this many days.
DELIVERY_SLA_DAYS = 4

# Share of the returned line's net amount refunded when the source gives no refund.
DEFAULT_REFUND_RATE = "0.95"

NANOS_PER_MICRO = 1_000
NANOS_PER_SECOND = 1_000_000_000

# Exact decimal types for money arithmetic: wide enough for any bigint quantity and for
# prices and percentages written with up to six decimals.
QUANTITY_DECIMAL = "decimal(20,0)"
AMOUNT_DECIMAL = "decimal(20,6)"
MONEY_SUM_DECIMAL = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_time(c: Column) -> Column:
    """Whether the column holds dates or timestamps; known when the query is planned."""
    return F.typeof(c).isin("timestamp", "timestamp_ntz", "date")


def _as_time(c: Column) -> Column:
    """The value of a date or timestamp column; null for other types."""
    return F.when(_is_time(c), c.try_cast("timestamp"))


def parse_timestamp(c: Column | str) -> Column:
    """Text, date or timestamp to a timestamp; unparsable text becomes null.

    Text must match one of :data:`TIME_FORMATS` exactly and name a real day and time.
    Columns that already hold dates or timestamps keep their values, fractions included.
    """
    c = _col(c)
    text = c.cast("string")
    return F.coalesce(_as_time(c), *[F.try_to_timestamp(text, F.lit(fmt)) for fmt in TIME_FORMATS])


def is_bad_time_text(c: Column | str) -> Column:
    """True when a non-null text value does not parse as a time (empty text included)."""
    c = _col(c)
    return c.isNotNull() & parse_timestamp(c).isNull()


def calendar_day(c: Column | str) -> Column:
    """Timestamp to its UTC calendar day."""
    return F.to_date(_col(c))


def floor_div(c: Column | str, divisor: int) -> Column:
    """Exact floor division of a long by a positive integer, as a long.

    Computed in whole numbers: dividing as doubles would lose the low digits of nanosecond counts.
    """
    c, k = _col(c).cast("long"), F.lit(divisor).cast("long")
    return F.call_function("div", c, k) - F.when(c % k < 0, 1).otherwise(0)


_PER_SECOND = {"ns": NANOS_PER_SECOND, "us": 1_000_000, "ms": 1_000, "s": 1}


def epoch_to_timestamp(c: Column | str, unit: str = "ns") -> Column:
    """Epoch count to a timestamp keeping microseconds (finer digits floored).

    A column that already holds timestamps keeps its values.
    """
    if unit not in _PER_SECOND:
        raise ValueError(f"unknown epoch unit {unit!r}")
    c = _col(c)
    if unit == "ns":
        time = F.timestamp_micros(floor_div(c, NANOS_PER_MICRO))
    elif unit == "us":
        time = F.timestamp_micros(c.cast("long"))
    elif unit == "ms":
        time = F.timestamp_millis(c.cast("long"))
    else:
        time = F.timestamp_seconds(c.cast("long"))
    return F.when(_is_time(c), c.try_cast("timestamp")).otherwise(time)


def epoch_to_whole_seconds(c: Column | str, unit: str = "ns") -> Column:
    """Epoch count, or a timestamp, to a timestamp floored to whole seconds."""
    if unit not in _PER_SECOND:
        raise ValueError(f"unknown epoch unit {unit!r}")
    c = _col(c)
    return F.when(_is_time(c), F.date_trunc("second", c.try_cast("timestamp"))).otherwise(F.timestamp_seconds(floor_div(c, _PER_SECOND[unit])))


def exact_decimal(c: Column | str, dtype: str = AMOUNT_DECIMAL) -> Column:
    """A double as the exact decimal it was written as."""
    return _col(c).cast(dtype)


def gross_amount(qty: Column | str, price: Column | str) -> Column:
    """``round(qty x price, 2)``, half up, computed exactly in decimals, as a double."""
    product = _col(qty).cast(QUANTITY_DECIMAL) * exact_decimal(price)
    return F.round(product, 2).cast("double")


def net_amount(qty: Column | str, price: Column | str, pct: Column | str) -> Column:
    """``round(qty x price x (100 - pct) / 100, 2)`` from the unrounded product.

    ``pct`` is a percentage and is not clamped; arithmetic is exact, rounding half up.
    """

    def cents(qty_type: str, price_type: str, pct_type: str) -> Column:
        left = F.lit(100).cast("decimal(3,0)") - _col(pct).try_cast(pct_type)
        # Rounded once, to whole cents, before the percentage is divided out.
        return F.round(_col(qty).try_cast(qty_type) * _col(price).try_cast(price_type) * left, 0)

    # The first product keeps all twelve decimals; larger values than it holds keep six.
    return F.coalesce(cents("decimal(12,0)", "decimal(14,6)", "decimal(9,6)"), cents(QUANTITY_DECIMAL, AMOUNT_DECIMAL, AMOUNT_DECIMAL)).cast("double") / 100


def refund_at_rate(net: Column | str, rate: str = DEFAULT_REFUND_RATE) -> Column:
    """``round(net x rate, 2)`` half up, exact in decimals, as a double."""
    return F.round(exact_decimal(net) * F.lit(rate).cast("decimal(10,4)"), 2).cast("double")


def money_sum(c: Column | str) -> Column:
    """Sum of cent amounts, exact and independent of row order, as a double."""
    return F.sum(_col(c).cast(MONEY_SUM_DECIMAL)).cast("double")


def round_rating(c: Column | str) -> Column:
    """One decimal place, half up (4.25 becomes 4.3)."""
    return F.round(exact_decimal(c), 1).cast("double")


def normalize_gender(c: Column | str) -> Column:
    """``m``/``M`` to ``Male``, ``f``/``F`` to ``Female``; anything else passes as given."""
    c = _col(c)
    return (
        F.when(c.isin("m", "M"), F.lit("Male"))
        .when(c.isin("f", "F"), F.lit("Female"))
        .otherwise(c)
    )


def impute_gender(c: Column | str, key: Column | str) -> Column:
    """A null gender becomes ``Male`` or ``Female`` with equal chance, reproducibly.

    The choice is the first hex digit of ``md5`` of the key's decimal text: 8 or above is
    ``Male``. The same customer always gets the same value on every run and engine.
    """
    c = _col(c)
    first_hex = F.substring(F.md5(_col(key).cast("string")), 1, 1)
    guess = F.when(first_hex >= F.lit("8"), F.lit("Male")).otherwise(F.lit("Female"))
    return F.when(c.isNull(), guess).otherwise(normalize_gender(c))


def age_in_years(dob: Column | str, as_of: str = "2025-01-01") -> Column:
    """Year of ``as_of`` minus the birth year; birthdays are ignored."""
    return (F.year(F.lit(as_of).cast("date")) - F.year(_col(dob))).cast("int")


def age_group(age: Column | str) -> Column:
    """Inclusive age band, ``Other`` for anything outside the bands or null."""
    age = _col(age)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_AGE_GROUP))


def shipping_duration(status: Column | str, shipped: Column | str, delivered: Column | str) -> Column:
    """-1 for ``Pending`` or a delivery before dispatch, else calendar days between them."""
    status, shipped, delivered = _col(status), _col(shipped), _col(delivered)
    sentinel = (status == F.lit("Pending")) | (delivered < shipped)
    return (
        F.when(sentinel.eqNullSafe(F.lit(True)), F.lit(-1))
        .otherwise(F.datediff(F.to_date(delivered), F.to_date(shipped)))
        .cast("int")
    )


def is_delayed(status: Column | str, duration: Column | str, sla_days: int = DELIVERY_SLA_DAYS) -> Column:
    """1 when the status is exactly ``Delivered`` and the duration exceeds the SLA, else 0."""
    late = (_col(status) == F.lit("Delivered")) & (_col(duration) > F.lit(sla_days))
    return F.when(late.eqNullSafe(F.lit(True)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def clean_label(c: Column | str) -> Column:
    """Label trimmed of surrounding white space and lower-cased, for comparing free text."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
