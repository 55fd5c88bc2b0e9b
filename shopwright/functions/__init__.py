"""Column-level rules and the calendar."""

from shopwright.functions.calendar import DEFAULT_CALENDAR, Calendar, date_key, dim_date
from shopwright.functions.rules import (
    age_group,
    age_in_years,
    calendar_day,
    clean_label,
    epoch_to_timestamp,
    epoch_to_whole_seconds,
    gross_amount,
    impute_gender,
    is_bad_time_text,
    is_delayed,
    money_sum,
    net_amount,
    normalize_gender,
    parse_timestamp,
    refund_at_rate,
    round_rating,
    shipping_duration,
)

__all__ = [
    "Calendar",
    "DEFAULT_CALENDAR",
    "age_group",
    "age_in_years",
    "calendar_day",
    "clean_label",
    "date_key",
    "dim_date",
    "epoch_to_timestamp",
    "epoch_to_whole_seconds",
    "gross_amount",
    "impute_gender",
    "is_bad_time_text",
    "is_delayed",
    "money_sum",
    "net_amount",
    "normalize_gender",
    "parse_timestamp",
    "refund_at_rate",
    "round_rating",
    "shipping_duration",
]
