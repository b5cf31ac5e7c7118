"""Column expressions shared by the operators: rounding, time, flags, orders."""

from nimbus.functions.conditions import (
    condition,
    is_rain,
    rain_flag,
    risk_level,
    risk_type,
)
from nimbus.functions.ordering import fetch_key, newest_row, observation_order, recency_key
from nimbus.functions.rounding import avg2, exact_avg, r2, round_half_up, round_ratio, scaled_units
from nimbus.functions.timeutil import (
    epoch_micros,
    epoch_to_utc,
    hour_bucket,
    hours_between,
    month_start,
    seconds_between,
    utc_date,
)

__all__ = [
    "avg2",
    "condition",
    "epoch_micros",
    "epoch_to_utc",
    "exact_avg",
    "fetch_key",
    "hour_bucket",
    "hours_between",
    "is_rain",
    "month_start",
    "newest_row",
    "observation_order",
    "r2",
    "rain_flag",
    "recency_key",
    "risk_level",
    "risk_type",
    "round_half_up",
    "round_ratio",
    "scaled_units",
    "seconds_between",
    "utc_date",
]
