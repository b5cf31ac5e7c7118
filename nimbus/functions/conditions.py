"""Row-level flags and labels: rain, risk, weather condition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbus.schema import RAIN_CONDITIONS

# Risk thresholds: heat at or above 35 degrees C, wind at or above 12 m/s.
HEAT_THRESHOLD = 35
WIND_THRESHOLD = 12

EXTREME_HEAT = "Extreme heat"
HIGH_WIND = "High wind"


def condition(weather_main: str | Column = "weather_main") -> Column:
    """The condition group, case folded; NULL stays NULL."""
    c = F.col(weather_main) if isinstance(weather_main, str) else weather_main
    return F.lower(c)


def is_rain(weather_main: str | Column = "weather_main") -> Column:
    """True for rain, drizzle or thunderstorm in any case; never NULL."""
    return F.coalesce(condition(weather_main).isin(*RAIN_CONDITIONS), F.lit(False))


def rain_flag(weather_main: str | Column = "weather_main") -> Column:
    """1 for rain, drizzle or thunderstorm in any case, else 0 (NULL included)."""
    return F.when(is_rain(weather_main), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_hot(heat: float = HEAT_THRESHOLD) -> Column:
    return F.coalesce(F.col("temperature_c") >= F.lit(heat), F.lit(False))


def is_windy(wind: float = WIND_THRESHOLD) -> Column:
    return F.coalesce(F.col("wind_speed_ms") >= F.lit(wind), F.lit(False))


def risk_level(heat: float = HEAT_THRESHOLD, wind: float = WIND_THRESHOLD) -> Column:
    """3 for extreme heat, else 2 for high wind, else 1. NULL tests fail."""
    return (
        F.when(is_hot(heat), F.lit(3)).when(is_windy(wind), F.lit(2)).otherwise(F.lit(1)).cast("int")
    )


def risk_type(heat: float = HEAT_THRESHOLD, wind: float = WIND_THRESHOLD) -> Column:
    """'Extreme heat' or 'High wind'; NULL when neither rule holds."""
    return F.when(is_hot(heat), F.lit(EXTREME_HEAT)).when(is_windy(wind), F.lit(HIGH_WIND))
