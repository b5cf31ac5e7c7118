"""Days compared with what is usual in their city at that time of year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.rounding import round_ratio, scaled_units
from nimbus.functions.sqltext import ratio_sql, units
from nimbus.operators.marts import WEATHER_DAILY_SUMMARY_SQL
from nimbus.schema import ROUNDED


def departures_from_normal(daily: DataFrame, days: int = 15) -> DataFrame:
    """How much warmer each day of the daily summary was than its season.

    The season is all days of the city up to ``days`` before or after the same
    date in any year. Days are first added up around every calendar date, so a
    day then meets one sum per year instead of all days of its season.
    """
    known = daily.where(F.col("weather_date").isNotNull() & F.col("avg_temperature_c").isNotNull()).select("city_name", "weather_date", "avg_temperature_c")
    around = F.explode(F.sequence(F.date_sub("weather_date", days), F.date_add("weather_date", days)))
    sums = known.select("city_name", around.alias("_date"), scaled_units("avg_temperature_c").alias("_sum"))
    sums = sums.groupBy("city_name", "_date").agg(F.sum("_sum").alias("_sum"), F.count("*").alias("_n"))

    years = known.groupBy("city_name").agg(F.min(F.year("weather_date")).alias("_first"), F.max(F.year("weather_date")).alias("_last"))
    shifts = F.explode(F.sequence(F.col("_first") - F.year("weather_date") - 1, F.col("_last") - F.year("weather_date") + 1))
    moved = known.join(years, "city_name").withColumn("_years", shifts).withColumn("_date", F.add_months("weather_date", F.col("_years") * 12))
    season = moved.join(sums, ["city_name", "_date"]).groupBy("city_name", "weather_date", "avg_temperature_c").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("season_days"))
    normal = round_ratio(F.col("_sum"), F.col("season_days"), 2).cast(ROUNDED)
    return season.select("city_name", "weather_date", "avg_temperature_c", "season_days", normal.alias("normal_c")).withColumn(
        "departure_c", (F.col("avg_temperature_c") - F.col("normal_c")).cast(ROUNDED)
    )


# DuckDB statement over the raw table that states what the departures are.

DEPARTURES_FROM_NORMAL_SQL = f"""
WITH d AS (
  SELECT city_name, weather_date, avg_temperature_c FROM ({WEATHER_DAILY_SUMMARY_SQL}) s
  WHERE weather_date IS NOT NULL AND avg_temperature_c IS NOT NULL
), s AS (
  SELECT d.city_name, d.weather_date, d.avg_temperature_c, count(*) AS n, sum({units('o.avg_temperature_c')}) AS t
  FROM d JOIN d o ON o.city_name = d.city_name AND EXISTS (
    SELECT 1 FROM range(-5, 6) y(y) WHERE abs(date_diff('day', CAST(d.weather_date + to_years(CAST(y AS INTEGER)) AS DATE), o.weather_date)) <= 15)
  GROUP BY 1, 2, 3
)
SELECT city_name, weather_date, avg_temperature_c, n AS season_days, {ratio_sql('t', 'n')} AS normal_c,
  (avg_temperature_c - {ratio_sql('t', 'n')})::DECIMAL(18,2) AS departure_c
FROM s
"""
