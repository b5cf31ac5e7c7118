"""Heat and wind risk over every observation, and changes of risk level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.conditions import HEAT_THRESHOLD, WIND_THRESHOLD, is_hot, is_windy, risk_level, risk_type
from nimbus.functions.ordering import observation_order
from nimbus.operators.ordered import earlier_rows_window, with_earlier_rows

RISK_COLUMNS = ["id", "city_name", "api_timestamp", "temperature_c", "wind_speed_ms", "risk_type", "risk_level"]


def risk_history(raw: DataFrame, heat: float = HEAT_THRESHOLD, wind: float = WIND_THRESHOLD) -> DataFrame:
    """Every row meeting the heat rule (level 3) or, failing that, the wind rule (2)."""
    at_risk = raw.filter(is_hot(heat) | is_windy(wind))
    return at_risk.select(
        "id",
        "city_name",
        "api_timestamp",
        "temperature_c",
        "wind_speed_ms",
        risk_type(heat, wind).alias("risk_type"),
        risk_level(heat, wind).alias("risk_level"),
    )


def risk_transitions(raw: DataFrame, heat: float = HEAT_THRESHOLD, wind: float = WIND_THRESHOLD) -> DataFrame:
    """Rows whose risk level differs from the city's previous row.

    Rows are ordered by api_timestamp (NULL last), ingestion time and id;
    levels are 3 (heat), 2 (wind) or 1. A city's first row gives none.
    """
    city = ["city_name"]
    leveled = raw.select("id", *city, "api_timestamp", "ingestion_timestamp", risk_level(heat, wind).alias("risk_level"))
    placed = with_earlier_rows(leveled, city, observation_order(), ["risk_level"], 1)
    out = placed.withColumn("previous_level", F.lag("risk_level").over(earlier_rows_window(city))).where("not _copy")
    return out.filter(F.col("previous_level").isNotNull() & (F.col("previous_level") != F.col("risk_level"))).select(
        "id", "city_name", "api_timestamp", F.col("previous_level").cast("int"), F.col("risk_level").cast("int")
    )


# DuckDB statements over the raw table that state what these queries return.

RISK_HISTORY_SQL = """
SELECT id, city_name, api_timestamp, temperature_c, wind_speed_ms,
  CASE WHEN temperature_c >= 35 THEN 'Extreme heat' ELSE 'High wind' END AS risk_type,
  CASE WHEN temperature_c >= 35 THEN 3 ELSE 2 END AS risk_level
FROM weather_api WHERE temperature_c >= 35 OR wind_speed_ms >= 12
"""

RISK_TRANSITIONS_SQL = """
SELECT id, city_name, api_timestamp, previous_level, risk_level FROM (
  SELECT *, lag(risk_level) OVER (PARTITION BY city_name
    ORDER BY api_timestamp ASC NULLS LAST, ingestion_timestamp, id) AS previous_level
  FROM (
    SELECT *, CASE WHEN temperature_c >= 35 THEN 3 WHEN wind_speed_ms >= 12 THEN 2 ELSE 1 END AS risk_level
    FROM weather_api
  ) l
) r WHERE previous_level IS NOT NULL AND previous_level <> risk_level
"""
