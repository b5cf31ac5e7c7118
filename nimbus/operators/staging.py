"""Staging and deduplication of raw observations.

Staging keeps every fetch (repeated fetches weigh on the marts) and adds the
rain flag. Deduplication keeps, per city and observation time, the most
recently ingested fetch. It is an aggregation rather than a window, so each
map task pre-reduces its rows before the shuffle and a much-repeated
observation never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.conditions import rain_flag
from nimbus.functions.ordering import fetch_key, newest_row
from nimbus.functions.sqltext import STAGING_SQL, mean_sql, r2_sql
from nimbus.functions.timeutil import utc_date
from nimbus.schema import CLEAN_COLUMNS, RAW_COLUMNS, TYPED_COLUMNS


def stage_observations(raw: DataFrame) -> DataFrame:
    """Raw rows with a city, without the payload, plus ``rain_flag`` last."""
    return raw.filter(F.col("city_name").isNotNull()).select(
        *[F.col(c) for c in TYPED_COLUMNS], rain_flag("weather_main").alias("rain_flag")
    )


def dedup_observations(raw: DataFrame) -> DataFrame:
    """One row per exact (city_name, api_timestamp): the latest ingested fetch.

    Undated rows of a city form one group. Ties on ingestion time go to the
    larger id. All raw columns are kept unchanged.
    """
    kept = raw.groupBy("city_name", "api_timestamp").agg(
        newest_row(RAW_COLUMNS, fetch_key()).alias("_row")
    )
    return kept.select(*[F.col(f"_row.{c}").alias(c) for c in RAW_COLUMNS])


def with_weather_date(df: DataFrame) -> DataFrame:
    return df.withColumn("weather_date", utc_date("api_timestamp"))


def clean_observations(raw: DataFrame) -> DataFrame:
    """The intermediate table: deduplicated rows, no payload, plus the UTC date."""
    return with_weather_date(dedup_observations(raw)).select(*CLEAN_COLUMNS)


# DuckDB statements over the raw table that state what these operators return.

STAGE_OBSERVATIONS_SQL = STAGING_SQL

DEDUP_OBSERVATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, api_timestamp
    ORDER BY ingestion_timestamp DESC, id DESC) AS rn
  FROM weather_api
) r WHERE rn = 1
"""

CLEAN_OBSERVATIONS_SQL = f"""
SELECT id, city_name, country_code, api_timestamp, ingestion_timestamp,
  CAST(api_timestamp AS DATE) AS weather_date, temperature_c, feels_like_c, temp_min_c, temp_max_c,
  pressure_hpa, humidity_pct, wind_speed_ms, weather_main, weather_description, clouds_pct,
  sunrise_ts, sunset_ts
FROM ({DEDUP_OBSERVATIONS_SQL}) d
"""

DAILY_SUMMARY_DEDUPLICATED_SQL = f"""
SELECT city_name, CAST(api_timestamp AS DATE) AS weather_date,
  {mean_sql('temperature_c')} AS avg_temperature_c,
  {r2_sql('min(temp_min_c)')} AS min_temperature_c,
  {r2_sql('max(temp_max_c)')} AS max_temperature_c,
  {mean_sql('humidity_pct')} AS avg_humidity_pct,
  {mean_sql('pressure_hpa')} AS avg_pressure_hpa,
  {mean_sql('wind_speed_ms')} AS avg_wind_speed_ms
FROM ({DEDUP_OBSERVATIONS_SQL}) d GROUP BY 1, 2
"""
