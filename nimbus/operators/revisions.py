"""How published daily figures changed from one scheduled refresh to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.sqltext import mean_sql, r2_sql
from nimbus.operators.marts import DAILY_SUMMARY_COLUMNS, city_day_totals, daily_summary_from_totals

CITY_DAY = ["city_name", "weather_date"]


def next_run(moment: Column, hour: int, zone: str) -> Column:
    """Start (UTC) of the first daily run at or after a moment (UTC), for runs at an hour of local time."""
    utc, local = F.lit("UTC"), F.lit(zone)
    today = F.to_date(F.convert_timezone(utc, local, moment))
    start = lambda day: F.convert_timezone(local, utc, F.timestamp_add("HOUR", F.lit(hour), day.cast("timestamp_ntz")))
    return F.when(moment <= start(today), start(today)).otherwise(start(F.date_add(today, 1)))


def daily_summary_revisions(stg: DataFrame, hour: int = 8, zone: str = "Europe/Madrid") -> DataFrame:
    """Every version of each city-day in the daily summary that a run published, from revision 1 on.

    Rows are added up per city-day and run once; running totals over the runs
    then give what each of them published. Runs without a change add nothing.
    """
    added = city_day_totals(stg.withColumn("published_at", next_run(F.col("ingestion_timestamp"), hour, zone)), "published_at")
    runs = Window.partitionBy(*CITY_DAY).orderBy("published_at")
    so_far = runs.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merge = lambda name: F.min if name == "min_tmin" else F.max if name == "max_tmax" else F.sum
    totals = added.select(*CITY_DAY, "published_at", *[merge(name)(name).over(so_far).cast(added.schema[name].dataType).alias(name) for name in added.columns if name not in (*CITY_DAY, "published_at")])
    published = daily_summary_from_totals(totals, "published_at")
    measures = F.struct(*DAILY_SUMMARY_COLUMNS[2:])
    changed = published.withColumn("_same", measures.eqNullSafe(F.lag(measures).over(runs))).where("not _same")
    return changed.select(*CITY_DAY, F.row_number().over(runs).alias("revision"), "published_at", *DAILY_SUMMARY_COLUMNS[2:])


# DuckDB statement over the raw table that sums up anew all rows each run could see.

_RUN = "({} + INTERVAL 8 HOUR) AT TIME ZONE 'Europe/Madrid' AT TIME ZONE 'UTC'"
_TODAY = "date_trunc('day', ingestion_timestamp AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Madrid')::TIMESTAMP"

DAILY_SUMMARY_REVISIONS_SQL = f"""
WITH w AS (
  SELECT *, CAST(api_timestamp AS DATE) AS day, CASE WHEN ingestion_timestamp <= {_RUN.format(_TODAY)} THEN {_RUN.format(_TODAY)}
    ELSE {_RUN.format(f"{_TODAY} + INTERVAL 1 DAY")} END AS run FROM weather_api WHERE city_name IS NOT NULL
), p AS (
  SELECT k.city_name, k.day AS weather_date, k.run AS published_at, {mean_sql('temperature_c')} AS avg_temperature_c,
    {r2_sql('min(temp_min_c)')} AS min_temperature_c, {r2_sql('max(temp_max_c)')} AS max_temperature_c, {mean_sql('humidity_pct')} AS avg_humidity_pct,
    {mean_sql('pressure_hpa')} AS avg_pressure_hpa, {mean_sql('wind_speed_ms')} AS avg_wind_speed_ms
  FROM (SELECT DISTINCT city_name, day, run FROM w) k JOIN w ON w.city_name = k.city_name AND w.day IS NOT DISTINCT FROM k.day AND w.ingestion_timestamp <= k.run
  GROUP BY 1, 2, 3
), c AS (
  SELECT *, row_number() OVER r = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER r" for c in DAILY_SUMMARY_COLUMNS[2:])} AS is_new
  FROM p WINDOW r AS (PARTITION BY city_name, weather_date ORDER BY published_at)
)
SELECT city_name, weather_date, (row_number() OVER (PARTITION BY city_name, weather_date ORDER BY published_at))::INT AS revision,
  * EXCLUDE (city_name, weather_date, is_new) FROM c WHERE is_new
"""
