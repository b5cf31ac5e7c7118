"""Dashboard data: the tables and series the dashboard shows.

Only the data work is built; drawing is left to the caller, who collects
just these final, small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.rounding import exact_avg, r2
from nimbus.functions.sqltext import r2_sql, ratio_sql, units
from nimbus.operators.marts import CITIES_AT_RISK_SQL, WEATHER_DAILY_SUMMARY_SQL, WEATHER_LATEST_BY_CITY_SQL
from nimbus.schema import ROUNDED

_LATEST_MEASURES = ["temperature_c", "feels_like_c", "humidity_pct", "pressure_hpa", "wind_speed_ms"]
_DAILY_MEASURES = [
    "avg_temperature_c",
    "min_temperature_c",
    "max_temperature_c",
    "avg_humidity_pct",
    "avg_pressure_hpa",
    "avg_wind_speed_ms",
]


def _rounded(cols: list[str], measures: list[str]):
    return [r2(c).alias(c) if c in measures else F.col(c) for c in cols]


def latest_report(latest: DataFrame) -> DataFrame:
    """Each city's newest row, measures rounded to 2 places, by city name."""
    cols = [
        "city_name",
        "country_code",
        "api_timestamp",
        *_LATEST_MEASURES,
        "weather_main",
        "weather_description",
        "clouds_pct",
    ]
    return latest.select(*_rounded(cols, _LATEST_MEASURES)).orderBy(F.col("city_name").asc())


def city_comparison(latest: DataFrame) -> DataFrame:
    """Current conditions of all cities side by side."""
    cols = ["city_name", *_LATEST_MEASURES, "weather_main", "weather_description"]
    return latest.select(*_rounded(cols, _LATEST_MEASURES)).orderBy(F.col("city_name").asc())


def daily_report(daily: DataFrame) -> DataFrame:
    """The daily summary of all cities, by date (NULL last), then city."""
    cols = ["city_name", "weather_date", *_DAILY_MEASURES]
    return daily.select(*_rounded(cols, _DAILY_MEASURES)).orderBy(
        F.col("weather_date").asc_nulls_last(), F.col("city_name").asc()
    )


def city_list(latest: DataFrame) -> DataFrame:
    """The distinct city names a user can pick, in code-point order."""
    return (
        latest.select("city_name")
        .filter(F.col("city_name").isNotNull())
        .distinct()
        .orderBy(F.col("city_name").asc())
    )


def busiest_city(raw: DataFrame) -> DataFrame:
    """A one-row frame naming the city with the most rows (ties by name)."""
    counts = raw.groupBy("city_name").agg(F.count(F.lit(1)).alias("_n"))
    pick = F.min_by(F.col("city_name"), F.struct((-F.col("_n")).alias("n"), F.col("city_name")))
    return counts.agg(pick.alias("city_name"))


def _chosen(df: DataFrame, city: str | DataFrame) -> DataFrame:
    if isinstance(city, DataFrame):
        return df.join(city.select("city_name"), "city_name", "left_semi")
    return df.filter(F.col("city_name") == F.lit(city))


def city_detail_snapshot(report: DataFrame, city: str | DataFrame) -> DataFrame:
    """The latest rounded row of one city, matched exactly; no row if absent."""
    return _chosen(report, city).limit(1)


def city_detail_series(daily: DataFrame, city: str | DataFrame) -> DataFrame:
    """The daily summary rows of one city, by date with NULL last."""
    return _chosen(daily, city).orderBy(F.col("weather_date").asc_nulls_last())


def daily_temperature_long(daily: DataFrame) -> DataFrame:
    """Three rows per city-day: Minimum, Average and Maximum; NULL values stay."""
    labelled = daily.select(
        "city_name",
        "weather_date",
        r2("min_temperature_c").alias("Minimum"),
        r2("avg_temperature_c").alias("Average"),
        r2("max_temperature_c").alias("Maximum"),
    )
    return labelled.unpivot(
        ["city_name", "weather_date"], ["Minimum", "Average", "Maximum"], "metric", "temperature_c"
    )


def city_ranking(daily: DataFrame, by: str = "temperature") -> DataFrame:
    """Cities by the unweighted mean of their daily means, half to even.

    ``by`` is ``'temperature'`` or ``'wind'``; descending, NULL last, ties by
    city. Each day weighs the same however many rows it had.
    """
    column = {"temperature": "avg_temperature_c", "wind": "avg_wind_speed_ms"}[by]
    ranked = daily.groupBy("city_name").agg(
        exact_avg("avg_temperature_c", 2, half_even=True).cast(ROUNDED).alias("avg_temperature_c"),
        exact_avg("avg_wind_speed_ms", 2, half_even=True).cast(ROUNDED).alias("avg_wind_speed_ms"),
    )
    return ranked.orderBy(F.col(column).desc_nulls_last(), F.col("city_name").asc())


# Map colours and radii by risk level: level 3 and above, level 2, other.
RISK_STYLE = {
    3: (220, 60, 60, 50000),
    2: (255, 160, 60, 35000),
    1: (100, 180, 200, 20000),
}


def risk_map_points(risk: DataFrame) -> DataFrame:
    """Located at-risk cities, coloured and sized by risk level."""
    level = F.coalesce(F.col("risk_level"), F.lit(1)).cast("int")

    def style(i: int):
        return (
            F.when(level >= 3, F.lit(RISK_STYLE[3][i]))
            .when(level == 2, F.lit(RISK_STYLE[2][i]))
            .otherwise(F.lit(RISK_STYLE[1][i]))
            .cast("int")
        )

    return risk.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "city_name",
        "lat",
        "lon",
        r2("temperature_c").alias("temperature_c"),
        r2("wind_speed_ms").alias("wind_speed_ms"),
        "risk_type",
        level.alias("risk_level"),
        style(0).alias("color_r"),
        style(1).alias("color_g"),
        style(2).alias("color_b"),
        style(3).alias("radius"),
    )


# DuckDB statements over the raw tables that state what the dashboard queries return.

_LATEST = f"({WEATHER_LATEST_BY_CITY_SQL})"
_DAILY = f"({WEATHER_DAILY_SUMMARY_SQL})"

LATEST_REPORT_SQL = f"""
SELECT city_name, country_code, api_timestamp, {r2_sql('temperature_c')} AS temperature_c,
  {r2_sql('feels_like_c')} AS feels_like_c, {r2_sql('humidity_pct')} AS humidity_pct,
  {r2_sql('pressure_hpa')} AS pressure_hpa, {r2_sql('wind_speed_ms')} AS wind_speed_ms,
  weather_main, weather_description, clouds_pct
FROM {_LATEST} l ORDER BY city_name
"""

CITY_COMPARISON_SQL = f"""
SELECT city_name, {r2_sql('temperature_c')} AS temperature_c,
  {r2_sql('feels_like_c')} AS feels_like_c, {r2_sql('humidity_pct')} AS humidity_pct,
  {r2_sql('pressure_hpa')} AS pressure_hpa, {r2_sql('wind_speed_ms')} AS wind_speed_ms,
  weather_main, weather_description
FROM {_LATEST} l ORDER BY city_name
"""

DAILY_REPORT_SQL = f"SELECT * FROM {_DAILY} d ORDER BY weather_date NULLS LAST, city_name"

CITY_LIST_SQL = "SELECT DISTINCT city_name FROM weather_api WHERE city_name IS NOT NULL ORDER BY city_name"

_BUSIEST = "(SELECT city_name FROM weather_api GROUP BY 1 ORDER BY count(*) DESC, city_name LIMIT 1)"

CITY_DETAIL_SNAPSHOT_SQL = f"SELECT * FROM ({LATEST_REPORT_SQL}) r WHERE city_name = {_BUSIEST}"

CITY_DETAIL_SERIES_SQL = f"""
SELECT * FROM {_DAILY} d WHERE city_name = {_BUSIEST} ORDER BY weather_date NULLS LAST
"""

DAILY_TEMPERATURE_LONG_SQL = f"""
SELECT city_name, weather_date, 'Minimum' AS metric, min_temperature_c AS temperature_c FROM {_DAILY} a
UNION ALL SELECT city_name, weather_date, 'Average', avg_temperature_c FROM {_DAILY} b
UNION ALL SELECT city_name, weather_date, 'Maximum', max_temperature_c FROM {_DAILY} c
"""

CITY_RANKING_SQL = f"""
SELECT city_name,
  {ratio_sql(f"sum({units('avg_temperature_c')})", 'count(avg_temperature_c)', 2, True)} AS avg_temperature_c,
  {ratio_sql(f"sum({units('avg_wind_speed_ms')})", 'count(avg_wind_speed_ms)', 2, True)} AS avg_wind_speed_ms
FROM {_DAILY} d GROUP BY 1 ORDER BY avg_temperature_c DESC NULLS LAST, city_name
"""

RISK_MAP_POINTS_SQL = f"""
SELECT city_name, lat, lon, {r2_sql('temperature_c')} AS temperature_c, {r2_sql('wind_speed_ms')} AS wind_speed_ms,
  risk_type, coalesce(risk_level, 1) AS risk_level,
  CASE WHEN coalesce(risk_level, 1) >= 3 THEN 220 WHEN coalesce(risk_level, 1) = 2 THEN 255 ELSE 100 END AS color_r,
  CASE WHEN coalesce(risk_level, 1) >= 3 THEN 60 WHEN coalesce(risk_level, 1) = 2 THEN 160 ELSE 180 END AS color_g,
  CASE WHEN coalesce(risk_level, 1) >= 3 THEN 60 WHEN coalesce(risk_level, 1) = 2 THEN 60 ELSE 200 END AS color_b,
  CASE WHEN coalesce(risk_level, 1) >= 3 THEN 50000 WHEN coalesce(risk_level, 1) = 2 THEN 35000 ELSE 20000 END
    AS radius
FROM ({CITIES_AT_RISK_SQL}) r WHERE lat IS NOT NULL AND lon IS NOT NULL
"""
