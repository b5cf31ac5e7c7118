"""The twelve marts over staged observations, and geocoding.

Every mart reads staging, which keeps repeated fetches: they weigh on
averages, lags and frames. Means are exact and rounded half away from zero
(see ``nimbus.functions.rounding``). City names are compared exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.conditions import HEAT_THRESHOLD, WIND_THRESHOLD, is_hot, is_windy, risk_level, risk_type
from nimbus.functions.ordering import newest_row, observation_order, recency_key
from nimbus.functions.rounding import avg2, r2, round_ratio, scaled_units
from nimbus.functions.sqltext import STAGING_SQL, mean_sql, r2_sql, ratio_sql, units
from nimbus.functions.timeutil import utc_date
from nimbus.operators.joins import broadcast_if_small, salted_join
from nimbus.operators.ordered import earlier_rows_window, with_earlier_rows
from nimbus.schema import LATEST_COLUMNS, MEASURE, ROUNDED, STAGING_COLUMNS

DAILY_SUMMARY_COLUMNS = [
    "city_name",
    "weather_date",
    "avg_temperature_c",
    "min_temperature_c",
    "max_temperature_c",
    "avg_humidity_pct",
    "avg_pressure_hpa",
    "avg_wind_speed_ms",
]


def _by_city_day(stg: DataFrame, *also: str):
    return stg.groupBy(F.col("city_name"), utc_date("api_timestamp").alias("weather_date"), *also)


# Measures whose exact means the marts need, by short name.
_MEANS = {
    "temp": "temperature_c",
    "hum": "humidity_pct",
    "pres": "pressure_hpa",
    "wind": "wind_speed_ms",
    "clouds": "clouds_pct",
    "rain": "rain_flag",
    "tmax": "temp_max_c",
}


def city_day_totals(stg: DataFrame, *also: str) -> DataFrame:
    """Per city and UTC day (and any columns named): exact integer sums and counts, minima and maxima.

    Every daily and all-time mean of the marts derives exactly from these
    totals, so one aggregation of staging serves five marts.
    """
    sums = []
    for short, col in _MEANS.items():
        sums.append(F.sum(scaled_units(col)).alias(f"s_{short}"))
        sums.append(F.count(col).alias(f"n_{short}"))
    return _by_city_day(stg, *also).agg(
        F.count(F.lit(1)).alias("n_rows"), *sums, F.min("temp_min_c").alias("min_tmin"), F.max("temp_max_c").alias("max_tmax")
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """City-day totals of several batches of rows as the totals of all of them."""
    merged = {name: F.sum(name) for name in totals.columns if name.startswith(("n_", "s_"))}
    merged |= {"min_tmin": F.min("min_tmin"), "max_tmax": F.max("max_tmax")}
    return totals.groupBy("city_name", "weather_date").agg(*[value.cast(totals.schema[name].dataType).alias(name) for name, value in merged.items()])


def _mean2(totals_short: str):
    return round_ratio(F.col(f"s_{totals_short}"), F.col(f"n_{totals_short}"), 2).cast(ROUNDED)


def daily_summary_from_totals(totals: DataFrame, *also: str) -> DataFrame:
    return totals.select(
        "city_name",
        "weather_date",
        *also,
        _mean2("temp").alias("avg_temperature_c"),
        r2("min_tmin").alias("min_temperature_c"),
        r2("max_tmax").alias("max_temperature_c"),
        _mean2("hum").alias("avg_humidity_pct"),
        _mean2("pres").alias("avg_pressure_hpa"),
        _mean2("wind").alias("avg_wind_speed_ms"),
    )


def weather_daily_summary(stg: DataFrame) -> DataFrame:
    """Per city and UTC day (undated rows one group): rounded means and extremes.

    The minimum comes from ``temp_min_c`` and the maximum from ``temp_max_c``.
    """
    return daily_summary_from_totals(city_day_totals(stg))


def extreme_days_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "city_name", "weather_date", F.col("max_tmax").alias("max_temp"), F.col("min_tmin").alias("min_temp")
    )


def extreme_days(stg: DataFrame) -> DataFrame:
    """Highest ``temp_max_c`` and lowest ``temp_min_c`` of every city-day, unrounded."""
    return extreme_days_from_totals(city_day_totals(stg))


def weather_type_from_totals(totals: DataFrame, cloudy: float = 80, hot: float = 30) -> DataFrame:
    label = (
        F.when(_mean2("clouds") > F.lit(cloudy), F.lit("Cloudy"))
        .when(_mean2("rain") == F.lit(1), F.lit("Rainy"))
        .when(_mean2("temp") > F.lit(hot), F.lit("Hot"))
        .otherwise(F.lit("Normal"))
    )
    return totals.select("city_name", "weather_date", label.alias("weather_type"))


def weather_type_day(stg: DataFrame, cloudy: float = 80, hot: float = 30) -> DataFrame:
    """Label each city-day from its rounded means: Cloudy, Rainy, Hot or Normal.

    The first rule that holds wins. ``Rainy`` needs the rounded share of rain
    rows to be 1, so at least 99.5% of the day's rows. A NULL mean fails.
    """
    return weather_type_from_totals(city_day_totals(stg), cloudy, hot)


def _city_ranking_from_totals(totals: DataFrame, short: str, alias: str) -> DataFrame:
    per_city = totals.groupBy("city_name").agg(
        F.sum(f"s_{short}").alias(f"s_{short}"), F.sum(f"n_{short}").alias(f"n_{short}")
    )
    return per_city.select("city_name", _mean2(short).alias(alias)).orderBy(
        F.col(alias).desc_nulls_first(), F.col("city_name").asc()
    )


def ranking_hot_cities_from_totals(totals: DataFrame) -> DataFrame:
    return _city_ranking_from_totals(totals, "tmax", "avg_temp_max")


def windiest_cities_from_totals(totals: DataFrame) -> DataFrame:
    return _city_ranking_from_totals(totals, "wind", "avg_wind")


def ranking_hot_cities(stg: DataFrame) -> DataFrame:
    """Cities by all-time mean of ``temp_max_c``, hottest first, NULL first."""
    return ranking_hot_cities_from_totals(city_day_totals(stg))


def windiest_cities(stg: DataFrame) -> DataFrame:
    """Cities by all-time mean wind speed, windiest first, NULL first."""
    return windiest_cities_from_totals(city_day_totals(stg))


def days_extreme_heat(stg: DataFrame, above: float = HEAT_THRESHOLD) -> DataFrame:
    """Observations strictly hotter than ``above`` degrees, all staging columns."""
    return stg.filter(F.col("temperature_c") > F.lit(above))


def comfort_index(temperature: str = "temperature_c", humidity: str = "humidity_pct"):
    """``T - (0.55 - 0.0055*H) * (T - 14.5)`` in exact decimals, to 2 places."""
    t = F.col(temperature).cast(MEASURE)
    h = F.col(humidity).cast("decimal(10,0)")
    factor = F.lit(Decimal("0.55")) - F.lit(Decimal("0.0055")) * h
    return F.round(t - factor * (t - F.lit(Decimal("14.5"))), 2).cast(ROUNDED)


def climate_comfort_index(stg: DataFrame) -> DataFrame:
    """A comfort score for every observation; NULL when T or H is NULL."""
    return stg.select(
        "city_name", "api_timestamp", "temperature_c", "humidity_pct", comfort_index().alias("comfort_index")
    )


def temperature_row_windows(stg: DataFrame, rows: int = 7) -> DataFrame:
    """Both row-ordered temperature marts in one window pass.

    Returns city_name, api_timestamp, temperature_c, temp_change (as in
    ``daily_temperature_variation``) and temperature_2dp, temp_7d_avg (as in
    ``temperature_trend``).
    """
    city, values = ["city_name"], ["temperature_c", "temperature_2dp"]
    base = stg.select(*city, "api_timestamp", "ingestion_timestamp", "id", "temperature_c", r2("temperature_c").cast(ROUNDED).alias("temperature_2dp"))
    placed = with_earlier_rows(base, city, observation_order(), values, max(rows - 1, 1))
    ordered = earlier_rows_window(city)
    frame = ordered.rowsBetween(-(rows - 1), 0)
    mean = round_ratio(F.sum(scaled_units("temperature_2dp")).over(frame), F.count("temperature_2dp").over(frame), 6)
    change = F.col("temperature_c") - F.lag("temperature_c").over(ordered)
    found = placed.withColumns({"temp_change": change.cast(MEASURE), "temp_7d_avg": mean.cast(MEASURE)}).where("not _copy")
    return found.select(*city, "api_timestamp", "temperature_c", "temp_change", "temperature_2dp", "temp_7d_avg")


def daily_temperature_variation(stg: DataFrame) -> DataFrame:
    """Temperature change from the city's previous observation row.

    Rows are ordered by api_timestamp (NULL last), ingestion time and id.
    NULL for a city's first row or when either temperature is NULL.
    """
    return variation_from_row_windows(temperature_row_windows(stg, 1))


def temperature_trend(stg: DataFrame, rows: int = 7) -> DataFrame:
    """Mean of the rounded temperature over this row and up to ``rows - 1`` before it.

    Rows, not days. NULL temperatures are skipped; the mean is rounded half
    away from zero to 6 places.
    """
    return trend_from_row_windows(temperature_row_windows(stg, rows))


def variation_from_row_windows(windows: DataFrame) -> DataFrame:
    return windows.select("city_name", "api_timestamp", "temperature_c", "temp_change")


def trend_from_row_windows(windows: DataFrame) -> DataFrame:
    return windows.select("city_name", "api_timestamp", F.col("temperature_2dp").alias("temperature_c"), "temp_7d_avg")


def weather_latest_by_city(stg: DataFrame) -> DataFrame:
    """The newest row of every city: greatest api_timestamp, undated rows newest.

    Ties go to the later ingestion, then the larger id. An aggregation, so a
    hot city is pre-reduced in every map task.
    """
    latest = stg.groupBy("city_name").agg(newest_row(LATEST_COLUMNS, recency_key()).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in LATEST_COLUMNS])


def anomaly_detection_temp_cities(stg: DataFrame, k: float = 2) -> DataFrame:
    """Rows more than ``k`` sample deviations from their city's rounded mean.

    The mean (rounded to 2 places) and the deviation include the row itself
    and repeated fetches. Cities with one value yield nothing. Rows meet their
    city's statistics in a salted join, so a hot city spreads over many tasks.
    """
    dated = stg.filter(F.col("temperature_c").isNotNull())
    stats = dated.groupBy("city_name").agg(
        avg2("temperature_c").alias("_mean"), F.stddev_samp("temperature_c").alias("_sd")
    )
    joined = salted_join(dated, stats, "city_name")
    distance = F.abs(F.col("temperature_c") - F.col("_mean")).cast("double")
    return joined.filter(distance > F.lit(float(k)) * F.col("_sd")).select(*STAGING_COLUMNS)


def city_dimension(cities: DataFrame) -> DataFrame:
    """The coordinates keyed by lower-cased name, one row per key."""
    keyed = cities.groupBy(F.lower("city_name").alias("_key")).agg(
        F.min_by(F.struct("lat", "lon"), F.col("city_name")).alias("_c")
    )
    return keyed.select("_key", F.col("_c.lat").alias("lat"), F.col("_c.lon").alias("lon"))


def geocode(df: DataFrame, cities: DataFrame) -> DataFrame:
    """``df`` plus ``lat`` and ``lon`` of the city whose lower-cased name matches.

    Case is ignored, accents and spaces are not. Unknown cities keep NULL
    coordinates and no row is doubled.
    """
    dim = broadcast_if_small(city_dimension(cities))
    return df.join(dim, F.lower(F.col("city_name")) == F.col("_key"), "left").drop("_key")


def geocode_cities(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Coordinates for every distinct city name of the observations."""
    names = raw.select("city_name").filter(F.col("city_name").isNotNull()).distinct()
    return geocode(names, cities).select("city_name", "lat", "lon")


def cities_at_risk(
    latest: DataFrame,
    cities: DataFrame,
    heat: float = HEAT_THRESHOLD,
    wind: float = WIND_THRESHOLD,
) -> DataFrame:
    """Cities whose latest row shows extreme heat (level 3) or high wind (level 2)."""
    at_risk = latest.filter(is_hot(heat) | is_windy(wind))
    return geocode(at_risk, cities).select(
        "city_name",
        "lat",
        "lon",
        "api_timestamp",
        "temperature_c",
        "humidity_pct",
        "wind_speed_ms",
        "weather_main",
        "weather_description",
        risk_type(heat, wind).alias("risk_type"),
        risk_level(heat, wind).alias("risk_level"),
    )


MARTS = [
    "weather_daily_summary",
    "extreme_days",
    "weather_type_day",
    "ranking_hot_cities",
    "windiest_cities",
    "days_extreme_heat",
    "climate_comfort_index",
    "daily_temperature_variation",
    "temperature_trend",
    "weather_latest_by_city",
    "anomaly_detection_temp_cities",
    "cities_at_risk",
]


# DuckDB statements over the raw tables that state what the marts return.

_STG = f"({STAGING_SQL})"
_DAY = "CAST(api_timestamp AS DATE)"

WEATHER_DAILY_SUMMARY_SQL = f"""
SELECT city_name, {_DAY} AS weather_date,
  {mean_sql('temperature_c')} AS avg_temperature_c,
  {r2_sql('min(temp_min_c)')} AS min_temperature_c,
  {r2_sql('max(temp_max_c)')} AS max_temperature_c,
  {mean_sql('humidity_pct')} AS avg_humidity_pct,
  {mean_sql('pressure_hpa')} AS avg_pressure_hpa,
  {mean_sql('wind_speed_ms')} AS avg_wind_speed_ms
FROM {_STG} s GROUP BY 1, 2
"""

EXTREME_DAYS_SQL = f"""
SELECT city_name, {_DAY} AS weather_date, max(temp_max_c) AS max_temp, min(temp_min_c) AS min_temp
FROM {_STG} s GROUP BY 1, 2
"""

WEATHER_TYPE_DAY_SQL = f"""
SELECT city_name, weather_date,
  CASE WHEN clouds > 80 THEN 'Cloudy' WHEN rain = 1 THEN 'Rainy' WHEN temp > 30 THEN 'Hot' ELSE 'Normal' END
    AS weather_type
FROM (
  SELECT city_name, {_DAY} AS weather_date, {mean_sql('clouds_pct')} AS clouds,
    {mean_sql('rain_flag')} AS rain, {mean_sql('temperature_c')} AS temp
  FROM {_STG} s GROUP BY 1, 2
) d
"""

RANKING_HOT_CITIES_SQL = f"""
SELECT city_name, {mean_sql('temp_max_c')} AS avg_temp_max FROM {_STG} s GROUP BY 1
ORDER BY avg_temp_max DESC NULLS FIRST, city_name
"""

WINDIEST_CITIES_SQL = f"""
SELECT city_name, {mean_sql('wind_speed_ms')} AS avg_wind FROM {_STG} s GROUP BY 1
ORDER BY avg_wind DESC NULLS FIRST, city_name
"""

DAYS_EXTREME_HEAT_SQL = f"SELECT * FROM {_STG} s WHERE temperature_c > 35"

CLIMATE_COMFORT_INDEX_SQL = f"""
SELECT city_name, api_timestamp, temperature_c, humidity_pct,
  round(temperature_c::DECIMAL(38,10)
        - (0.55 - 0.0055 * humidity_pct::DECIMAL(10,0)) * (temperature_c::DECIMAL(38,10) - 14.5), 2
  )::DECIMAL(18,2) AS comfort_index
FROM {_STG} s
"""

_ORDER = "api_timestamp ASC NULLS LAST, ingestion_timestamp, id"

DAILY_TEMPERATURE_VARIATION_SQL = f"""
SELECT city_name, api_timestamp, temperature_c,
  (temperature_c - lag(temperature_c) OVER (PARTITION BY city_name ORDER BY {_ORDER}))::DECIMAL(18,6)
    AS temp_change
FROM {_STG} s
"""

TEMPERATURE_TREND_SQL = f"""
SELECT city_name, api_timestamp, t2 AS temperature_c,
  {ratio_sql('s7', 'n7', 6)}::DECIMAL(18,6) AS temp_7d_avg
FROM (
  SELECT city_name, api_timestamp, t2,
    sum({units('t2')}) OVER w AS s7, count(t2) OVER w AS n7
  FROM (SELECT *, {r2_sql('temperature_c')} AS t2 FROM {_STG} s) r
  WINDOW w AS (PARTITION BY city_name ORDER BY {_ORDER} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) x
"""

_LATEST_SQL = f"""
SELECT city_name, country_code, api_timestamp, temperature_c, feels_like_c, humidity_pct, pressure_hpa,
  wind_speed_ms, weather_main, weather_description, clouds_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name
    ORDER BY api_timestamp DESC NULLS FIRST, ingestion_timestamp DESC, id DESC) AS rn
  FROM {_STG} s
) r WHERE rn = 1
"""

WEATHER_LATEST_BY_CITY_SQL = _LATEST_SQL

ANOMALY_DETECTION_TEMP_CITIES_SQL = f"""
WITH stg AS {_STG},
stats AS (
  SELECT city_name AS c, {mean_sql('temperature_c')} AS m, stddev_samp(temperature_c::DOUBLE) AS sd
  FROM stg WHERE temperature_c IS NOT NULL GROUP BY 1
)
SELECT stg.* FROM stg JOIN stats ON stg.city_name = stats.c
WHERE temperature_c IS NOT NULL AND abs(temperature_c - m)::DOUBLE > 2 * sd
"""

_DIM = "(SELECT lower(city_name) AS k, min_by(lat, city_name) AS lat, min_by(lon, city_name) AS lon " \
    "FROM city_coordinates GROUP BY 1)"

CITIES_AT_RISK_SQL = f"""
SELECT l.city_name, d.lat, d.lon, api_timestamp, temperature_c, humidity_pct, wind_speed_ms,
  weather_main, weather_description,
  CASE WHEN temperature_c >= 35 THEN 'Extreme heat' ELSE 'High wind' END AS risk_type,
  CASE WHEN temperature_c >= 35 THEN 3 ELSE 2 END AS risk_level
FROM ({_LATEST_SQL}) l LEFT JOIN {_DIM} d ON lower(l.city_name) = d.k
WHERE temperature_c >= 35 OR wind_speed_ms >= 12
"""

GEOCODE_CITIES_SQL = f"""
SELECT n.city_name, d.lat, d.lon
FROM (SELECT DISTINCT city_name FROM weather_api WHERE city_name IS NOT NULL) n
LEFT JOIN {_DIM} d ON lower(n.city_name) = d.k
"""
