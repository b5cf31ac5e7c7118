"""Cities near each other: comparing their readings, and finding the city of a place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.rounding import round_ratio, scaled_units
from nimbus.functions.timeutil import MICROS_PER_DAY, epoch_micros
from nimbus.operators.joins import broadcast_if_small
from nimbus.schema import MEASURE

EARTH_RADIUS_KM = 6371.0
#: No degree of latitude is shorter than this.
KM_PER_DEGREE = 111.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places in degrees."""
    a, b, c, d = (F.radians(x.cast("double")) for x in (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def within_km(places: DataFrame, cities: DataFrame, km: float) -> DataFrame:
    """Places (``lat``, ``lon``) joined to cities at most ``km`` away: near_name, near_km.

    Both are cut into belts of latitude as wide as the distance, so each place
    meets only the cities of its own belt and the two beside it.
    """
    belt = lambda lat: F.floor(F.col(lat).cast("double") * KM_PER_DEGREE / km)
    beside = F.explode(F.array(*[belt("lat") + F.lit(step) for step in (-1, 0, 1)]))
    known = cities.select(F.col("city_name").alias("near_name"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), beside.alias("_belt"))
    near = places.withColumn("_belt", belt("lat")).join(broadcast_if_small(known), "_belt")
    near = near.withColumn("near_km", distance_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon")))
    return near.where(F.col("near_km") <= km).drop("_belt", "near_lat", "near_lon")


def compare_with_neighbours(raw: DataFrame, cities: DataFrame, km: float = 100, minutes: int = 30) -> DataFrame:
    """Each temperature with the mean of what nearby cities measured around the same time.

    Readings are first added up per city and time, then per city and time of its
    neighbours. The sum around a reading is the difference of two running sums
    within its day, so no two readings are ever paired.
    """
    cities = cities.withColumn("_city", F.lower("city_name"))
    readings = raw.where(F.col("api_timestamp").isNotNull() & F.col("temperature_c").isNotNull())
    readings = readings.select("id", "city_name", "api_timestamp", "temperature_c", F.lower("city_name").alias("_city"))
    readings = readings.join(broadcast_if_small(cities.select("_city").distinct()), "_city")

    pairs = within_km(cities, cities, km).select("_city", F.lower("near_name").alias("_near")).where("_city <> _near")
    times = readings.groupBy("_city", "api_timestamp").agg(F.sum(scaled_units("temperature_c")).alias("_sum"), F.count("*").alias("_n"))
    times = times.withColumn("_at", epoch_micros("api_timestamp"))
    own = times.select("_city", "_at", F.lit(0).cast("decimal(38,0)").alias("_sum"), F.lit(0).cast("long").alias("_n"), F.lit(True).alias("_own"))
    near = times.join(broadcast_if_small(pairs), "_city").select(F.col("_near").alias("_city"), "_at", "_sum", "_n", F.lit(False).alias("_own"))
    both = own.unionByName(near).groupBy("_city", "_at").agg(F.sum("_sum").cast("decimal(38,0)").alias("_sum"), F.sum("_n").alias("_n"), F.max("_own").alias("_own"))

    reach = minutes * 60_000_000
    day = lambda at: F.floor(at / F.lit(MICROS_PER_DAY))
    days = F.array_distinct(F.array(*[day(F.col("_at") + F.lit(shift)) for shift in (-reach, 0, reach)]))
    spread = both.withColumn("_day", F.explode(days))
    ordered = Window.partitionBy("_city", "_day").orderBy("_at")
    until, before = (ordered.rangeBetween(Window.unboundedPreceding, end) for end in (reach, -reach - 1))
    around = {name: F.sum(name).over(until) - F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("_sum", "_n")}
    found = spread.select("_city", "_at", "_day", "_own", *[value.alias(name) for name, value in around.items()])
    found = found.where(F.col("_own") & (F.col("_day") == day(F.col("_at")))).select("_city", "_at", "_sum", "_n")

    compared = readings.withColumn("_at", epoch_micros("api_timestamp")).join(found, ["_city", "_at"])
    mean = round_ratio(F.col("_sum"), F.col("_n"), 6).cast(MEASURE)
    return compared.select("id", "city_name", "api_timestamp", "temperature_c", F.col("_n").alias("neighbour_readings"), mean.alias("neighbour_mean_c")).withColumn(
        "difference_c", (F.col("temperature_c") - F.col("neighbour_mean_c")).cast(MEASURE)
    )


def nearest_city(places: DataFrame, cities: DataFrame, km: float) -> DataFrame:
    """``lat``, ``lon`` and ``nearest`` of every distinct place with a city within ``km``; ties go to the first name."""
    near = within_km(places.select("lat", "lon").distinct(), cities, km)
    return near.groupBy("lat", "lon").agg(F.min_by("near_name", F.struct("near_km", "near_name")).alias("nearest"))


# DuckDB statement over the raw tables that states what the comparison returns.

COMPARE_WITH_NEIGHBOURS_SQL = """
WITH r AS (
  SELECT w.id, w.city_name, api_timestamp, temperature_c, lower(w.city_name) AS k
  FROM weather_api w JOIN (SELECT DISTINCT lower(city_name) AS k FROM city_coordinates) c ON lower(w.city_name) = c.k
  WHERE api_timestamp IS NOT NULL AND temperature_c IS NOT NULL
), p AS (
  SELECT lower(a.city_name) AS k, lower(b.city_name) AS other
  FROM city_coordinates a, city_coordinates b
  WHERE lower(a.city_name) <> lower(b.city_name) AND 2 * 6371 * asin(sqrt(
    pow(sin(radians(b.lat::DOUBLE - a.lat::DOUBLE) / 2), 2)
    + cos(radians(a.lat::DOUBLE)) * cos(radians(b.lat::DOUBLE)) * pow(sin(radians(b.lon::DOUBLE - a.lon::DOUBLE) / 2), 2))) <= 100
), n AS (
  SELECT r.id, count(*) AS n, sum((o.temperature_c * 1000000)::HUGEINT) AS s
  FROM r JOIN p ON r.k = p.k
  JOIN r o ON o.k = p.other AND o.api_timestamp BETWEEN r.api_timestamp - INTERVAL 30 MINUTE AND r.api_timestamp + INTERVAL 30 MINUTE
  GROUP BY 1
), m AS (
  SELECT id, n, ((CASE WHEN s < 0 THEN -1 ELSE 1 END * ((2 * abs(s) + n) // (2 * n)))::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) AS mean FROM n
)
SELECT r.id, r.city_name, r.api_timestamp, r.temperature_c, coalesce(m.n, 0) AS neighbour_readings, m.mean AS neighbour_mean_c,
  (r.temperature_c - m.mean)::DECIMAL(18,6) AS difference_c
FROM r LEFT JOIN m USING (id)
"""
