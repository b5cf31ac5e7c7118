"""What cities show about the region around them: heat waves that spread, and temperatures in between."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.conditions import HEAT_THRESHOLD
from nimbus.functions.timeutil import utc_date
from nimbus.operators.joins import broadcast_if_small
from nimbus.operators.nearby import distance_km, within_km
from nimbus.schema import MEASURE
from nimbus.sources.workspace import shared_dir


def _lowest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``low``, the lowest node that links lead to, for links in both directions and to themselves.

    Every round takes the lowest of all neighbours and then that one's own, so
    the way to the lowest node shrinks by more than half.
    """
    lowest, before = links.groupBy("node").agg(F.min("other").alias("low")).checkpoint(), None
    while True:
        state = lowest.agg(F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return lowest
        before = state
        near = links.join(lowest.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("low").alias("low"))
        beyond = lowest.select(F.col("node").alias("low"), F.col("low").alias("_lower"))
        lowest = near.join(beyond, "low").select("node", F.col("_lower").alias("low")).checkpoint()


def regional_heat_waves(raw: DataFrame, cities: DataFrame, km: float = 100, heat: float = HEAT_THRESHOLD) -> DataFrame:
    """Hot days joined to waves wherever cities within ``km`` are hot at most a day apart.

    Consecutive hot days of a city are one spell. Only spells are followed from
    city to city, and they are named by first day and city, so the lowest name
    of a wave tells when and where it began. Cities match by name, ignoring case.
    """
    shared_dir(raw.sparkSession)
    hot = raw.where(F.col("api_timestamp").isNotNull() & (F.col("temperature_c") >= heat))
    hot = hot.groupBy(F.lower("city_name").alias("_city"), utc_date("api_timestamp").alias("_date")).agg(F.max("temperature_c").alias("_peak"))
    hot = hot.join(broadcast_if_small(cities.select("city_name", F.lower("city_name").alias("_city"))), "_city")
    spell = F.date_sub("_date", F.row_number().over(Window.partitionBy("city_name").orderBy("_date")))
    first = F.min("_date").over(Window.partitionBy("city_name", "_spell"))
    days = hot.withColumn("_spell", spell).select("city_name", "_date", "_peak", F.struct(first.alias("date"), F.col("city_name").alias("city")).alias("node")).checkpoint()

    near = broadcast_if_small(within_km(cities, cities, km).select("city_name", F.col("near_name")))
    around = days.join(near, "city_name").select("node", F.col("near_name").alias("city_name"), F.explode(F.array(*[F.date_add("_date", step) for step in (-1, 0, 1)])).alias("_date"))
    links = around.join(days.select("city_name", "_date", F.col("node").alias("other")), ["city_name", "_date"]).select("node", "other").distinct().checkpoint()

    waves = days.join(_lowest_reachable(links), "node").groupBy("low").agg(
        F.max("_date").alias("end_date"), F.count_distinct("city_name").alias("cities"), F.count("*").alias("city_days"), F.max("_peak").cast(MEASURE).alias("peak_temperature_c")
    )
    return waves.select(F.col("low.date").alias("start_date"), F.col("low.city").alias("start_city"), "end_date", "cities", "city_days", "peak_temperature_c")


def _grid(cities: DataFrame, step: Decimal) -> DataFrame:
    """``point_lat`` and ``point_lon``: all multiples of ``step`` within the limits of the cities."""
    limits = cities.agg(*[edge(F.col(name) / F.lit(step)).cast("int").alias(f"{bound}_{name}") for name in ("lat", "lon") for bound, edge in (("from", lambda x: F.ceil(F.min(x))), ("to", lambda x: F.floor(F.max(x))))])
    grid = limits.where("from_lat <= to_lat and from_lon <= to_lon")
    for name in ("lat", "lon"):
        grid = grid.withColumn(f"_{name}", F.explode(F.sequence(f"from_{name}", f"to_{name}")))
    return grid.select(*[(F.col(f"_{name}") * F.lit(step)).cast("decimal(5,2)").alias(f"point_{name}") for name in ("lat", "lon")])


def temperature_map(raw: DataFrame, cities: DataFrame, step: Decimal = Decimal("0.25")) -> DataFrame:
    """Each day's temperature at the points of a grid, from all cities by the inverse square of their distance.

    A point on which cities with a value lie takes their mean. Values are dealt
    out by date once; weights depend on places alone and are found beforehand.
    """
    known = raw.where(F.col("api_timestamp").isNotNull() & F.col("temperature_c").isNotNull())
    known = known.groupBy(F.lower("city_name").alias("_city"), utc_date("api_timestamp").alias("weather_date"))
    values = known.agg((F.sum(F.col("temperature_c").cast("decimal(38,6)")).cast("double") / F.count("*")).alias("_value"))

    places = cities.select(F.lower("city_name").alias("_city"), "lat", "lon")
    points = _grid(cities, step).agg(F.collect_list(F.struct("point_lat", "point_lon")).alias("_points"))
    weights = places.join(F.broadcast(points)).select("*", F.inline("_points")).drop("_points")
    on_point = (F.col("lat") == F.col("point_lat")) & (F.col("lon") == F.col("point_lon"))
    away = distance_km(F.col("lat"), F.col("lon"), F.col("point_lat"), F.col("point_lon"))
    weights = weights.select("_city", F.col("point_lat").alias("lat"), F.col("point_lon").alias("lon"), F.when(~on_point, 1 / (away * away)).alias("_weight"))

    dealt = values.repartition("weather_date").join(broadcast_if_small(weights), "_city")
    mean = F.sum(F.col("_value") * F.col("_weight")) / F.sum("_weight")
    estimate = F.coalesce(F.avg(F.when(F.col("_weight").isNull(), F.col("_value"))), F.least(F.greatest(mean, F.min("_value")), F.max("_value")))
    return dealt.groupBy("weather_date", "lat", "lon").agg(estimate.alias("temperature_c"))


# DuckDB statements over the raw tables that state what the functions above return.

_KM = """2 * 6371 * asin(sqrt(pow(sin(radians({b}.lat::DOUBLE - {a}.lat::DOUBLE) / 2), 2)
    + cos(radians({a}.lat::DOUBLE)) * cos(radians({b}.lat::DOUBLE)) * pow(sin(radians({b}.lon::DOUBLE - {a}.lon::DOUBLE) / 2), 2)))"""

REGIONAL_HEAT_WAVES_SQL = f"""
WITH RECURSIVE h AS (
  SELECT c.city_name AS city, lat, lon, CAST(api_timestamp AS DATE) AS day, max(temperature_c) AS peak
  FROM weather_api w JOIN city_coordinates c ON lower(w.city_name) = lower(c.city_name)
  WHERE api_timestamp IS NOT NULL AND temperature_c >= 35 GROUP BY ALL
), n AS (SELECT *, row_number() OVER (ORDER BY day, city) AS k FROM h),
l AS (
  SELECT a.k, b.k AS other FROM n a JOIN n b ON b.day BETWEEN a.day - 1 AND a.day + 1
  WHERE a.city = b.city OR {_KM.format(a="a", b="b")} <= 100
), r AS (SELECT k, k AS low FROM n UNION SELECT l.other, r.low FROM r JOIN l ON l.k = r.k WHERE l.other > r.low),
g AS (SELECT k, min(low) AS low FROM r GROUP BY 1)
SELECT s.day AS start_date, s.city AS start_city, max(n.day) AS end_date, count(DISTINCT n.city) AS cities, count(*) AS city_days,
  max(n.peak)::DECIMAL(18,6) AS peak_temperature_c
FROM g JOIN n ON n.k = g.k JOIN n s ON s.k = g.low GROUP BY 1, 2
"""

TEMPERATURE_MAP_SQL = f"""
WITH v AS (
  SELECT c.city_name, lat, lon, CAST(api_timestamp AS DATE) AS day, sum(temperature_c)::DOUBLE / count(*) AS value
  FROM weather_api w JOIN city_coordinates c ON lower(w.city_name) = lower(c.city_name)
  WHERE api_timestamp IS NOT NULL AND temperature_c IS NOT NULL GROUP BY ALL
), p AS (
  SELECT (a.i * 0.25)::DECIMAL(5,2) AS lat, (b.i * 0.25)::DECIMAL(5,2) AS lon
  FROM range(-360, 361) a(i), range(-720, 721) b(i), (SELECT min(lat) AS s, max(lat) AS n, min(lon) AS w, max(lon) AS e FROM city_coordinates)
  WHERE a.i * 0.25 BETWEEN s AND n AND b.i * 0.25 BETWEEN w AND e
), d AS (SELECT v.day, p.lat, p.lon, v.value, v.lat = p.lat AND v.lon = p.lon AS here, {_KM.format(a="v", b="p")} AS km FROM v, p)
SELECT day AS weather_date, lat, lon,
  coalesce(avg(value) FILTER (here), sum(value / (km * km)) FILTER (NOT here) / sum(1 / (km * km)) FILTER (NOT here)) AS temperature_c
FROM d GROUP BY 1, 2, 3
"""
