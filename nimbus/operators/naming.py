"""One name per city: odd spellings brought together before observations are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.operators.joins import broadcast_if_small
from nimbus.operators.quality import folded_name_udf
from nimbus.operators.staging import clean_observations


def unified_names(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """For every spelling, the ``name`` that all spellings like it share.

    Names are alike that differ only in case, accents or outer white space. The
    city table's spelling wins, else the most frequent one; ties go to the
    first by code point. Only distinct names are compared.
    """
    folded = folded_name_udf()
    spellings = raw.groupBy("city_name").agg(F.count("*").alias("rows")).withColumn("_fold", folded("city_name"))
    usual = spellings.groupBy("_fold").agg(F.min_by("city_name", F.struct(-F.col("rows"), "city_name")).alias("_usual"))
    known = cities.groupBy(folded("city_name").alias("_fold")).agg(F.min("city_name").alias("_known"))
    return spellings.join(usual, "_fold").join(known, "_fold", "left").select("city_name", F.coalesce("_known", "_usual").alias("name"))


def unify_city_names(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """The intermediate table with one name per city: no city is split and no observation counted twice."""
    names = broadcast_if_small(unified_names(raw, cities).checkpoint())
    return clean_observations(raw.join(names, "city_name").withColumn("city_name", F.col("name")).drop("name"))


# DuckDB statement over the raw tables that states what the unified table holds.

_FOLD = "strip_accents(lower(trim({})))"

UNIFY_CITY_NAMES_SQL = f"""
WITH s AS (SELECT city_name, count(*) AS n, {_FOLD.format("city_name")} AS k FROM weather_api GROUP BY 1),
u AS (SELECT k, first(city_name ORDER BY n DESC, city_name) AS usual FROM s GROUP BY 1),
c AS (SELECT {_FOLD.format("city_name")} AS k, min(city_name) AS known FROM city_coordinates GROUP BY 1),
w AS (
  SELECT w.* REPLACE (coalesce(c.known, u.usual) AS city_name)
  FROM weather_api w JOIN s ON w.city_name = s.city_name JOIN u ON s.k = u.k LEFT JOIN c ON s.k = c.k
)
SELECT id, city_name, country_code, api_timestamp, ingestion_timestamp, CAST(api_timestamp AS DATE) AS weather_date,
  temperature_c, feels_like_c, temp_min_c, temp_max_c, pressure_hpa, humidity_pct, wind_speed_ms, weather_main,
  weather_description, clouds_pct, sunrise_ts, sunset_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, api_timestamp ORDER BY ingestion_timestamp DESC, id DESC) AS rn FROM w
) r WHERE rn = 1
"""
