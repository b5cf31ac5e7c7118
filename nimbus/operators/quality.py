"""Data-quality reports over the raw table.

Repeated fetches, load latency, late rows, gaps in coverage, cities without
coordinates, values out of range, and missing fields.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.timeutil import (
    MICROS_PER_HOUR,
    hours_between,
    micros_between,
    seconds_between,
    utc_date,
)
from nimbus.operators.joins import broadcast_if_small
from nimbus.schema import OBSERVED_VALUES, RAW_COLUMNS


def duplicate_fetch_report(raw: DataFrame) -> DataFrame:
    """Per city: rows, distinct observation times, repeats and revised observations.

    An observation is revised when its fetches disagree on any observed value
    (two NULLs agree). Comparing the least and greatest value tuple of each
    group needs no second pass and pre-aggregates in every map task.
    """
    values = F.struct(*[F.col(c) for c in OBSERVED_VALUES])
    per_obs = raw.groupBy("city_name", "api_timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.min(values).alias("_lo"), F.max(values).alias("_hi")
    )
    report = per_obs.groupBy("city_name").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_observations"),
        F.sum(F.when(F.col("_lo") != F.col("_hi"), 1).otherwise(0)).alias("revised_observations"),
    )
    return report.select(
        "city_name",
        F.col("rows").cast("bigint"),
        "distinct_observations",
        (F.col("rows") - F.col("distinct_observations")).cast("bigint").alias("repeated_rows"),
        F.col("revised_observations").cast("bigint"),
    )



def payload_revision_report(raw: DataFrame) -> DataFrame:
    """Observations whose repeated fetches disagree, with the columns that changed.

    One row per exact (city_name, api_timestamp) (undated rows one group per
    city) whose fetches differ on any observed value; two NULLs agree, a
    NULL and a value do not. ``changed_columns`` lists the columns in raw
    order. One aggregation, pre-reduced in every map task.
    """
    aggs = [F.count(F.lit(1)).alias("fetches")]
    for c in OBSERVED_VALUES:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
    groups = raw.groupBy("city_name", "api_timestamp").agg(*aggs)

    def changed(c: str):
        mixed = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("fetches"))
        return F.when(mixed | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")), F.lit(c))

    names = F.filter(F.array(*[changed(c) for c in OBSERVED_VALUES]), lambda x: x.isNotNull())
    report = groups.select("city_name", "api_timestamp", "fetches", names.alias("changed_columns"))
    return report.filter(F.size("changed_columns") > 0)

def ingestion_latency(raw: DataFrame, late_after_s: float = 86_400) -> DataFrame:
    """Per city: how long observations take from measurement to load, in seconds."""
    dated = raw.filter(F.col("api_timestamp").isNotNull())
    lag_us = micros_between("api_timestamp", "ingestion_timestamp")
    lag = seconds_between("api_timestamp", "ingestion_timestamp")
    return dated.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(lag).alias("min_lag_s"),
        (F.sum(lag_us).cast("double") / F.count(F.lit(1)) / F.lit(1e6)).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"),
        F.count(F.when(lag > F.lit(float(late_after_s)), 1)).alias("late_rows"),
    )


def late_observations(raw: DataFrame, hours: float = 24) -> DataFrame:
    """Rows loaded more than ``hours`` after they were observed."""
    late = raw.filter(
        F.col("api_timestamp").isNotNull()
        & (micros_between("api_timestamp", "ingestion_timestamp") > F.lit(int(hours * MICROS_PER_HOUR)))
    )
    return late.select(
        "id",
        "city_name",
        "api_timestamp",
        "ingestion_timestamp",
        hours_between("api_timestamp", "ingestion_timestamp").alias("lag_hours"),
    )


def observation_gaps(raw: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Stretches longer than ``gap_hours`` in which a city has no observation.

    Two times within one UTC day are less than a day apart, so any such gap
    runs from the last time of one observed day to the first time of the
    city's next observed day. The search therefore needs only one row per
    city-day, whatever the number of observations.
    """
    if gap_hours < 24:
        raise ValueError("gap_hours below 24 needs every consecutive pair, not only day boundaries")
    dated = raw.filter(F.col("api_timestamp").isNotNull())
    days = dated.groupBy("city_name", utc_date("api_timestamp").alias("_d")).agg(
        F.min("api_timestamp").alias("_first"), F.max("api_timestamp").alias("_last")
    )
    w = Window.partitionBy("city_name").orderBy("_d")
    gaps = days.withColumn("gap_start", F.lag("_last").over(w)).select(
        "city_name", "gap_start", F.col("_first").alias("gap_end")
    )
    long = gaps.filter(
        F.col("gap_start").isNotNull()
        & (micros_between("gap_start", "gap_end") > F.lit(int(gap_hours * MICROS_PER_HOUR)))
    )
    return long.select("city_name", "gap_start", "gap_end", hours_between("gap_start", "gap_end").alias("gap_hours"))


def daily_coverage(raw: DataFrame) -> DataFrame:
    """Per city-day: fetches, distinct observation times, first and last time."""
    dated = raw.filter(F.col("api_timestamp").isNotNull())
    per_time = dated.groupBy("city_name", "api_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    return per_time.groupBy("city_name", utc_date("api_timestamp").alias("weather_date")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_observations"),
        F.min("api_timestamp").alias("first_observation"),
        F.max("api_timestamp").alias("last_observation"),
    )


def folded_name_udf():
    """A vectorised helper: lower case, accents removed, outer spaces trimmed.

    Accents are removed by canonical decomposition, dropping combining marks.
    Built inside a function so that workers need nothing but the standard
    library to run it.
    """

    def fold(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(s):
            if s is None:
                return None
            decomposed = unicodedata.normalize("NFD", s.lower())
            return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).strip()

        return names.map(one)

    return F.pandas_udf(fold, "string")


def unlocated_cities(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """City names that get no coordinates, with the dimension name they likely mean.

    The folding helper runs only on distinct names, never per observation.
    """
    names = raw.groupBy("city_name").agg(F.count(F.lit(1)).alias("rows"))
    known = broadcast_if_small(cities.select(F.lower("city_name").alias("_key")).distinct())
    missing = names.join(known, F.lower(F.col("city_name")) == F.col("_key"), "left_anti")
    folded_name = folded_name_udf()
    suggestions = broadcast_if_small(
        cities.groupBy(folded_name("city_name").alias("_fold")).agg(F.min("city_name").alias("suggestion"))
    )
    return missing.withColumn("_fold", folded_name("city_name")).join(suggestions, "_fold", "left").select(
        "city_name", "rows", "suggestion"
    )


def _outside(c: str, lo: float, hi: float):
    return (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))


# Range rules: name and the condition that breaks it. NULL values pass.
RANGE_RULES = [
    ("humidity_range", lambda: _outside("humidity_pct", 0, 100)),
    ("clouds_range", lambda: _outside("clouds_pct", 0, 100)),
    ("pressure_range", lambda: _outside("pressure_hpa", 870, 1085)),
    ("min_above_max", lambda: F.col("temp_min_c") > F.col("temp_max_c")),
    ("sun_order", lambda: F.col("sunrise_ts") >= F.col("sunset_ts")),
    ("observed_after_ingest", lambda: F.col("api_timestamp") > F.col("ingestion_timestamp")),
]


def observation_range_checks(raw: DataFrame) -> DataFrame:
    """One row per (raw row, broken rule)."""
    failed = F.array(*[F.when(F.coalesce(rule(), F.lit(False)), F.lit(name)) for name, rule in RANGE_RULES])
    flagged = raw.select("id", F.filter(failed, lambda x: x.isNotNull()).alias("_rules"))
    return flagged.select("id", F.explode("_rules").alias("rule"))


def field_completeness(raw: DataFrame) -> DataFrame:
    """How often each raw column is NULL, in one pass over the table."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in RAW_COLUMNS],
    )
    long = counts.unpivot(["_rows"], RAW_COLUMNS, "column_name", "null_rows")
    fraction = F.when(F.col("_rows") > 0, F.col("null_rows").cast("double") / F.col("_rows"))
    return long.select("column_name", F.col("null_rows").cast("bigint"), fraction.alias("null_fraction"))



# DuckDB statements over the raw tables that state what these reports return.

_VALUES = ", ".join(OBSERVED_VALUES)

DUPLICATE_FETCH_REPORT_SQL = f"""
WITH g AS (
  SELECT city_name, api_timestamp, count(*) AS n, count(DISTINCT ROW({_VALUES})) AS k
  FROM weather_api GROUP BY 1, 2
)
SELECT city_name, sum(n)::BIGINT AS rows, count(*) AS distinct_observations,
  (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE k > 1) AS revised_observations
FROM g GROUP BY 1
"""

_LAG_US = "(epoch_us(ingestion_timestamp) - epoch_us(api_timestamp))"

INGESTION_LATENCY_SQL = f"""
SELECT city_name, count(*) AS observations, min({_LAG_US}) / 1e6 AS min_lag_s,
  sum({_LAG_US})::DOUBLE / count(*) / 1e6 AS avg_lag_s, max({_LAG_US}) / 1e6 AS max_lag_s,
  count(*) FILTER (WHERE {_LAG_US} > 86400000000) AS late_rows
FROM weather_api WHERE api_timestamp IS NOT NULL GROUP BY 1
"""

LATE_OBSERVATIONS_SQL = f"""
SELECT id, city_name, api_timestamp, ingestion_timestamp, {_LAG_US}::DOUBLE / 3600000000.0 AS lag_hours
FROM weather_api WHERE api_timestamp IS NOT NULL AND {_LAG_US} > 86400000000
"""

OBSERVATION_GAPS_SQL = """
SELECT city_name, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start))::DOUBLE / 3600000000.0 AS gap_hours
FROM (
  SELECT city_name, lag(t) OVER (PARTITION BY city_name ORDER BY t) AS gap_start, t AS gap_end
  FROM (SELECT DISTINCT city_name, api_timestamp AS t FROM weather_api WHERE api_timestamp IS NOT NULL) d
) g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
"""

DAILY_COVERAGE_SQL = """
SELECT city_name, CAST(api_timestamp AS DATE) AS weather_date, count(*) AS rows,
  count(DISTINCT api_timestamp) AS distinct_observations,
  min(api_timestamp) AS first_observation, max(api_timestamp) AS last_observation
FROM weather_api WHERE api_timestamp IS NOT NULL GROUP BY 1, 2
"""

UNLOCATED_CITIES_SQL = """
WITH n AS (SELECT city_name, count(*) AS rows FROM weather_api GROUP BY 1),
s AS (
  SELECT trim(strip_accents(lower(city_name))) AS f, min(city_name) AS suggestion FROM city_coordinates GROUP BY 1
)
SELECT n.city_name, n.rows, s.suggestion FROM n
LEFT JOIN s ON trim(strip_accents(lower(n.city_name))) = s.f
WHERE lower(n.city_name) NOT IN (SELECT lower(city_name) FROM city_coordinates)
"""

OBSERVATION_RANGE_CHECKS_SQL = """
SELECT id, 'humidity_range' AS rule FROM weather_api WHERE humidity_pct < 0 OR humidity_pct > 100
UNION ALL SELECT id, 'clouds_range' FROM weather_api WHERE clouds_pct < 0 OR clouds_pct > 100
UNION ALL SELECT id, 'pressure_range' FROM weather_api WHERE pressure_hpa < 870 OR pressure_hpa > 1085
UNION ALL SELECT id, 'min_above_max' FROM weather_api WHERE temp_min_c > temp_max_c
UNION ALL SELECT id, 'sun_order' FROM weather_api WHERE sunrise_ts >= sunset_ts
UNION ALL SELECT id, 'observed_after_ingest' FROM weather_api WHERE api_timestamp > ingestion_timestamp
"""

FIELD_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) AS null_fraction FROM weather_api"
    for c in RAW_COLUMNS
)

_CHANGED = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
    for c in OBSERVED_VALUES
)

PAYLOAD_REVISION_REPORT_SQL = f"""
SELECT city_name, api_timestamp, fetches, changed_columns FROM (
  SELECT city_name, api_timestamp, count(*) AS fetches,
    list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
  FROM weather_api GROUP BY 1, 2
) g WHERE len(changed_columns) > 0
"""
