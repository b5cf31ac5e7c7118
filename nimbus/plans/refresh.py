"""Full refreshes: the deduplicated intermediate table and the twelve marts.

Every stored table gets a new version, rebuilt from the raw table alone, and
readers switch to it when it is whole (see ``nimbus.sources.versions``). So a
failed refresh leaves the tables as they were and is safe to rerun. Marts that share a grouping or an ordering share one pass
over staging, and ``cities_at_risk`` is built from the stored
``weather_latest_by_city``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nimbus.operators import marts, staging
from nimbus.sources.versions import read_stored, replace_table
from nimbus.sources.workspace import shared_dir

STAGING_VIEW = "stg_weather"

REPORT_SCHEMA = T.StructType(
    [T.StructField("mart", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def _check_target(target: str, inputs: list[str]) -> None:
    norm = target.rstrip("/")
    for path in inputs:
        p = path.rstrip("/")
        if norm == p or norm.startswith(p + "/") or p.startswith(norm + "/"):
            raise ValueError(f"refusing to write {target}: it overlaps the input {path}")


def refresh_intermediate(spark: SparkSession, raw: DataFrame, target: str, inputs: list[str] | None = None) -> int:
    """Replace the intermediate table at ``target`` with the deduplicated raw table."""
    _check_target(target, inputs or [])
    return replace_table(spark, target, staging.clean_observations(raw))


def mart_frames(stg: DataFrame, latest: DataFrame, cities: DataFrame) -> dict[str, DataFrame]:
    """The twelve marts over staging, ``cities_at_risk`` from ``latest``.

    The five daily and all-time aggregate marts come from one city-day
    totals table and the two row-ordered marts from one window pass; both
    are checkpointed in the shared folder, so staging is scanned and shuffled
    once for each group instead of once per mart.
    """
    totals = marts.city_day_totals(stg).checkpoint()
    windows = marts.temperature_row_windows(stg).checkpoint()
    return {
        "weather_daily_summary": marts.daily_summary_from_totals(totals),
        "extreme_days": marts.extreme_days_from_totals(totals),
        "weather_type_day": marts.weather_type_from_totals(totals),
        "ranking_hot_cities": marts.ranking_hot_cities_from_totals(totals),
        "windiest_cities": marts.windiest_cities_from_totals(totals),
        "days_extreme_heat": marts.days_extreme_heat(stg),
        "climate_comfort_index": marts.climate_comfort_index(stg),
        "daily_temperature_variation": marts.variation_from_row_windows(windows),
        "temperature_trend": marts.trend_from_row_windows(windows),
        "weather_latest_by_city": latest,
        "anomaly_detection_temp_cities": marts.anomaly_detection_temp_cities(stg),
        "cities_at_risk": marts.cities_at_risk(latest, cities),
    }


def refresh_marts(
    spark: SparkSession,
    raw: DataFrame,
    cities: DataFrame,
    target_dir: str,
    inputs: list[str] | None = None,
) -> DataFrame:
    """Expose staging as a view and replace one stored table per mart.

    Returns (mart, row_count) for the twelve marts. The latest-row mart is
    stored first and ``cities_at_risk`` reads it back.
    """
    _check_target(target_dir, inputs or [])
    shared_dir(spark)
    stg = staging.stage_observations(raw)
    stg.createOrReplaceTempView(STAGING_VIEW)
    view = spark.table(STAGING_VIEW)

    latest_path = f"{target_dir}/weather_latest_by_city"
    cities_stored = replace_table(spark, latest_path, marts.weather_latest_by_city(view))
    frames = mart_frames(view, read_stored(spark, latest_path), cities)
    counts = [(name, cities_stored if name == "weather_latest_by_city" else replace_table(spark, f"{target_dir}/{name}", frame)) for name, frame in frames.items()]
    return spark.createDataFrame(counts, REPORT_SCHEMA)
