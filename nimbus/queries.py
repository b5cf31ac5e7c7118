"""Runnable queries over a folder of tables.

Each function takes a ``SparkSession`` and a folder holding
``weather_api.parquet``, ``landed_payloads.parquet`` and
``city_coordinates.parquet``, and returns the query's result as a lazy
DataFrame. Jobs that store tables write below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators import anomalies, approx, history, ingest, marts, naming, nearby, quality, regions, revisions, risk, seasons, serving, staging
from nimbus.plans import daily as daily_plan
from nimbus.plans import ingest as ingest_plan
from nimbus.plans import mart_checks, refresh
from nimbus.streaming import observations as streams
from nimbus.sources.tables import read_cities, read_landed, read_raw, table_path
from nimbus.sources.versions import read_stored
from nimbus.sources.workspace import new_workdir, shared_dir


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, "weather_api"))


def landed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, table_path(data_dir, "landed_payloads"))


def city_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_cities(spark, table_path(data_dir, "city_coordinates"))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_observations(raw_table(spark, data_dir))


def latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.weather_latest_by_city(staged(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.weather_daily_summary(staged(spark, data_dir))


# Staging and deduplication


def stage_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir)


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dedup_observations(raw_table(spark, data_dir))


def daily_summary_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = staging.dedup_observations(raw_table(spark, data_dir))
    return marts.weather_daily_summary(staging.stage_observations(deduped))


# Marts


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily(spark, data_dir)


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.extreme_days(staged(spark, data_dir))


def weather_type_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.weather_type_day(staged(spark, data_dir))


def ranking_hot_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.ranking_hot_cities(staged(spark, data_dir))


def windiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.windiest_cities(staged(spark, data_dir))


def days_extreme_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.days_extreme_heat(staged(spark, data_dir))


def climate_comfort_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.climate_comfort_index(staged(spark, data_dir))


def daily_temperature_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_temperature_variation(staged(spark, data_dir))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.temperature_trend(staged(spark, data_dir))


def weather_latest_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest(spark, data_dir)


def anomaly_detection_temp_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.anomaly_detection_temp_cities(staged(spark, data_dir))


def cities_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.cities_at_risk(latest(spark, data_dir), city_table(spark, data_dir))


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.geocode_cities(raw_table(spark, data_dir), city_table(spark, data_dir))


# Dashboard


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.latest_report(latest(spark, data_dir))


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.city_comparison(latest(spark, data_dir))


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.daily_report(daily(spark, data_dir))


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.city_list(latest(spark, data_dir))


def city_detail_snapshot(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """One city's latest rounded row; by default the city with the most rows."""
    choice = city if city is not None else serving.busiest_city(raw_table(spark, data_dir))
    return serving.city_detail_snapshot(latest_report(spark, data_dir), choice)


def city_detail_series(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """One city's daily summary rows; by default the city with the most rows."""
    choice = city if city is not None else serving.busiest_city(raw_table(spark, data_dir))
    return serving.city_detail_series(daily(spark, data_dir), choice)


def daily_temperature_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.daily_temperature_long(daily(spark, data_dir))


def city_ranking(spark: SparkSession, data_dir: str, by: str = "temperature") -> DataFrame:
    return serving.city_ranking(daily(spark, data_dir), by)


def risk_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.risk_map_points(cities_at_risk(spark, data_dir))


# Climate analytics


# Risk


def risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_history(raw_table(spark, data_dir))


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_transitions(raw_table(spark, data_dir))


# Data quality


def duplicate_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_fetch_report(raw_table(spark, data_dir))


def payload_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payload_revision_report(raw_table(spark, data_dir))


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingestion_latency(raw_table(spark, data_dir))


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_observations(raw_table(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observation_gaps(raw_table(spark, data_dir))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.daily_coverage(raw_table(spark, data_dir))


def unlocated_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unlocated_cities(raw_table(spark, data_dir), city_table(spark, data_dir))


def observation_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.observation_range_checks(raw_table(spark, data_dir))


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.field_completeness(raw_table(spark, data_dir))


# Approximate statistics and outliers


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_temperature_quantiles(raw_table(spark, data_dir))


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_observations(raw_table(spark, data_dir))


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_frequent_conditions(raw_table(spark, data_dir))


def sigma_clipped_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.sigma_clipped_anomalies(spark, raw_table(spark, data_dir))


# Ingest


def ingest_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed line into a new raw table and return what was appended.

    Ids start above those of the given raw table, so the new rows can join it.
    """
    work = new_workdir(spark, "ingest")
    raw_path, quarantine_path = f"{work}/weather_api", f"{work}/quarantine"
    ingest_plan.ingest_landed(
        spark, landed_table(spark, data_dir), raw_path, quarantine_path, [table_path(data_dir, "weather_api")]
    )
    return read_raw(spark, raw_path)


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_rows(ingest.classify_landed(landed_table(spark, data_dir)))


def payload_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.payload_consistency_check(raw_table(spark, data_dir))


def unknown_payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = raw_table(spark, data_dir).select(F.lit("weather_api").alias("source"), F.col("raw_payload").alias("body"))
    landed = landed_table(spark, data_dir).select(F.lit("landed_payloads").alias("source"), F.col("body"))
    return ingest.unknown_payload_keys(stored.unionByName(landed))


# Jobs that store tables


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the intermediate table with the deduplicated raw table; return it."""
    raw_path = table_path(data_dir, "weather_api")
    target = f"{new_workdir(spark, 'clean')}/int_weather_spark"
    refresh.refresh_intermediate(spark, read_raw(spark, raw_path), target, [raw_path])
    return read_stored(spark, target)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging and the twelve stored marts; return each mart's row count."""
    raw_path = table_path(data_dir, "weather_api")
    target = f"{new_workdir(spark, 'marts')}/marts"
    return refresh.refresh_marts(spark, read_raw(spark, raw_path), city_table(spark, data_dir), target, [raw_path])


def check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored marts, then test each of them as stored."""
    raw_path, cities = table_path(data_dir, "weather_api"), city_table(spark, data_dir)
    target = f"{new_workdir(spark, 'marts')}/marts"
    refresh.refresh_marts(spark, read_raw(spark, raw_path), cities, target, [raw_path])
    return mart_checks.check_marts({name: read_stored(spark, f"{target}/{name}") for name in marts.MARTS}, cities)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run over the landed responses and the raw table; the written row counts."""
    return daily_plan.daily_refresh(
        spark,
        table_path(data_dir, "landed_payloads"),
        table_path(data_dir, "weather_api"),
        city_table(spark, data_dir),
        new_workdir(spark, "daily"),
    )


# History and neighbours


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each observation, and from when until when?"""
    shared_dir(spark)
    return history.observation_history(raw_table(spark, data_dir))


def compare_with_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far is each temperature from what nearby cities measured at that time?"""
    return nearby.compare_with_neighbours(raw_table(spark, data_dir), city_table(spark, data_dir))


def departures_from_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder was each day than usual for the city and season?"""
    return seasons.departures_from_normal(daily(spark, data_dir))


def daily_summary_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What did each scheduled refresh publish for a day, and when was the day final?"""
    return revisions.daily_summary_revisions(staged(spark, data_dir))


def regional_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where did each heat wave begin, how long did it last and how many cities did it reach?"""
    return regions.regional_heat_waves(raw_table(spark, data_dir), city_table(spark, data_dir))


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How warm was each day between the cities?"""
    return regions.temperature_map(raw_table(spark, data_dir), city_table(spark, data_dir))


def unify_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated observations under one name per city."""
    shared_dir(spark)
    return naming.unify_city_names(raw_table(spark, data_dir), city_table(spark, data_dir))


# Streams over the raw table


def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    work = new_workdir(spark, purpose)
    return f"{work}/table", f"{work}/checkpoint"


def stream_dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "stream-dedup")
    raw = streams.raw_stream(spark, table_path(data_dir, "weather_api"))
    return streams.stream_dedup_observations(spark, raw, target, checkpoint)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "stream-daily")
    raw = streams.raw_stream(spark, table_path(data_dir, "weather_api"))
    return streams.stream_daily_summary(spark, raw, target, checkpoint)


def stream_latest_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "stream-latest")
    raw = streams.raw_stream(spark, table_path(data_dir, "weather_api"))
    return streams.stream_latest_by_city(spark, raw, target, checkpoint)


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _stream_dirs(spark, "stream-alerts")
    raw = streams.raw_stream(spark, table_path(data_dir, "weather_api"))
    return streams.stream_heat_alerts(spark, raw, target, checkpoint)


# Models
