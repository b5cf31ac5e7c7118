"""Marts kept current as raw observations stream in.

The raw table is read as a stream of its files. Aggregations keep their
state in Spark's state store (checkpointed, so restarts resume without
double counting) and emit, per micro-batch, only the keys that changed.
Observation times are zone-less, so no watermark applies: state is kept for
every key, which is what lets a row arriving months late still update its
key. On a large cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.ordering import fetch_key, newest_row, recency_key
from nimbus.operators import marts, risk, staging
from nimbus.schema import LATEST_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from nimbus.sources.tables import read_stream
from nimbus.streaming.changelog import batch_writer, resolve, run_until_caught_up


def _run_update(changes: DataFrame, target: str, checkpoint: str) -> None:
    query = (
        changes.writeStream.outputMode("update")
        .foreachBatch(batch_writer(target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def raw_stream(spark: SparkSession, raw_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, raw_path, RAW_SCHEMA, max_files_per_trigger)


def stream_dedup_observations(
    spark: SparkSession, raw: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Keep the latest fetch per (city, observation time); return the current table."""
    kept = raw.groupBy("city_name", "api_timestamp").agg(newest_row(RAW_COLUMNS, fetch_key()).alias("_row"))
    changes = kept.select(*[F.col(f"_row.{c}").alias(c) for c in RAW_COLUMNS])
    _run_update(changes, target, checkpoint)
    return resolve(spark, target, ["city_name", "api_timestamp"], RAW_COLUMNS)


def stream_daily_summary(spark: SparkSession, raw: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep the per-city daily summary current, late rows included."""
    changes = marts.weather_daily_summary(staging.stage_observations(raw))
    _run_update(changes, target, checkpoint)
    return resolve(spark, target, ["city_name", "weather_date"], marts.DAILY_SUMMARY_COLUMNS)


def stream_latest_by_city(spark: SparkSession, raw: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keep each city's newest observation current."""
    stg = staging.stage_observations(raw)
    latest = stg.groupBy("city_name").agg(newest_row(LATEST_COLUMNS, recency_key()).alias("_row"))
    changes = latest.select(*[F.col(f"_row.{c}").alias(c) for c in LATEST_COLUMNS])
    _run_update(changes, target, checkpoint)
    return resolve(spark, target, ["city_name"], LATEST_COLUMNS)


def stream_heat_alerts(spark: SparkSession, raw: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append one alert per arriving row with extreme heat or high wind.

    A stateless filter into a file sink, whose commit log makes each alert
    land exactly once across restarts.
    """
    alerts = risk.risk_history(raw)
    query = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(target).select(*risk.RISK_COLUMNS)
