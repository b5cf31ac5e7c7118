"""Approximate statistics with bounded error, built on mergeable sketches.

Each sketch is built per map task and merged after the shuffle, so a city
with a large share of the rows costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.conditions import condition
from nimbus.functions.timeutil import utc_date

# Sketch accuracy: percentile rank error about 1/QUANTILE_ACCURACY of n,
# distinct-count relative standard deviation DISTINCT_RSD (fine enough that
# small days, with only a handful of observations, rarely share a register).
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.005


def approx_temperature_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """10th, 50th and 90th temperature percentiles per city, rank error below 1%."""
    valued = raw.filter(F.col("temperature_c").isNotNull())
    q = valued.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "city_name",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def approx_distinct_observations(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (city, observation time) pairs per UTC day (HyperLogLog++)."""
    dated = raw.filter(F.col("api_timestamp").isNotNull())
    pair = F.struct(F.col("city_name"), F.col("api_timestamp"))
    return dated.groupBy(utc_date("api_timestamp").alias("weather_date")).agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("distinct_estimate")
    )


def approx_frequent_conditions(raw: DataFrame, share: float = 0.1) -> DataFrame:
    """Conditions making up at least ``share`` of a city's rows, with their counts.

    Conditions form a small, closed set per city, so the counts are kept
    exactly with map-side partial aggregation; that is cheaper than a
    frequency sketch here and its error is zero, within any bound.
    """
    counts = raw.groupBy(F.col("city_name"), condition("weather_main").alias("condition")).agg(
        F.count(F.lit(1)).alias("rows_estimate")
    )
    total = F.sum("rows_estimate").over(Window.partitionBy("city_name"))
    return (
        counts.withColumn("_n", total)
        .filter(F.col("rows_estimate") >= F.lit(share) * F.col("_n"))
        .select("city_name", "condition", "rows_estimate")
    )
