"""The data tests of the stored marts: missing values, repeated keys, unknown cities, unexpected labels.

All tests of a mart but that of its key are computed in one pass over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.operators.joins import broadcast_if_small

#: What identifies a row, for the marts that have such columns.
KEYS = {
    "weather_daily_summary": ["city_name", "weather_date"],
    "extreme_days": ["city_name", "weather_date"],
    "weather_type_day": ["city_name", "weather_date"],
    "days_extreme_heat": ["id"],
    "anomaly_detection_temp_cities": ["id"],
    "ranking_hot_cities": ["city_name"],
    "windiest_cities": ["city_name"],
    "weather_latest_by_city": ["city_name"],
    "cities_at_risk": ["city_name"],
}
#: The labels a column may hold.
ACCEPTED = {
    "weather_type_day": {"weather_type": ["Cloudy", "Rainy", "Hot", "Normal"]},
    "cities_at_risk": {"risk_type": ["Extreme heat", "High wind", "Normal"]},
}


def _check_mart(name: str, mart: DataFrame, known_cities: DataFrame) -> DataFrame:
    flagged = mart.join(known_cities, F.lower(F.col("city_name")) == F.col("_known"), "left")
    tests = [("not_null", column, F.col(column).isNull()) for column in mart.columns]
    tests.append(("relationship", "city_name", F.col("_known").isNull()))
    tests += [("accepted_values", column, ~F.col(column).isin(labels)) for column, labels in ACCEPTED.get(name, {}).items()]
    counts = flagged.agg(*[F.count(F.when(failed, 1)).alias(f"_{i}") for i, (_, _, failed) in enumerate(tests)])
    rows = [F.struct(F.lit(name).alias("mart"), F.lit(test).alias("test"), F.lit(column).alias("column_name"), F.col(f"_{i}").alias("failures")) for i, (test, column, _) in enumerate(tests)]
    result = counts.select(F.inline(F.array(*rows)))
    if name in KEYS:
        repeated = mart.groupBy(*KEYS[name]).agg(F.count("*").alias("_rows")).where("_rows > 1").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))
        result = result.unionByName(repeated.select(F.lit(name).alias("mart"), F.lit("unique").alias("test"), F.lit(",".join(KEYS[name])).alias("column_name"), "failures"))
    return result


def check_marts(marts: dict[str, DataFrame], cities: DataFrame) -> DataFrame:
    """mart, test, column_name and the number of failing rows, a row per test also when nothing fails.

    Of a repeated key every row fails, two NULLs being equal. Cities are known
    by name, ignoring case but not accents or spaces. A missing label is no
    unexpected one.
    """
    known = broadcast_if_small(cities.select(F.lower("city_name").alias("_known")).distinct())
    return reduce(DataFrame.unionByName, [_check_mart(name, mart, known) for name, mart in marts.items()])
