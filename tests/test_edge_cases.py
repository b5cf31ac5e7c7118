"""Edge cases of staging, marts and dashboard queries on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from nimbus.operators import marts, serving, staging
from nimbus.schema import CITY_SCHEMA, STAGING_COLUMNS
from tests.rows import T0, d, hours, raw_rows


def stg(spark, rows):
    return staging.stage_observations(raw_rows(spark, rows))


def test_rain_flag_ignores_case_only(spark):
    out = stg(spark, [{"weather_main": m} for m in ["RAIN", "Drizzle", "thunderstorm", "Snow", None, "rain "]])
    assert [r["rain_flag"] for r in out.orderBy("id").collect()] == [1, 1, 1, 0, 0, 0]
    assert out.columns == STAGING_COLUMNS


def test_dedup_keeps_latest_ingestion_and_groups_undated(spark):
    raw = raw_rows(
        spark,
        [
            {"api_timestamp": T0, "ingestion_timestamp": T0, "temperature_c": 20},
            {"api_timestamp": T0, "ingestion_timestamp": T0 + hours(1) / 12, "temperature_c": 21},
            {"api_timestamp": None, "ingestion_timestamp": T0},
            {"api_timestamp": None, "ingestion_timestamp": T0 + hours(2)},
            {"id": 10, "api_timestamp": T0 + hours(5), "ingestion_timestamp": T0},
            {"id": 11, "api_timestamp": T0 + hours(5), "ingestion_timestamp": T0},
        ],
    )
    out = staging.dedup_observations(raw)
    kept = {r["id"] for r in out.collect()}
    assert kept == {2, 4, 11}
    again = staging.dedup_observations(out)
    assert {r["id"] for r in again.collect()} == kept


def test_daily_summary_counts_repeats_and_rounds_half_away(spark):
    day2 = T0 + hours(48)
    rows = [
        {"api_timestamp": T0, "temperature_c": 20},
        {"api_timestamp": T0, "temperature_c": 21},
        {"api_timestamp": day2, "temperature_c": 1.00},
        {"api_timestamp": day2, "temperature_c": 1.01},
        {"city_name": "Vigo", "api_timestamp": day2, "temperature_c": -1.00},
        {"city_name": "Vigo", "api_timestamp": day2, "temperature_c": -1.01},
    ]
    out = {(r["city_name"], r["weather_date"]): r for r in marts.weather_daily_summary(stg(spark, rows)).collect()}
    assert out[("Madrid", T0.date())]["avg_temperature_c"] == Decimal("20.50")
    assert out[("Madrid", day2.date())]["avg_temperature_c"] == Decimal("1.01")
    assert out[("Vigo", day2.date())]["avg_temperature_c"] == Decimal("-1.01")


def test_weather_type_thresholds(spark):
    def label(rows):
        return marts.weather_type_day(stg(spark, rows)).first()["weather_type"]

    assert label([{"clouds_pct": 90, "weather_main": "Rain"}]) == "Cloudy"
    assert label([{"clouds_pct": 80, "weather_main": "Rain"}]) == "Rainy"
    at = [T0 + dt.timedelta(seconds=i) for i in range(200)]
    rainy_199 = [{"api_timestamp": t, "clouds_pct": 0, "temperature_c": 20, "weather_main": "Rain"} for t in at]
    rainy_199[0]["weather_main"] = "Clear"
    assert label(rainy_199) == "Rainy"
    rainy_198 = [dict(r) for r in rainy_199]
    rainy_198[1]["weather_main"] = "Clear"
    assert label(rainy_198) == "Normal"
    assert label([{"clouds_pct": 0, "temperature_c": 30.00}]) == "Normal"
    assert label([{"clouds_pct": 0, "temperature_c": 30.01}]) == "Hot"
    assert label([{"clouds_pct": 0}]) == "Normal"


def test_rankings_put_null_first(spark):
    rows = [
        {"city_name": "A", "temp_max_c": 5, "wind_speed_ms": 5},
        {"city_name": "B", "temp_max_c": 7, "wind_speed_ms": 7},
        {"city_name": "C"},
    ]
    s = stg(spark, rows)
    assert [r["city_name"] for r in marts.ranking_hot_cities(s).collect()] == ["C", "B", "A"]
    assert [r["city_name"] for r in marts.windiest_cities(s).collect()] == ["C", "B", "A"]


def test_extreme_heat_is_strict(spark):
    out = marts.days_extreme_heat(stg(spark, [{"temperature_c": t} for t in [35.00, 35.01, None]]))
    assert [r["temperature_c"] for r in out.collect()] == [Decimal("35.010000")]


def test_comfort_index_examples(spark):
    pairs = [(30, 50), (14.5, 20), (25, 100), (-5, 80), (None, 50)]
    out = marts.climate_comfort_index(stg(spark, [{"temperature_c": t, "humidity_pct": h} for t, h in pairs]))
    got = [r["comfort_index"] for r in out.orderBy("api_timestamp").collect()]
    assert got == [Decimal("25.74"), Decimal("14.50"), Decimal("25.00"), Decimal("-2.86"), None]


def test_variation_and_trend_follow_rows_with_nulls_last(spark):
    temps = [10, 12.5, None, 11]
    rows = [{"temperature_c": t} for t in temps] + [{"api_timestamp": None, "temperature_c": 13}]
    out = marts.daily_temperature_variation(stg(spark, rows)).collect()
    changes = [r["temp_change"] for r in sorted(out, key=lambda r: (r["api_timestamp"] is None, r["api_timestamp"]))]
    assert changes == [None, Decimal("2.5"), None, None, Decimal("2")]
    eight = [{"api_timestamp": T0 + hours(i * i), "temperature_c": i + 1} for i in range(8)]
    trend = marts.temperature_trend(stg(spark, eight)).orderBy("api_timestamp").collect()
    assert [float(r["temp_7d_avg"]) for r in trend] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_window_results_survive_repartitioning(spark):
    rows = [{"api_timestamp": T0 + hours(i % 40), "temperature_c": i % 17} for i in range(300)]
    s = stg(spark, rows)
    a = sorted(marts.temperature_trend(s).collect())
    b = sorted(marts.temperature_trend(s.repartition(7)).collect())
    assert a == b


def test_latest_prefers_undated_row(spark):
    out = marts.weather_latest_by_city(stg(spark, [{"temperature_c": 1}, {"api_timestamp": None, "temperature_c": 2}]))
    assert out.first()["temperature_c"] == Decimal("2.000000")


def test_anomalies(spark):
    def anomalies(values):
        return [r["temperature_c"] for r in marts.anomaly_detection_temp_cities(stg(spark, [{"temperature_c": v} for v in values])).collect()]

    assert anomalies([10] * 5 + [40]) == [Decimal("40.000000")]
    assert anomalies([10] * 4 + [40]) == []
    assert anomalies([10]) == []
    assert len(anomalies([10.004, 10.004])) == 2


def cities(spark):
    return spark.createDataFrame(
        [("Madrid", "ES", d("40.4168"), d("-3.7038")), ("Málaga", "ES", d("36.7213"), d("-4.4214"))], CITY_SCHEMA
    )


def test_cities_at_risk_levels_and_geocoding(spark):
    rows = [
        {"city_name": "Madrid", "temperature_c": 35, "wind_speed_ms": 12},
        {"city_name": "MÁLAGA", "temperature_c": 34.99, "wind_speed_ms": 12},
        {"city_name": "Malaga", "temperature_c": None, "wind_speed_ms": 15},
        {"city_name": "Vigo", "temperature_c": 34.99, "wind_speed_ms": 11.99},
    ]
    latest = marts.weather_latest_by_city(stg(spark, rows))
    out = {r["city_name"]: r for r in marts.cities_at_risk(latest, cities(spark)).collect()}
    assert set(out) == {"Madrid", "MÁLAGA", "Malaga"}
    assert (out["Madrid"]["risk_type"], out["Madrid"]["risk_level"]) == ("Extreme heat", 3)
    assert (out["MÁLAGA"]["risk_level"], out["MÁLAGA"]["lat"]) == (2, Decimal("36.7213"))
    assert out["Malaga"]["lat"] is None and out["Malaga"]["risk_level"] == 2
    points = {r["city_name"] for r in serving.risk_map_points(marts.cities_at_risk(latest, cities(spark))).collect()}
    assert points == {"Madrid", "MÁLAGA"}


def test_old_heat_does_not_count(spark):
    rows = [{"temperature_c": 40}, {"temperature_c": 20, "wind_speed_ms": 1}]
    latest = marts.weather_latest_by_city(stg(spark, rows))
    assert marts.cities_at_risk(latest, cities(spark)).count() == 0


def test_geocode_does_not_double_rows(spark):
    s = stg(spark, [{"city_name": "Madrid"}, {"city_name": "MADRID"}])
    assert marts.geocode_cities(s, cities(spark)).count() == 2


def test_long_form_keeps_nulls(spark):
    s = stg(spark, [{"temperature_c": 10, "temp_max_c": 12}])
    daily = marts.weather_daily_summary(s)
    out = serving.daily_temperature_long(daily).collect()
    assert len(out) == 3 and sum(r["temperature_c"] is None for r in out) == 1


def test_city_ranking_weighs_days_equally_and_rounds_half_even(spark):
    rows = [{"api_timestamp": T0, "temperature_c": 10}] * 3 + [{"api_timestamp": T0 + hours(24), "temperature_c": 20}]
    ranked = serving.city_ranking(marts.weather_daily_summary(stg(spark, rows)))
    assert ranked.first()["avg_temperature_c"] == Decimal("15.00")
    rows = [{"api_timestamp": T0, "temperature_c": 20.00}, {"api_timestamp": T0 + hours(24), "temperature_c": 20.25}]
    ranked = serving.city_ranking(marts.weather_daily_summary(stg(spark, rows)))
    assert ranked.first()["avg_temperature_c"] == Decimal("20.12")


def test_empty_input_keeps_schema(spark):
    s = stg(spark, [{"temperature_c": 1}]).filter(F.lit(False))
    for name in ["weather_daily_summary", "extreme_days", "weather_type_day", "temperature_trend"]:
        out = getattr(marts, name)(s)
        assert out.count() == 0 and len(out.columns) > 2


def test_results_do_not_depend_on_session_zone(spark):
    rows = [{"api_timestamp": dt.datetime(2026, 3, 29, 2, 25, 32), "temperature_c": 1}]
    before = marts.weather_daily_summary(stg(spark, rows)).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = marts.weather_daily_summary(stg(spark, rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after and before[0]["weather_date"] == dt.date(2026, 3, 29)


def test_default_dimension_geocodes_case_but_not_accents(spark):
    from nimbus.sources import default_cities

    dim = default_cities(spark)
    assert dim.count() == 19
    s = stg(spark, [{"city_name": "MÁLAGA"}, {"city_name": "Malaga"}, {"city_name": "A Coruña"}])
    got = {r["city_name"]: r["lat"] for r in marts.geocode_cities(s, dim).collect()}
    assert got == {"MÁLAGA": Decimal("36.7213"), "Malaga": None, "A Coruña": Decimal("43.3623")}


def test_heavy_observation_time_is_split_and_exact(spark, split_partitions):
    from pyspark.sql import Window

    from nimbus.functions import observation_order
    from nimbus.operators.ordered import earlier_rows_window, with_earlier_rows

    heavy_t = T0 + dt.timedelta(minutes=30)
    rows = [{"api_timestamp": T0 + dt.timedelta(minutes=m), "temperature_c": m} for m in (5, 10, 50, 55)]
    rows += [
        {"api_timestamp": heavy_t, "ingestion_timestamp": T0 + hours(i % 4) + dt.timedelta(seconds=i), "temperature_c": 100 + i}
        for i in range(30)
    ]
    rows += [{"api_timestamp": T0 + hours(3), "temperature_c": 7}, {"api_timestamp": None, "temperature_c": 8}]
    s = stg(spark, rows)
    placed = with_earlier_rows(s, ["city_name"], observation_order(), ["temperature_c"], 6)
    assert placed.select("_part").distinct().count() >= 6
    w = earlier_rows_window(["city_name"])
    got = (
        placed.withColumn("prev", F.lag("temperature_c").over(w))
        .withColumn("s7", F.sum("temperature_c").over(w.rowsBetween(-6, 0)))
        .where("not _copy")
        .select("id", "prev", "s7")
    )
    plain_w = Window.partitionBy("city_name").orderBy(
        F.col("api_timestamp").asc_nulls_last(), "ingestion_timestamp", "id"
    )
    want = s.select(
        "id", F.lag("temperature_c").over(plain_w).alias("prev"), F.sum("temperature_c").over(plain_w.rowsBetween(-6, 0)).alias("s7")
    )
    assert sorted(got.collect()) == sorted(want.collect())
