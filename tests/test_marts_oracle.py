"""Marts, staging and dashboard queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from nimbus import queries as q
from nimbus.operators import marts, serving, staging
from tests.conftest import assert_same_rows, rows_of, sql_rows

CASES = [
    ("stage_observations", q.stage_observations, staging.STAGE_OBSERVATIONS_SQL, False),
    ("dedup_observations", q.dedup_observations, staging.DEDUP_OBSERVATIONS_SQL, False),
    ("weather_daily_summary", q.weather_daily_summary, marts.WEATHER_DAILY_SUMMARY_SQL, False),
    ("extreme_days", q.extreme_days, marts.EXTREME_DAYS_SQL, False),
    ("weather_type_day", q.weather_type_day, marts.WEATHER_TYPE_DAY_SQL, False),
    ("ranking_hot_cities", q.ranking_hot_cities, marts.RANKING_HOT_CITIES_SQL, True),
    ("windiest_cities", q.windiest_cities, marts.WINDIEST_CITIES_SQL, True),
    ("days_extreme_heat", q.days_extreme_heat, marts.DAYS_EXTREME_HEAT_SQL, False),
    ("climate_comfort_index", q.climate_comfort_index, marts.CLIMATE_COMFORT_INDEX_SQL, False),
    ("daily_temperature_variation", q.daily_temperature_variation, marts.DAILY_TEMPERATURE_VARIATION_SQL, False),
    ("temperature_trend", q.temperature_trend, marts.TEMPERATURE_TREND_SQL, False),
    ("weather_latest_by_city", q.weather_latest_by_city, marts.WEATHER_LATEST_BY_CITY_SQL, False),
    ("anomaly_detection_temp_cities", q.anomaly_detection_temp_cities, marts.ANOMALY_DETECTION_TEMP_CITIES_SQL, False),
    ("cities_at_risk", q.cities_at_risk, marts.CITIES_AT_RISK_SQL, False),
    ("geocode_cities", q.geocode_cities, marts.GEOCODE_CITIES_SQL, False),
    ("latest_report", q.latest_report, serving.LATEST_REPORT_SQL, True),
    ("city_comparison", q.city_comparison, serving.CITY_COMPARISON_SQL, True),
    ("daily_report", q.daily_report, serving.DAILY_REPORT_SQL, True),
    ("city_list", q.city_list, serving.CITY_LIST_SQL, True),
    ("city_detail_snapshot", q.city_detail_snapshot, serving.CITY_DETAIL_SNAPSHOT_SQL, True),
    ("city_detail_series", q.city_detail_series, serving.CITY_DETAIL_SERIES_SQL, True),
    ("daily_temperature_long", q.daily_temperature_long, serving.DAILY_TEMPERATURE_LONG_SQL, False),
    ("city_ranking", q.city_ranking, serving.CITY_RANKING_SQL, True),
    ("risk_map_points", q.risk_map_points, serving.RISK_MAP_POINTS_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_matches_sql(spark, request, tables, name, query, sql, ordered):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(rows_of(query(spark, data_dir)), sql_rows(data_dir, sql), ordered)
