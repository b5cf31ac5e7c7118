"""Physical plans: pushdown, pruning, broadcasts, partial top-k, no Python."""

from __future__ import annotations

import pytest

from nimbus import queries as q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_scan(spark, sf001):
    p = plan(q.days_extreme_heat(spark, sf001))
    pushed = p[p.index("PushedFilters: [") :].split("]")[0]
    assert "GreaterThan(temperature_c,35" in pushed and "IsNotNull(city_name)" in pushed


def test_payload_is_pruned_from_marts(spark, sf001):
    for name in ["weather_daily_summary", "temperature_trend", "weather_latest_by_city", "cities_at_risk"]:
        p = plan(getattr(q, name)(spark, sf001))
        assert "raw_payload" not in p, name


def test_dimension_join_is_broadcast(spark, sf001):
    p = plan(q.cities_at_risk(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_latest_and_dedup_pre_aggregate(spark, sf001):
    for name in ["weather_latest_by_city", "dedup_observations"]:
        p = plan(getattr(q, name)(spark, sf001))
        assert "partial_max_by" in p, name


@pytest.mark.parametrize(
    "name",
    [
        "weather_daily_summary",
        "daily_temperature_variation",
        "temperature_trend",
        "anomaly_detection_temp_cities",
        "risk_transitions",
        "quarantine_payloads",
        "payload_consistency_check",
    ],
)
def test_no_python_evaluation(spark, sf001, name):
    p = plan(getattr(q, name)(spark, sf001))
    assert "EvalPython" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize(
    "name",
    [ "temperature_trend", "risk_transitions"],
)
def test_no_frame_recomputed_per_row(spark, sf001, name):
    # A frame reaching to the end of its partition is evaluated again for every row.
    p = plan(getattr(q, name)(spark, sf001)).lower()
    assert "unboundedfollowing" not in p
