"""Approximate statistics against exact values, sigma clipping against a brute force,
and models against held-out data."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from nimbus import queries as q
from nimbus.operators import anomalies
from tests.rows import T0, hours, raw_rows


def test_quantiles_within_rank_error(spark, sf001):
    raw = q.raw_table(spark, sf001).filter(F.col("temperature_c").isNotNull())
    values = raw.groupBy("city_name").agg(F.sort_array(F.collect_list("temperature_c")).alias("v"))
    exact = {r["city_name"]: r["v"] for r in values.collect()}
    for r in q.approx_temperature_quantiles(spark, sf001).collect():
        v = exact[r["city_name"]]
        n = len(v)
        assert r["n"] == n
        for qq, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            below = sum(x < r[col] for x in v)
            at_or_below = sum(x <= r[col] for x in v)
            assert below <= (qq + 0.01) * n and at_or_below >= (qq - 0.01) * n


def test_distinct_estimates_within_bounds(spark, sf001):
    raw = q.raw_table(spark, sf001).filter(F.col("api_timestamp").isNotNull())
    exact = {
        r["d"]: r["n"]
        for r in raw.groupBy(F.to_date("api_timestamp").alias("d"))
        .agg(F.countDistinct("city_name", "api_timestamp").alias("n"))
        .collect()
    }
    est = {r["weather_date"]: r["distinct_estimate"] for r in q.approx_distinct_observations(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_frequent_conditions_cover_heavy_hitters(spark, odd):
    raw = q.raw_table(spark, odd)
    counts = raw.groupBy("city_name", F.lower("weather_main").alias("c")).count().collect()
    totals = {}
    for r in counts:
        totals[r["city_name"]] = totals.get(r["city_name"], 0) + r["count"]
    got = {(r["city_name"], r["condition"]): r["rows_estimate"] for r in q.approx_frequent_conditions(spark, odd).collect()}
    for r in counts:
        key, n = (r["city_name"], r["c"]), totals[r["city_name"]]
        if r["count"] >= 0.1 * n:
            assert abs(got[key] - r["count"]) <= 0.01 * n
        if r["count"] < 0.09 * n:
            assert key not in got


def _clip_brute_force(pdf: pd.DataFrame, k: float = 3) -> dict[int, int]:
    removed = {}
    for _, g in pdf.groupby("city_name"):
        remaining = g.copy()
        rnd = 1
        while len(remaining) >= 2:
            vals = remaining["t"].astype(float)
            mean, sd = vals.mean(), vals.std(ddof=1)
            out = remaining[(vals - mean).abs() > k * sd]
            if out.empty:
                break
            for i in out["id"]:
                removed[int(i)] = rnd
            remaining = remaining.drop(out.index)
            rnd += 1
    return removed


def test_sigma_clipping_matches_brute_force(spark):
    rows = [{"temperature_c": 10 + (i % 7) * 0.5, "api_timestamp": T0 + hours(i)} for i in range(40)]
    rows += [{"temperature_c": 60}, {"temperature_c": 25}, {"temperature_c": -30}]
    rows += [{"city_name": "Vigo", "temperature_c": t} for t in [1, 1, 1, 1, 1, 1, 1, 1, 1, 9]]
    rows += [{"city_name": "Lugo", "temperature_c": 5}, {"city_name": "Lugo"}]
    raw = raw_rows(spark, rows)
    got = {r["id"]: r["round"] for r in anomalies.sigma_clipped_anomalies(spark, raw).collect()}
    pdf = raw.filter(F.col("temperature_c").isNotNull()).select("id", "city_name", F.col("temperature_c").cast("double").alias("t")).toPandas()
    assert got == _clip_brute_force(pdf)
    assert len(set(got.values())) >= 2
