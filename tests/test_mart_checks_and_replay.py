"""Data tests of stored marts, and the replay of quarantined lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nimbus import queries as q
from nimbus.operators import marts
from nimbus.operators.ingest import INGEST_LANDED_PAYLOADS_SQL
from nimbus.plans import mart_checks, replay
from nimbus.sources.versions import current_version, read_version
from tests.conftest import assert_same_rows, rows_of, sql_rows


def test_every_mart_test_reports_a_row(spark, sf0001):
    rows = q.check_marts(spark, sf0001).collect()
    assert len(rows) == 113 == len({row[:3] for row in rows}) and {row.mart for row in rows} == set(marts.MARTS)
    assert sum(row.failures for row in rows if row.test in ("unique", "accepted_values")) == 0
    outside = q.weather_latest_by_city(spark, sf0001).join(q.city_table(spark, sf0001).select(F.lower("city_name").alias("k")), F.lower("city_name") == F.col("k"), "left_anti").count()
    assert {row.mart: row.failures for row in rows if row.test == "relationship"}["weather_latest_by_city"] == outside


def test_planted_faults_are_counted(spark, sf0001):
    city = q.city_table(spark, sf0001).first()[0]
    labels = spark.createDataFrame([(city, None, "Sunny"), (city.lower(), None, "Rainy"), (city, None, None), ("Atlantis", None, "Hot")], "city_name string, weather_date date, weather_type string")
    found = {(row.test, row.column_name): row.failures for row in mart_checks.check_marts({"weather_type_day": labels}, q.city_table(spark, sf0001)).collect()}
    assert found == {
        ("not_null", "city_name"): 0, ("not_null", "weather_date"): 4, ("not_null", "weather_type"): 1,
        ("relationship", "city_name"): 1, ("accepted_values", "weather_type"): 1, ("unique", "city_name,weather_date"): 2,
    }


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_replay_recovers_located_lines_once(spark, request, tmp_path, monkeypatch, tables):
    data_dir, store = request.getfixturevalue(tables), f"{tmp_path}/store"
    raw, landed, cities = q.raw_table(spark, data_dir), q.landed_table(spark, data_dir), q.city_table(spark, data_dir)
    replay.store_for_replay(spark, store, raw, landed)
    rejected = q.quarantine_payloads(spark, data_dir).count()
    with monkeypatch.context() as patch:
        publish = replay.publish
        patch.setattr(replay, "publish", lambda spark, path, *rest: publish(spark, path, *rest) if path.endswith(replay.RAW) else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay.replay_quarantined(spark, store, cities)
    added = replay.replay_quarantined(spark, store, cities)
    assert_same_rows(rows_of(added.drop("id")), sql_rows(data_dir, replay.REPLAY_QUARANTINED_SQL))
    n = added.count()
    assert n > 0 and replay.replay_quarantined(spark, store, cities).count() == 0
    table, rest = (read_version(spark, current_version(spark, f"{store}/{name}")) for name in (replay.RAW, replay.QUARANTINE))
    assert table.count() == raw.count() + n == table.select("id").distinct().count() and rest.count() == rejected - n
    assert_same_rows([], [row for row in sql_rows(data_dir, INGEST_LANDED_PAYLOADS_SQL) if row[-1] in {r.raw_payload for r in added.collect()}])
