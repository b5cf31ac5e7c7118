"""Jobs that store tables: refreshes, incremental upkeep, streams and ingest."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from nimbus import queries as q
from nimbus.operators import ingest, marts, staging
from nimbus.plans import incremental, mart_updates, refresh
from nimbus.schema import CLEAN_COLUMNS, LANDED_SCHEMA, RAW_COLUMNS
from nimbus.sources.tables import read_landed_lines, read_table, table_path
from nimbus.sources.versions import read_stored
from nimbus.streaming import ingest as stream_ingest
from nimbus.streaming import observations as streams
from tests.conftest import assert_same_rows, rows_of


def scratch() -> str:
    return tempfile.mkdtemp(prefix="nimbus-job-")


def test_refresh_marts_reports_each_mart(spark, sf0001):
    raw_path = table_path(sf0001, "weather_api")
    raw = q.raw_table(spark, sf0001)
    report = {r["mart"]: r["row_count"] for r in q.refresh_marts(spark, sf0001).collect()}
    assert list(report) == marts.MARTS
    assert report["weather_daily_summary"] == q.weather_daily_summary(spark, sf0001).count()
    assert report["cities_at_risk"] == q.cities_at_risk(spark, sf0001).count()
    assert report["days_extreme_heat"] == q.days_extreme_heat(spark, sf0001).count()
    try:
        refresh.refresh_marts(spark, raw, q.city_table(spark, sf0001), raw_path + "/marts", [raw_path])
    except ValueError:
        pass
    else:
        raise AssertionError("writing inside the input must be refused")


def test_clean_observations_is_stable(spark, sf0001):
    a = rows_of(q.clean_observations(spark, sf0001))
    b = rows_of(q.clean_observations(spark, sf0001))
    assert_same_rows(a, b)
    assert len(a) == q.dedup_observations(spark, sf0001).count()


def test_daily_refresh_rerun_appends_nothing(spark, sf0001):
    from nimbus.plans.daily import daily_refresh

    work = scratch()
    args = (
        spark,
        table_path(sf0001, "landed_payloads"),
        table_path(sf0001, "weather_api"),
        q.city_table(spark, sf0001),
        work,
    )
    first = {r["table_name"]: r["row_count"] for r in daily_refresh(*args).collect()}
    second = {r["table_name"]: r["row_count"] for r in daily_refresh(*args).collect()}
    assert first == second
    landed = q.landed_table(spark, sf0001).count()
    assert first["weather_api"] + first["quarantine"] == q.raw_table(spark, sf0001).count() + landed
    assert len(first) == 15


def _split_landing(spark, landed, landing, parts):
    bucket = F.pmod(F.xxhash64("landed_file"), F.lit(parts))
    for i in range(parts):
        landed.filter(bucket == i).write.mode("append").parquet(landing)
        yield i


def test_stream_ingest_takes_each_file_once(spark, odd):
    work = scratch()
    landing, raw, quarantine, ck = (f"{work}/{n}" for n in ("landing", "raw", "quarantine", "ck"))
    landed = q.landed_table(spark, odd)
    for _ in _split_landing(spark, landed, landing, 3):
        stream_ingest.ingest_new_landed_files(spark, landing, raw, quarantine, ck, max_files_per_trigger=1)
    stream_ingest.ingest_new_landed_files(spark, landing, raw, quarantine, ck)
    got = stream_ingest.read_ingested(spark, raw)
    ids = [r["id"] for r in got.select("id").collect()]
    assert len(ids) == len(set(ids))
    expected = ingest.observation_rows(ingest.classify_landed(landed)).drop("landed_file", "line_no")
    assert_same_rows(rows_of(got.drop("id")), rows_of(expected))
    rejected = read_table(spark, quarantine).count()
    assert rejected + len(ids) == landed.count()


def test_ids_stay_unique_when_an_ingest_stops_between_batches(spark, odd, monkeypatch):
    work = scratch()
    landing, raw, quarantine, ck = (f"{work}/{n}" for n in ("landing", "raw", "quarantine", "ck"))
    landed = q.landed_table(spark, odd)
    list(_split_landing(spark, landed, landing, 3))
    number, calls = stream_ingest.numbered_observation_rows, []

    def stop_at_second_batch(batch, base):
        calls.append(base)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return number(batch, base)

    monkeypatch.setattr(stream_ingest, "numbered_observation_rows", stop_at_second_batch)
    with pytest.raises(Exception, match="stopped"):
        stream_ingest.ingest_new_landed_files(spark, landing, raw, quarantine, ck, max_files_per_trigger=1)
    assert 0 < stream_ingest.read_ingested(spark, raw).count() + read_table(spark, quarantine).count() < landed.count()
    stream_ingest.ingest_new_landed_files(spark, landing, raw, quarantine, ck, max_files_per_trigger=1)
    ids = [r["id"] for r in stream_ingest.read_ingested(spark, raw).select("id").collect()]
    assert len(ids) == len(set(ids))
    assert len(ids) + read_table(spark, quarantine).count() == landed.count()


def _raw_stream_dir(spark, raw, parts):
    folder = scratch() + "/raw"
    bucket = F.pmod(F.col("id"), F.lit(parts))
    for i in range(parts):
        raw.filter(bucket == i).write.mode("append").parquet(folder)
    return folder


def test_streams_match_batch_over_many_batches_and_restarts(spark, odd):
    raw = q.raw_table(spark, odd)
    folder = _raw_stream_dir(spark, raw, 4)
    work = scratch()

    def run(fn, name):
        source = streams.raw_stream(spark, folder, max_files_per_trigger=2)
        return fn(spark, source, f"{work}/{name}", f"{work}/{name}-ck")

    dedup = run(streams.stream_dedup_observations, "dedup")
    assert_same_rows(rows_of(dedup), rows_of(staging.dedup_observations(raw)))
    daily = run(streams.stream_daily_summary, "daily")
    assert_same_rows(rows_of(daily), rows_of(marts.weather_daily_summary(staging.stage_observations(raw))))
    latest = run(streams.stream_latest_by_city, "latest")
    assert_same_rows(rows_of(latest), rows_of(marts.weather_latest_by_city(staging.stage_observations(raw))))
    alerts = run(streams.stream_heat_alerts, "alerts")
    again = run(streams.stream_heat_alerts, "alerts")
    assert alerts.count() == again.count() == q.risk_history(spark, odd).count()


def _new_lines(spark):
    at = dt.datetime(2025, 1, 8, 12, 0)
    # Made-up documents for the test: a revised fetch of a stored observation
    # (same city and time as a row built below), a new observation and a cut one.
    docs = [
        '{"name": "Madrid", "dt": 1736337600, "main": {"temp": 30.5}}',
        '{"name": "Madrid", "dt": 1736341200, "main": {"temp": 11.0}}',
        '{"name": "Madrid", "dt": 17363',
    ]
    return spark.createDataFrame([("new.jsonl", i + 1, at, b) for i, b in enumerate(docs)], LANDED_SCHEMA)


def _history(spark):
    from tests.rows import raw_rows

    t = dt.datetime(2025, 1, 8, 12, 0)
    return raw_rows(
        spark,
        [
            {"api_timestamp": t, "ingestion_timestamp": t, "temperature_c": 10},
            {"api_timestamp": t + dt.timedelta(days=3), "temperature_c": 3},
            {"api_timestamp": None, "temperature_c": 4},
        ],
    )


def test_incremental_daily_summary_equals_full_recompute(spark):
    store, history, lines = scratch(), _history(spark), _new_lines(spark)
    mart_updates.build_daily_summary(spark, store, history)
    names = ["weather_daily_summary"]
    report = mart_updates.update_marts(spark, store, history, lines, None, names).collect()
    assert [tuple(row) for row in report] == [("weather_daily_summary", 2, 1, 1)]
    new = ingest.with_ids(ingest.observation_rows(ingest.classify_landed(lines)), 1000)
    full = marts.weather_daily_summary(staging.stage_observations(history.unionByName(new)))
    assert_same_rows(rows_of(mart_updates.stored_mart(spark, store, *names)), rows_of(full))


def test_upsert_replaces_older_fetch_and_is_idempotent(spark, monkeypatch):
    store, history, lines = scratch(), _history(spark), _new_lines(spark)
    incremental.store_clean(spark, store, history)
    before = rows_of(read_stored(spark, f"{store}/{incremental.CLEAN}"))
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "newest_row", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.upsert_clean(spark, store, history, lines)
    assert_same_rows(rows_of(read_stored(spark, f"{store}/{incremental.CLEAN}")), before)
    once = rows_of(incremental.upsert_clean(spark, store, history, lines))
    twice = rows_of(incremental.upsert_clean(spark, store, history, lines))
    assert_same_rows(once, twice)
    temps = sorted(r[CLEAN_COLUMNS.index("temperature_c")] for r in once)
    assert temps == [3.0, 4.0, 11.0, 30.5] and len({r[0] for r in once}) == 4
    assert [row.line_no for row in read_stored(spark, f"{store}/{incremental.QUARANTINE}").collect()] == [3]


def test_ingest_ids_do_not_repeat_across_runs(spark, sf0001):
    from nimbus.plans.ingest import ingest_landed

    work = scratch()
    landed = q.landed_table(spark, sf0001)
    for _ in range(2):
        ingest_landed(spark, landed, f"{work}/raw", f"{work}/quarantine")
    got = read_table(spark, f"{work}/raw").select(*RAW_COLUMNS)
    ids = [r["id"] for r in got.select("id").collect()]
    assert len(ids) == len(set(ids)) == 2 * ingest.observation_rows(ingest.classify_landed(landed)).count()


def test_json_lines_landing_area(spark):
    import os

    work = scratch()
    landing = f"{work}/landing"
    os.makedirs(landing)
    # Made-up API responses for the test, in two landed files.
    files = {
        "run-1.jsonl": ['{"name": "Madrid", "dt": 1719790200, "main": {"temp": 24.37}}', "{truncated"],
        "run-2.jsonl": ['{"name": "Vigo", "dt": 1719793800, "weather": [{"main": "Rain"}]}'],
    }
    for name, lines in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    landed = read_landed_lines(spark, landing)
    rows = landed.collect()
    assert len(rows) == 3 and all(r["landed_at"] is not None for r in rows)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert all(abs((r["landed_at"] - now).total_seconds()) < 3600 for r in rows)
    raw, quarantine, ck = f"{work}/raw", f"{work}/quarantine", f"{work}/ck"
    stream_ingest.ingest_new_landed_files(spark, landing, raw, quarantine, ck, landing_format="jsonl")
    stream_ingest.ingest_new_landed_files(spark, landing, raw, quarantine, ck, landing_format="jsonl")
    got = stream_ingest.read_ingested(spark, raw)
    assert sorted(r["city_name"] for r in got.collect()) == ["Madrid", "Vigo"]
    assert read_table(spark, quarantine).count() == 1


def test_refreshed_marts_equal_the_queries(spark, odd):
    work = scratch()
    raw = q.raw_table(spark, odd)
    refresh.refresh_marts(spark, raw, q.city_table(spark, odd), f"{work}/marts")
    for name in marts.MARTS:
        stored = read_stored(spark, f"{work}/marts/{name}")
        query = getattr(q, name)(spark, odd)
        assert_same_rows(rows_of(stored.select(*query.columns)), rows_of(query))
