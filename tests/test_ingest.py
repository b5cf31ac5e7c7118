"""Ingest of landed documents: typed rows, quarantine, consistency and drift reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from nimbus import queries as q
from nimbus.operators import ingest
from nimbus.schema import LANDED_SCHEMA
from tests.conftest import assert_same_rows, rows_of, sql_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_ingest_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    out = q.ingest_landed_payloads(spark, data_dir)
    ids = [r["id"] for r in out.select("id").collect()]
    assert len(ids) == len(set(ids))
    raw_ids = {r["id"] for r in q.raw_table(spark, data_dir).select("id").collect()}
    assert not raw_ids & set(ids)
    assert_same_rows(rows_of(out.drop("id")), sql_rows(data_dir, ingest.INGEST_LANDED_PAYLOADS_SQL))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (q.quarantine_payloads, ingest.QUARANTINE_PAYLOADS_SQL),
        (q.payload_consistency_check, ingest.PAYLOAD_CONSISTENCY_CHECK_SQL),
        (q.unknown_payload_keys, ingest.UNKNOWN_PAYLOAD_KEYS_SQL),
    ],
    ids=["quarantine", "consistency", "unknown_keys"],
)
def test_reports_match_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(rows_of(query(spark, data_dir)), sql_rows(data_dir, sql))


def test_valid_plus_rejected_is_input(spark, odd):
    landed = q.landed_table(spark, odd)
    classified = ingest.classify_landed(landed)
    n_ok = ingest.observation_rows(classified).count()
    n_bad = ingest.quarantine_rows(classified).count()
    assert n_ok + n_bad == landed.count()


def test_edge_documents(spark):
    at = dt.datetime(2024, 7, 1, 0, 0)
    # Made-up documents for the test: one full, one with an empty weather
    # array and no main object, one with a fractional pressure, and rejects.
    bodies = [
        '{"name": "Málaga", "dt": 1719790200, "sys": {"country": "ES", "sunrise": 1719722880, '
        '"sunset": 1719776940}, "main": {"temp": 24.37, "pressure": 1014, "humidity": 68}, '
        '"weather": [{"main": "Drizzle", "description": "llovizna"}, {"main": "Mist"}]}',
        '{"name": "Vigo", "weather": [], "sys": null}',
        '{"name": "Lugo", "main": {"pressure": 1013.6, "humidity": 40.5}}',
        '{"name": "Lugo", "main": {"temp": 1.0}',
        '{"cod": 404, "message": "city not found"}',
        '{"name": 5}',
        "",
        "[1, 2]",
        '{"name": "Lugo", "dt": 1e20, "main": {"pressure": 1e15}}',
    ]
    landed = spark.createDataFrame(
        [("f.jsonl", i + 1, at, b) for i, b in enumerate(bodies)], LANDED_SCHEMA
    )
    classified = ingest.classify_landed(landed)
    rows = {r["city_name"]: r for r in ingest.observation_rows(classified).filter("line_no < 9").collect()}
    assert set(rows) == {"Málaga", "Vigo", "Lugo"}
    absurd = [r for r in ingest.observation_rows(classified).collect() if r["line_no"] == len(bodies)]
    assert absurd[0]["api_timestamp"] is None and absurd[0]["pressure_hpa"] is None
    m = rows["Málaga"]
    assert m["api_timestamp"] == dt.datetime(2024, 6, 30, 23, 30)
    assert m["sunrise_ts"] == dt.datetime(2024, 6, 30, 4, 48)
    assert m["weather_main"] == "Drizzle" and m["temperature_c"] == Decimal("24.37")
    assert rows["Vigo"]["weather_main"] is None and rows["Vigo"]["country_code"] is None
    assert rows["Lugo"]["pressure_hpa"] == 1014 and rows["Lugo"]["humidity_pct"] == 41
    reasons = sorted(r["reason"] for r in ingest.quarantine_rows(classified).collect())
    assert reasons == ["missing_name", "missing_name", "unparseable", "unparseable", "unparseable"]


def test_split_flatten_and_append(spark, sf0001):
    import tempfile

    from nimbus.sources.tables import append_raw, read_raw

    landed = q.landed_table(spark, sf0001)
    valid, rejected = ingest.split_valid(landed)
    assert valid.count() + rejected.count() == landed.count()
    rows = ingest.flatten_payloads(landed, 100)
    ids = [r["id"] for r in rows.select("id").collect()]
    assert len(ids) == valid.count() and min(ids) == 100 and len(set(ids)) == len(ids)
    target = tempfile.mkdtemp(prefix="nimbus-append-") + "/raw"
    append_raw(rows, target)
    append_raw(rows, target)
    assert read_raw(spark, target).count() == 2 * len(ids)


# Bodies made up for this test, each with the reason for its rejection.
BODIES = {
    '{"name":"A"}': None,
    ' {"name":"A"}\n': None,
    '{"name":"A","main":{"temp":1,"temp":2}}': None,
    '{"x":1,"x":2,"name":"A"}': None,
    '{"name":"A","sys":"none","main":[],"weather":{"main":"Rain"}}': None,
    '{"name":"A"},"x":{"b":1}': "unparseable",
    '{"name":"A"}],"x":[1': "unparseable",
    '{"name":"A"},{"name":"B"}': "unparseable",
    '{"name":"A"}}': "unparseable",
    '{"name":"A"} and more': "unparseable",
    "{'name':'A'}": "unparseable",
    '[{"name":"A"}]': "unparseable",
    '"A"': "unparseable",
    "null": "unparseable",
    "": "unparseable",
    "{}": "missing_name",
    '{"name":null}': "missing_name",
    '{"name":["A"]}': "missing_name",
}


def test_only_one_complete_object_is_a_document(spark):
    landed = spark.createDataFrame([("f", i, dt.datetime(2025, 1, 1), body) for i, body in enumerate(BODIES)], LANDED_SCHEMA)
    classified = ingest.classify_landed(landed)
    assert {row.body: row._reason for row in classified.collect()} == BODIES
    usable = {row.raw_payload: row for row in ingest.observation_rows(classified).collect()}
    assert {row.city_name for row in usable.values()} == {"A"}
    assert usable['{"name":"A","main":{"temp":1,"temp":2}}'].temperature_c == 2
