"""Heat waves across cities, temperatures between them, and runs at an hour of local time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from nimbus import queries as q
from nimbus.operators import regions, revisions
from nimbus.schema import CITY_SCHEMA
from tests.conftest import _norm, assert_same_rows, rows_of
from tests.rows import raw_rows


def test_map_matches_sql_and_stays_between_the_cities(spark, odd):
    raw = q.raw_table(spark, odd).where("api_timestamp >= timestamp_ntz'2025-03-01' and api_timestamp < timestamp_ntz'2025-03-06'")
    cities = q.city_table(spark, odd)
    found = rows_of(regions.temperature_map(raw, cities))
    con = duckdb.connect()
    con.register("weather_api", raw.drop("raw_payload").toArrow())
    con.register("city_coordinates", cities.toArrow())
    assert found
    assert_same_rows(found, [tuple(map(_norm, row)) for row in con.execute(regions.TEMPERATURE_MAP_SQL).fetchall()])


def test_a_city_on_a_grid_point_and_a_wave_that_moves(spark):
    # Dos lies 56 km from Uno, Tres 56 km from Dos but 111 km from Uno.
    cities = spark.createDataFrame([(name, "ES", Decimal(lat), Decimal("1.0000")) for name, lat in (("Uno", "40.0000"), ("Dos", "40.5000"), ("Tres", "41.0000"))], CITY_SCHEMA)
    row = lambda city, day, value: {"city_name": city, "api_timestamp": dt.datetime(2025, 7, day, 12), "temperature_c": value}
    raw = raw_rows(spark, [row("UNO", 1, 35), row("Dos", 2, 36), row("Tres", 3, 40), row("Tres", 3, 40), row("Uno", 3, 34.9), row("Uno", 5, 37), row("Tres", 5, 38), row("Nowhere", 4, 45)])
    waves = {tuple(r) for r in regions.regional_heat_waves(raw, cities).collect()}
    day = lambda n: dt.date(2025, 7, n)
    assert waves == {(day(1), "Uno", day(3), 3, 3, Decimal(40)), (day(5), "Uno", day(5), 1, 1, Decimal(37)), (day(5), "Tres", day(5), 1, 1, Decimal(38))}
    points = {(r.weather_date, float(r.lat)): r.temperature_c for r in regions.temperature_map(raw, cities).collect()}
    assert len(points) == 4 * 5 and points[day(5), 40.0] == 37 and abs(points[day(5), 40.5] - 37.5) < 1e-9 and points[day(1), 41.0] == 35


def test_runs_follow_summer_time(spark):
    times = ["2025-01-10 07:00:00", "2025-01-10 07:00:01", "2025-07-10 06:00:00", "2025-07-10 06:00:01", "2025-03-29 07:30:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(revisions.next_run(F.col("t").cast("timestamp_ntz"), 8, "Europe/Madrid").alias("run"))
    assert [str(r.run) for r in df.collect()] == ["2025-01-10 07:00:00", "2025-01-11 07:00:00", "2025-07-10 06:00:00", "2025-07-11 06:00:00", "2025-03-30 06:00:00"]
