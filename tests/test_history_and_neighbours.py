"""Versions of observations, readings of nearby cities, unified names: limits, hot groups and laws."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from nimbus import queries as q
from nimbus.operators import history, naming, nearby, staging
from nimbus.schema import CITY_SCHEMA
from tests.rows import T0, raw_rows

MINUTE = dt.timedelta(minutes=1)


def test_versions_of_an_observation_fetched_thousands_of_times(spark, split_partitions):
    rng = random.Random(4)
    fetches = [{"api_timestamp": None if i % 3 else T0, "ingestion_timestamp": T0 + MINUTE * rng.randrange(2000), "temperature_c": rng.choice([1, 1, 1, 2, None])} for i in range(4000)]
    raw = raw_rows(spark, fetches)
    groups = defaultdict(list)
    for i, fetch in enumerate(fetches):
        groups[fetch["api_timestamp"]].append((fetch["ingestion_timestamp"], i + 1, fetch["temperature_c"]))
    expected = set()
    for group in groups.values():
        starts, last = [], "none yet"
        for at, id_, value in sorted(group, key=lambda row: row[:2]):
            if value != last:
                starts.append((id_, at))
            last = value
        expected |= {(id_, at, after[1] if after else None) for (id_, at), after in zip(starts, [*starts[1:], None], strict=True)}
    found = history.observation_history(raw).select("id", "valid_from", "valid_to").collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_any_past_state_can_be_rebuilt(spark, odd):
    raw = q.raw_table(spark, odd)
    versions = q.observation_history(spark, odd).checkpoint()
    for moment in ("2024-11-05 10:00:00", "2025-08-01 00:00:00", "2027-01-01 00:00:00"):
        at = F.lit(moment).cast("timestamp_ntz")
        then = versions.where((F.col("valid_from") <= at) & (F.coalesce(F.col("valid_to") > at, F.lit(True)))).select(*history.OBSERVATION, *history.COMPARED)
        kept = staging.dedup_observations(raw.where(F.col("ingestion_timestamp") <= at)).select(*history.OBSERVATION, *history.COMPARED)
        assert then.exceptAll(kept).isEmpty() and kept.exceptAll(then).isEmpty() and not kept.isEmpty()


def test_neighbours_up_to_both_limits(spark):
    # 0.89 degrees of latitude are 98.96 km, 0.90 are 100.08 km; the last two cities are close.
    places = [("Uno", "40.0000", "0.0000"), ("Dos", "40.8900", "0.0000"), ("Tres", "40.9000", "0.0000")]
    cities = spark.createDataFrame([(name, "ES", Decimal(lat), Decimal(lon)) for name, lat, lon in places], CITY_SCHEMA)
    midnight = dt.datetime(2025, 3, 1)
    reading = lambda city, at, value: {"city_name": city, "api_timestamp": at, "temperature_c": value}
    raw = raw_rows(spark, [
        reading("Uno", midnight, 10), reading("UNO", midnight + MINUTE, 99), reading("Dos", midnight - 30 * MINUTE, 1), reading("dos", midnight + 30 * MINUTE, 2),
        reading("Dos", midnight + 30 * MINUTE, 2), reading("Dos", midnight + 31 * MINUTE + MINUTE / 60, 50), reading("Tres", midnight, 70), reading("Uno", None, 5), reading("Uno", midnight, None), reading("Nowhere", midnight, 5),
    ])
    found = {row.id: (row.neighbour_readings, row.neighbour_mean_c, row.difference_c) for row in nearby.compare_with_neighbours(raw, cities).collect()}
    assert found.keys() == {1, 2, 3, 4, 5, 6, 7}
    assert found[1] == (3, Decimal("1.666667"), Decimal("8.333333"))
    assert found[2] == (2, Decimal("2"), Decimal("97")) and found[3][:2] == (2, Decimal("40"))
    assert found[6] == (0, None, None) and found[7][:2] == (3, Decimal("1.666667"))


def test_no_two_unified_names_are_alike(spark, odd):
    raw, cities = q.raw_table(spark, odd), q.city_table(spark, odd)
    names = [row[0] for row in q.unify_city_names(spark, odd).select("city_name").distinct().collect()]
    assert len(names) == len({name.strip().lower().translate(str.maketrans("áéíóúñü", "aeiounu")) for name in names})
    known = [row[0] for row in cities.select("city_name").collect()]
    shouted = raw.withColumn("city_name", F.when(F.col("city_name").isin(known) & (F.col("id") % 2 == 0), F.concat(F.upper("city_name"), F.lit(" "))).otherwise(F.col("city_name")))
    one, two = naming.unify_city_names(raw, cities).where(F.col("city_name").isin(known)), naming.unify_city_names(shouted, cities).where(F.col("city_name").isin(known))
    assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
