"""Marts updated with new rows equal the marts of all rows, also after a stopped run."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from nimbus import queries as q
from nimbus.operators import marts, staging
from nimbus.plans import mart_updates, refresh
from nimbus.schema import RAW_COLUMNS
from nimbus.sources.versions import current_version, read_version
from tests.conftest import rows_of


def full_marts(raw, cities) -> dict[str, Counter]:
    stg = staging.stage_observations(raw)
    return {name: Counter(rows_of(rows)) for name, rows in refresh.mart_frames(stg, marts.weather_latest_by_city(stg), cities).items()}


def stored_marts(spark, store) -> dict[str, Counter]:
    return {name: Counter(rows_of(mart_updates.stored_mart(spark, store, name))) for name in marts.MARTS}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_updated_marts_equal_full_ones(spark, request, tmp_path, monkeypatch, tables):
    data_dir, store = request.getfixturevalue(tables), f"{tmp_path}/marts"
    raw, landed, cities = q.raw_table(spark, data_dir), q.landed_table(spark, data_dir), q.city_table(spark, data_dir)
    mart_updates.build_marts(spark, store, raw, cities)
    before = full_marts(raw, cities)
    assert stored_marts(spark, store) == before
    stopped = tables == "sf0001"
    if stopped:
        with monkeypatch.context() as patch:
            publish, left = mart_updates.publish, iter(range(5))
            patch.setattr(mart_updates, "publish", lambda *args: next(left) < 9 and publish(*args))
            with pytest.raises(StopIteration):
                mart_updates.update_marts(spark, store, raw, landed, cities)
    report = {row.mart: tuple(row)[1:] for row in mart_updates.update_marts(spark, store, raw, landed, cities).collect()}
    new = read_version(spark, current_version(spark, f"{store}/new_observations"))
    after = full_marts(raw.unionByName(new.select(*RAW_COLUMNS)), cities)
    found = stored_marts(spark, store)
    for name in marts.MARTS:
        assert found[name] == after[name], name
        same = (before[name] & after[name]).total()
        assert stopped or report[name] == (same, after[name].total() - same, before[name].total() - same), name
    ids = [row.id for row in new.orderBy("landed_file", "line_no", "copy").collect()]
    assert ids == sorted(set(ids)) and ids[0] > raw.agg(F.max("id")).first()[0]
    again = mart_updates.update_marts(spark, store, raw, landed, cities).collect()
    assert all(row.rows_added == row.rows_removed == 0 and row.rows_kept == after[row.mart].total() for row in again)
