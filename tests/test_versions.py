"""Tables stored in versions: whole before and after an update, also when it stops halfway."""

from __future__ import annotations

import pytest

from nimbus.sources import versions


def rows(spark, version):
    return sorted((row.city, row.n) for row in versions.read_version(spark, version).collect())


def table(spark, *values):
    return spark.createDataFrame(list(values), "city string, n int, part string")


def test_parts_are_replaced_one_version_at_a_time(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/cities"
    assert versions.current_version(spark, path) is None
    first = versions.publish(spark, path, table(spark, ("a", 1, "2025-01"), ("b", 2, "2025-01"), ("c", None, "undated")), [])
    second = versions.publish(spark, path, table(spark, ("a", 5, "2025-01"), ("d", 6, "2025-02")), ["2025-01"], batch=4)
    assert rows(spark, second) == [("a", 5), ("c", None), ("d", 6)] and rows(spark, first) == [("a", 1), ("b", 2), ("c", None)]
    assert second.folders["undated"] == first.folders["undated"] and second.rows == {"2025-01": 1, "2025-02": 1, "undated": 1}
    assert versions.current_version(spark, path) == second and second.batch == 4

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "_write_list", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.publish(spark, path, table(spark, ("z", 9, "2025-02")), ["2025-02", "undated"])
    assert versions.current_version(spark, path) == second
    third = versions.publish(spark, path, table(spark), ["2025-01", "2025-02", "undated"])
    assert third.number == 3 and rows(spark, third) == []
    with pytest.raises(RuntimeError):
        versions._write_list(spark, path, third)
