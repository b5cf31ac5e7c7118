"""Tables stored as folders of part files, and values at the edge of their range."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from nimbus import queries as q
from nimbus.functions.timeutil import epoch_to_utc
from nimbus.operators.ingest import parse_document
from nimbus.operators.marts import comfort_index
from tests.conftest import TABLES


def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path):
    for name in TABLES:
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (q.stream_latest_by_city, q.stream_heat_alerts):
        assert sorted(map(str, query(spark, str(tmp_path)).collect())) == sorted(map(str, query(spark, sf0001).collect()))


def test_comfort_index_rounds_once(spark):
    row = spark.sql("SELECT CAST(20.037931 AS DECIMAL(18,6)) AS temperature_c, 50 AS humidity_pct").select(comfort_index()).first()
    assert row[0] == Decimal("18.51")


def test_epoch_far_out_of_range_is_null(spark):
    # the second row is an ordinary time
    rows = spark.createDataFrame([("1" + "0" * 30,), ("1700000000",)], "s string").select(epoch_to_utc(F.col("s").cast("decimal(38,6)"))).collect()
    assert rows[0][0] is None and rows[1][0].year == 2023


def test_only_whole_documents_are_parsed(spark):
    # made-up landed lines
    bodies = ['{"name":"A"}', ' {"name":"A"} ', '{"name":"A"} trailing', '{"name":"B"}{"name":"C"}', '{"name":', ""]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(parse_document("body").isNotNull()).collect()
    assert [row[0] for row in rows] == [True, True, False, False, False, False]
