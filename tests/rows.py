"""Builders of small raw-observation frames for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from nimbus.schema import RAW_COLUMNS, RAW_SCHEMA

T0 = dt.datetime(2024, 7, 1, 8, 0)
_DECIMALS = {"temperature_c", "feels_like_c", "temp_min_c", "temp_max_c", "wind_speed_ms"}


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw frame from partial rows; ids and ingestion times are filled in."""
    full = []
    for i, r in enumerate(rows):
        row = {c: None for c in RAW_COLUMNS}
        row["id"] = i + 1
        row["city_name"] = "Madrid"
        row["api_timestamp"] = T0 + dt.timedelta(hours=i)
        row["ingestion_timestamp"] = T0 + dt.timedelta(hours=i, minutes=5)
        row.update(r)
        for c in _DECIMALS:
            if row[c] is not None and not isinstance(row[c], Decimal):
                row[c] = d(row[c])
        full.append(tuple(row[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, RAW_SCHEMA)


def hours(n: int) -> dt.timedelta:
    return dt.timedelta(hours=n)
