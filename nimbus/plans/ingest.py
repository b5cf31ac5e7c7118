"""Batch ingest: landed API responses appended to the raw table.

Usable lines become typed raw rows with fresh ids; the others are appended
to a quarantine table with their reason. The raw table is only ever
appended to: never updated, never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.ingest import numbered_observation_rows
from nimbus.sources.tables import append_table, read_raw, table_exists

# A hidden folder inside a raw table holding the largest id written so far.
# Readers of the table skip names starting with an underscore.
HIGH_WATER = "_id_high_water"
MARK_SCHEMA = "max_id bigint"


def _high_water_path(raw_path: str) -> str:
    return f"{raw_path.rstrip('/')}/{HIGH_WATER}"


def stored_max_id(spark: SparkSession, raw_path: str) -> int:
    """Largest id given out for a raw table: from its high-water mark, else by a scan of ``id``.

    A run stopped while it replaced the mark leaves none; all rows written
    until then are in the table, so the scan is right.
    """
    if not table_exists(spark, raw_path):
        return 0
    mark = _high_water_path(raw_path)
    found = None
    if table_exists(spark, mark):
        found = spark.read.schema(MARK_SCHEMA).parquet(mark).agg(F.max("max_id")).first()[0]
    if found is None:
        found = read_raw(spark, raw_path).agg(F.max("id")).first()[0]
    return int(found or 0)


def record_max_id(spark: SparkSession, raw_path: str, max_id: int) -> None:
    """Store ``max_id`` as the raw table's high-water mark.

    Callers pass a value at or above every id in the table: new ids always
    start above the previous mark.
    """
    spark.createDataFrame([(max_id,)], MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        _high_water_path(raw_path)
    )


def next_id(spark: SparkSession, raw_paths: list[str]) -> int:
    """One more than the largest id stored in any of ``raw_paths`` (1 if none)."""
    return max([0, *[stored_max_id(spark, p) for p in raw_paths]]) + 1


def reserve_ids(spark: SparkSession, raw_path: str, landed: DataFrame, floor: int = 1) -> int:
    """The first of as many unused ids as ``landed`` has lines, at least ``floor``.

    The high-water mark moves before any row is written, so a run that stops
    halfway leaves a gap in the ids and the next run repeats none. Lines are
    numbered densely, so their count bounds every id; counting needs no parse.
    """
    base = max(floor, stored_max_id(spark, raw_path) + 1)
    lines = landed.count()
    if lines:
        record_max_id(spark, raw_path, base + lines - 1)
    return base


def ingest_landed(
    spark: SparkSession,
    landed: DataFrame,
    raw_path: str,
    quarantine_path: str,
    history: list[str] | None = None,
) -> None:
    """Append the usable lines of ``landed`` to ``raw_path``, the rest to quarantine.

    ``history`` names other tables whose ids the new rows must not reuse.
    Creates either table when absent.
    """
    base = reserve_ids(spark, raw_path, landed, next_id(spark, history or []))
    rows, rejected = numbered_observation_rows(landed, base)
    append_table(rows, raw_path)
    append_table(rejected, quarantine_path)
