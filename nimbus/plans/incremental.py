"""Newly landed lines merged into stored tables, each of them once.

``accept_lines`` keeps the usable lines of every batch with their ids, and the
others in quarantine. ``upsert_clean`` merges batches that the intermediate table
does not cover yet, rewriting only the months they touch. All tables are stored
in versions, so a run that stopped at any step is finished by the next one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.functions.ordering import fetch_key, newest_row
from nimbus.functions.timeutil import utc_date
from nimbus.operators import staging
from nimbus.operators.ingest import classify_landed, number_rows, observation_rows, quarantine_rows
from nimbus.schema import CLEAN_COLUMNS, RAW_COLUMNS
from nimbus.sources.versions import PART, current_version, publish, read_version
from nimbus.sources.workspace import shared_dir

ACCEPTED, QUARANTINE, CLEAN = "new_observations", "quarantine", "int_weather_spark"
#: What tells landed lines apart; of equal lines, the copies are numbered.
LINE = ["landed_file", "line_no", "line_hash", "copy"]


def in_months(rows: DataFrame, time: str) -> DataFrame:
    """The rows with the month of a date or time as their part of a stored table."""
    return rows.withColumn(PART, F.coalesce(F.substring(utc_date(time).cast("string"), 1, 7), F.lit("undated")))


def _unknown(spark: SparkSession, path: str, rows: DataFrame) -> tuple[DataFrame, int]:
    """Lines that the stored table lacks, and its last batch."""
    stored = current_version(spark, path)
    if stored is None:
        return rows, 0
    known = read_version(spark, stored).select(*[F.col(name).alias(f"_{name}") for name in LINE])
    return rows.join(known, reduce(and_, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in LINE]), "left_anti"), stored.batch


def accept_lines(spark: SparkSession, store: str, history: DataFrame, landed: DataFrame) -> int:
    """Store the usable lines that are not stored yet as the next batch, the others in quarantine; returns the last batch.

    A line is known by its file, number and text; of equal lines, as many are
    added as have come more than before. Ids follow those of ``history`` and of
    earlier batches, by file and line.
    """
    shared_dir(spark)
    copies = Window.partitionBy(*LINE[:-1]).orderBy("landed_file")
    lines = landed.withColumn("line_hash", F.xxhash64("body")).withColumn("copy", F.row_number().over(copies))
    lines = classify_landed(lines).checkpoint()

    rejected, covered = _unknown(spark, f"{store}/{QUARANTINE}", quarantine_rows(lines, LINE[2:]))
    rejected = rejected.withColumn(PART, F.lit(f"{covered + 1}")).checkpoint()
    if not rejected.isEmpty():
        publish(spark, f"{store}/{QUARANTINE}", rejected, [], covered + 1)

    path = f"{store}/{ACCEPTED}"
    rows, batch = _unknown(spark, path, observation_rows(lines, kept=LINE[2:]))
    rows = rows.repartitionByRange(*LINE[:-1]).sortWithinPartitions(*LINE[:-1]).checkpoint()
    if rows.isEmpty():
        return batch
    used = read_version(spark, current_version(spark, path)) if batch else history
    last_id = used.agg(F.max("id")).first()[0] or 0
    numbered = number_rows(rows, last_id + 1).select(*RAW_COLUMNS, *LINE, F.lit(batch + 1).alias("batch"))
    return publish(spark, path, numbered.withColumn(PART, F.lit(f"{batch + 1}")), [], batch + 1).batch


def store_clean(spark: SparkSession, store: str, raw: DataFrame) -> None:
    """Store the deduplicated raw table by month, below the folder ``store``."""
    publish(spark, f"{store}/{CLEAN}", in_months(staging.clean_observations(raw), "weather_date"), [])


def upsert_clean(spark: SparkSession, store: str, history: DataFrame, landed: DataFrame) -> DataFrame:
    """Merge newly landed lines into the table of ``store_clean``; returns the table.

    Per exact (city_name, api_timestamp) the latest ingestion wins; ties go to
    the larger id, so to new rows before stored ones and among new rows to the
    later file and line.
    """
    path = f"{store}/{CLEAN}"
    batch, stored = accept_lines(spark, store, history, landed), current_version(spark, path)
    if stored.batch < batch:
        new = read_version(spark, current_version(spark, f"{store}/{ACCEPTED}")).where(F.col("batch") > stored.batch)
        new = in_months(staging.with_weather_date(new).select(*CLEAN_COLUMNS), "weather_date").checkpoint()
        months = [row[0] for row in new.select(PART).distinct().collect()]
        both = read_version(spark, stored, months).unionByName(new.drop(PART))
        merged = both.groupBy("city_name", "api_timestamp").agg(newest_row(CLEAN_COLUMNS, fetch_key()).alias("_row"))
        stored = publish(spark, path, in_months(merged.select("_row.*"), "weather_date"), months, batch)
    return read_version(spark, stored)
