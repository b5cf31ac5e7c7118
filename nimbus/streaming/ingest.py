"""Incremental, restartable ingest of landed files.

The landing area is read as a file stream: the stream's checkpoint records
which files were taken, so each run takes only files not seen before and a
run that finds none appends nothing. Each micro-batch writes its raw rows
and its quarantined lines to partitions ``ingest_batch=<id>``; a batch
replayed after a stop replaces its own partitions, so no line is lost or
doubled. Each batch reserves its ids above every id given out before, and does
so before it writes, so ids stay unique when a run stops between two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.operators.ingest import numbered_observation_rows
from nimbus.plans.ingest import next_id, reserve_ids
from nimbus.schema import LANDED_SCHEMA, RAW_SCHEMA
from nimbus.sources.tables import read_landed_lines_stream, read_raw, read_stream, table_exists
from nimbus.streaming.changelog import run_until_caught_up

BATCH_PARTITION = "ingest_batch"


def ingest_new_landed_files(
    spark: SparkSession,
    landing_path: str,
    raw_path: str,
    quarantine_path: str,
    checkpoint: str,
    history: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    landing_format: str = "parquet",
) -> None:
    """Append rows of landed files not ingested before to ``raw_path``.

    ``landing_format`` is ``"parquet"`` for landed-row tables or ``"jsonl"``
    for files of raw API responses, one per line.
    """
    floor = next_id(spark, history or [])
    if landing_format == "jsonl":
        landed = read_landed_lines_stream(spark, landing_path, max_files_per_trigger)
    else:
        landed = read_stream(spark, landing_path, LANDED_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, rejected = numbered_observation_rows(batch, reserve_ids(spark, raw_path, batch, floor))
        rows.write.mode("overwrite").parquet(f"{raw_path}/{BATCH_PARTITION}={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_PARTITION}={batch_id}")

    query = (
        landed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def read_ingested(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw rows appended by the stream (empty when nothing was ingested)."""
    if not table_exists(spark, raw_path):
        return spark.createDataFrame([], RAW_SCHEMA)
    return read_raw(spark, raw_path)
