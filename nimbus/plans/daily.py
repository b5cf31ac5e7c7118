"""The scheduled daily run: ingest, deduplicate, refresh, report.

Steps run in order and a failing step stops the ones after it:

1. ingest landed files not ingested before (restartable stream),
2. replace the deduplicated intermediate table from the raw table,
3. rebuild staging and every mart from the raw table,
4. report the row count of every table written.

The raw table after ingest is the given history plus the rows the stream
appended. Rerunning with no new landed files appends nothing and reports the
same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.plans.refresh import refresh_intermediate, refresh_marts
from nimbus.sources.tables import read_raw, read_table, table_exists
from nimbus.streaming.ingest import ingest_new_landed_files, read_ingested

REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def raw_after_ingest(spark: SparkSession, history_path: str, appended_path: str) -> DataFrame:
    return read_raw(spark, history_path).unionByName(read_ingested(spark, appended_path))


def daily_refresh(
    spark: SparkSession,
    landing_path: str,
    history_path: str,
    cities: DataFrame,
    work_dir: str,
) -> DataFrame:
    """Run the whole daily flow below ``work_dir`` and report what was written."""
    appended = f"{work_dir}/weather_api"
    quarantine = f"{work_dir}/quarantine"
    ingest_new_landed_files(
        spark, landing_path, appended, quarantine, f"{work_dir}/checkpoints/ingest", history=[history_path]
    )
    raw = raw_after_ingest(spark, history_path, appended)
    inputs = [history_path, landing_path]
    clean_rows = refresh_intermediate(spark, raw, f"{work_dir}/int_weather_spark", inputs)
    marts = refresh_marts(spark, raw, cities, f"{work_dir}/marts", inputs)
    quarantined = read_table(spark, quarantine).count() if table_exists(spark, quarantine) else 0
    head = spark.createDataFrame(
        [("weather_api", raw.count()), ("quarantine", quarantined), ("int_weather_spark", clean_rows)],
        REPORT_SCHEMA,
    )
    return head.unionByName(marts.select(F.col("mart").alias("table_name"), "row_count"))
