"""Every version of each observation, with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.operators.ordered import earlier_rows_window, with_earlier_rows
from nimbus.schema import TYPED_COLUMNS

OBSERVATION = ["city_name", "api_timestamp"]
#: A fetch that differs from the one before it in any of these starts a new version.
COMPARED = [c for c in TYPED_COLUMNS if c not in ("id", "ingestion_timestamp", *OBSERVATION)]


def observation_history(raw: DataFrame) -> DataFrame:
    """One row per version of an observation (exact city and time, undated rows one group).

    ``valid_from`` is when its first fetch was ingested, ``valid_to`` when the
    next version came, NULL for the current one. The versions valid at any past
    moment are the deduplicated table of that moment.
    """
    fetches = with_earlier_rows(raw.select(*TYPED_COLUMNS), OBSERVATION, [F.col("ingestion_timestamp"), F.col("id")], COMPARED, 1)
    values = F.struct(*COMPARED)
    before = F.lag(values).over(earlier_rows_window(OBSERVATION))
    starts = fetches.withColumn("_new", ~values.eqNullSafe(before)).where("_new and not _copy")
    starts = starts.withColumnRenamed("ingestion_timestamp", "valid_from").drop("_new", "_copy", "_part", "_place")
    backwards = with_earlier_rows(starts, OBSERVATION, [F.desc("valid_from"), F.desc("id")], ["valid_from"], 1)
    versions = backwards.withColumn("valid_to", F.lag("valid_from").over(earlier_rows_window(OBSERVATION))).where("not _copy")
    return versions.select(*[c for c in TYPED_COLUMNS if c != "ingestion_timestamp"], "valid_from", "valid_to")


# DuckDB statement over the raw table that states what the history holds.

_FETCHES = "PARTITION BY city_name, api_timestamp ORDER BY ingestion_timestamp, id"

OBSERVATION_HISTORY_SQL = f"""
SELECT * EXCLUDE (ingestion_timestamp, is_new), ingestion_timestamp AS valid_from,
  lead(ingestion_timestamp) OVER ({_FETCHES}) AS valid_to
FROM (
  SELECT * EXCLUDE (raw_payload), row_number() OVER w = 1
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in COMPARED)} AS is_new
  FROM weather_api WINDOW w AS ({_FETCHES})
) f WHERE is_new
"""
