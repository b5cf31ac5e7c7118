"""Second chance for quarantined responses: those without a city name may still say where they are from.

The raw table and the quarantine are stored in versions. Recovered rows are
added to the raw table as a part named after the version of the quarantine they
come from, and only then leave it. A replay that stops in between writes the
same part again, so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators.ingest import MISSING_NAME, classify_landed, number_rows, observation_rows, quarantine_rows
from nimbus.operators.joins import broadcast_if_small
from nimbus.operators.nearby import nearest_city
from nimbus.schema import RAW_COLUMNS
from nimbus.sources.versions import PART, current_version, publish, read_version
from nimbus.sources.workspace import shared_dir

RAW, QUARANTINE = "raw_observations", "quarantine"
NEAR_KM = 10.0


def _degrees(value: Column, most: int) -> Column:
    """A JSON number of at most so many degrees either way, else NULL."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    degrees = F.when(is_number, F.try_variant_get(value, "$", "double"))
    return F.when(F.abs(degrees) <= most, degrees)


def located_lines(landed: DataFrame, cities: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """Landed lines with ``_doc``, ``_reason`` and, for those that only lack a name, the ``nearest`` city within ``km``."""
    coordinates = F.col("_doc")["coord"]
    lines = classify_landed(landed).withColumns({"lat": _degrees(coordinates["lat"], 90), "lon": _degrees(coordinates["lon"], 180)})
    nameless = F.col("_reason") == MISSING_NAME
    places = broadcast_if_small(nearest_city(lines.where(nameless & F.col("lat").isNotNull() & F.col("lon").isNotNull()), cities, km))
    found = lines.join(places, ["lat", "lon"], "left")
    return found.withColumn("nearest", F.when(nameless, F.col("nearest"))).drop("lat", "lon")


def store_for_replay(spark: SparkSession, store: str, raw: DataFrame, landed: DataFrame) -> None:
    """Store a raw table and the lines of ``landed`` that ingest rejects below the folder ``store``."""
    publish(spark, f"{store}/{RAW}", raw.withColumn(PART, F.lit("ingested")), [])
    publish(spark, f"{store}/{QUARANTINE}", quarantine_rows(classify_landed(landed)).withColumn(PART, F.lit("all")), [])


def replay_quarantined(spark: SparkSession, store: str, cities: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """Move quarantined lines near a known city to the raw table; returns the rows this replay added.

    Lines that stay unusable stay in quarantine. Replaying again adds nothing.
    """
    shared_dir(spark)
    quarantine, raw = (current_version(spark, f"{store}/{name}") for name in (QUARANTINE, RAW))
    part = f"replay-{quarantine.number}"
    lines = located_lines(read_version(spark, quarantine).drop("reason"), cities, km).checkpoint()
    recovered = lines.where(F.col("nearest").isNotNull()).withColumn("_reason", F.lit(None).cast("string"))
    others = read_version(spark, raw, [name for name in raw.folders if name != part])
    last_id = others.agg(F.max("id")).first()[0] or 0
    rows = number_rows(observation_rows(recovered, city_column="nearest"), last_id + 1).select(*RAW_COLUMNS)
    if rows.isEmpty():
        return rows
    raw = publish(spark, f"{store}/{RAW}", rows.withColumn(PART, F.lit(part)), [part])
    rest = quarantine_rows(lines.where(F.col("nearest").isNull()))
    publish(spark, f"{store}/{QUARANTINE}", rest.withColumn(PART, F.lit("all")), ["all"])
    return read_version(spark, raw, [part])


# DuckDB statement over the landed table that states what a first replay adds, without ids.


def _replay_sql() -> str:
    from nimbus.operators.ingest import QUARANTINE_PAYLOADS_SQL, document_fields_sql

    fields = document_fields_sql("body") | {"city_name": "near_name", "ingestion_timestamp": "landed_at", "raw_payload": "body"}
    number = lambda name: f"(CASE WHEN json_type(body, '$.coord.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract_string(body, '$.coord.{name}')::DOUBLE END)"
    return f"""
WITH q AS (
  SELECT row_number() OVER () AS line, *, {number('lat')} AS la, {number('lon')} AS lo FROM ({QUARANTINE_PAYLOADS_SQL}) r WHERE reason = 'missing_name'
), n AS (
  SELECT q.*, c.city_name AS near_name, 2 * 6371 * asin(sqrt(pow(sin(radians(c.lat::DOUBLE - la) / 2), 2)
    + cos(radians(la)) * cos(radians(c.lat::DOUBLE)) * pow(sin(radians(c.lon::DOUBLE - lo) / 2), 2))) AS km
  FROM q, city_coordinates c WHERE abs(la) <= 90 AND abs(lo) <= 180
), b AS (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY km, near_name) AS rn FROM n WHERE km <= 10
)
SELECT {", ".join(f"{fields[c]} AS {c}" for c in RAW_COLUMNS if c != "id")} FROM b WHERE rn = 1
"""


REPLAY_QUARANTINED_SQL = _replay_sql()
