"""From API documents to typed raw rows.

Each landed line is parsed once, with a declared schema. A line is usable when
it is one complete JSON object whose ``name`` is a string; anything else goes to
quarantine with a reason. A missing key, a JSON null, a null object, a value of
another type or an empty ``weather`` array gives NULL, never an error; of a
repeated key the last value counts. Pressure and humidity are rounded half away
from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.functions.timeutil import epoch_to_utc
from nimbus.schema import PAYLOAD_KEYS, PAYLOAD_SCHEMA, RAW_COLUMNS, TYPED_COLUMNS

UNPARSEABLE = "unparseable"
MISSING_NAME = "missing_name"
_FRAME = T.StructType([T.StructField("documents", T.ArrayType(PAYLOAD_SCHEMA)), T.StructField("ended", T.IntegerType())])


def parse_document(body: str | Column) -> Column:
    """The fields of a body (see ``PAYLOAD_SCHEMA``), NULL when it is not one complete JSON object.

    The parser stops at the end of the first value. So the body is read as an
    element of an array and as a member of an object, with another member after
    them: text that goes on after a value breaks one of the two.
    """
    b = F.col(body) if isinstance(body, str) else body
    framed = F.concat(F.lit('{"documents":['), b, F.lit('],"again":{"document":'), b, F.lit('},"ended":1}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(framed, _FRAME, strict)
    return F.when(parsed["ended"] == 1, F.get(parsed["documents"], 0))


def top_level_keys(body: str) -> Column:
    """Distinct keys of a JSON object; NULL when the body is not one complete object."""
    return F.when(parse_document(body).isNotNull(), F.array_distinct(F.json_object_keys(body)))


def rejection_reason(doc: Column) -> Column:
    """NULL for a usable document, else why it cannot become a raw row."""
    named = F.schema_of_variant(doc["name"]) == F.lit("STRING")
    return F.when(doc.isNull(), F.lit(UNPARSEABLE)).when(F.coalesce(~named, F.lit(True)), F.lit(MISSING_NAME))


def _number(value: Column) -> Column:
    """A measure with six places; NULL when it has too many digits."""
    return value.try_cast("decimal(18,6)")


def _rounded_int(value: Column) -> Column:
    """A number rounded half away from zero; NULL when it does not fit an int."""
    return F.round(value.try_cast("decimal(38,6)"), 0).try_cast("int")


def _time(value: Column) -> Column:
    return epoch_to_utc(value.try_cast("decimal(38,6)"))


def extracted_fields(doc: Column) -> dict[str, Column]:
    """The 15 observation fields of a document, by raw column name."""
    first = F.get(doc["weather"], 0)
    return {
        "city_name": F.try_variant_get(doc["name"], "$", "string"),
        "country_code": doc["sys"]["country"],
        "api_timestamp": _time(doc["dt"]),
        "temperature_c": _number(doc["main"]["temp"]),
        "feels_like_c": _number(doc["main"]["feels_like"]),
        "temp_min_c": _number(doc["main"]["temp_min"]),
        "temp_max_c": _number(doc["main"]["temp_max"]),
        "pressure_hpa": _rounded_int(doc["main"]["pressure"]),
        "humidity_pct": _rounded_int(doc["main"]["humidity"]),
        "wind_speed_ms": _number(doc["wind"]["speed"]),
        "weather_main": first["main"],
        "weather_description": first["description"],
        "clouds_pct": _rounded_int(doc["clouds"]["all"]),
        "sunrise_ts": _time(doc["sys"]["sunrise"]),
        "sunset_ts": _time(doc["sys"]["sunset"]),
    }


def classify_landed(landed: DataFrame) -> DataFrame:
    """Landed rows plus ``_doc`` (parsed body) and ``_reason`` (NULL when usable)."""
    parsed = landed.withColumn("_doc", parse_document("body"))
    return parsed.withColumn("_reason", rejection_reason(F.col("_doc")))


def quarantine_rows(classified: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Rejected landed lines, unchanged, with the reason and any other columns to keep."""
    return classified.filter(F.col("_reason").isNotNull()).select(
        "landed_file", "line_no", "landed_at", "body", F.col("_reason").alias("reason"), *kept
    )


def observation_rows(
    classified: DataFrame, id_column: str | None = None, city_column: str | None = None, kept: Sequence[str] = ()
) -> DataFrame:
    """Usable landed lines as raw rows, with ``id`` taken from ``id_column``.

    Without ``id_column`` the rows have no id yet. Keeps ``landed_file`` and
    ``line_no`` for ordering and id assignment. ``city_column`` names the city
    instead of the document; ``kept`` are other columns to keep.
    """
    usable = classified.filter(F.col("_reason").isNull())
    fields = extracted_fields(F.col("_doc"))
    if city_column:
        fields["city_name"] = F.col(city_column)
    cols = []
    for c in TYPED_COLUMNS:
        if c == "id":
            continue
        if c == "ingestion_timestamp":
            cols.append(F.col("landed_at").alias(c))
        else:
            cols.append(fields[c].alias(c))
    ident = [F.col(id_column).alias("id")] if id_column else []
    return usable.select(*ident, "landed_file", "line_no", *kept, *cols, F.col("body").alias("raw_payload"))


def split_valid(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable lines as raw rows without ids, rejected lines with their reason)."""
    classified = classify_landed(landed)
    return observation_rows(classified), quarantine_rows(classified)


def flatten_payloads(landed: DataFrame, base_id: int) -> DataFrame:
    """Usable landed lines as complete raw rows, with distinct ids from ``base_id`` up."""
    return numbered_observation_rows(landed, base_id)[0]


def number_rows(df: DataFrame, base: Column | int, name: str = "id") -> DataFrame:
    """Add a distinct bigint ``name`` to every row, from ``base`` upwards.

    Numbers are dense per Spark partition: a small per-partition count gives
    each partition its offset. Input partitions come straight from a file
    scan, so recomputing a lost partition gives it the same numbers.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_off")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    b = base if isinstance(base, Column) else F.lit(base)
    joined = tagged.join(F.broadcast(offsets), "_pid")
    return joined.withColumn(name, (b + F.col("_off") + local).cast("bigint")).drop("_pid", "_mono", "_off")


def with_ids(rows: DataFrame, base: Column | int) -> DataFrame:
    """Raw rows (without ids) numbered from ``base`` upwards, in raw column order."""
    return number_rows(rows, base).select(*RAW_COLUMNS)


def numbered_observation_rows(landed: DataFrame, base: Column | int) -> tuple[DataFrame, DataFrame]:
    """(raw rows with ids, quarantined lines) of landed lines.

    Lines are numbered before they are parsed, so the numbering pass reads
    only the landed text; rejected lines leave gaps in the ids.
    """
    classified = classify_landed(number_rows(landed, base, "_line_id"))
    rows = observation_rows(classified, id_column="_line_id")
    return rows.select(*RAW_COLUMNS), quarantine_rows(classified)


def payload_consistency_check(raw: DataFrame) -> DataFrame:
    """(id, column) pairs where a typed column disagrees with its stored document.

    Decimals compare by value and two NULLs agree. A stored document that is
    not a JSON object gives one row with column ``_unparseable``.
    """
    stored = raw.filter(F.col("raw_payload").isNotNull()).withColumn("_doc", parse_document("raw_payload"))
    fields = extracted_fields(F.col("_doc"))
    differing = F.array(*[F.when(~fields[c].eqNullSafe(F.col(c)), F.lit(c)) for c in fields])
    marks = F.when(F.col("_doc").isNull(), F.array(F.lit("_unparseable"))).otherwise(F.filter(differing, lambda x: x.isNotNull()))
    return stored.select("id", F.explode(marks).alias("column"))


def unknown_payload_keys(documents: DataFrame) -> DataFrame:
    """Per (source, key): documents holding a top-level key the ingest ignores.

    ``documents`` has ``source`` and ``body``; bodies that are not JSON
    objects are skipped.
    """
    keys = documents.select("source", F.explode(top_level_keys("body")).alias("key"))
    ignored = keys.filter(~F.col("key").isin(*PAYLOAD_KEYS))
    return ignored.groupBy("source", "key").agg(F.count(F.lit(1)).alias("documents"))


# DuckDB statements that state what ingest returns, with DuckDB's own JSON reader.


def document_fields_sql(doc: str) -> dict[str, str]:
    """DuckDB expressions of the 15 observation fields of the JSON text ``doc``."""

    def num(path: str, t: str = "DECIMAL(18,6)") -> str:
        return f"TRY_CAST(json_extract_string({doc}, '{path}') AS {t})"

    def ts(path: str) -> str:
        return f"make_timestamp(round({num(path, 'DECIMAL(38,6)')} * 1000000)::BIGINT)"

    def rounded(path: str) -> str:
        return f"round({num(path, 'DECIMAL(38,6)')})::INTEGER"

    return {
        "city_name": f"json_extract_string({doc}, '$.name')",
        "country_code": f"json_extract_string({doc}, '$.sys.country')",
        "api_timestamp": ts("$.dt"),
        "temperature_c": num("$.main.temp"),
        "feels_like_c": num("$.main.feels_like"),
        "temp_min_c": num("$.main.temp_min"),
        "temp_max_c": num("$.main.temp_max"),
        "pressure_hpa": rounded("$.main.pressure"),
        "humidity_pct": rounded("$.main.humidity"),
        "wind_speed_ms": num("$.wind.speed"),
        "weather_main": f"json_extract_string({doc}, '$.weather[0].main')",
        "weather_description": f"json_extract_string({doc}, '$.weather[0].description')",
        "clouds_pct": rounded("$.clouds.all"),
        "sunrise_ts": ts("$.sys.sunrise"),
        "sunset_ts": ts("$.sys.sunset"),
    }


def _is_object(doc: str) -> str:
    return f"(CASE WHEN json_valid({doc}) THEN json_type({doc}) = 'OBJECT' ELSE false END)"


_IS_OBJECT = _is_object("body")
USABLE_BODY_SQL = (
    f"(CASE WHEN {_IS_OBJECT} THEN coalesce(json_type(body, '$.name') = 'VARCHAR', false) ELSE false END)"
)

QUARANTINE_PAYLOADS_SQL = f"""
SELECT landed_file, line_no, landed_at, body,
  CASE WHEN NOT coalesce({_IS_OBJECT}, false) THEN 'unparseable' ELSE 'missing_name' END AS reason
FROM landed_payloads WHERE NOT coalesce({USABLE_BODY_SQL}, false)
"""

_F = document_fields_sql("body")

# Every column but the id, which ingest chooses.
INGEST_LANDED_PAYLOADS_SQL = f"""
SELECT {_F['city_name']} AS city_name, {_F['country_code']} AS country_code, {_F['api_timestamp']} AS api_timestamp,
  landed_at AS ingestion_timestamp, {_F['temperature_c']} AS temperature_c, {_F['feels_like_c']} AS feels_like_c,
  {_F['temp_min_c']} AS temp_min_c, {_F['temp_max_c']} AS temp_max_c, {_F['pressure_hpa']} AS pressure_hpa,
  {_F['humidity_pct']} AS humidity_pct, {_F['wind_speed_ms']} AS wind_speed_ms, {_F['weather_main']} AS weather_main,
  {_F['weather_description']} AS weather_description, {_F['clouds_pct']} AS clouds_pct,
  {_F['sunrise_ts']} AS sunrise_ts, {_F['sunset_ts']} AS sunset_ts, body AS raw_payload
FROM landed_payloads WHERE coalesce({USABLE_BODY_SQL}, false)
"""

_P = document_fields_sql("raw_payload")

PAYLOAD_CONSISTENCY_CHECK_SQL = f"""
SELECT id, '_unparseable' AS "column" FROM weather_api
WHERE raw_payload IS NOT NULL AND NOT {_is_object('raw_payload')}
""" + "".join(
    f"""UNION ALL SELECT id, '{c}' FROM weather_api
WHERE raw_payload IS NOT NULL AND {_is_object('raw_payload')}
  AND (CASE WHEN {_is_object('raw_payload')} THEN ({e}) IS DISTINCT FROM {c} ELSE false END)
"""
    for c, e in _P.items()
)

UNKNOWN_PAYLOAD_KEYS_SQL = f"""
WITH d AS (
  SELECT 'weather_api' AS source, raw_payload AS body FROM weather_api
  UNION ALL SELECT 'landed_payloads', body FROM landed_payloads
), k AS (
  SELECT source, unnest(CASE WHEN {_IS_OBJECT} THEN json_keys(body) ELSE [] END) AS key FROM d
)
SELECT source, key, count(*) AS documents FROM k
WHERE key NOT IN ({", ".join(f"'{k}'" for k in PAYLOAD_KEYS)}) GROUP BY 1, 2
"""
