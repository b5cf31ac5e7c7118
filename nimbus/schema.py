"""Schemas and column lists of the observation tables.

The raw table holds one row per fetch of one city's current weather, exactly
as the loader appends it. Everything downstream is derived from it.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(18, 6)
ROUNDED = T.DecimalType(18, 2)
COORD = T.DecimalType(7, 4)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("city_name", T.StringType(), False),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("api_timestamp", T.TimestampNTZType(), True),
        T.StructField("ingestion_timestamp", T.TimestampNTZType(), False),
        T.StructField("temperature_c", MEASURE, True),
        T.StructField("feels_like_c", MEASURE, True),
        T.StructField("temp_min_c", MEASURE, True),
        T.StructField("temp_max_c", MEASURE, True),
        T.StructField("pressure_hpa", T.IntegerType(), True),
        T.StructField("humidity_pct", T.IntegerType(), True),
        T.StructField("wind_speed_ms", MEASURE, True),
        T.StructField("weather_main", T.StringType(), True),
        T.StructField("weather_description", T.StringType(), True),
        T.StructField("clouds_pct", T.IntegerType(), True),
        T.StructField("sunrise_ts", T.TimestampNTZType(), True),
        T.StructField("sunset_ts", T.TimestampNTZType(), True),
        T.StructField("raw_payload", T.StringType(), True),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw columns without the stored document, in raw order.
TYPED_COLUMNS = [c for c in RAW_COLUMNS if c != "raw_payload"]

# Staging: the typed columns plus the rain flag, last.
STAGING_COLUMNS = TYPED_COLUMNS + ["rain_flag"]

# Intermediate (deduplicated) table: weather_date after ingestion_timestamp.
CLEAN_COLUMNS = (
    TYPED_COLUMNS[: TYPED_COLUMNS.index("ingestion_timestamp") + 1]
    + ["weather_date"]
    + TYPED_COLUMNS[TYPED_COLUMNS.index("ingestion_timestamp") + 1 :]
)

# Values that describe one observation; repeated fetches that disagree on any
# of them are revisions.
OBSERVED_VALUES = [
    "temperature_c",
    "feels_like_c",
    "temp_min_c",
    "temp_max_c",
    "pressure_hpa",
    "humidity_pct",
    "wind_speed_ms",
    "weather_main",
    "weather_description",
    "clouds_pct",
]

LATEST_COLUMNS = [
    "city_name",
    "country_code",
    "api_timestamp",
    "temperature_c",
    "feels_like_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
    "weather_main",
    "weather_description",
    "clouds_pct",
]

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("landed_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_name", T.StringType(), False),
        T.StructField("country_code", T.StringType(), False),
        T.StructField("lat", COORD, False),
        T.StructField("lon", COORD, False),
    ]
)

# The API document as the ingest reads it. Numbers are parsed as wide decimals,
# so that fractional pressures and seconds can be rounded instead of lost. The
# name and the coordinates keep their JSON type, as only a text is a name. The
# coordinates serve to find the city of a document without a name.
_NUM = T.DecimalType(38, 18)
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("name", T.VariantType(), True),
        T.StructField("dt", _NUM, True),
        T.StructField("coord", T.StructType([T.StructField("lat", T.VariantType()), T.StructField("lon", T.VariantType())])),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("country", T.StringType(), True),
                    T.StructField("sunrise", _NUM, True),
                    T.StructField("sunset", _NUM, True),
                ]
            ),
            True,
        ),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", _NUM, True),
                    T.StructField("feels_like", _NUM, True),
                    T.StructField("temp_min", _NUM, True),
                    T.StructField("temp_max", _NUM, True),
                    T.StructField("pressure", _NUM, True),
                    T.StructField("humidity", _NUM, True),
                ]
            ),
            True,
        ),
        T.StructField("wind", T.StructType([T.StructField("speed", _NUM, True)]), True),
        T.StructField("clouds", T.StructType([T.StructField("all", _NUM, True)]), True),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("main", T.StringType(), True),
                        T.StructField("description", T.StringType(), True),
                    ]
                )
            ),
            True,
        ),
    ]
)

# Top-level document keys the ingest reads; any other key is ignored.
PAYLOAD_KEYS = ["name", "dt", "sys", "main", "wind", "clouds", "weather"]

# Conditions that count as rain, lower case.
RAIN_CONDITIONS = ["rain", "drizzle", "thunderstorm"]
