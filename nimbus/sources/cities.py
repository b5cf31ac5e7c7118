"""The default city dimension: the 19 cities polled out of the box.

Used when no city table is given. Coordinates are decimal degrees.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from nimbus.schema import CITY_SCHEMA

# The 19 default cities (name as the API spells it, latitude, longitude), all in Spain.
DEFAULT_CITIES = [
    ("Madrid", "40.4168", "-3.7038"),
    ("Barcelona", "41.3874", "2.1686"),
    ("Valencia", "39.4699", "-0.3763"),
    ("Sevilla", "37.3891", "-5.9845"),
    ("Zaragoza", "41.6488", "-0.8891"),
    ("Málaga", "36.7213", "-4.4214"),
    ("Murcia", "37.9922", "-1.1307"),
    ("Palma", "39.5696", "2.6502"),
    ("Bilbao", "43.2630", "-2.9350"),
    ("Alicante", "38.3452", "-0.4810"),
    ("Córdoba", "37.8882", "-4.7794"),
    ("Valladolid", "41.6523", "-4.7245"),
    ("Vigo", "42.2406", "-8.7207"),
    ("Gijón", "43.5322", "-5.6611"),
    ("A Coruña", "43.3623", "-8.4115"),
    ("Granada", "37.1773", "-3.5986"),
    ("Vitoria", "42.8467", "-2.6726"),
    ("Elche", "38.2699", "-0.7126"),
    ("Oviedo", "43.3614", "-5.8494"),
]


def default_cities(spark: SparkSession) -> DataFrame:
    """The default dimension as a DataFrame with the city schema."""
    rows = [(name, "ES", Decimal(lat), Decimal(lon)) for name, lat, lon in DEFAULT_CITIES]
    return spark.createDataFrame(rows, CITY_SCHEMA)
