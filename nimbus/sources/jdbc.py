"""Relational database source and sink for the raw and intermediate tables.

The scan is split into parallel ranges of ``id``; timestamps are read as
zone-less values so that no session time zone shifts them, and decimals are
read with the table's declared precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.sources.tables import conform


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest ``id`` of a table, computed by the database."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    lo, hi = (row["lo"], row["hi"]) if row is not None else (None, None)
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: T.StructType,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Scan a database table in ``num_partitions`` parallel ranges of ``id``."""
    lo, hi = id_bounds(spark, url, table, properties)
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    props["preferTimestampNTZ"] = "true"
    df = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )
    return conform(df.select(*[F.col(f.name) for f in schema.fields]), schema)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
) -> None:
    """Replace a database table with ``df``."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("overwrite").jdbc(url, table, properties=props)
