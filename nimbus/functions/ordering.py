"""Total orders over observations.

Repeated fetches make ties on the observation time common, so every order
here ends in ``ingestion_timestamp`` and the unique ``id``. An observation
without a time sorts after every dated one ("NULL is newest").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def observation_order() -> list[Column]:
    """Ascending: api_timestamp (NULL last), ingestion_timestamp, id."""
    return [
        F.col("api_timestamp").asc_nulls_last(),
        F.col("ingestion_timestamp").asc(),
        F.col("id").asc(),
    ]


def recency_key() -> Column:
    """A struct that is largest for the newest row of a city.

    Undated rows count as newer than any dated row; ties go to the later
    ingestion, then the larger id. Use with ``max_by``.
    """
    return F.struct(
        F.col("api_timestamp").isNull().alias("undated"),
        F.col("api_timestamp").alias("observed"),
        F.col("ingestion_timestamp").alias("ingested"),
        F.col("id").alias("id"),
    )


def fetch_key() -> Column:
    """A struct that is largest for the most recently ingested fetch."""
    return F.struct(F.col("ingestion_timestamp").alias("ingested"), F.col("id").alias("id"))


def newest_row(columns: list[str], key: Column) -> Column:
    """Aggregate: the columns of the row with the largest ``key``, as a struct."""
    return F.max_by(F.struct(*[F.col(c) for c in columns]), key)
