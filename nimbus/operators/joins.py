"""Joins against small sides whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is left to
    the planner, which shuffles both sides instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Salts per key for joins of rows to per-key statistics.
JOIN_SALTS = 32


def salted_join(rows: DataFrame, stats: DataFrame, key: str, salt_of: str = "id", salts: int = JOIN_SALTS) -> DataFrame:
    """Inner-join ``rows`` to ``stats`` (one row per ``key``) without a hot partition.

    Each row gets a stable salt from a hash of ``salt_of``; each statistics
    row is repeated once per salt, so the rows of a key holding a large share
    of the table spread over ``salts`` tasks. The statistics side grows only
    by the factor ``salts``.
    """
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)).cast("int"))
    salted_stats = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_rows.join(salted_stats, [key, "_salt"]).drop("_salt")
