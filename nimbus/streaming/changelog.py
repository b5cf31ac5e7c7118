"""A change-log sink for streaming aggregations in update mode.

Each micro-batch writes the rows whose aggregate changed to its own
partition ``batch=<id>``, replacing that partition if the batch is replayed
after a failure, so every batch lands exactly once. Readers resolve the
table to the newest version of each key. Nothing is rewritten in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changes to ``target``."""

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")

    return write


def resolve(spark: SparkSession, target: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest version of every key in the change log at ``target``."""
    log = spark.read.parquet(target)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH)).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
