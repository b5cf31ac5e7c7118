"""Windows over rows in a total order, however many rows share a key.

Rows are sorted once across all partitions, so a hot key spreads over as many of
them as it fills. Each partition then gets copies of the few rows before its
first one, which is all that lags and moving frames need from elsewhere.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nimbus.sources.workspace import shared_dir


def with_earlier_rows(df: DataFrame, keys: list[str], order: list[Column], columns: list[str], count: int) -> DataFrame:
    """The rows, plus for each partition up to ``count`` rows of its first key from before it.

    Copies carry only the keys and ``columns``, and have ``_copy`` set. Use
    ``earlier_rows_window`` for the windows and drop the copies afterwards.
    """
    shared_dir(df.sparkSession)
    placed = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = placed.withColumn("_place", F.monotonically_increasing_id()).checkpoint().withColumn("_part", F.shiftright("_place", 33))
    ends = placed.groupBy("_part").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last")).withColumn("_nth", F.row_number().over(Window.orderBy("_part")))
    borders = placed.select(*keys, *[c for c in columns if c not in keys], "_part", "_place").join(F.broadcast(ends), "_part")
    heads = borders.where("_place = _first").select(F.col("_part").alias("_to"), F.col("_nth").alias("_at"), *[F.col(key).alias(f"_key_{key}") for key in keys])
    tails = borders.where(F.col("_place") > F.col("_last") - count)
    same_key = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_key_{key}")) for key in keys])
    near = tails.join(heads, same_key & (F.col("_nth") < F.col("_at")) & (F.col("_nth") >= F.col("_at") - count))
    near = near.withColumn("_back", F.row_number().over(Window.partitionBy("_to").orderBy(F.desc("_place")))).where(F.col("_back") <= count)
    copies = near.drop("_part").withColumnRenamed("_to", "_part").select(*keys, *[c for c in columns if c not in keys], "_part", "_place", F.lit(True).alias("_copy"))
    return placed.withColumn("_copy", F.lit(False)).unionByName(copies, allowMissingColumns=True)


def earlier_rows_window(keys: list[str]) -> WindowSpec:
    return Window.partitionBy("_part", *keys).orderBy("_place")
