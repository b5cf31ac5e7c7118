"""Iterative sigma clipping of temperatures per city.

Each round computes every city's exact mean and sample deviation of the
values still in play and removes those beyond ``k`` deviations. Rounds run
until no city loses a value. A city that lost nothing keeps the same values
and statistics, so running all cities until none changes gives each city its
own stopping round. Every round's survivors are checkpointed to the shared
folder, which keeps the plan short and lets a lost executor recompute only
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.rounding import scaled_units
from nimbus.operators.joins import salted_join
from nimbus.sources.workspace import shared_dir

def sigma_clipped_anomalies(spark: SparkSession, raw: DataFrame, k: float = 3) -> DataFrame:
    """Rows removed by iterative ``k``-sigma clipping, with the round that removed them.

    Every round but the last removes at least one value, so the loop ends.
    """
    shared_dir(spark)
    remaining = (
        raw.filter(F.col("temperature_c").isNotNull())
        .select("id", "city_name", "temperature_c", scaled_units("temperature_c").alias("_u"))
        .checkpoint()
    )
    removed: list[DataFrame] = []
    round_no = 0
    while True:
        round_no += 1
        stats = remaining.groupBy("city_name").agg(
            F.sum("_u").alias("_s"), F.count(F.lit(1)).alias("_n"), F.stddev_samp("temperature_c").alias("_sd")
        )
        # |t - s/n| > k*sd  <=>  |n*t - s| > k*n*sd, with the left side exact.
        spread = F.abs(F.col("_u") * F.col("_n") - F.col("_s")).cast("double") / F.lit(1e6)
        limit = F.lit(float(k)) * F.col("_n").cast("double") * F.col("_sd")
        flagged = (
            salted_join(remaining, stats, "city_name")
            .withColumn("_out", F.coalesce((F.col("_n") >= 2) & (spread > limit), F.lit(False)))
            .checkpoint()
        )
        out = flagged.filter(F.col("_out")).select(
            "id", "city_name", "temperature_c", F.lit(round_no).alias("round")
        )
        if out.isEmpty():
            break
        removed.append(out)
        remaining = flagged.filter(~F.col("_out")).select("id", "city_name", "temperature_c", "_u")
    schema = "id bigint, city_name string, temperature_c decimal(18,6), round int"
    if not removed:
        return spark.createDataFrame([], schema)
    result = removed[0]
    for part in removed[1:]:
        result = result.unionByName(part)
    return result.select("id", "city_name", "temperature_c", F.col("round").cast("int"))
