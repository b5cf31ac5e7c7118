"""Sums and nearest points along the time of a city, in time buckets.

A window partitioned by city alone sorts each city in a single task, so one city
holding a large share of the rows would bound the whole job. Here the points of a
city are split into time buckets, and what a bucket needs from the others comes
from a small table with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.timeutil import hour_bucket
from nimbus.sources.workspace import shared_dir


def neighbours(points: DataFrame, probes: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """For each probe, the nearest point strictly before and strictly after it.

    ``points`` has (key, ts, value), one row per (key, ts); ``probes`` has
    (key, ts) plus any other columns. Adds ``_prev`` and ``_next`` structs of
    (ts, value), NULL when there is no such point. Work is split by (key,
    hour bucket); a bucket with no earlier point inside it takes the last
    point of the nearest earlier bucket from a per-key bucket summary, which
    is bounded by the time span, not by the row count.
    """
    shared_dir(points.sparkSession)
    # Points and probes each feed several branches; store them once.
    pts = (
        points.select(F.col(key), F.col(ts), F.struct(F.col(ts).alias("ts"), F.col(value).alias("v")).alias("_pt"))
        .withColumn("_bucket", hour_bucket(ts))
        .checkpoint()
    )
    prb = probes.withColumn("_bucket", hour_bucket(ts)).checkpoint()

    # Per bucket: first and last point; then carry them across buckets.
    summary = pts.groupBy(key, "_bucket").agg(
        F.min_by("_pt", F.col(ts)).alias("_first"), F.max_by("_pt", F.col(ts)).alias("_last")
    )
    probe_buckets = prb.select(key, "_bucket").distinct()
    marks = summary.withColumn("_kind", F.lit(0)).unionByName(
        probe_buckets.withColumn("_first", F.lit(None).cast(summary.schema["_first"].dataType))
        .withColumn("_last", F.lit(None).cast(summary.schema["_last"].dataType))
        .withColumn("_kind", F.lit(1))
    )
    # Both directions use a growing frame (last value so far), which Spark
    # evaluates in one pass; "next" runs over the reversed order.
    grow = (Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy(F.col("_bucket"), F.col("_kind").desc()).rowsBetween(*grow)
    after = Window.partitionBy(key).orderBy(F.col("_bucket").desc(), F.col("_kind").desc()).rowsBetween(*grow)
    carried = (
        marks.withColumn("_carry_prev", F.last("_last", ignorenulls=True).over(before))
        .withColumn("_carry_next", F.last("_first", ignorenulls=True).over(after))
        .filter(F.col("_kind") == 1)
        .select(key, "_bucket", "_carry_prev", "_carry_next")
    )

    # Inside a bucket: points and probes interleaved by time. Only buckets
    # holding a probe matter here; the others are covered by the summary.
    probe_cols = [c for c in prb.columns if c not in (key, "_bucket")]
    near_pts = pts.join(probe_buckets, [key, "_bucket"], "left_semi")
    both = prb.withColumn("_pt", F.lit(None).cast(pts.schema["_pt"].dataType)).withColumn(
        "_kind", F.lit(1)
    ).unionByName(
        near_pts.select(key, "_bucket", "_pt", F.col(ts), F.lit(0).alias("_kind")),
        allowMissingColumns=True,
    )
    prev_w = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), F.col("_kind").desc()).rowsBetween(*grow)
    next_w = Window.partitionBy(key, "_bucket").orderBy(F.col(ts).desc(), F.col("_kind").desc()).rowsBetween(*grow)
    inside = (
        both.withColumn("_in_prev", F.last("_pt", ignorenulls=True).over(prev_w))
        .withColumn("_in_next", F.last("_pt", ignorenulls=True).over(next_w))
        .filter(F.col("_kind") == 1)
    )
    joined = inside.join(carried, [key, "_bucket"], "left")
    return joined.select(
        key,
        *probe_cols,
        F.coalesce("_in_prev", "_carry_prev").alias("_prev"),
        F.coalesce("_in_next", "_carry_next").alias("_next"),
    )


def trailing_sums(points: DataFrame, key: str, ts: str, sums: list[str], span_micros: int) -> DataFrame:
    """For each (key, ts) point, totals of ``sums`` over points in (ts - span, ts].

    ``points`` has one row per (key, ts). Uses prefix sums: the total up to
    ``ts`` minus the total up to ``ts - span``. Prefixes are built per hour
    bucket (running sums inside a bucket plus an offset from a per-key bucket
    summary), so no key is ever sorted in a single task.
    """
    shared_dir(points.sparkSession)
    # The points feed four branches; storing them once saves recomputing them from the source.
    pts = points.withColumn("_bucket", hour_bucket(ts)).checkpoint()
    totals = pts.groupBy(key, "_bucket").agg(*[F.sum(c).alias(c) for c in sums])

    # Offsets: totals of all earlier buckets, for data buckets and probe buckets.
    probe_t = F.timestamp_add("MICROSECOND", F.lit(-span_micros), F.col(ts))
    probes = pts.select(key, F.col(ts).alias("_t"), probe_t.alias("_x")).withColumn("_bucket", hour_bucket("_x"))
    marks = totals.withColumn("_kind", F.lit(0)).unionByName(
        probes.select(key, "_bucket").distinct().withColumn("_kind", F.lit(1)),
        allowMissingColumns=True,
    )
    w_off = Window.partitionBy(key).orderBy(F.col("_bucket"), F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = marks
    for c in sums:
        offsets = offsets.withColumn(f"_off_{c}", F.coalesce(F.sum(F.col(c)).over(w_off), F.lit(0)))
    offsets = offsets.filter(F.col("_kind") == 1).select(key, "_bucket", *[f"_off_{c}" for c in sums])
    # For data buckets the offset must exclude the bucket itself.
    data_off = totals
    w_data = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    for c in sums:
        data_off = data_off.withColumn(f"_off_{c}", F.coalesce(F.sum(F.col(c)).over(w_data), F.lit(0)))
    data_off = data_off.select(key, "_bucket", *[f"_off_{c}" for c in sums])

    # Running sums inside each bucket.
    w_run = Window.partitionBy(key, "_bucket").orderBy(F.col(ts)).rowsBetween(Window.unboundedPreceding, 0)
    run = pts
    for c in sums:
        run = run.withColumn(f"_run_{c}", F.sum(F.col(c)).over(w_run))
    prefix = run.join(data_off, [key, "_bucket"])
    for c in sums:
        prefix = prefix.withColumn(f"_p_{c}", F.col(f"_off_{c}") + F.col(f"_run_{c}"))

    # Prefix at ts - span: last running sum at or before it in its bucket, plus that bucket's offset.
    inside = run.select(key, "_bucket", F.col(ts).alias("_pos"), *[f"_run_{c}" for c in sums]).withColumn(
        "_kind", F.lit(0)
    ).unionByName(
        probes.select(key, "_bucket", "_t", F.col("_x").alias("_pos")).withColumn("_kind", F.lit(1)),
        allowMissingColumns=True,
    )
    w_at = Window.partitionBy(key, "_bucket").orderBy(F.col("_pos"), F.col("_kind")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    for c in sums:
        inside = inside.withColumn(f"_at_{c}", F.last(f"_run_{c}", ignorenulls=True).over(w_at))
    at = inside.filter(F.col("_kind") == 1).join(offsets, [key, "_bucket"])
    for c in sums:
        at = at.withColumn(f"_q_{c}", F.col(f"_off_{c}") + F.coalesce(F.col(f"_at_{c}"), F.lit(0)))
    at = at.select(key, F.col("_t").alias(ts), *[f"_q_{c}" for c in sums])

    out = prefix.join(at, [key, ts])
    return out.select(key, ts, *[(F.col(f"_p_{c}") - F.col(f"_q_{c}")).alias(c) for c in sums])

