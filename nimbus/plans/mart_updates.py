"""Stored marts brought up to date with newly landed observations.

Only what new rows affect is computed and written again:

* marts by city and day, and rankings of cities, follow from stored totals per
  city and day, to which the totals of the new rows are added;
* marts of single observations get the new rows appended;
* changes and moving averages are computed again on the days whose rows have a
  new one close before them;
* a city's latest row is looked up again if its newest day got rows;
* outliers are searched again in the cities with new rows, as their mean moved.

Every table is stored in versions (see ``nimbus.sources.versions``) that note
the last batch they cover. Accepted lines are kept with their batch, so a run
that stopped is finished by the next one, and lines that come again are known.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nimbus.functions.timeutil import utc_date
from nimbus.operators import marts, staging
from nimbus.operators.joins import broadcast_if_small
from nimbus.plans.incremental import ACCEPTED, accept_lines, in_months
from nimbus.plans.refresh import mart_frames
from nimbus.schema import RAW_COLUMNS
from nimbus.sources.versions import PART, current_version, publish, read_version
from nimbus.sources.workspace import shared_dir

DAY = ["city_name", "weather_date"]
TOTALS = "city_day_totals"
#: Rows before an observation that its moving average reads.
WINDOW_ROWS = 6
WHOLE = "all"
#: The time by whose month a mart is cut into parts; marts with one row per city are one part.
MONTH_OF = {
    TOTALS: "weather_date",
    "weather_daily_summary": "weather_date",
    "extreme_days": "weather_date",
    "weather_type_day": "weather_date",
    "days_extreme_heat": "api_timestamp",
    "climate_comfort_index": "api_timestamp",
    "daily_temperature_variation": "api_timestamp",
    "temperature_trend": "api_timestamp",
    "anomaly_detection_temp_cities": "api_timestamp",
}
APPENDED = {"days_extreme_heat": marts.days_extreme_heat, "climate_comfort_index": marts.climate_comfort_index}
FROM_TOTALS = {
    "weather_daily_summary": marts.daily_summary_from_totals,
    "extreme_days": marts.extreme_days_from_totals,
    "weather_type_day": marts.weather_type_from_totals,
    "ranking_hot_cities": marts.ranking_hot_cities_from_totals,
    "windiest_cities": marts.windiest_cities_from_totals,
}
FROM_WINDOWS = {"daily_temperature_variation": marts.variation_from_row_windows, "temperature_trend": marts.trend_from_row_windows}

REPORT_SCHEMA = T.StructType([T.StructField("mart", T.StringType(), False), *[T.StructField(name, T.LongType(), False) for name in ("rows_kept", "rows_added", "rows_removed")]])


def _in_parts(name: str, rows: DataFrame) -> DataFrame:
    if name not in MONTH_OF:
        return rows.withColumn(PART, F.lit(WHOLE))
    return in_months(rows, MONTH_OF[name])


def _semi(rows: DataFrame, keys: DataFrame, columns: dict[str, Column], how: str = "left_semi") -> DataFrame:
    """Rows whose values equal a row of keys (two NULLs agree), or with left_anti those whose values don't."""
    keys = broadcast_if_small(keys.select(*[F.col(name).alias(f"_{name}") for name in columns]))
    return rows.join(keys, reduce(and_, [value.eqNullSafe(F.col(f"_{name}")) for name, value in columns.items()]), how)


def _of_days(rows: DataFrame, days: DataFrame, time: str = "api_timestamp", how: str = "left_semi") -> DataFrame:
    return _semi(rows, days, {"city_name": F.col("city_name"), "weather_date": utc_date(time)}, how)


def build_daily_summary(spark: SparkSession, store: str, raw: DataFrame) -> None:
    """Store the daily summary of ``raw`` alone, with the totals that its updates need."""
    shared_dir(spark)
    totals = marts.city_day_totals(staging.stage_observations(raw)).checkpoint()
    publish(spark, f"{store}/{TOTALS}", _in_parts(TOTALS, totals), [])
    publish(spark, f"{store}/weather_daily_summary", _in_parts("weather_daily_summary", marts.daily_summary_from_totals(totals)), [])


def build_marts(spark: SparkSession, store: str, raw: DataFrame, cities: DataFrame) -> None:
    """Store all marts of ``raw`` below the folder ``store``, and the totals that updates need."""
    shared_dir(spark)
    stg = staging.stage_observations(raw)
    latest = marts.weather_latest_by_city(stg)
    for name, rows in {TOTALS: marts.city_day_totals(stg), **mart_frames(stg, latest, cities)}.items():
        publish(spark, f"{store}/{name}", _in_parts(name, rows), [])


def changed_windows(totals: DataFrame, touched: DataFrame, rows: int = WINDOW_ROWS) -> DataFrame:
    """City-days whose rows have one of ``touched`` up to ``rows`` rows before them, and the days these windows read.

    Found from the row counts per day alone. Returns city_name, weather_date
    and ``changed``, false for days that are only read.
    """
    marks = totals.select(*DAY, "n_rows", F.lit(False).alias("hit")).unionByName(touched.select(*DAY, F.lit(0).cast("long").alias("n_rows"), F.lit(True).alias("hit")))
    days = marks.groupBy(*DAY).agg(F.sum("n_rows").alias("n_rows"), F.max("hit").alias("hit"))
    date = F.col("weather_date")
    earlier = Window.partitionBy("city_name").orderBy(date.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("city_name").orderBy(date.desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("start", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0))).withColumn("end", F.col("start") + F.col("n_rows"))
    near = F.coalesce(F.col("start") - F.max(F.when(F.col("hit"), F.col("end"))).over(earlier) < rows, F.lit(False))
    days = days.withColumn("changed", F.col("hit") | near)
    read = F.coalesce(F.min(F.when(F.col("changed"), F.col("start"))).over(later) - F.col("end") < rows, F.lit(False))
    return days.withColumn("read", read).where("changed or read").select(*DAY, "changed")


def _replace(spark: SparkSession, path: str, before: DataFrame, after: DataFrame, batch: int) -> tuple[int, int, int]:
    """Turn the rows ``before`` of a stored table into ``after`` (both with ``part``); returns rows kept, added and removed.

    Repeated rows count singly. Only parts in which rows differ are written.
    """
    stored, columns = current_version(spark, path), after.columns
    count = F.sum("_n").alias("_n")
    both = before.select(*columns, F.lit(-1).alias("_n")).unionByName(after.withColumn("_n", F.lit(1)))
    change = both.groupBy(*columns).agg(count).where("_n <> 0").checkpoint()
    differ = change.groupBy(PART).agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).collect()
    parts = [row[0] for row in differ]
    old = [read_version(spark, stored, [part]).withColumn(PART, F.lit(part)) for part in parts if part in stored.folders]
    rows = reduce(DataFrame.unionByName, [part.select(*columns, F.lit(1).cast("long").alias("_n")) for part in old], change)
    rows = rows.groupBy(*columns).agg(count).where("_n > 0").withColumn("_n", F.explode(F.sequence(F.lit(1), "_n"))).drop("_n")
    publish(spark, path, rows, parts, batch)
    added, removed = (sum(row[i] for row in differ) for i in (1, 2))
    return sum(stored.rows.values()) - removed, added, removed


class _Update:
    """New rows since some batch, with what several marts derive from them."""

    def __init__(self, spark: SparkSession, store: str, history: DataFrame, since: int) -> None:
        self.spark, self.store = spark, store
        accepted = read_version(spark, current_version(spark, f"{store}/{ACCEPTED}"))
        self.new = staging.stage_observations(accepted.where(F.col("batch") > since).select(*RAW_COLUMNS))
        self.stg = staging.stage_observations(history.select(*RAW_COLUMNS).unionByName(accepted.select(*RAW_COLUMNS)))
        self.days = self.new.select("city_name", utc_date("api_timestamp").alias("weather_date")).distinct().checkpoint()
        self._windows: tuple[DataFrame, DataFrame] | None = None

    def totals(self) -> DataFrame:
        return read_version(self.spark, current_version(self.spark, f"{self.store}/{TOTALS}"))

    def staged(self, days: DataFrame) -> DataFrame:
        """All rows of some city-days; the scan skips files outside their dates."""
        first, last, undated = days.agg(F.min("weather_date"), F.date_add(F.max("weather_date"), 1), F.max(F.col("weather_date").isNull())).first()
        time = F.col("api_timestamp")
        within = (time >= F.lit(first).cast("timestamp_ntz")) & (time < F.lit(last).cast("timestamp_ntz"))
        return _of_days(self.stg.where(within | time.isNull() if undated else within), days)

    def windows(self) -> tuple[DataFrame, DataFrame]:
        """Changes and moving averages on the days where they changed, and these days."""
        if self._windows is None:
            days = changed_windows(self.totals(), self.days).checkpoint()
            changed = days.where("changed")
            self._windows = _of_days(marts.temperature_row_windows(self.staged(days)), changed).checkpoint(), changed
        return self._windows


def _updated(name: str, update: _Update, stored: DataFrame, cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of a mart that may change, as they are and as they should be."""
    if name in APPENDED:
        return stored.limit(0), APPENDED[name](update.new)
    if name in FROM_TOTALS and name in MONTH_OF:
        days = _semi(update.totals(), update.days, {column: F.col(column) for column in DAY})
        return _of_days(stored, update.days, "weather_date"), FROM_TOTALS[name](days)
    if name in FROM_TOTALS:
        return stored, FROM_TOTALS[name](update.totals())
    if name in FROM_WINDOWS:
        windows, days = update.windows()
        return _of_days(stored, days), FROM_WINDOWS[name](windows)
    named = {"city_name": F.col("city_name")}
    if name == "weather_latest_by_city":
        newest = F.max_by("weather_date", F.struct(F.col("weather_date").isNull(), "weather_date"))
        days = _semi(update.totals().groupBy("city_name").agg(newest.alias("weather_date")), update.days, {column: F.col(column) for column in DAY}).checkpoint()
        return _semi(stored, days, named), marts.weather_latest_by_city(update.staged(days))
    if name == "anomaly_detection_temp_cities":
        touched = update.days.select("city_name").distinct()
        return _semi(stored, touched, named), marts.anomaly_detection_temp_cities(_semi(update.stg, touched, named))
    latest = current_version(update.spark, f"{update.store}/weather_latest_by_city")
    return stored, marts.cities_at_risk(read_version(update.spark, latest), cities)


def update_marts(spark: SparkSession, store: str, history: DataFrame, landed: DataFrame, cities: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Bring the marts that were stored for ``history``, or some of them, up to date with newly landed lines.

    Returns mart, rows_kept, rows_added and rows_removed of this run. Lines that
    were added before change nothing, and unusable lines are left out. A run
    that stopped is repeated by calling this again with the same lines. The daily
    summary needs only stored totals and the new lines, not the history.
    """
    shared_dir(spark)
    batch = accept_lines(spark, store, history, landed)
    updates: dict[int, _Update] = {}

    def since(covered: int) -> _Update:
        if covered not in updates:
            updates[covered] = _Update(spark, store, history, covered)
        return updates[covered]

    totals = current_version(spark, f"{store}/{TOTALS}")
    if totals.batch < batch:
        added = _in_parts(TOTALS, marts.city_day_totals(since(totals.batch).new)).checkpoint()
        months = [row[0] for row in added.select(PART).distinct().collect()]
        merged = marts.merge_totals(read_version(spark, totals, months).unionByName(added.drop(PART)))
        publish(spark, f"{store}/{TOTALS}", _in_parts(TOTALS, merged), months, batch)

    report = []
    for name in names or marts.MARTS:
        path = f"{store}/{name}"
        version = current_version(spark, path)
        change = (sum(version.rows.values()), 0, 0)
        if version.batch < batch:
            before, after = _updated(name, since(version.batch), read_version(spark, version), cities)
            after = _in_parts(name, after)
            if name in APPENDED:
                after = after.withColumn(PART, F.concat(PART, F.lit(f".{batch}")))
            change = _replace(spark, path, _in_parts(name, before), after, batch)
        report.append((name, *change))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def stored_mart(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A mart as last stored."""
    return read_version(spark, current_version(spark, f"{store}/{name}"))
