"""Zone-less UTC time arithmetic.

All times are ``timestamp_ntz`` holding UTC wall-clock values. Every helper
here is independent of the session time zone: converting an NTZ value to a
zoned timestamp would shift it, and across a daylight-saving change would
shift differences too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Epoch microseconds of 10000-01-01: later (or equally early) values are out of range.
_MAX_EPOCH_MICROS = 253_402_300_800_000_000


def epoch_to_utc(seconds: str | Column) -> Column:
    """Epoch seconds (integer or fractional) to a zone-less UTC timestamp.

    NULL stays NULL, and so does a value outside years 1 to 9999, instead of
    failing the job.
    """
    exact = _col(seconds).try_cast("decimal(38,6)")
    exact = F.when(F.abs(exact) <= F.lit(_MAX_EPOCH_MICROS // MICROS_PER_SECOND), exact).cast("decimal(20,6)")
    micros = F.round(exact * F.lit(MICROS_PER_SECOND), 0).try_cast("bigint")
    in_range = F.abs(micros) < F.lit(_MAX_EPOCH_MICROS) - F.lit(1)
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, epoch_ntz()))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp.

    Built from calendar fields, which never pass through the session zone;
    ``timestamp_diff`` on zone-less values can be off by the zone's
    daylight-saving shift when a value falls in a skipped local hour.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), c) * F.lit(MICROS_PER_SECOND)
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("bigint") * F.lit(MICROS_PER_HOUR)
        + F.minute(c).cast("bigint") * F.lit(60 * MICROS_PER_SECOND)
        + seconds.cast("bigint")
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a zone-less UTC timestamp."""
    return F.to_date(_col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, microseconds as fractions."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_SECOND))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours as a double, microseconds included."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def hour_bucket(ts: str | Column) -> Column:
    """Whole hours since the epoch; a fine, evenly filled time bucket."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("bigint")
