"""Exact decimal rounding of values and of means.

Spark's ``avg`` of a decimal keeps only four extra places, so rounding its
result again to two places can round twice. Means here are computed from an
exact sum of scaled integers and a count, and rounded in integer arithmetic,
so they are exact for any number of rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbus.schema import ROUNDED

# Inputs are carried at six decimal places (micro-units).
INPUT_SCALE = 6

_WIDE_INT = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round a decimal (or integer) half away from zero to ``places`` decimals."""
    return F.round(_col(c).cast("decimal(18,6)"), places).cast(f"decimal(18,{places})")


def r2(c: str | Column) -> Column:
    """Round half away from zero to two places, as ``decimal(18,2)``."""
    return round_half_up(c, 2).cast(ROUNDED)


def scaled_units(c: str | Column, scale: int = INPUT_SCALE) -> Column:
    """The value as an exact integer count of ``10**-scale`` units."""
    return (_col(c).cast("decimal(18,6)") * F.lit(10**scale)).cast(_WIDE_INT)


def _floor_div(a: Column, b: Column) -> Column:
    # Exact integer division of non-negative decimals: subtracting the
    # remainder first makes the quotient an exact integer.
    return ((a - F.pmod(a, b)) / b).cast(_WIDE_INT)


def round_ratio(
    units_sum: Column,
    count: Column,
    places: int = 2,
    half_even: bool = False,
    scale: int = INPUT_SCALE,
) -> Column:
    """Round ``units_sum / count`` (units of ``10**-scale``) to ``places``.

    NULL when ``count`` is zero or NULL. Ties go away from zero, or to the
    even neighbour with ``half_even``.
    """
    s = units_sum.cast(_WIDE_INT)
    d = (count.cast(_WIDE_INT) * F.lit(10 ** (scale - places))).cast(_WIDE_INT)
    a = F.abs(s)
    if half_even:
        q0 = _floor_div(a, d)
        r = a - q0 * d
        q = (
            F.when(r * 2 > d, q0 + 1)
            .when((r * 2 == d) & (F.pmod(q0, F.lit(2)) == 1), q0 + 1)
            .otherwise(q0)
        )
    else:
        q = _floor_div(a * 2 + d, d * 2)
    signed = F.when(s < 0, -q).otherwise(q).cast(_WIDE_INT)
    value = (signed * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(18,{places})")
    return F.when(count > 0, value)


def exact_avg(c: str | Column, places: int = 2, half_even: bool = False) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded to ``places``."""
    v = _col(c)
    return round_ratio(F.sum(scaled_units(v)), F.count(v), places, half_even)


def avg2(c: str | Column) -> Column:
    """Aggregate: exact mean rounded half away from zero, as ``decimal(18,2)``."""
    return exact_avg(c, 2).cast(ROUNDED)
