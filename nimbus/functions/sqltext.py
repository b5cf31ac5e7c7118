"""SQL text fragments for the DuckDB statements that state what queries return.

DuckDB's ``avg`` of a decimal is a double, which rounds some means
differently from the exact value; these fragments round in integers.
"""

from __future__ import annotations

from decimal import Decimal

STAGING_SQL = (
    "SELECT * EXCLUDE (raw_payload), "
    "CASE WHEN lower(weather_main) IN ('rain', 'drizzle', 'thunderstorm') THEN 1 ELSE 0 END AS rain_flag "
    "FROM weather_api WHERE city_name IS NOT NULL"
)


def units(x: str) -> str:
    """``x`` as an exact count of micro-units."""
    return f"(({x})::DECIMAL(38,6) * 1000000)::HUGEINT"


def ratio_sql(s: str, n: str, places: int = 2, half_even: bool = False) -> str:
    """Round ``s / n`` where ``s`` is in micro-units, as DECIMAL(18, places)."""
    d = f"(({n})::HUGEINT * {10 ** (6 - places)})"
    step = Decimal(1).scaleb(-places)
    if half_even:
        q0 = f"(abs({s}) // {d})"
        r = f"(abs({s}) - {q0} * {d})"
        q = (
            f"(CASE WHEN 2 * {r} > {d} THEN {q0} + 1 "
            f"WHEN 2 * {r} = {d} AND {q0} % 2 = 1 THEN {q0} + 1 ELSE {q0} END)"
        )
    else:
        q = f"((2 * abs({s}) + {d}) // (2 * {d}))"
    signed = f"(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END)"
    return f"(CASE WHEN ({n}) > 0 THEN ({signed}::DECIMAL(38,0) * {step}) END)::DECIMAL(18,{places})"


def mean_sql(x: str, places: int = 2, half_even: bool = False) -> str:
    """Exact mean of non-NULL ``x``, rounded to ``places`` (aggregate)."""
    return ratio_sql(f"sum({units(x)})", f"count({x})", places, half_even)


def r2_sql(x: str) -> str:
    """Round a decimal half away from zero to two places."""
    return f"round(({x})::DECIMAL(18,6), 2)::DECIMAL(18,2)"
