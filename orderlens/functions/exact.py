"""Exact decimal measures.

Every mean, rate and growth figure is a quotient of two exact sums, rounded
once, half away from zero. Spark's decimal division keeps only six places
before any later rounding, and ``avg`` of integers is a double, so
``round(avg(x), 2)`` can be off by a cent. ``rounded_ratio`` instead scales
numerator and denominator to integers and divides them exactly:

    round(n / d, k) = sign * ((2 * 10^k * |n| + |d|) div (2 * |d|)) / 10^k

The integer division is written with ``%`` so it stays in decimal(38, 0)
arithmetic and cannot overflow a 64-bit long at large totals.

``sql_rounded_ratio`` renders the same formula as DuckDB SQL, for the
reference queries the tests compare against.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _whole_units(c: Column, scale: int) -> Column:
    """The value times 10^scale as an exact integer decimal."""
    return (c.cast(f"decimal(38,{scale})") * F.lit(10**scale)).cast(_WHOLE)


def rounded_ratio(num: Column, den: Column, places: int = 2, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``, computed exactly.

    Both inputs may be integers or decimals with at most ``scale`` places.
    The result is decimal(38, places); it is null when ``den`` is null or 0,
    or when ``num`` is null.
    """
    n = _whole_units(num, scale)
    d = _whole_units(den, scale)
    abs_d = F.abs(d)
    top = F.abs(n) * F.lit(2 * 10**places).cast(_WHOLE) + abs_d
    bottom = abs_d * F.lit(2).cast(_WHOLE)
    quotient = ((top - top % bottom) / bottom).cast(_WHOLE)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    step = F.lit(Decimal(1).scaleb(-places)) if places > 0 else F.lit(1).cast(_WHOLE)
    value = (signed * step).cast(f"decimal(38,{places})")
    return F.when(d != 0, value)


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole, exact, rounded once."""
    return rounded_ratio(part * F.lit(100), whole, places)


def mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean from an exact sum and a count of the summed values."""
    return rounded_ratio(total, count, places)


def growth(current: Column, previous: Column, places: int = 2) -> Column:
    """100 x (current - previous) / previous; null when previous is 0 or null."""
    return rounded_ratio((current - previous) * F.lit(100), previous, places)


def round_money(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero (``round`` on decimals is exact)."""
    return F.round(c, places).cast(f"decimal(38,{places})")


def count_where(condition: Column) -> Column:
    """Rows where the condition is true; 0 rather than null on empty input."""
    return F.count(F.when(condition, F.lit(1)))


def sql_rounded_ratio(num: str, den: str, places: int = 2, scale: int = 2) -> str:
    """DuckDB SQL for ``rounded_ratio``."""
    n = f"CAST(CAST(({num}) AS DECIMAL(38,{scale})) * {10**scale} AS HUGEINT)"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,{scale})) * {10**scale} AS HUGEINT)"
    q = f"((2 * {10**places} * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -{q} ELSE {q} END)"
    step = "1" if places == 0 else f"CAST(0.{'0' * (places - 1)}1 AS DECIMAL(18,{places}))"
    return (
        f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) * {step} "
        f"AS DECIMAL(38,{places})) END)"
    )


def sql_percent(part: str, whole: str, places: int = 2) -> str:
    return sql_rounded_ratio(f"({part}) * 100", whole, places)


def sql_growth(current: str, previous: str, places: int = 2) -> str:
    return sql_rounded_ratio(f"(({current}) - ({previous})) * 100", previous, places)
