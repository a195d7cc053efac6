"""Exact decimal arithmetic, rounded half away from zero.

Durations, means and shares are exact decimals. Rounding is done on integers (microseconds,
hundredths, counts) with integral division, so it is exact for any data size and stays inside
whole-stage code generation; doubles and ``round(avg(x))`` would get the last digit wrong.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000


def int_div(num: Column, den: Column) -> Column:
    """Integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", num, den)


def rounded_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero, for integral ``num`` and ``den``.

    NULL when either side is NULL or ``den`` is not positive.
    """
    magnitude = int_div(F.abs(num) * F.lit(2) + den, den * F.lit(2))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed)


def units_to_decimal(units: Column, scale: int, precision: int) -> Column:
    """An integral count of ``10**-scale`` units as ``decimal(precision, scale)``; NULL on overflow."""
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.cast("decimal(38,0)") * step).try_cast(f"decimal({precision},{scale})")


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column, scale: int = 2, precision: int = 10) -> Column:
    """Minutes from ``start`` to ``end`` rounded half away from zero to ``scale`` places."""
    per_unit = MICROS_PER_MINUTE // 10**scale
    return units_to_decimal(
        rounded_quotient(micros_between(start, end), F.lit(per_unit).cast("long")), scale, precision
    )


def seconds_between(start: Column, end: Column, scale: int = 3, precision: int = 18) -> Column:
    """Seconds from ``start`` to ``end`` rounded half away from zero to ``scale`` places."""
    per_unit = MICROS_PER_SECOND // 10**scale
    return units_to_decimal(
        rounded_quotient(micros_between(start, end), F.lit(per_unit).cast("long")), scale, precision
    )


def exact_mean(col: Column, scale: int = 2, precision: int = 12) -> Column:
    """Aggregate: mean of non-NULL decimal values with ``scale`` places, rounded to ``scale`` places.

    Sums the values as integral units in ``decimal(38,0)``, so no intermediate rounding happens.
    NULL when there are no values.
    """
    units = F.sum((col * F.lit(10**scale)).cast("decimal(38,0)"))
    return units_to_decimal(rounded_quotient(units, F.count(col)), scale, precision)


def exact_percentage(part: Column, whole: Column, scale: int = 2, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0 or NULL."""
    units = part.cast("decimal(38,0)") * F.lit(10 ** (scale + 2))
    return units_to_decimal(rounded_quotient(units, whole.cast("decimal(38,0)")), scale, precision)


def mean_minutes_of_micros(total_micros: Column, count: Column, scale: int = 2, precision: int = 14) -> Column:
    """Mean of microsecond spans (given their sum and count) in minutes, rounded to ``scale`` places."""
    per_unit = MICROS_PER_MINUTE // 10**scale
    den = count.cast("decimal(38,0)") * F.lit(per_unit)
    return units_to_decimal(rounded_quotient(total_micros.cast("decimal(38,0)"), den), scale, precision)


def mean_seconds_of_micros(total_micros: Column, count: Column, scale: int = 3, precision: int = 18) -> Column:
    """Mean of microsecond spans (given their sum and count) in seconds, rounded to ``scale`` places."""
    per_unit = MICROS_PER_SECOND // 10**scale
    den = count.cast("decimal(38,0)") * F.lit(per_unit)
    return units_to_decimal(rounded_quotient(total_micros.cast("decimal(38,0)"), den), scale, precision)
