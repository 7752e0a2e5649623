"""Measures shared by the utilization reports.

Counts of airborne and on-ground observations treat a null ground flag as
neither; percentages and means are computed in decimal arithmetic and rounded
half away from zero, so the result does not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used for exact sums of double measures before rounding.
_EXACT = "decimal(38,10)"


def airborne(col: str = "on_ground") -> Column:
    """Count of rows whose ground flag is false."""
    return F.count_if(F.col(col) == F.lit(False))


def grounded(col: str = "on_ground") -> Column:
    """Count of rows whose ground flag is true."""
    return F.count_if(F.col(col) == F.lit(True))


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor of ``num / den`` for non-negative whole decimals."""
    return (num - F.pmod(num, den)) / den


def _tenths(tenths: Column, scale: str) -> Column:
    """A whole number of tenths as a one-decimal value."""
    return (tenths.cast("decimal(38,0)") / F.lit(10)).cast(scale)


def percent(part: Column | str, whole: Column | str, scale: str = "decimal(5,1)") -> Column:
    """``100 * part / whole`` rounded half away from zero; null when whole is 0.

    Rounded in whole-number arithmetic, ``floor((2000 * part + whole) /
    (2 * whole))`` tenths, so no intermediate rounding can move a value
    that lies just below a tie, however many rows are counted.
    """
    part = (F.col(part) if isinstance(part, str) else part).cast("decimal(38,0)")
    whole = (F.col(whole) if isinstance(whole, str) else whole).cast("decimal(38,0)")
    tenths = _floor_div(F.lit(2000) * part + whole, F.lit(2) * whole)
    return F.when(whole > 0, _tenths(tenths, scale))


def exact(col: str) -> Column:
    """A double measure as an exact decimal, for order-independent sums."""
    return F.col(col).try_cast(_EXACT)


def mean_from_sum(total: Column, count: Column, scale: str = "decimal(10,1)") -> Column:
    """``total / count`` rounded half away from zero, for a decimal(38,10) total.

    The total is taken in units of 1e-10 and rounded in whole-number
    arithmetic; null when ``count`` is 0.
    """
    units = (total * F.lit(10_000_000_000)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    size = _floor_div(F.lit(2) * F.abs(units) + F.lit(1_000_000_000) * n, F.lit(2_000_000_000) * n)
    tenths = F.when(units < 0, -size).otherwise(size)
    return F.when(count > 0, _tenths(tenths, scale))


def rounded_mean(col: str, scale: str = "decimal(10,1)") -> Column:
    """Mean of the non-null values, rounded half away from zero."""
    return mean_from_sum(F.sum(exact(col)), F.count(col), scale)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def short_label(ts: Column | str) -> Column:
    """``dd/MM HH:mm`` label of a timestamp (in the session's UTC zone)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "dd/MM HH:mm")
