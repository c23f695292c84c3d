"""Small numeric expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_tenth(c) -> Column:
    """Round to one decimal, ties to even, as ``rint(x * 10) / 10``.

    ``+ 0.0`` turns a negative zero into zero.
    """
    return F.rint(_col(c) * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)


def tenths(c) -> Column:
    """A value rounded to one decimal as an exact count of tenths."""
    return F.rint(_col(c) * F.lit(10.0)).cast("bigint")


def clamp_percent(c) -> Column:
    """Limit to [0, 100]; NULL stays NULL (``least``/``greatest`` alone skip NULL)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), c))
    )


def ratio(num, den) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_week(ts) -> Column:
    """Monday of a timestamp's week in UTC, whatever the session time zone."""
    day = utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def hours_between(later, earlier) -> Column:
    """Elapsed hours from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def fixed_text(c, decimals: int = 1) -> Column:
    """A number as fixed-point text without grouping commas, half-even like Python's format."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern))


def percent_text(c, decimals: int = 2) -> Column:
    """A rate as percent text, such as ``15.00%``."""
    return F.concat(fixed_text(_col(c) * F.lit(100.0), decimals), F.lit("%"))
