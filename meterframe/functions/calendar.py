"""Calendar positions of dates and timestamps used by the rollups and the trend model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_bucket(ts: str | Column) -> Column:
    """Calendar day of a timestamp (a no-op on a date)."""
    return F.to_date(_col(ts))


def year_month(date: str | Column) -> dict[str, Column]:
    """Calendar year ``yr`` and month ``mo`` of a date, as int columns."""
    return {"yr": F.year(_col(date)), "mo": F.month(_col(date))}


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(_col(ts))


def day_of_year(date: str | Column) -> Column:
    """Day of year 1-366 as a double, the form the trend model uses."""
    return F.dayofyear(_col(date)).cast("double")


def day_of_week_sunday0(date: str | Column) -> Column:
    """Weekday with 0 = Sunday .. 6 = Saturday (the trend model's indicator numbering)."""
    return F.dayofweek(_col(date)) - 1


def weekday_monday0(date: str | Column) -> Column:
    """Weekday with 0 = Monday .. 6 = Sunday (the weekday report's numbering)."""
    return F.weekday(_col(date))


def epoch_day(date: str | Column) -> Column:
    """Whole days from 1970-01-01 to the date, as a long."""
    return F.unix_date(_col(date)).cast("long")


def annual_harmonics(doy: str | Column, period: float = 365.0) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*doy/period``; the period stays 365 in leap years."""
    angle = F.lit(2.0 * math.pi) * _col(doy) / F.lit(period)
    return F.sin(angle), F.cos(angle)


def weekday_flags(dow: str | Column, prefix: str = "dow_") -> dict[str, Column]:
    """Seven 0.0/1.0 indicator columns ``dow_0`` .. ``dow_6`` of a Sunday-based weekday."""
    d = _col(dow)
    return {f"{prefix}{i}": (d == F.lit(i)).cast("double") for i in range(7)}
