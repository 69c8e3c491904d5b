"""Time-bucket rollups of clean readings: per day, month, year-by-month, hour of day and weekday.

All are one ``groupBy`` with partial (map-side) aggregation, so only one row per group and input
partition crosses the shuffle; a meter or collector that sends a third of all rows costs no more
than any other. ``keys`` adds grouping columns (for example ``("meter_id",)``) so the same operator
serves the fleet-wide and the per-meter reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterframe.functions.calendar import day_bucket, hour_of_day, weekday_monday0, year_month
from meterframe.schema import METRICS, Metric

POWER = "global_active_power"


def metric_column(m: Metric) -> Column:
    """Aggregate expression of one metric: a sum divided by its unit divisor, or a mean."""
    if m.agg == "avg":
        expr = F.avg(m.column)
    elif m.divisor == 1.0:
        expr = F.sum(m.column)
    else:
        expr = F.sum(m.column) / F.lit(m.divisor)
    return expr.alias(m.name)


def energy_kwh(alias: str = "kwh") -> Column:
    """Active energy of a group in kWh: the sum of minute-mean kW divided by 60."""
    return (F.sum(POWER) / F.lit(60.0)).alias(alias)


def rollup(
    df: DataFrame,
    buckets: dict[str, Column],
    metrics: Sequence[Metric] = METRICS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Groups by ``keys`` plus named bucket expressions and computes the metric catalogue."""
    return df.groupBy(*keys, *[c.alias(n) for n, c in buckets.items()]).agg(
        *[metric_column(m) for m in metrics]
    )


def timed(clean: DataFrame) -> DataFrame:
    """Clean readings with a usable timestamp; day-of-timestamp and hour reports use only these."""
    return clean.where(F.col("datetime").isNotNull())


def daily_energy(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``kwh`` per ``date`` (rows with a NULL timestamp count); NULL when no power value exists."""
    return clean.groupBy(*keys, "date").agg(energy_kwh("kwh"))


def daily_metrics(clean: DataFrame, keys: Sequence[str] = (), metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """The metric catalogue per day of the reading timestamp; untimed rows are left out."""
    return rollup(timed(clean), {"date": day_bucket("datetime")}, metrics, keys)


def monthly_energy(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``kwh_month`` per calendar month of ``date``; partial months are not scaled."""
    ym = year_month("date")
    return clean.groupBy(*keys, ym["yr"].alias("yr"), ym["mo"].alias("mo")).agg(energy_kwh("kwh_month"))


def weekly_energy(clean: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """kWh per group and week (``week_start`` = the Monday of the ISO week of ``date``) with the
    number of distinct days that have readings; at most seven days per group and week."""
    week_start = F.date_sub(F.col("date"), weekday_monday0("date"))
    return clean.groupBy(*keys, week_start.alias("week_start")).agg(
        energy_kwh("kwh"), F.count_distinct("date").alias("n_days")
    )


def calendar_matrix(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Years as rows and twelve month columns ``m01`` .. ``m12`` of active energy in kWh.

    One aggregation with twelve conditional sums: a month without rows, or with only NULL power,
    sums nothing and stays NULL, exactly as a pivot of the monthly table would.
    """
    mo = F.month("date")
    months = [
        (F.sum(F.when(mo == F.lit(i), F.col(POWER))) / F.lit(60.0)).alias(f"m{i:02d}") for i in range(1, 13)
    ]
    return clean.groupBy(*keys, F.year("date").alias("yr")).agg(*months)


def hourly_profile(clean: DataFrame, keys: Sequence[str] = (), metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """The metric catalogue per hour of day 0-23; energies are totals over all days."""
    return rollup(timed(clean), {"hour": hour_of_day("datetime")}, metrics, keys)


def weekday_profile(clean: DataFrame, keys: Sequence[str] = (), metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """The metric catalogue per weekday of ``date``, 0 = Monday; means are over readings."""
    return rollup(clean, {"weekday": weekday_monday0("date")}, metrics, keys)


def load_factor(clean: DataFrame, keys: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Per group and day of the timestamp: mean and peak minute power and their ratio.

    ``load_factor = mean_kw / peak_kw`` is 1 for a flat draw and small for a peaky one; NULL when
    the day has no power value or its peak is 0.
    """
    return (
        timed(clean)
        .groupBy(*keys, F.to_date("datetime").alias("date"))
        .agg(F.avg(POWER).alias("mean_kw"), F.max(POWER).alias("peak_kw"))
        .withColumn("load_factor", F.try_divide(F.col("mean_kw"), F.col("peak_kw")))
    )
