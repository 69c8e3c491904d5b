"""How much households use from day to day: lasting changes, unusual days and comparison with others.

All functions start from ``known_days``: the completed daily energy of days with at least one reading.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterframe.functions.calendar import year_month
from meterframe.operators.usage import MINUTES_PER_HOUR

PERIODS = "meter_id long, first_date date, last_date date, n_days long, mean_kwh double"
# Parts that the values of one group are split into when they are ranked.
RANK_PARTS = 256


def known_days(daily: DataFrame) -> DataFrame:
    """(meter_id, date, kwh) of completed days that have a total and at least one measured minute."""
    usable = (F.col("n_missing") < 24 * MINUTES_PER_HOUR) & F.col("total_kwh").isNotNull()
    return daily.where(usable).select("meter_id", "date", F.col("total_kwh").alias("kwh"))


def ranked(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Adds n (rows of the group), place (1 to n by value) and rank (the same for equal values).

    Groups may hold any number of rows. Approximate quantiles split each into parts that different
    tasks sort; the exact sizes of the parts before a row's own give its place. Keys are never NULL.
    """
    cuts = F.percentile_approx(value, [k / RANK_PARTS for k in range(1, RANK_PARTS)], 10_000).alias("cuts")
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), cuts)
    part = F.size(F.filter("cuts", lambda cut: cut < F.col(value)))
    placed = df.join(groups, list(keys)).withColumn("part", part).drop("cuts")
    parts = placed.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy(*keys, "part", "before").orderBy(value)
    ranks = {"place": F.col("before") + F.row_number().over(own), "rank": F.col("before") + F.rank().over(own)}
    return placed.join(parts, [*keys, "part"]).withColumns(ranks).drop("part", "before")


def medians(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of each group; of an even number of values, the mean of the middle two."""
    middle = F.col("place").isin(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    return ranked(df.select(*keys, value), keys, value).where(middle).groupBy(*keys).agg(F.avg(value).alias(name))


def day_ratios(days: DataFrame) -> DataFrame:
    """Adds level, the meter's median day, and ratio, the day's share of it; meters without use drop."""
    level = F.median("kwh").over(Window.partitionBy("meter_id"))
    return days.withColumn("level", level).where("level > 0").withColumn("ratio", F.col("kwh") / F.col("level"))


def unusual_days(ratios: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compares each day with the meter's level, the usual month and the usual weekday.

    ``ratios`` comes from ``day_ratios`` and is read several times, so callers store it. Level, effects
    and spread are medians, so a few extreme days don't shift what counts as usual.
    """
    dated = ratios.withColumns({"month": F.month("date"), "weekday": F.dayofweek("date")})
    by_month = dated.join(medians(dated, ["month"], "ratio", "in_month"), "month")
    rest = by_month.withColumn("rest", F.col("ratio") - F.col("in_month"))
    effects = rest.join(medians(rest, ["weekday"], "rest", "on_weekday"), "weekday")
    expected = F.col("level") * (F.col("in_month") + F.col("on_weekday"))
    compared = effects.withColumn("expected_kwh", expected).withColumn("residual", F.round(F.col("kwh") - F.col("expected_kwh"), 6))
    spread = F.median(F.abs("residual")).over(Window.partitionBy("meter_id"))
    return compared.withColumn("spread", spread).select(
        "meter_id",
        "date",
        "kwh",
        "expected_kwh",
        "residual",
        F.when(F.col("spread") > 0, F.col("residual") / F.col("spread")).alias("score"),
        (F.abs("residual") > threshold * F.col("spread")).alias("is_unusual"),
    )


def cut_periods(values: np.ndarray, min_days: int) -> np.ndarray:
    """First positions of the periods into which a series is cut at the least cost.

    The cost is the squared distance from each period's mean plus a penalty for each period, which grows
    with how much successive days differ anyway. The best cut up to a day extends the best cut up to the
    start of its last period. Equal costs (up to rounding) are settled by fewer periods.
    """
    n = len(values)
    if n < 2 * min_days:
        return np.zeros(1, dtype=np.int64)
    penalty = np.log(n) * np.sum(np.diff(values) ** 2) / (n - 1)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    rounding = 1e-12 * float(np.sum(values**2))
    cost, periods, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    cost[0] = 0.0
    for end in range(min_days, n + 1):
        start = np.arange(end - min_days + 1)
        within = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = cost[start] + within + penalty
        near = np.flatnonzero(total <= total.min() + rounding)
        best = near[np.argmin(periods[near])]
        cost[end], periods[end], before[end] = total[best], periods[best] + 1, best
    starts, end = [], n
    while end > 0:
        end = before[end]
        starts.append(end)
    return np.array(starts[::-1])


def change_points(days: DataFrame, min_days: int = 7) -> DataFrame:
    """Periods of a steady level of use per meter, each of at least ``min_days`` known days.

    A meter has one row per day, so its whole series fits into one task.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        kwh, dates = series["kwh"].to_numpy(), series["date"].to_numpy()
        starts = cut_periods(kwh, min_days)
        ends = np.append(starts[1:], len(kwh))
        means = [kwh[a:b].mean() for a, b in zip(starts, ends)]
        found = {"meter_id": series["meter_id"].iloc[0], "first_date": dates[starts], "last_date": dates[ends - 1]}
        return pd.DataFrame(found | {"n_days": ends - starts, "mean_kwh": means})

    return days.groupBy("meter_id").applyInPandas(cut, PERIODS)


def household_months(days: DataFrame, meters: DataFrame) -> DataFrame:
    """Mean daily energy per household and month, with the household's greatest number of occupants."""
    registry = meters.select("meter_id", "household_code")
    people = meters.groupBy("household_code").agg(F.max("occupants").alias("occupants"))
    daily = days.join(registry, "meter_id").groupBy("household_code", "date").agg(F.sum("kwh").alias("kwh"))
    months = year_month("date")
    mean = F.round(F.avg("kwh"), 6).alias("avg_daily_kwh")
    monthly = daily.groupBy("household_code", months["yr"].alias("yr"), months["mo"].alias("mo")).agg(mean)
    return monthly.join(people, "household_code")


def household_comparison(monthly: DataFrame) -> DataFrame:
    """Adds size, median and rank among the households with as many occupants in the same month.

    ``monthly`` comes from ``household_months`` and is read several times, so callers store it. Households
    of unknown size are compared with each other.
    """
    group = ["yr", "mo", "people"]
    rows = ranked(monthly.withColumn("people", F.coalesce("occupants", F.lit(-1))), group, "avg_daily_kwh")
    middle = medians(monthly.withColumn("people", F.coalesce("occupants", F.lit(-1))), group, "avg_daily_kwh", "median_kwh")
    return rows.join(middle, group).select(
        "household_code", "yr", "mo", "occupants", "avg_daily_kwh", F.col("n").alias("n_households"), "median_kwh", F.col("rank").cast("int").alias("rank")
    )
