"""Whole-period statistics and report shapes built on the rollups.

Wide rollups are turned into long ``(metric, value)`` rows with ``unpivot``; per-metric statistics
are aggregations, never driver-side loops. Windows here only ever see already aggregated rows
(at most 24 hours per meter and metric), so no window partition grows with the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterframe.operators.rollups import POWER
from meterframe.schema import MEASURES, METRIC_NAMES, METRICS, OTHER_ZONE, ZONES


def to_long(
    wide: DataFrame, ids: Sequence[str], values: Sequence[str] = METRIC_NAMES, name: str = "metric"
) -> DataFrame:
    """Unpivots value columns into ``(name, value)`` rows."""
    return wide.unpivot(list(ids), list(values), name, "value")


def metric_moments(clean: DataFrame, cols: Sequence[str] = MEASURES, keys: Sequence[str] = ()) -> DataFrame:
    """``(metric, mean, variance)`` of each measure: average and sample variance in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.var_samp(c).alias(f"{c}__var")]
    wide = clean.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("metric"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__var").alias("variance"))
            for c in cols
        ]
    )
    return wide.select(*keys, F.inline(rows))


def with_cv(moments: DataFrame) -> DataFrame:
    """Adds ``cv = sqrt(variance) / mean``; NULL when the mean is 0 or a part is NULL."""
    return moments.withColumn("cv", F.try_divide(F.sqrt("variance"), F.col("mean")))


def metric_variability(clean: DataFrame, cols: Sequence[str] = MEASURES, keys: Sequence[str] = ()) -> DataFrame:
    """``(metric, mean, variance, cv)`` of each minute-level measure."""
    return with_cv(metric_moments(clean, cols, keys))


def zone_totals(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Whole-period kWh of the main meter, each sub-meter and the unmetered remainder.

    Each column is summed over its own non-NULL values first; the remainder is a difference of
    those sums, never clamped, and NULL when any part is NULL.
    """
    sums = clean.groupBy(*keys).agg(
        (F.sum(POWER) / F.lit(60.0)).alias("total_kwh"),
        *[(F.sum(col) / F.lit(1000.0)).alias(f"sub{i}_kwh") for i, (_, col) in enumerate(ZONES, start=1)],
    )
    return sums.withColumn(
        "other_kwh", F.col("total_kwh") - F.col("sub1_kwh") - F.col("sub2_kwh") - F.col("sub3_kwh")
    )



def zone_shares(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Four rows per group, ``(zone, kwh, pct)``, pct being the share of total active energy."""
    totals = zone_totals(clean, keys)
    names = [z for z, _ in ZONES] + [OTHER_ZONE]
    cols = [f"sub{i}_kwh" for i in range(1, len(ZONES) + 1)] + ["other_kwh"]
    rows = F.array(*[F.struct(F.lit(z).alias("zone"), F.col(c).alias("kwh")) for z, c in zip(names, cols)])
    return totals.select(*keys, "total_kwh", F.inline(rows)).select(
        *keys, "zone", "kwh", F.try_divide(F.col("kwh") * F.lit(100.0), F.col("total_kwh")).alias("pct")
    )


def normalize_profile(profile: DataFrame, keys: Sequence[str] = (), bucket: str = "hour") -> DataFrame:
    """``(metric, hour, value, scaled)``: each metric min-max scaled across its hourly values.

    ``scaled`` is NULL when the value is NULL or the metric is constant over the hours.
    """
    long = to_long(profile, [*keys, bucket])
    w = Window.partitionBy(*keys, "metric")
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    return long.select(
        *keys, "metric", bucket, "value", F.try_divide(F.col("value") - lo, hi - lo).alias("scaled")
    )


def peak_day(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(metric, peak_date, peak_value)``: the highest daily value, the earliest day on ties.

    An aggregation of ``min(struct(-value, date))`` per metric instead of a sorted window, so each
    input partition contributes one candidate per metric. NULL values never win.
    """
    long = to_long(daily, [*keys, "date"]).where(F.col("value").isNotNull())
    best = F.min(F.struct((-F.col("value")).alias("neg"), F.col("date").alias("date"), F.col("value").alias("value")))
    return long.groupBy(*keys, "metric").agg(best.alias("b")).select(
        *keys, "metric", F.col("b.date").alias("peak_date"), F.col("b.value").alias("peak_value")
    )


def daily_mean(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(metric, mean)``: unweighted mean of each metric's non-NULL daily values."""
    return to_long(daily, [*keys, "date"]).groupBy(*keys, "metric").agg(F.avg("value").alias("mean"))


def daily_overview(daily: DataFrame) -> DataFrame:
    """``(metric, date, unit, value, mean, is_peak)``: each daily series with its mean and peak day.

    The per-metric mean and peak tables hold one row per metric (seven rows), so they are broadcast.
    """
    units = F.create_map(*[x for m in METRICS for x in (F.lit(m.name), F.lit(m.unit))])
    long = to_long(daily, ["date"])
    stats = daily_mean(daily).join(peak_day(daily), "metric", "left")
    out = long.join(F.broadcast(stats), "metric", "left")
    is_peak = F.coalesce(F.col("date") == F.col("peak_date"), F.lit(False)) & F.col("value").isNotNull()
    return out.select(
        "metric", "date", units[F.col("metric")].alias("unit"), "value", "mean", is_peak.alias("is_peak")
    )
