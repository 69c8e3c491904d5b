"""Approximate statistics in one pass with bounded memory per group.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), distinct counts use
mergeable HyperLogLog sketches (``hll_sketch_agg``) and heavy hitters use a frequent-items sketch
(``approx_top_k``). All are aggregate functions with partial aggregation, so memory per task is the
sketch size, independent of how many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.operators.rollups import POWER, timed
from meterframe.operators.summary import with_cv
from meterframe.schema import MEASURES

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
# HyperLogLog register exponent: 2^14 registers, about 0.8 % relative error; small sets are exact.
HLL_LG_K = 14


def approx_daily_energy_quantiles(meter_daily: DataFrame) -> DataFrame:
    """Per month: meter-day count and approximate 50th, 90th and 99th percentiles of meter-day kWh."""
    q = F.percentile_approx("kwh", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        meter_daily.where(F.col("kwh").isNotNull())
        .groupBy(F.year("date").alias("yr"), F.month("date").alias("mo"))
        .agg(F.count(F.lit(1)).alias("n_meter_days"), q.alias("q"))
        .select("yr", "mo", "n_meter_days", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_hourly_power_quantiles(clean: DataFrame) -> DataFrame:
    """Per hour of day: count and approximate median and 95th percentile of minute active power."""
    q = F.percentile_approx(POWER, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        timed(clean)
        .where(F.col(POWER).isNotNull())
        .groupBy(F.hour("datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def approx_meter_count_per_day(clean: DataFrame) -> DataFrame:
    """Per date: estimated distinct meters (HyperLogLog) and the exact row count."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg("meter_id", HLL_LG_K))
    return clean.groupBy("date").agg(est.alias("n_meters_est"), F.count(F.lit(1)).alias("n_rows"))


def approx_top_meters(raw: DataFrame, min_share: float = 0.01, max_share_error: float = 0.005) -> DataFrame:
    """Meters sending the most rows, from one pass with a frequent-items sketch.

    Every meter with at least ``min_share`` of all rows is reported and none far below it: the sketch
    tracks 10,000 items (count error well under ``max_share_error`` of the total), returns the
    ``1/max_share_error`` heaviest, and the cut sits between ``min_share - max_share_error/2`` and
    ``min_share``.
    """
    k = int(round(1.0 / max_share_error))
    cut = min_share - max_share_error / 2.0
    summary = raw.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(meter_id, {k}, 10000)").alias("top")
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").cast("long").alias("meter_id"), F.col("t.count").cast("long").alias("n_rows_est"), "n")
        .where(F.col("n_rows_est") >= F.col("n") * F.lit(cut))
        .select("meter_id", "n_rows_est")
    )


def collector_delivery_delay(clean: DataFrame) -> DataFrame:
    """Per forwarding collector: timed rows, approximate median and 95th percentile of the delay in
    whole minutes from reading to arrival, and the exact maximum delay."""
    from meterframe.operators.quality import delay_minutes

    q = F.percentile_approx("delay", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        timed(clean)
        .select("gateway_id", delay_minutes().alias("delay"))
        .groupBy("gateway_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"), F.max("delay").alias("max_delay_minutes"))
        .select(
            "gateway_id",
            "n_rows",
            F.col("q")[0].alias("p50_delay_minutes"),
            F.col("q")[1].alias("p95_delay_minutes"),
            "max_delay_minutes",
        )
    )


def sample_rows(stored: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows of stored files, each taken independently with probability ``fraction``.

    A row's chance comes from the seed, its file's name and its place in the file, so the sample is
    the same however the input is split, and equal rows are still drawn one by one.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    return stored.where(draw < int(fraction * (1 << 32)))


def sampled_variability(sample: DataFrame) -> DataFrame:
    """Mean, variance and CV of each measure over a sample of the clean readings."""
    aggs = []
    for c in MEASURES:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"), F.var_samp(c).alias(f"{c}__var")]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("metric"),
                F.col(f"{c}__n").alias("n_sampled"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__var").alias("variance"),
            )
            for c in MEASURES
        ]
    )
    return with_cv(sample.agg(*aggs).select(F.inline(rows)))
