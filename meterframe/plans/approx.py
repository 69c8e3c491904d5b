"""Approximate statistics jobs (sketches, sampling) over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterframe.operators import approx, rollups
from meterframe.operators.cleaning import clean_readings
from meterframe.plans.common import load_clean, load_raw, table_path
from meterframe.sources.raw import typed_raw


def approx_daily_energy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, approximate median, 90th and 99th percentile of meter-day kWh."""
    return approx.approx_daily_energy_quantiles(rollups.daily_energy(load_clean(spark, tables_dir), ("meter_id",)))


def approx_hourly_power_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day, approximate median and 95th percentile of minute active power."""
    return approx.approx_hourly_power_quantiles(load_clean(spark, tables_dir))


def approx_meter_count_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct meters reporting each day."""
    return approx.approx_meter_count_per_day(load_clean(spark, tables_dir))


def approx_top_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters sending at least 1 % of all raw rows, from one sketch pass."""
    return approx.approx_top_meters(load_raw(spark, tables_dir))


def sampled_variability(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Mean, variance and CV of each measure from a 1 % sample of the clean readings."""
    stored = spark.read.parquet(table_path(tables_dir, "raw_readings"))
    return approx.sampled_variability(clean_readings(typed_raw(approx.sample_rows(stored, fraction, seed))))


def collector_delivery_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector, approximate median and 95th percentile of reading-to-arrival delay."""
    return approx.collector_delivery_delay(load_clean(spark, tables_dir))
