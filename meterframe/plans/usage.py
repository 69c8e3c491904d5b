"""Jobs on what households use and pay, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterframe.operators import profiles, usage
from meterframe.operators.quality import dedupe_readings
from meterframe.plans.common import load_clean, load_meters, stored, table_path, with_clean
from meterframe.schema import ZONES
from meterframe.sources.clean_table import latest_by_meter, write_readings
from meterframe.sources.paths import scratch_path


def meter_tariff_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy cost per meter and month under the meter's tariff, re-sent readings charged once."""
    hourly = stored(usage.hourly_energy(dedupe_readings(load_clean(spark, tables_dir))), "hourly_energy")
    prices = spark.read.parquet(table_path(tables_dir, "tariff_prices"))
    return usage.tariff_cost(hourly, load_meters(spark, tables_dir), prices)


def complete_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy per meter with missing minutes filled by the meter's typical power."""
    return usage.complete_daily_energy(stored(usage.hourly_minutes(load_clean(spark, tables_dir)), "hourly_minutes"))


def appliance_runs(spark: SparkSession, tables_dir: str, min_wh: float = 0.0) -> DataFrame:
    """Periods of uninterrupted use on each sub-metered circuit."""
    return usage.appliance_runs(latest_by_meter(load_clean(spark, tables_dir)), min_wh)


def contracted_power_excess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters and months with more apparent power than contracted."""
    return usage.contracted_power_excess(load_clean(spark, tables_dir), load_meters(spark, tables_dir))


def load_profile_job(clean: DataFrame, clusters_path: str, k: int = 4) -> DataFrame:
    """Writes each cluster's size and 24-hour centre to ``clusters_path`` and returns the members."""
    members, clusters = profiles.cluster_profiles(stored(profiles.load_profiles(clean), "load_profiles"), k)
    write_readings(clusters, clusters_path)
    return members


def load_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Groups meters by the shape of their daily load curve."""
    return load_profile_job(load_clean(spark, tables_dir), scratch_path(spark, "load_clusters"), k)


METER_TARIFF_COST_SQL = with_clean(
    """, once AS (
  SELECT DISTINCT meter_id, date, time_text, datetime, global_active_power, global_reactive_power, voltage,
         global_intensity, sub_metering_1, sub_metering_2, sub_metering_3 FROM clean
), charged AS (
  SELECT row_number() OVER () AS id, meter_id, date, hour(datetime) AS h, global_active_power / 60 AS e, tariff
  FROM once JOIN meters USING (meter_id)
), slots AS (SELECT DISTINCT tariff, date, h FROM charged), priced AS (
  SELECT s.tariff, s.date, s.h, arg_max(price_per_kwh, (valid_from, price_id)) AS price
  FROM slots s JOIN tariff_prices p ON s.tariff = p.tariff AND from_hour <= h AND h < to_hour
    AND valid_from <= date AND (valid_to IS NULL OR date <= valid_to) GROUP BY ALL
)
SELECT meter_id, CAST(year(date) AS INT) AS yr, CAST(month(date) AS INT) AS mo, tariff, sum(e) AS kwh,
       sum(e * price) AS cost, coalesce(sum(e) FILTER (WHERE price IS NULL), 0) AS unpriced_kwh
FROM charged LEFT JOIN priced USING (tariff, date, h) GROUP BY ALL
"""
)
COMPLETE_DAILY_ENERGY_SQL = with_clean(
    """, minutes AS (
  SELECT meter_id, date_trunc('minute', datetime) AS t, avg(global_active_power) AS kw
  FROM clean WHERE datetime IS NOT NULL GROUP BY ALL
), typical AS (SELECT meter_id, hour(t) AS h, avg(kw) AS typical FROM minutes GROUP BY ALL), spans AS (
  SELECT meter_id, min(t)::DATE AS lo, max(t)::DATE AS hi FROM minutes GROUP BY ALL
), every AS (
  SELECT meter_id, unnest(generate_series(lo::TIMESTAMP, hi + INTERVAL '23:59:00', INTERVAL 1 MINUTE)) AS t FROM spans
), filled AS (
  SELECT meter_id, t::DATE AS date, kw, typical FROM every LEFT JOIN minutes USING (meter_id, t)
  LEFT JOIN typical ON every.meter_id = typical.meter_id AND hour(every.t) = typical.h
), days AS (
  SELECT meter_id, date, coalesce(sum(kw), 0) / 60 AS measured_kwh, CAST(count(*) - count(kw) AS INT) AS n_missing,
         CASE WHEN count(coalesce(kw, typical)) = 1440
              THEN coalesce(sum(typical) FILTER (WHERE kw IS NULL), 0) / 60 END AS estimated_kwh
  FROM filled GROUP BY ALL
)
SELECT *, measured_kwh + estimated_kwh AS total_kwh FROM days
"""
)
APPLIANCE_RUNS_SQL = with_clean(
    """, latest AS (
  SELECT * FROM clean WHERE datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY meter_id, datetime ORDER BY received_at DESC, batch_id DESC,
    global_active_power DESC NULLS LAST, global_reactive_power DESC NULLS LAST, voltage DESC NULLS LAST,
    global_intensity DESC NULLS LAST, sub_metering_1 DESC NULLS LAST, sub_metering_2 DESC NULLS LAST,
    sub_metering_3 DESC NULLS LAST) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY datetime) AS n,
         datetime - lag(datetime) OVER (PARTITION BY meter_id ORDER BY datetime) > INTERVAL 60 SECOND AS far FROM latest
), grouped AS (SELECT *, sum(coalesce(far, false)::INT) OVER (PARTITION BY meter_id ORDER BY datetime) AS stretch FROM numbered), used AS (
"""
    + " UNION ALL ".join(f"SELECT meter_id, '{z}' AS zone, datetime, n, stretch, {c} AS wh FROM grouped WHERE {c} > 0" for z, c in ZONES)
    + """
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY meter_id, zone ORDER BY n) AS island FROM used
)
SELECT meter_id, zone, min(datetime) AS started_at, max(datetime) AS ended_at, count(*) AS n_readings,
       sum(wh) AS energy_wh, max(wh) AS peak_wh
FROM runs GROUP BY meter_id, zone, stretch, island
"""
)
CONTRACTED_POWER_EXCESS_SQL = with_clean(
    """, drawn AS (
  SELECT meter_id, date, datetime, contracted_kva,
         round(sqrt(global_active_power ^ 2 + global_reactive_power ^ 2), 6) AS kva
  FROM clean JOIN meters USING (meter_id) WHERE datetime IS NOT NULL
)
SELECT meter_id, CAST(year(date) AS INT) AS yr, CAST(month(date) AS INT) AS mo, contracted_kva,
       count(DISTINCT datetime) AS n_minutes, max(kva) AS max_kva, arg_min(datetime, (-kva, datetime)) AS peak_at
FROM drawn WHERE kva > contracted_kva GROUP BY ALL
"""
)
