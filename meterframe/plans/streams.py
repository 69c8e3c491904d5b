"""Streaming jobs run over a tables folder: the raw table is read as a stream of arriving files,
processed to completion (``availableNow``) and the job's result table is returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterframe.plans.common import with_clean
from meterframe.plans.fleet import METER_HOURLY_PROFILE_SQL
from meterframe.plans.quality import DEDUPE_READINGS_SQL, LATE_READINGS_SQL
from meterframe.plans.reports import HOURLY_PROFILE_SQL, ZONE_TOTALS_SQL
from meterframe.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, METRIC_NAMES
from meterframe.sources.paths import scratch_path
from meterframe.streaming import jobs, silence
from meterframe.streaming.sinks import raw_stream, read_upserted

ONCE = {"availableNow": True}


def raw_source(tables_dir: str) -> str:
    """Glob of the raw reading files of a tables folder, as a stream source."""
    return f"{tables_dir.rstrip('/')}/raw_readings*.parquet"


def run(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to finish and raises its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans arriving raw files into the clean table and returns it."""
    out, ckpt = _paths(spark, "stream_clean")
    run(jobs.start_clean_readings(raw_stream(spark, raw_source(tables_dir)), out, ckpt, ONCE))
    return spark.read.schema(CLEAN_SCHEMA).parquet(out).select(*CLEAN_COLUMNS)


def stream_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily kWh kept up to date as readings arrive."""
    out, ckpt = _paths(spark, "stream_daily")
    run(jobs.start_daily_energy(raw_stream(spark, raw_source(tables_dir)), out, ckpt, (), ONCE))
    return read_upserted(spark, out, ["date"], ["kwh"])


def stream_meter_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter daily kWh kept up to date as readings arrive."""
    out, ckpt = _paths(spark, "stream_meter_daily")
    run(jobs.start_daily_energy(raw_stream(spark, raw_source(tables_dir)), out, ckpt, ("meter_id",), ONCE))
    return read_upserted(spark, out, ["meter_id", "date"], ["kwh"])


def stream_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day profile kept up to date as readings arrive."""
    out, ckpt = _paths(spark, "stream_hourly")
    run(jobs.start_hourly_profile(raw_stream(spark, raw_source(tables_dir)), out, ckpt, ONCE))
    return read_upserted(spark, out, ["hour"], list(METRIC_NAMES))


def stream_meter_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-meter hour-of-day profile kept up to date as readings arrive."""
    out, ckpt = _paths(spark, "stream_meter_hourly")
    run(jobs.start_hourly_profile(raw_stream(spark, raw_source(tables_dir)), out, ckpt, ONCE, ("meter_id",)))
    return read_upserted(spark, out, ["meter_id", "hour"], list(METRIC_NAMES))


def stream_zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running whole-period zone energy."""
    out, ckpt = _paths(spark, "stream_zones")
    run(jobs.start_zone_totals(raw_stream(spark, raw_source(tables_dir)), out, ckpt, ONCE))
    return read_upserted(spark, out, [], ["total_kwh", "sub1_kwh", "sub2_kwh", "sub3_kwh", "other_kwh"])


def stream_gateway_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and undated rows per collector and arrival hour."""
    out, ckpt = _paths(spark, "stream_gateways")
    run(jobs.start_gateway_counts(raw_stream(spark, raw_source(tables_dir)), out, ckpt, ONCE))
    return read_upserted(spark, out, ["gateway_id", "window_start"], ["n_rows", "n_undated"])


def stream_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert table of readings received more than a day late."""
    out, ckpt = _paths(spark, "stream_late")
    run(jobs.start_late_readings(raw_stream(spark, raw_source(tables_dir)), out, ckpt, trigger=ONCE))
    return spark.read.parquet(out).select(
        "meter_id", "gateway_id", "datetime", "received_at", "batch_id", "delay_minutes"
    )


def stream_dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings stored once per reading, the earliest-received copy winning."""
    out, ckpt = _paths(spark, "stream_dedupe")
    run(jobs.start_dedupe_readings(raw_stream(spark, raw_source(tables_dir)), out, ckpt, ONCE))
    rest = [c for c in CLEAN_COLUMNS if c not in jobs.DEDUPE_KEYS]
    return read_upserted(spark, out, list(jobs.DEDUPE_KEYS), rest).select(*CLEAN_COLUMNS)


def stream_daily_energy_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily kWh with a two-day lateness limit; days are emitted once final."""
    out, ckpt = _paths(spark, "stream_daily_wm")
    run(jobs.start_daily_energy_watermarked(raw_stream(spark, raw_source(tables_dir)), out, ckpt, trigger=ONCE))
    return spark.read.parquet(out).select("date", "kwh")


def silent_meter_alarms(spark: SparkSession, tables_dir: str, limit_minutes: int = 1440) -> DataFrame:
    """Silences of meters, from an alert table kept as readings arrive."""
    out, ckpt = _paths(spark, "silences")
    clean = jobs.clean_stream(raw_stream(spark, raw_source(tables_dir)))
    run(silence.start_silence_alarms(clean, out, ckpt, limit_minutes, ONCE))
    return silence.current_silences(spark, out)


# When the whole table has arrived, each streaming result equals its batch counterpart.
STREAM_CLEAN_READINGS_SQL = with_clean("SELECT * FROM clean")
STREAM_DAILY_ENERGY_SQL = with_clean("SELECT date, sum(global_active_power) / 60 AS kwh FROM clean GROUP BY date")
STREAM_METER_DAILY_ENERGY_SQL = with_clean(
    "SELECT meter_id, date, sum(global_active_power) / 60 AS kwh FROM clean GROUP BY 1, 2"
)
STREAM_HOURLY_PROFILE_SQL = HOURLY_PROFILE_SQL
STREAM_ZONE_TOTALS_SQL = ZONE_TOTALS_SQL
STREAM_METER_HOURLY_PROFILE_SQL = METER_HOURLY_PROFILE_SQL
STREAM_LATE_READINGS_SQL = LATE_READINGS_SQL
STREAM_DEDUPE_READINGS_SQL = DEDUPE_READINGS_SQL
STREAM_GATEWAY_COUNTS_SQL = with_clean(
    """
SELECT gateway_id, date_trunc('hour', received_at) AS window_start, count(*) AS n_rows,
       count(*) FILTER (WHERE date IS NULL) AS n_undated
FROM parsed GROUP BY 1, 2
"""
)
SILENT_METER_ALARMS_SQL = with_clean(
    """, times AS (SELECT DISTINCT meter_id, datetime FROM clean WHERE datetime IS NOT NULL), gaps AS (
  SELECT meter_id, datetime AS silent_from, lead(datetime) OVER (PARTITION BY meter_id ORDER BY datetime) AS silent_until,
         max(datetime) OVER () AS latest FROM times
)
SELECT meter_id, silent_from, silent_until FROM gaps WHERE coalesce(silent_until, latest) - silent_from > INTERVAL 1440 MINUTE
"""
)
