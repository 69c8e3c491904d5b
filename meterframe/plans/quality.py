"""Data-quality jobs over raw deliveries and clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterframe.operators import quality
from meterframe.plans.common import SQL_NUMBER_PATTERN, load_clean, load_meters, load_raw, with_clean
from meterframe.schema import MEASURES
from meterframe.sources.clean_table import scan_readings, write_readings
from meterframe.sources.paths import scratch_path


def gateway_ingest_quality_job(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Writes the per-collector quality counts as a table and returns it."""
    write_readings(quality.gateway_ingest_quality(raw), out_path)
    return spark.read.parquet(out_path)


def gateway_ingest_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector: usable, undated, untimed and empty rows and distinct meters."""
    return gateway_ingest_quality_job(spark, load_raw(spark, tables_dir), scratch_path(spark, "gateway_quality"))


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters sending readings but missing from the registry."""
    return quality.orphan_readings(load_raw(spark, tables_dir), load_meters(spark, tables_dir))


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meter-minutes delivered more than once, with versions and batches."""
    return quality.duplicate_readings(load_clean(spark, tables_dir))


def dedupe_job(spark: SparkSession, clean: DataFrame, out_path: str) -> DataFrame:
    """Writes the de-duplicated clean readings, replacing earlier output, and returns them."""
    write_readings(quality.dedupe_readings(clean), out_path)
    return scan_readings(spark, out_path)


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings with repeated deliveries of the same reading removed."""
    return dedupe_job(spark, load_clean(spark, tables_dir), scratch_path(spark, "dedupe"))


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and day, distinct minutes reported out of 1440."""
    return quality.daily_coverage(load_clean(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings received more than a day after they were taken."""
    return quality.late_readings(load_clean(spark, tables_dir))


def invalid_measure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure column: valid, missing, NaN and junk raw values."""
    return quality.invalid_measure_counts(load_raw(spark, tables_dir))


_ALL_NULL = " AND ".join(f"{m} IS NULL" for m in MEASURES)
GATEWAY_INGEST_QUALITY_SQL = with_clean(
    f""", g AS (
  SELECT gateway_id, count(*) AS n_rows, count(*) FILTER (WHERE date IS NULL) AS n_undated,
         count(DISTINCT meter_id) AS n_meters FROM parsed GROUP BY 1
), c AS (
  SELECT gateway_id, count(*) FILTER (WHERE datetime IS NULL) AS n_untimed,
         count(*) FILTER (WHERE {_ALL_NULL}) AS n_empty FROM clean GROUP BY 1
)
SELECT gateway_id, n_rows, n_undated, coalesce(n_untimed, 0) AS n_untimed, coalesce(n_empty, 0) AS n_empty, n_meters
FROM g LEFT JOIN c USING (gateway_id)
"""
)
ORPHAN_READINGS_SQL = """
SELECT meter_id, count(*) AS n_rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM raw_readings WHERE meter_id NOT IN (SELECT meter_id FROM meters) GROUP BY 1
"""
DUPLICATE_READINGS_SQL = with_clean(
    f"""
SELECT meter_id, datetime, count(*) AS n_rows, count(DISTINCT row({", ".join(MEASURES)})) AS n_versions,
       count(DISTINCT batch_id) AS n_batches
FROM clean WHERE datetime IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""
)
DEDUPE_READINGS_SQL = with_clean(
    f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, date, time_text, {", ".join(MEASURES)}
                               ORDER BY received_at, batch_id, gateway_id) AS rn FROM clean) WHERE rn = 1
"""
)
DAILY_COVERAGE_SQL = with_clean(
    """
SELECT meter_id, CAST(datetime AS DATE) AS date, count(*) AS n_rows, count(DISTINCT datetime) AS n_minutes,
       count(DISTINCT datetime) / 1440.0 AS coverage,
       count(*) FILTER (WHERE global_active_power IS NULL) AS n_missing_power
FROM clean WHERE datetime IS NOT NULL GROUP BY 1, 2
"""
)
LATE_READINGS_SQL = with_clean(
    """
SELECT * FROM (
  SELECT meter_id, gateway_id, datetime, received_at, batch_id,
         CAST(floor((epoch_us(received_at) - epoch_us(datetime)) / 60000000) AS BIGINT) AS delay_minutes
  FROM clean WHERE datetime IS NOT NULL) WHERE delay_minutes > 1440
"""
)


def _class_sql(m: str) -> str:
    t = f"trim({m}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
    return (
        f"CASE WHEN {m} IS NULL OR {t} IN ('', '?') THEN 'missing' WHEN lower({t}) = 'nan' THEN 'nan' "
        f"WHEN regexp_full_match({m}, '{SQL_NUMBER_PATTERN}') AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN 'valid' "
        f"ELSE 'junk' END"
    )


INVALID_MEASURE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{m}' AS metric, count(*) FILTER (WHERE c = 'valid') AS n_valid,
  count(*) FILTER (WHERE c = 'missing') AS n_missing, count(*) FILTER (WHERE c = 'nan') AS n_nan,
  count(*) FILTER (WHERE c = 'junk') AS n_junk, CAST(max(CASE WHEN c = 'junk' THEN len_t END) AS INT) AS max_junk_length
FROM (SELECT {_class_sql(m)} AS c, length(trim({m}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS len_t
      FROM raw_readings)"""
    for m in MEASURES
)
