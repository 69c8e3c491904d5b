"""Ingest jobs: clean the raw deliveries and store, partition, compact, backfill, append or merge
the clean table. Each job takes explicit input and output locations; the ``(spark, tables_dir)``
forms run the job on a tables folder and write under the session's checkpoint folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterframe.operators import cleaning
from meterframe.plans.common import load_clean, load_meters, load_raw, table_path, with_clean
from meterframe.schema import CLEAN_COLUMNS, RAW_COLUMNS
from meterframe.sources import clean_table
from meterframe.sources.paths import scratch_path
from meterframe.sources.raw import read_household_text, read_raw_table

log = logging.getLogger(__name__)


def store_clean(raw: DataFrame, clean_path: str) -> dict[str, int]:
    """Cleans raw rows and replaces the clean table at ``clean_path``.

    One pass: the undated and written row counts are observed while the write runs. The output goes
    through Spark's job committer, so a stopped run leaves no partial table and a rerun writes the
    same rows. Returns ``{"rows_written": .., "rows_undated": ..}``.
    """
    parsed = cleaning.with_parsed_fields(raw)
    seen = Observation("raw_rows")
    kept = Observation("clean_rows")
    parsed = parsed.observe(seen, F.count_if(F.col("date").isNull()).alias("n_undated"))
    clean = cleaning.drop_undated(parsed).select(*CLEAN_COLUMNS).observe(kept, F.count(F.lit(1)).alias("n"))
    clean_table.write_readings(clean, clean_path)
    counts = {"rows_written": int(kept.get["n"]), "rows_undated": int(seen.get["n_undated"])}
    log.info("clean readings: %(rows_written)d rows written, %(rows_undated)d undated rows dropped", counts)
    return counts


def clean_readings_job(spark: SparkSession, raw_path: str, clean_path: str) -> dict[str, int]:
    """Cleans the raw table at ``raw_path`` and replaces the clean table at ``clean_path``."""
    return store_clean(read_raw_table(spark, raw_path), clean_path)


def clean_household_job(spark: SparkSession, folder: str, files: DataFrame, clean_path: str) -> dict[str, int]:
    """Cleans the nine-column files of a folder and replaces the clean table at ``clean_path``.

    ``files`` gives the meter of each file as (path, meter_id). Every report runs on the result.
    Returns the same counts as ``store_clean``.
    """
    return store_clean(read_household_text(spark, folder, files), clean_path)


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the cleaning job into a new folder and returns the stored clean table."""
    out = scratch_path(spark, "clean_readings")
    clean_readings_job(spark, table_path(tables_dir, "raw_readings"), out)
    return clean_table.scan_readings(spark, out)


def clean_and_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the cleaning job and reports ``rows_written`` and ``rows_undated``."""
    out = scratch_path(spark, "clean_and_count")
    counts = clean_readings_job(spark, table_path(tables_dir, "raw_readings"), out)
    return spark.createDataFrame(
        [(counts["rows_written"], counts["rows_undated"])], "rows_written bigint, rows_undated bigint"
    )


def count_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean readings kept."""
    return cleaning.count_readings(load_clean(spark, tables_dir))


def count_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw rows without a valid date."""
    return cleaning.count_undated(load_raw(spark, tables_dir))


def quarantine_job(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Writes the undated raw rows with their reason to their own table; returns counts per reason."""
    clean_table.write_readings(cleaning.quarantine_undated(raw), out_path)
    counts = cleaning.quarantine_counts(spark.read.parquet(out_path))
    for r in counts.collect():
        log.info("quarantined %d rows: %s", r["n_rows"], r["reason"])
    return counts


def quarantine_undated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantines undated raw rows and returns the quarantine table."""
    out = scratch_path(spark, "quarantine")
    quarantine_job(spark, load_raw(spark, tables_dir), out)
    return spark.read.parquet(out).select(*RAW_COLUMNS, "reason")


def write_clean_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the clean readings by year and month of date and returns what it reads back."""
    out = scratch_path(spark, "clean_partitioned")
    clean_table.write_partitioned(load_clean(spark, tables_dir), out)
    return clean_table.scan_partitioned(spark, out)


def departed_households(meters: DataFrame) -> DataFrame:
    """Households all of whose meters have been removed."""
    return meters.groupBy("household_code").agg(F.every(F.col("removed_on").isNotNull()).alias("gone")).where("gone").select("household_code")


def erase_households_job(spark: SparkSession, table: str, meters: DataFrame, households: DataFrame, report_path: str) -> None:
    """Erases the readings of households (household_code) from the partitioned clean table.

    Adds a row with the number of erased readings per household to ``report_path``. Meters that have
    served the household at any time count, whatever the date of a reading.
    """
    theirs = meters.join(households.distinct(), "household_code", "left_semi").select("meter_id", "household_code")
    counts = clean_table.scan_partitioned(spark, table).groupBy("meter_id").agg(F.count(F.lit(1)).alias("n"))
    erased = counts.join(theirs, "meter_id").groupBy("household_code").agg(F.sum("n").alias("n_erased"))
    erased.write.mode("append").parquet(report_path)
    clean_table.erase_meters(spark, table, theirs.select("meter_id"))


def erase_households(spark: SparkSession, tables_dir: str, households: DataFrame | None = None) -> DataFrame:
    """Stores the partitioned clean table, erases households (by default departed ones) and returns the rest."""
    out = scratch_path(spark, "clean_partitioned")
    clean_table.write_partitioned(load_clean(spark, tables_dir), out)
    meters = load_meters(spark, tables_dir)
    chosen = departed_households(meters) if households is None else households
    erase_households_job(spark, out, meters, chosen, scratch_path(spark, "erased_readings"))
    return clean_table.scan_partitioned(spark, out)


def compact_clean_files(spark: SparkSession, tables_dir: str, files: int = 1) -> DataFrame:
    """Rewrites the clean readings into ``files`` Parquet files and returns them read back."""
    out = scratch_path(spark, "clean_compacted")
    clean_table.write_compacted(load_clean(spark, tables_dir), out, files)
    return clean_table.scan_readings(spark, out)


def latest_batches(raw: DataFrame, days: int = 7) -> DataFrame:
    """Batches delivered in the last ``days`` days of arrivals: the usual backfill candidates.

    The last arrival time is one scalar aggregate; the batch list stays a DataFrame.
    """
    last = raw.agg(F.max("received_at")).first()[0]
    per_batch = raw.groupBy("batch_id").agg(F.max("received_at").alias("arrived"))
    return per_batch.where(F.col("arrived") >= F.lit(last) - F.make_dt_interval(F.lit(days))).select("batch_id")


def backfill_clean_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the partitioned table, then re-cleans the months touched by the latest deliveries."""
    out = scratch_path(spark, "clean_backfill")
    raw = load_raw(spark, tables_dir)
    clean_table.write_partitioned(cleaning.clean_readings(raw), out)
    clean_table.backfill_partitions(raw, out, latest_batches(raw))
    return clean_table.scan_partitioned(spark, out)


def incremental_clean_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends every unprocessed batch, then runs again (adding nothing) and returns the table."""
    out = scratch_path(spark, "clean_incremental")
    raw = load_raw(spark, tables_dir)
    clean_table.incremental_clean(spark, raw, out)
    clean_table.incremental_clean(spark, raw, out)
    return clean_table.scan_incremental(spark, out)


def upsert_clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the clean readings into a one-row-per-meter-minute table and returns it."""
    out = scratch_path(spark, "clean_upsert")
    clean_table.upsert_readings(spark, load_clean(spark, tables_dir), out)
    return clean_table.scan_partitioned(spark, out).select(*CLEAN_COLUMNS)


COUNT_READINGS_SQL = with_clean("SELECT count(*) AS n_rows FROM clean")
COUNT_UNDATED_SQL = with_clean("SELECT count(*) FILTER (WHERE date IS NULL) AS n_undated FROM parsed")
CLEAN_AND_COUNT_SQL = with_clean(
    "SELECT count(*) FILTER (WHERE date IS NOT NULL) AS rows_written, "
    "count(*) FILTER (WHERE date IS NULL) AS rows_undated FROM parsed"
)
CLEAN_READINGS_SQL = with_clean("SELECT * FROM clean")
WRITE_CLEAN_PARTITIONED_SQL = with_clean(
    "SELECT *, CAST(year(date) AS INT) AS yr, CAST(month(date) AS INT) AS mo FROM clean"
)
ERASE_HOUSEHOLDS_SQL = (
    WRITE_CLEAN_PARTITIONED_SQL
    + """ WHERE meter_id NOT IN (SELECT meter_id FROM meters WHERE household_code NOT IN (
  SELECT household_code FROM meters WHERE removed_on IS NULL))"""
)
QUARANTINE_UNDATED_ROWS_SQL = with_clean(
    """
SELECT r.*, CASE WHEN r.date_text IS NULL OR trim(r.date_text) IN ('', '?') THEN 'missing' ELSE 'invalid' END AS reason
FROM raw_readings r
WHERE NOT (regexp_full_match(r.date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           AND try_strptime(r.date_text, '%d/%m/%Y') IS NOT NULL)
   OR r.date_text IS NULL
"""
)
UPSERT_CLEAN_READINGS_SQL = with_clean(
    """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id, datetime ORDER BY received_at DESC, batch_id DESC,
    global_active_power DESC NULLS LAST, global_reactive_power DESC NULLS LAST, voltage DESC NULLS LAST,
    global_intensity DESC NULLS LAST, sub_metering_1 DESC NULLS LAST, sub_metering_2 DESC NULLS LAST,
    sub_metering_3 DESC NULLS LAST) AS rn
  FROM clean WHERE datetime IS NOT NULL) WHERE rn = 1
"""
)
