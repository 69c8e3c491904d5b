"""Table loading shared by the jobs, and the SQL form of the cleaning rule."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterframe.operators.cleaning import clean_readings
from meterframe.schema import MEASURES
from meterframe.sources.clean_table import write_readings
from meterframe.sources.paths import scratch_path, temporary_folder
from meterframe.sources.raw import read_raw_table


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw delivered readings."""
    return read_raw_table(spark, table_path(tables_dir, "raw_readings"))


def load_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The meter registry."""
    return spark.read.parquet(table_path(tables_dir, "meters"))


def load_gateways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector list."""
    return spark.read.parquet(table_path(tables_dir, "gateways"))


def load_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings computed from the raw table (one projection and filter over the scan)."""
    return clean_readings(load_raw(spark, tables_dir))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table after writing it to a new scratch folder, so that later steps don't repeat its work."""
    path = scratch_path(df.sparkSession, name)
    write_readings(df, path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged_clean_table(spark: SparkSession, tables_dir: str) -> Iterator[str]:
    """Path of a stored clean table that lasts as long as the block; keep no lazy reads of it."""
    with temporary_folder(spark, "clean") as path:
        write_readings(load_clean(spark, tables_dir), path)
        yield path


SQL_NUMBER_PATTERN = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _sql_measure(c: str) -> str:
    v = f"TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({c}, '{SQL_NUMBER_PATTERN}') AND isfinite({v}) THEN {v} END AS {c}"


# DuckDB form of the cleaning rule; later SQL selects from the view ``clean``.
CLEAN_READINGS_SQL = f"""
WITH parsed AS (
  SELECT meter_id, gateway_id, time_text, batch_id, received_at,
         CASE WHEN regexp_full_match(date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS date,
         {", ".join(_sql_measure(m) for m in MEASURES)}
  FROM raw_readings
), clean AS (
  SELECT meter_id, gateway_id, date, time_text,
         CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN CAST(date AS TIMESTAMP) + to_seconds(
                     CAST(split_part(time_text, ':', 1) AS BIGINT) * 3600
                   + CAST(split_part(time_text, ':', 2) AS BIGINT) * 60
                   + CAST(split_part(time_text, ':', 3) AS BIGINT)) END AS datetime,
         {", ".join(MEASURES)}, batch_id, received_at
  FROM parsed WHERE date IS NOT NULL
)
"""


def with_clean(body: str) -> str:
    """A full DuckDB query: the cleaning rule followed by ``body``."""
    return CLEAN_READINGS_SQL + body
