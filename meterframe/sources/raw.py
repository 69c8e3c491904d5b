"""Reading raw deliveries: the raw Parquet table and delimited text files.

Text files are read by Spark's CSV source with the schema declared up front (no inference pass),
so every file is parsed in parallel by the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterframe.operators.cleaning import null_sentinels
from meterframe.schema import HOUSEHOLD_COLUMNS, RAW_COLUMNS, RAW_SCHEMA

# Timestamp layout of received_at in delivered text files.
RECEIVED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TEXT_COLUMNS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType)]


def typed_raw(df: DataFrame) -> DataFrame:
    """The columns of ``RAW_SCHEMA`` in their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw readings stored as Parquet, projected and typed as ``RAW_SCHEMA``."""
    return typed_raw(spark.read.parquet(path))


def csv_options(sep: str = ";") -> dict[str, str]:
    """Options of the delivered text layout: header line, double-quote quoting, NULL as empty."""
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "nullValue": "",
        "timestampNTZFormat": RECEIVED_AT_FORMAT,
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_raw_text(spark: SparkSession, paths: str | Sequence[str], sep: str = ";") -> DataFrame:
    """Raw reading rows from delimited text files read with the declared schema.

    Text is kept byte for byte (no trimming); empty text and NULL both come back as NULL.
    """
    plist = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(RAW_SCHEMA).options(**csv_options(sep)).csv(plist)
    return df.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if c in _TEXT_COLUMNS else F.col(c) for c in RAW_COLUMNS]
    )


def _plain_path(path: Column) -> Column:
    """The path of a local file without its scheme; other addresses stay as they are."""
    return F.regexp_replace(path, "^file:/+", "/")


def read_household_text(spark: SparkSession, folder: str, files: DataFrame, sep: str = ";") -> DataFrame:
    """Raw reading rows from nine-column files, each holding the readings of one meter.

    The files have a header line, then date, time and the seven measures. ``files`` names them with
    their meters as (path, meter_id); files that it doesn't name are left out. ``?`` and empty cells
    are NULL. Collector, batch and arrival time are unknown and NULL.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in HOUSEHOLD_COLUMNS])
    lines = spark.read.schema(text).options(recursiveFileLookup="true", **csv_options(sep)).csv(folder)
    # Spark reports addresses percent-encoded, with a plus sign as it is. Most have nothing to decode.
    reported = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(reported, F.lit("+"), F.lit("%2B")))
    address = _plain_path(F.when(reported.contains("%"), decoded).otherwise(reported))
    # No address is NULL. If Spark knows that, it doesn't work out each line's address twice, first to drop NULLs.
    named = lines.select(*HOUSEHOLD_COLUMNS, F.coalesce(address, F.lit("")).alias("address"))
    meters = files.select(_plain_path(F.col("path")).alias("address"), "meter_id")
    # One row per file goes to every task, so that the readings stay where they are read.
    rows = null_sentinels(named, HOUSEHOLD_COLUMNS).join(F.broadcast(meters), "address")
    return typed_raw(rows.withColumns({c: F.lit(None) for c in ("gateway_id", "batch_id", "received_at")}))
