"""Cleaning of raw delivered lines into typed readings.

``clean_readings`` is one projection and one filter over the raw rows: no shuffle, no Python, and
the date filter sits directly on the scan's output so a Parquet source reads each row group once.
The smaller steps are exposed separately for callers that build their own flows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterframe.functions.parsing import parse_date, parse_datetime, parse_measure, undated_reason
from meterframe.schema import CLEAN_COLUMNS, MEASURES, RAW_COLUMNS


def null_sentinels(df: DataFrame, cols: Sequence[str], tokens: Iterable[str] = ("?", "")) -> DataFrame:
    """Replaces cells exactly equal to a token with NULL in the given string columns."""
    toks = list(tokens)
    return df.withColumns(
        {c: F.when(F.col(c).isin(*toks), F.lit(None).cast("string")).otherwise(F.col(c)) for c in cols}
    )


def drop_undated(df: DataFrame) -> DataFrame:
    """Keeps rows with a parsed date, even when their time or all measures are NULL."""
    return df.where(F.col("date").isNotNull())


def drop_unlabelled(daily: DataFrame, label: str = "kwh") -> DataFrame:
    """Drops days whose energy is NULL or NaN."""
    c = F.col(label)
    return daily.where(c.isNotNull() & ~F.isnan(c))


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Raw rows with the parsed ``date``, ``datetime`` and measures, before any row is dropped."""
    return raw.select(
        "meter_id",
        "gateway_id",
        parse_date("date_text").alias("date"),
        "time_text",
        *[parse_measure(m).alias(m) for m in MEASURES],
        "batch_id",
        "received_at",
    ).withColumn("datetime", parse_datetime("date", "time_text"))


def clean_readings(raw: DataFrame) -> DataFrame:
    """Typed clean readings from raw delivered rows; rows without a valid date are dropped.

    Every other row is kept once per occurrence, repeats included; the columns are ``CLEAN_COLUMNS``.
    """
    return drop_undated(with_parsed_fields(raw)).select(*CLEAN_COLUMNS)


def gathered(readings: DataFrame, *keys: str) -> DataFrame:
    """Brings readings with the same keys into one task, spread over all of the session's shuffle partitions.

    Readings compress well. Left to itself, adaptive execution joins partitions by their compressed size until
    the rows of a task no longer fit into its memory and spill.
    """
    return readings.repartition(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def count_readings(clean: DataFrame) -> DataFrame:
    """One row ``n_rows``: the number of clean readings."""
    return clean.agg(F.count(F.lit(1)).alias("n_rows"))


def count_undated(raw: DataFrame) -> DataFrame:
    """One row ``n_undated``: raw rows whose date text gives no valid date."""
    return raw.agg(F.count_if(parse_date("date_text").isNull()).alias("n_undated"))


def quarantine_undated(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, with ``reason`` ``missing`` or ``invalid``."""
    reason = undated_reason("date_text")
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Rows set aside per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
