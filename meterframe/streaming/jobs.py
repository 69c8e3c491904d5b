"""Streaming jobs over arriving raw readings.

Each ``start_*`` function wires a streaming plan to its sink and returns the running
``StreamingQuery``. ``trigger`` takes the keyword form of ``DataStreamWriter.trigger`` (for
example ``{"processingTime": "1 minute"}`` for a long-running job or ``{"availableNow": True}``
to process what has arrived and stop). State lives in the configured state store; large fleets
should run with the RocksDB provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterframe.functions.parsing import parse_date
from meterframe.operators import cleaning, rollups, summary
from meterframe.operators.quality import dedupe_readings, late_readings
from meterframe.schema import CLEAN_COLUMNS, MEASURES
from meterframe.streaming.sinks import LEAST, upsert_writer

DEFAULT_TRIGGER = {"processingTime": "1 minute"}
DEDUPE_KEYS = ("meter_id", "date", "time_text", "datetime", *MEASURES)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str):
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))


def clean_stream(raw: DataFrame) -> DataFrame:
    """Cleans a raw stream row by row; per micro-batch the raw and undated row counts are observed
    as metrics ``raw_batch`` (visible in the query's progress)."""
    parsed = cleaning.with_parsed_fields(raw).observe(
        "raw_batch", F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("date").isNull()).alias("n_undated")
    )
    return cleaning.drop_undated(parsed).select(*CLEAN_COLUMNS)


def batch_counts(query: StreamingQuery) -> list[dict]:
    """Raw and undated row counts of each recent micro-batch of a cleaning query."""
    out = []
    for p in query.recentProgress:
        m = (p.observedMetrics or {}).get("raw_batch")
        if m is not None:
            out.append({"batch_id": p.batchId, "n_rows": m["n_rows"], "n_undated": m["n_undated"]})
    return out


def start_clean_readings(raw: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends cleaned rows to a Parquet table; the file sink's log makes each batch land once."""
    return _writer(clean_stream(raw), checkpoint, trigger, "append").format("parquet").start(out_path)


def _start_upsert(
    agg: DataFrame, keys: Sequence[str], result_path: str, checkpoint: str, trigger: dict | None, prepare=None
) -> StreamingQuery:
    return _writer(agg, checkpoint, trigger, "update").foreachBatch(upsert_writer(result_path, keys, prepare)).start()


def start_daily_energy(
    raw: DataFrame, result_path: str, checkpoint: str, keys: Sequence[str] = (), trigger: dict | None = None
) -> StreamingQuery:
    """Keeps kWh per ``keys`` and date up to date; late rows update their day."""
    return _start_upsert(rollups.daily_energy(clean_stream(raw), keys), [*keys, "date"], result_path, checkpoint, trigger)


def start_hourly_profile(
    raw: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None, keys: Sequence[str] = ()
) -> StreamingQuery:
    """Keeps the hour-of-day profile of the seven metrics (per ``keys``) up to date."""
    return _start_upsert(rollups.hourly_profile(clean_stream(raw), keys), [*keys, "hour"], result_path, checkpoint, trigger)


def start_zone_totals(raw: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps whole-period zone energy up to date (one running row)."""
    return _start_upsert(summary.zone_totals(clean_stream(raw)), [], result_path, checkpoint, trigger)


def gateway_counts(raw: DataFrame) -> DataFrame:
    """Raw rows and undated rows per collector and hour window of arrival time."""
    return raw.groupBy("gateway_id", F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(parse_date("date_text").isNull()).alias("n_undated")
    )


def start_gateway_counts(raw: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Counts delivered rows per collector in fixed hourly windows of ``received_at``."""

    def flatten(batch: DataFrame) -> DataFrame:
        return batch.select("gateway_id", F.col("w.start").alias("window_start"), "n_rows", "n_undated")

    return _start_upsert(gateway_counts(raw), ["gateway_id", "window_start"], result_path, checkpoint, trigger, flatten)


def start_late_readings(
    raw: DataFrame, alert_path: str, checkpoint: str, max_delay_minutes: int = 1440, trigger: dict | None = None
) -> StreamingQuery:
    """Appends clean rows received more than ``max_delay_minutes`` late to an alert table."""
    flagged = late_readings(clean_stream(raw), max_delay_minutes)
    return _writer(flagged, checkpoint, trigger, "append").format("parquet").start(alert_path)


def earliest_copies(clean: DataFrame) -> DataFrame:
    """The earliest-received copy of each reading, in the form that an upsert table keeps the least of."""
    copies = dedupe_readings(clean)
    return copies.select(*DEDUPE_KEYS, F.struct("received_at", "batch_id", "gateway_id").alias(LEAST))


def start_dedupe_readings(raw: DataFrame, result_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stores each reading once; an earlier-received copy arriving later replaces the stored one.

    The stored table is all the state there is, so memory doesn't grow with the readings seen.
    """
    return _start_upsert(clean_stream(raw), DEDUPE_KEYS, result_path, checkpoint, trigger, earliest_copies)


def start_daily_energy_watermarked(
    raw: DataFrame, out_path: str, checkpoint: str, lateness: str = "2 days", trigger: dict | None = None
) -> StreamingQuery:
    """Daily kWh with bounded state: a day is final once the event-time watermark (newest reading
    date minus ``lateness``) passes it, and rows for finalised days are dropped.

    The watermark needs a zoned timestamp, so the reading date is cast to one for event time only.
    """
    clean = clean_stream(raw).withColumn("day_start", F.col("date").cast("timestamp"))
    agg = (
        clean.withWatermark("day_start", lateness)
        .groupBy("day_start")
        .agg(rollups.energy_kwh("kwh"))
        .select(F.to_date("day_start").alias("date"), "kwh")
    )
    return _writer(agg, checkpoint, trigger, "append").format("parquet").start(out_path)
