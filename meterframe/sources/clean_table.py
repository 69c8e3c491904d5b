"""The clean readings table: writing, partitioned layout, compaction and incremental maintenance.

Every writer goes through Spark's file committers, so a job that stops part way leaves either the
previous committed output or nothing, and rerunning it produces the same table. Jobs that replace
part of a table use dynamic partition overwrite: only the partitions present in the written data
are swapped in, each as a whole folder, and all others stay byte-identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterframe.operators.cleaning import clean_readings, gathered
from meterframe.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, MEASURES
from meterframe.sources.paths import child_names, move_folder, path_exists

PARTITIONED_SCHEMA = T.StructType(
    [*CLEAN_SCHEMA.fields, T.StructField("yr", T.IntegerType()), T.StructField("mo", T.IntegerType())]
)
LOADS_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("load", T.IntegerType())])


def scan_readings(spark: SparkSession, path: str) -> DataFrame:
    """Reads the clean table (its declared schema, so no footer inference is needed)."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def write_readings(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes Parquet, replacing earlier output; optional partition columns."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """Writes ``df`` (replacing earlier output) and returns the number of rows written.

    The count is observed while the write runs, not by a second scan of the input.
    """
    obs = Observation("rows_written")
    write_readings(df.observe(obs, F.count(F.lit(1)).alias("n")), path)
    return int(obs.get["n"])


def write_compacted(df: DataFrame, path: str, files: int = 1) -> None:
    """Rewrites rows into exactly ``files`` Parquet files (given at least that many rows).

    A round-robin repartition gives every file a similar share; choose ``files`` from the table
    size (for example one per 512 MB) rather than forcing one file for a large table.
    """
    if files < 1:
        raise ValueError("files must be a positive integer")
    write_readings(df.repartition(files), path)


def with_year_month(clean: DataFrame) -> DataFrame:
    """Adds the partition columns ``yr`` and ``mo`` of the reading date."""
    return clean.withColumns({"yr": F.year("date"), "mo": F.month("date")})


def by_month(df: DataFrame) -> DataFrame:
    """Gathers the rows of a month for writing, so the number of files follows the amount of data.

    Adaptive execution splits the tasks of large months and joins those of small ones.
    """
    return df.hint("rebalance", F.col("yr"), F.col("mo")).sortWithinPartitions("yr", "mo")


def write_partitioned(clean: DataFrame, path: str) -> None:
    """Stores clean readings in one folder per year and month of ``date``, replacing earlier output."""
    write_readings(by_month(with_year_month(clean)), path, ("yr", "mo"))


def scan_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Reads the partitioned clean table; filters on ``yr``/``mo`` prune folders."""
    return spark.read.schema(PARTITIONED_SCHEMA).parquet(path)


def backfill_partitions(raw: DataFrame, path: str, batch_ids: Sequence[str] | DataFrame) -> DataFrame:
    """Re-cleans the year-month partitions touched by the given batches and replaces only those.

    Returns the touched months. The touched set holds at most one row per calendar month, so it is
    broadcast to the semi join; each touched partition is rebuilt from every raw row dated in it.
    """
    clean = with_year_month(clean_readings(raw))
    if isinstance(batch_ids, DataFrame):
        chosen = clean.join(batch_ids.select("batch_id").distinct(), "batch_id", "left_semi")
    else:
        chosen = clean.where(F.col("batch_id").isin(list(batch_ids)))
    touched = chosen.select("yr", "mo").distinct()
    rebuilt = clean.join(F.broadcast(touched), ["yr", "mo"], "left_semi")
    (
        by_month(rebuilt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("yr", "mo")
        .parquet(path)
    )
    return touched


def incremental_clean(spark: SparkSession, raw: DataFrame, path: str) -> int:
    """Cleans and appends the rows of every batch not yet in the table; returns rows appended.

    Each run adds one folder, ``load=<number>``, that is moved into place whole. It holds the clean rows
    and, for every batch taken, a row with nothing but its ``batch_id`` as the record that it is done. So
    a stopped run leaves neither rows nor records, and a batch without valid dates is read only once.
    Rows without a batch id count as one batch. Read the table with ``scan_incremental``.
    """
    loads = [int(name.partition("=")[2]) for name in child_names(spark, path) if name.startswith("load=")]
    load = max(loads, default=-1) + 1
    if loads:
        stored = spark.read.schema(LOADS_SCHEMA).parquet(path)
        done = stored.where(F.col("date").isNull()).select(F.col("batch_id").alias("done_id"))
        raw = raw.join(done, F.col("batch_id").eqNullSafe(F.col("done_id")), "left_anti")
    appended = Observation("appended_rows")
    rows = clean_readings(raw).observe(appended, F.count(F.lit(1)).alias("n"))
    records = raw.select("batch_id").distinct()
    # Readers skip names that start with an underscore. Writing with a partition column would sort all rows by it.
    unfinished = f"{path}/_load={load}"
    rows.unionByName(records, allowMissingColumns=True).write.mode("overwrite").parquet(unfinished)
    move_folder(spark, unfinished, f"{path}/load={load}")
    return int(appended.get["n"])


def scan_incremental(spark: SparkSession, path: str) -> DataFrame:
    """The clean readings of a table kept by ``incremental_clean``."""
    return scan_readings(spark, path).where(F.col("date").isNotNull())


def latest_delivery(df: DataFrame, keys: Sequence[str] = ("meter_id", "datetime")) -> DataFrame:
    """One row per key: the latest ``received_at``, then the greatest ``batch_id``, then the row
    greatest by its seven measures in column order (NULL lowest). A max aggregate, so it is
    associative and order-free and merges partial results map-side."""
    rest = [c for c in CLEAN_COLUMNS if c in df.columns and c not in ("received_at", "batch_id", *MEASURES, *keys)]
    order = F.struct("received_at", "batch_id", *MEASURES, *rest)
    best = df.groupBy(*keys).agg(F.max(order).alias("w"))
    return best.select(*[F.col(k) if k in keys else F.col(f"w.{k}").alias(k) for k in CLEAN_COLUMNS if k in df.columns])


def latest_by_meter(clean: DataFrame) -> DataFrame:
    """The latest delivery of each meter and time, for jobs that then go through each meter's readings in order.

    One shuffle and one sort, both by meter, serve this and the ordered pass. Only the columns that decide
    between deliveries are kept, since a task sorts all readings of its meters.
    """
    timed = clean.where(F.col("datetime").isNotNull()).select("meter_id", "datetime", *MEASURES, "batch_id", "received_at")
    return latest_delivery(gathered(timed, "meter_id"))


def erase_meters(spark: SparkSession, path: str, meters: DataFrame) -> None:
    """Removes every reading of the given meters (meter_id) from the table that ``write_partitioned`` stores.

    Only months with such readings are rewritten. What stays of them first goes to a staging table
    beside the table, ``<path>.staging``, from which the next run restores months that a stopped run left
    missing. Erasing again changes nothing.
    """
    staging = f"{path.rstrip('/')}.staging"
    if path_exists(spark, f"{staging}/_SUCCESS"):
        swap_months(spark, staging, path)
    stored = scan_partitioned(spark, path)
    # At most one row per calendar month.
    touched = [(r["yr"], r["mo"]) for r in stored.join(meters, "meter_id", "left_semi").select("yr", "mo").distinct().collect()]
    if touched:
        months = spark.createDataFrame(touched, "yr int, mo int")
        kept = stored.join(F.broadcast(months), ["yr", "mo"], "left_semi").join(meters, "meter_id", "left_anti")
        kept.select(*PARTITIONED_SCHEMA.names).write.mode("overwrite").parquet(staging)
        swap_months(spark, staging, path)
        left = {tuple(r) for r in spark.read.schema(PARTITIONED_SCHEMA).parquet(staging).select("yr", "mo").distinct().collect()}
        for yr, mo in sorted(set(touched) - left):
            # Nothing stays of this month, so no written row replaces it.
            spark.createDataFrame([], CLEAN_SCHEMA).write.mode("overwrite").parquet(f"{path}/yr={yr}/mo={mo}")
    # An empty staging table marks the swap as done and holds no erased reading.
    spark.createDataFrame([], PARTITIONED_SCHEMA).write.mode("overwrite").parquet(staging)


def upsert_readings(spark: SparkSession, incoming: DataFrame, path: str) -> None:
    """Merges clean readings into a table with one row per meter and minute.

    Incoming rows without a timestamp are left out. Only the months that incoming keys touch are read,
    merged with ``latest_delivery`` and swapped in. The merged rows first go to a staging table beside
    the table, ``<path>.staging``. A run that stops during the swap may leave a month missing; the next
    run finds the complete staging table and swaps it in again before it merges anything. Rerunning
    with the same input, or merging pieces in any order, gives the same table. A new table is written only
    once, since its staging table becomes the table.
    """
    staging = f"{path.rstrip('/')}.staging"
    if path_exists(spark, f"{staging}/_SUCCESS"):
        swap_months(spark, staging, path)
    timed = with_year_month(incoming.where(F.col("datetime").isNotNull()))
    merged_in = timed.select(*CLEAN_COLUMNS, "yr", "mo")
    exists = path_exists(spark, path)
    if exists:
        touched = timed.select("yr", "mo").distinct()
        current = scan_partitioned(spark, path).join(F.broadcast(touched), ["yr", "mo"], "left_semi")
        merged_in = current.select(*CLEAN_COLUMNS, "yr", "mo").unionByName(merged_in)
    # Gathered by day before they are sorted, so that a task sorts no more than its share of days.
    days = gathered(merged_in.select(*CLEAN_COLUMNS), "meter_id", "date")
    merged = latest_delivery(days, ("meter_id", "date", "datetime"))
    if exists:
        write_readings(with_year_month(merged), staging)
    else:
        write_partitioned(merged, staging)
    swap_months(spark, staging, path)
    # An empty staging table marks the swap as done.
    spark.createDataFrame([], PARTITIONED_SCHEMA).write.mode("overwrite").parquet(staging)


def swap_months(spark: SparkSession, staging: str, path: str) -> None:
    """Replaces the months of a table that a staging table holds.

    If there is no table yet, a staging table that is stored by month becomes the table as it is.
    """
    if not path_exists(spark, path) and any(name.startswith("yr=") for name in child_names(spark, staging)):
        move_folder(spark, staging, path)
        return
    merged = spark.read.schema(PARTITIONED_SCHEMA).parquet(staging)
    (
        by_month(merged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("yr", "mo")
        .parquet(path)
    )
