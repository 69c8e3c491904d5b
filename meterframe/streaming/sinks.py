"""Streaming sources and the upsert-table sink used by the aggregation jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.schema import RAW_COLUMNS, RAW_SCHEMA
from meterframe.sources.paths import child_names, delete_folder, path_exists

# Folder of an upsert sink's snapshots (Spark's readers skip names that start with an underscore), and
# the number of micro-batches from one snapshot to the next.
SNAPSHOTS = "_snapshots"
SNAPSHOT_EVERY = 50
# Column of tables that keep the least values of a key (a struct of all of them) instead of the newest.
LEAST = "least"


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings arriving as Parquet files in a folder (or matching a glob), schema declared."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*RAW_COLUMNS)


def _epochs(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of all finished ``epoch=<number>`` folders below a folder, ascending."""
    names = [name for name in child_names(spark, folder) if name.startswith("epoch=")]
    return sorted(int(name.partition("=")[2]) for name in names if path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def _versions(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Rows of the newest snapshot and of all micro-batches after it, with their ``epoch``.

    With ``before``, snapshots from that epoch on are left out.
    """
    snapshots = [n for n in _epochs(spark, f"{path}/{SNAPSHOTS}") if before is None or n < before]
    if not snapshots:
        return spark.read.parquet(path)
    newest = snapshots[-1]
    stored = spark.read.option("basePath", f"{path}/{SNAPSHOTS}").parquet(f"{path}/{SNAPSHOTS}/epoch={newest}")
    later = [f"{path}/epoch={n}" for n in _epochs(spark, path) if n > newest]
    return stored.unionByName(spark.read.option("basePath", path).parquet(*later)) if later else stored


def _current(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the least values or those of the newest epoch; others are dropped before the shuffle."""
    if LEAST in versions.columns:
        return versions.groupBy(*keys).agg(F.min(LEAST).alias(LEAST))
    values = [c for c in versions.columns if c not in (*keys, "epoch")]
    latest = F.max_by(F.struct(*values), F.col("epoch")).alias("v")
    return versions.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def upsert_writer(
    path: str,
    keys: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch's changed rows to ``path/epoch=<id>``.

    A replayed micro-batch (after a restart) overwrites its own epoch folder, so the sink is
    exactly-once; readers keep the newest epoch's row per key (``read_upserted``). If the rows hold their
    values in one struct named ``LEAST``, readers keep the least struct per key instead, so a stream needs
    no state to know which row wins. A micro-batch has one row per key.

    Every ``snapshot_every`` micro-batches the current table is stored as a snapshot. Folders that the
    snapshot before it replaced are then deleted if this writer made them, so a reader has one whole
    interval to finish. ``replaced_folders`` names those left by earlier runs.
    """
    own: set[str] = set()

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        spark, epoch = batch.sparkSession, int(epoch_id)
        rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
        own.add(f"{path}/epoch={epoch}")
        if (epoch + 1) % snapshot_every == 0:
            unused = own.intersection(replaced_folders(spark, path))
            own.add(compact_upserted(spark, path, keys, epoch))
            for folder in unused:
                delete_folder(spark, folder)
            own.difference_update(unused)

    return write


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table of an upsert sink: per key, the row of the newest epoch or the least one.

    Reads the newest snapshot and the micro-batches after it.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no upsert table at {path}")
    rows = _versions(spark, path)
    # A single micro-batch has one row per key already.
    if [name for name in child_names(spark, path) if not name.startswith(".")] != ["epoch=0"]:
        rows = _current(rows, keys)
    return rows.select(*keys, *[F.col(f"{LEAST}.{c}" if LEAST in rows.columns else c).alias(c) for c in values])


def compact_upserted(spark: SparkSession, path: str, keys: Sequence[str], epoch: int) -> str:
    """Stores the table as it is after micro-batch ``epoch``, the newest one, and returns the snapshot's folder.

    A snapshot repeated after a restart is built from the one before it, never from itself.
    """
    versions = _versions(spark, path, before=epoch)
    folder = f"{path}/{SNAPSHOTS}/epoch={epoch}"
    _current(versions, keys).write.mode("overwrite").parquet(folder)
    return folder


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of an upsert sink that the newest snapshot replaces: removing them changes no result."""
    snapshots = _epochs(spark, f"{path}/{SNAPSHOTS}")
    if not snapshots:
        return []
    batches = [f"{path}/epoch={n}" for n in _epochs(spark, path) if n <= snapshots[-1]]
    return batches + [f"{path}/{SNAPSHOTS}/epoch={n}" for n in snapshots[:-1]]
