"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterframe.sources.paths import scratch_path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read, typed."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new shared folder and returns it as read from there.

    Later steps then start from files that outlive any executor instead of repeating the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
