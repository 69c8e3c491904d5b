"""Working folders for jobs that must materialise intermediate tables.

Jobs never invent a machine-local folder: scratch output goes under the shared folder the cluster
names in ``spark.checkpoint.dir``, so it survives the loss of any executor and is visible to all.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be configured (``spark.checkpoint.dir``); a missing setting is an error.
    Only a single-machine ``local`` session without the setting gets a new temporary folder,
    which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job output")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterframe-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/meterframe/{name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the checkpoint root that is deleted when the block ends."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder; for folders that the calling job made itself in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Gives a folder that the calling job made a new, unused name."""
    s, d = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (src, dst))
    if path_exists(spark, dst) or not s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(s, d):
        raise OSError(f"cannot move {src} to {dst}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(p)]


def copy_file(spark: SparkSession, src: str, dst_dir: str) -> str:
    """Copies one file into a folder (created if needed) and returns the new path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst_dir)
    dst_fs = d.getFileSystem(conf)
    dst_fs.mkdirs(d)
    target = jvm.org.apache.hadoop.fs.Path(d, s.getName())
    jvm.org.apache.hadoop.fs.FileUtil.copy(s.getFileSystem(conf), s, dst_fs, target, False, conf)
    return target.toString()
