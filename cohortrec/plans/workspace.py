"""Where jobs keep the tables they write.

``job_path`` names a folder that later runs find again (stored models, stream
state). ``run_path`` names a fresh folder for one run, so a table that an
earlier call returned is never overwritten; ``remove_run_tables`` deletes those
folders once their results are no longer needed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

_run_folders: dict[str, list[str]] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    active = sc.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
    )


def job_path(spark: SparkSession, job: str, base: str, *parts: str) -> str:
    """A stable folder for one job over one input folder."""
    key = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return "/".join([checkpoint_root(spark), "cohortrec", job, key, *parts])


def run_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A new folder that only this call uses."""
    folder = "/".join([checkpoint_root(spark), "cohortrec", "runs", f"{job}-{uuid.uuid4().hex}"])
    _run_folders.setdefault(spark.sparkContext.applicationId, []).append(folder)
    return "/".join([folder, *parts])


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet, replacing an earlier version, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_run_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back: cuts the lineage, and
    the files survive the loss of any executor."""
    return write_table(df, run_path(df.sparkSession, job))


def remove_run_tables(spark: SparkSession) -> int:
    """Delete the run folders this session made; DataFrames over them end with it."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    folders = _run_folders.pop(spark.sparkContext.applicationId, [])
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)
    return len(folders)
