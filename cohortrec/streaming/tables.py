"""Sink tables that stay correct when a micro-batch is replayed.

``BatchPartitions`` keeps one partition per micro-batch id and overwrites only
that partition, so a replayed batch replaces its own earlier output.

``BucketTable`` holds a keyed table in buckets by key hash. A batch rewrites only the
buckets that hold its keys. Each bucket has two slots: new rows go to the one not in
use, and a one-row pointer, written last, then names the slots in use. Readers follow
the newest pointer, so a batch that fails half-way is never seen, and storage holds at
most two versions of a bucket and of the pointer. The pointer also names the last batch
merged, so a replayed batch is known and left out even where merging twice would count
twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


@dataclass(frozen=True)
class BatchPartitions:
    path: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("batch_id").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame | None:
        return read_if_exists(spark, self.path)


@dataclass(frozen=True)
class BucketTable:
    """A keyed table in ``buckets`` parts by key hash; see the module's text."""

    root: str
    keys: tuple
    buckets: int = 32

    def _head(self, spark: SparkSession) -> tuple[int, int, list[int]]:
        """(newest version, last batch merged, slot of each bucket or -1 while it is empty)."""
        pointers = read_if_exists(spark, f"{self.root}/pointer")
        row = None if pointers is None else pointers.orderBy(F.desc("version")).first()
        if row is None:
            return 0, -1, [-1] * self.buckets
        return row["version"], row["last_batch"], list(row["slots"])

    def read(self, spark: SparkSession, buckets: list[int] | None = None) -> DataFrame | None:
        """The current rows, of some buckets only if they are named; None while there are none."""
        slots = self._head(spark)[2]
        wanted = range(len(slots)) if buckets is None else buckets
        data = f"{self.root}/data"
        paths = [f"{data}/bucket={b}/slot={slots[b]}" for b in wanted if slots[b] >= 0]
        return spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame],
              batch_id: int | None = None) -> list[int]:
        """Replace the buckets that ``batch`` has keys in by ``combine(their rows, batch)``,
        which keeps every key, and return their numbers. A batch that was merged already
        changes nothing if it comes with its ``batch_id``."""
        spark = batch.sparkSession
        version, last_batch, slots = self._head(spark)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(slots))).cast("int")
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]
        if not touched or (batch_id is not None and batch_id <= last_batch):
            return touched
        rows = combine(self.read(spark, touched), batch)
        for b in touched:
            slots[b] = 1 if slots[b] == 0 else 0
        slot = F.element_at(F.array(*[F.lit(s) for s in slots]), F.col("bucket") + 1)
        (rows.withColumn("bucket", bucket).withColumn("slot", slot).hint("rebalance", "bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", "slot").parquet(f"{self.root}/data"))
        pointer = spark.createDataFrame(
            [(version + 1, last_batch if batch_id is None else batch_id, slots, (version + 1) % 2)],
            "version bigint, last_batch bigint, slots array<int>, turn int")
        (pointer.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("turn").parquet(f"{self.root}/pointer"))
        return touched
