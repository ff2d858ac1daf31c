"""Running totals within groups, for groups of any size.

A window over a whole group would put a hot group into one task. Here each group
is cut into hash buckets: totals run inside each bucket, and the buckets' own
totals, one row each, run once more. With as many buckets as the square root of
the row count, neither level has a long run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    rows: DataFrame, keys: list[str], order: list[str], value: str, name: str, n_rows: int,
    summed: DataFrame | None = None,
) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``value`` over the rows before this one in
    its group. The order is by a hash of ``order``, then ``order`` itself, and is the
    same on every run. ``keys`` hold no nulls; ``n_rows`` is the size of ``rows``,
    which is read twice, unless ``summed`` has the same rows in a cheaper form."""
    bucket = F.pmod(F.xxhash64(*order), F.lit(math.isqrt(max(n_rows, 1)) + 1))
    placed = rows.withColumn("__bucket", bucket)
    summed = placed if summed is None else summed.withColumn("__bucket", bucket)
    before = Window.partitionBy(*keys, "__bucket").orderBy(*order, value).rowsBetween(
        Window.unboundedPreceding, -1)
    buckets_before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    starts = summed.groupBy(*keys, "__bucket").agg(F.sum(value).alias("__sum")).select(
        *keys, "__bucket", F.coalesce(F.sum("__sum").over(buckets_before), zero).alias("__start"))
    return (
        placed.withColumn("__within", F.coalesce(F.sum(value).over(before), zero))
        .join(starts, [*keys, "__bucket"])
        .withColumn(name, F.col("__start") + F.col("__within"))
        .drop("__bucket", "__within", "__start")
    )
