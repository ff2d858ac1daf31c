"""Incremental jobs over order tables and stored service replies.

* Purchases: orders, shipments and lines land from their own streams into
  tables partitioned by landing batch. A derive step then joins new orders with
  everything landed, earlier orders with new shipments, and what is earlier in both
  with new lines, so a line that arrives before its shipment or order is joined once
  the last of them lands, and no combination is joined twice. New distinct rows are appended to the log; a progress table records
  which landing batches are done. If a run stops between the append and the
  progress update, the rerun recomputes the same rows and the anti-join
  against the log drops them.
* Baskets and the reply cache are keyed tables upserted per batch through a
  ``BucketTable``, which rewrites only the buckets a batch has keys in; both merges
  are idempotent set operations (union of item sets, newest reply by a total
  order), so replayed or reordered batches give the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.arrays import empty_ids
from cohortrec.operators.interactions import purchase_events
from cohortrec.operators.similarity import latest_replies
from cohortrec.schemas import INTERACTION_KEYS
from cohortrec.streaming.feeds import append_new_interactions
from cohortrec.streaming.runner import run_available
from cohortrec.streaming.tables import BatchPartitions, BucketTable, read_if_exists

ORDER_TABLES = ("buyer_orders", "order_shipments", "order_products")


# Purchases ------------------------------------------------------------------

def land(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Copy the available stream rows into ``path``, one partition per batch."""
    sink = BatchPartitions(path)
    run_available(stream.writeStream.foreachBatch(lambda batch, batch_id: sink.write(batch, batch_id)), checkpoint)


def _progress(spark: SparkSession, path: str) -> dict:
    done = read_if_exists(spark, path)
    if done is None:
        return {}
    return {r["source"]: int(r["batch_id"]) for r in done.collect()}


def derive_purchases(
    spark: SparkSession, landed: dict, branches: DataFrame, buyer_accounts: DataFrame,
    log_path: str, progress_path: str, config: JobConfig = DEFAULT,
) -> None:
    """Append purchases made complete by newly landed rows to the log.

    ``landed`` maps each of the three order tables to its landing folder.
    """
    tables = {name: read_if_exists(spark, path) for name, path in landed.items()}
    if any(df is None for df in tables.values()):
        return
    done = _progress(spark, progress_path)
    newest = {
        name: df.agg(F.max("batch_id")).first()[0] for name, df in tables.items()
    }
    terms, sides = [], dict(tables)
    for name in ORDER_TABLES:
        is_new = F.col("batch_id") > F.lit(done.get(name, -1))
        if newest[name] is not None and newest[name] > done.get(name, -1):
            fresh = sides | {name: tables[name].where(is_new)}
            terms.append(purchase_events(
                fresh["buyer_orders"], fresh["order_shipments"], fresh["order_products"], branches, buyer_accounts, config
            ).select(*INTERACTION_KEYS))
        if name not in done:
            break  # all its rows were new, so nothing earlier is left to join
        sides[name] = tables[name].where(~is_new)
    if terms:
        append_new_interactions(reduce(DataFrame.unionByName, terms), log_path)
    progress = [(name, int(newest[name])) for name in ORDER_TABLES if newest[name] is not None]
    spark.createDataFrame(progress, "source string, batch_id bigint").coalesce(1).write.mode("overwrite").parquet(progress_path)


def run_incremental_purchases(
    spark: SparkSession, streams: dict, branches: DataFrame, buyer_accounts: DataFrame,
    state: str, config: JobConfig = DEFAULT,
) -> DataFrame:
    """Land the available rows of the three order streams, then derive purchases."""
    landed = {}
    for name in ORDER_TABLES:
        landed[name] = f"{state}/landed/{name}"
        land(streams[name], landed[name], f"{state}/checkpoints/{name}")
    log_path = f"{state}/log"
    derive_purchases(spark, landed, branches, buyer_accounts, log_path, f"{state}/progress", config)
    log = read_if_exists(spark, log_path)
    if log is None:
        return spark.createDataFrame([], "user_id bigint, item_id bigint, event_epoch bigint, event_type string")
    return log.select(*INTERACTION_KEYS)


# Baskets --------------------------------------------------------------------

def merge_baskets(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Baskets after adding ``lines``: per order, the sorted union of item sets."""
    delta = lines.groupBy("order_id").agg(F.collect_set("package_id").alias("added"))
    if current is None:
        items = F.sort_array(F.col("added"))
        merged = delta.select("order_id", items.alias("items"))
    else:
        joined = current.select("order_id", "items").join(delta, "order_id", "full_outer")
        items = F.sort_array(F.array_union(F.coalesce(F.col("items"), empty_ids()), F.coalesce(F.col("added"), empty_ids())))
        merged = joined.select("order_id", items.alias("items"))
    return merged.select("order_id", "items", F.size("items").cast("int").alias("n_items"))


def basket_table(state: str) -> BucketTable:
    return BucketTable(f"{state}/basket-buckets/table", ("order_id",))


def run_basket_merge(line_stream: DataFrame, state: str) -> DataFrame:
    table = basket_table(state)
    writer = line_stream.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, merge_baskets, batch_id))
    run_available(writer, f"{state}/basket-buckets/checkpoint")
    return table.read(line_stream.sparkSession)


# Reply cache ----------------------------------------------------------------

REPLY_COLUMNS = ["user_id", "item_id", "fetched_at", "status", "body"]


def merge_replies(current: DataFrame | None, replies: DataFrame) -> DataFrame:
    """Cache after adding ``replies``: the newest reply per buyer and item."""
    rows = replies.select(*REPLY_COLUMNS)
    if current is not None:
        rows = current.select(*REPLY_COLUMNS).unionByName(rows)
    return latest_replies(rows)


def reply_table(state: str) -> BucketTable:
    return BucketTable(f"{state}/reply-buckets/table", ("user_id", "item_id"))


def run_reply_cache(reply_stream: DataFrame, state: str) -> DataFrame:
    table = reply_table(state)
    writer = reply_stream.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, merge_replies, batch_id))
    run_available(writer, f"{state}/reply-buckets/checkpoint")
    return table.read(reply_stream.sparkSession)
