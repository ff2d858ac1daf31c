"""Streaming and incremental jobs fed in pieces, with restarts and replays.

Source tables are cut into several Parquet files that are added to a landing
folder step by step; every step is a fresh run of the job that resumes from
its stored progress. The final result must equal the reference SQL over the
whole table.
"""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import compare
from cohortrec.plans import reference_sql, streams
from cohortrec.sources.tables import read_table
from cohortrec.streaming import feeds, orders
from cohortrec.streaming.tables import BucketTable
from compare import duck_for


def cut(source: Path, parts: int) -> list:
    """Row slices of a Parquet file, in file order, as Arrow tables."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts) if i * step < table.num_rows]


def deliver(folder: Path, name: str, pieces, start: int) -> None:
    target = folder / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    for i, piece in enumerate(pieces, start):
        pq.write_table(piece, target / f"part-{i:04d}.parquet")


def check(spark, result, full_base, name):
    columns = result.columns
    expected = compare.rows_of_duck(duck_for(full_base), reference_sql.statement(name), columns)
    problem = compare.diff(compare.rows_of_spark(result, columns), expected)
    assert problem is None, problem


def test_purchases_from_lines_that_arrive_before_their_orders(spark, smoke_dir):
    landing = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in ("branches", "buyer_accounts"):
        shutil.copy(Path(smoke_dir) / f"{name}.parquet", landing / f"{name}.parquet")
    cuts = {name: cut(Path(smoke_dir) / f"{name}.parquet", 3) for name in orders.ORDER_TABLES}
    # Lines first, then shipments, then orders, with a run after each delivery.
    sent = {name: 0 for name in orders.ORDER_TABLES}
    schedule = [("order_products", 2), ("order_shipments", 1), ("buyer_orders", 1),
                ("order_products", 1), ("order_shipments", 2), ("buyer_orders", 2)]
    for name, count in schedule:
        deliver(landing, name, cuts[name][sent[name]:sent[name] + count], sent[name])
        sent[name] += count
        streams.incremental_purchase_events(spark, str(landing))
    result = streams.incremental_purchase_events(spark, str(landing))
    check(spark, result, smoke_dir, "incremental_purchase_events")


def test_basket_merge_ignores_replayed_batches(spark, smoke_dir, scratch):
    lines = read_table(spark, smoke_dir, "order_products")
    batches = [lines.where(F.pmod(F.xxhash64("order_id", "package_id", "quantity"), F.lit(3)) == i) for i in range(3)]
    table = orders.basket_table(tempfile.mkdtemp(prefix="baskets-", dir=scratch))
    for batch in [batches[2], batches[0], batches[2], batches[1], batches[0]]:
        table.merge(batch, orders.merge_baskets)
    check(spark, table.read(spark), smoke_dir, "order_basket_merge")


def test_reply_cache_is_independent_of_batch_order(spark, smoke_dir, scratch):
    replies = read_table(spark, smoke_dir, "similarity_responses")
    newest_first = replies.orderBy(F.desc("fetched_at")).coalesce(1)
    batches = newest_first.randomSplit([1.0, 1.0, 1.0], seed=7)
    table = orders.reply_table(tempfile.mkdtemp(prefix="cache-", dir=scratch))
    for batch in reversed(batches):
        table.merge(batch, orders.merge_replies)
    table.merge(batches[0], orders.merge_replies)
    check(spark, table.read(spark), smoke_dir, "similarity_responses_latest")


def test_small_batch_rewrites_only_its_buckets(spark, scratch):
    table = BucketTable(tempfile.mkdtemp(prefix="buckets-", dir=scratch), ("order_id",))
    assert table.read(spark) is None
    lines = spark.range(500).select(F.col("id").alias("order_id"), (F.col("id") * 2).alias("package_id"))
    assert sorted(table.merge(lines, orders.merge_baskets, 0)) == list(range(32))

    def files():
        return {f: f.stat().st_mtime_ns for f in Path(table.root, "data").rglob("*.parquet")}

    before = files()
    small = spark.createDataFrame([(7, 1), (7, 14), (9999, 5)], "order_id bigint, package_id bigint")
    touched = table.merge(small, orders.merge_baskets, 1)
    added = {f for f in files() if f not in before}
    assert len(touched) <= 2 and before.items() <= files().items()
    assert {f.parent.parent.name for f in added} == {f"bucket={b}" for b in touched}
    found = {r["order_id"]: r["items"] for r in table.read(spark).collect()}
    assert len(found) == 501 and found[7] == [1, 14] and found[9999] == [5] and found[8] == [16]
    after = files()
    assert table.merge(small, orders.merge_baskets, 1) == touched and files() == after
    assert table.merge(small.limit(0), orders.merge_baskets, 2) == []


def test_hourly_counts_are_current_after_each_batch_and_replay(spark, smoke_dir, scratch):
    state = tempfile.mkdtemp(prefix="hours-", dir=scratch)
    assert feeds.current_hourly_counts(spark, state).count() == 0
    rows = read_table(spark, smoke_dir, "feed_events")
    halves = [rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == i) for i in range(2)]
    feeds.count_batch(state, halves[0], 0)
    so_far = feeds.hourly_counts(feeds.hourly_partials(halves[0]))
    assert sorted(feeds.current_hourly_counts(spark, state).select(so_far.columns).collect()) == sorted(so_far.collect())
    # The run stops after adding the batch, before its counts are published.
    feeds.hourly_tables(state)[0].merge(feeds.hourly_partials(halves[1]), feeds.add_partials, 1)
    feeds.count_batch(state, halves[1], 1)
    check(spark, feeds.current_hourly_counts(spark, state), smoke_dir, "stream_hourly_feed_counts")
