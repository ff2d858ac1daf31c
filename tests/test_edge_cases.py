"""Results written out by hand for inputs that are easy to get wrong."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT
from cohortrec.functions.replies import reply_items, reply_outcome
from cohortrec.operators import audits as au
from cohortrec.operators import similarity
from cohortrec.operators.interactions import filter_event_types
from cohortrec.plans import audits, extraction, workspace
from cohortrec.schemas import FEED_EVENTS

# Made-up service replies, some deliberately malformed.
REPLIES = [
    ('{"recommendedItems": "[1, 2]"}', [1, 2], "ok"),
    ("{\"recommendedItems\": \"['3', '4']\"}", [3, 4], "ok"),
    ('{"recommendedItems": "[]"}', [], "empty"),
    ('{"recommendedItems": "[1, 2]"} more', [], "malformed"),
    ('{"recommendedItems": "[1]"},{}', [], "malformed"),
    ('{"a": {"recommendedItems": "[1, 2]"}, "recommendedItems": [1, 2]}', [], "malformed"),
    ("", [], "malformed"),
    (None, [], "malformed"),
]


def test_replies(spark):
    rows = spark.createDataFrame([(i, 200, b) for i, (b, _, _) in enumerate(REPLIES)], "i int, status int, body string")
    status, body = F.col("status"), F.col("body")
    found = rows.select("i", reply_items(status, body), reply_outcome(status, body)).orderBy("i").collect()
    assert [(list(r[1]), r[2]) for r in found] == [(items, outcome) for _, items, outcome in REPLIES]


def test_feed_reasons(spark):
    early, late = datetime(2023, 1, 1), datetime(2023, 1, 2)
    cases = [(" 7", 1, early, late, None), ("99999999999999999999", 1, early, late, "unknown_user"),
             ("7x", 1, early, late, "bad_user"), ("null", 1, early, late, "missing_user"),
             ("7", None, early, late, "missing_item"), ("7", 1, late, early, "arrived_before_event")]
    values = [{"timestamp": t, "user_id": u, "package_id": p, "platform": "ios", "feed": "item_view", "received_at": r}
              for u, p, t, r, _ in cases]
    feed = spark.createDataFrame([tuple(v[f.name] for f in FEED_EVENTS) for v in values], FEED_EVENTS)
    accounts = spark.createDataFrame([(7,)], "user_id long")
    found = au.tag_feed_rows(feed, accounts).collect()
    key = lambda r: (r["user_id"], r["package_id"], r["timestamp"])
    assert {key(r): r["reason"] for r in found} == {(u, p, t): reason for u, p, t, _, reason in cases}


def test_earlier_results_stay_readable(spark, smoke_dir):
    first = extraction.prepare_ratings(spark, smoke_dir)
    expected = first.count()
    purchases = extraction.prepare_ratings(spark, smoke_dir, DEFAULT.replace(event_types=("Purchase",)))
    assert {r[0] for r in purchases.select("rating").distinct().collect()} == {5.0}
    assert first.count() == expected > purchases.count()


def test_event_types(spark, smoke_dir):
    everything = extraction.extract_interactions(spark, smoke_dir)
    kinds = {r[0] for r in everything.select("event_type").distinct().collect()}
    assert kinds == {"Purchase", "add-to-cart", "View", "search"}
    chosen = extraction.filter_event_type(spark, smoke_dir)
    assert chosen.count() == everything.where("event_type = 'Purchase'").count() > 0
    assert filter_event_types(everything, []).count() == 0
    assert filter_event_types(everything, ["purchase"]).count() == 0


def test_every_leak_is_stored(spark, smoke_dir, monkeypatch):
    leaks = spark.range(30).select(F.lit("ratings").alias("source"), F.col("id").alias("user_id"))
    monkeypatch.setattr(audits.au, "holdout_leaks", lambda *a, **k: leaks)
    with pytest.raises(audits.HoldoutLeak, match="30 held-out") as error:
        audits.holdout_leak_check(spark, smoke_dir)
    assert spark.read.parquet(str(error.value).rsplit(" ", 1)[1]).count() == 30


def ratings(spark, n_users=30, n_items=12):
    pair = F.col("id")
    return spark.range(n_users * n_items).select(
        (pair % n_users).alias("user_id"), F.floor(pair / n_users).cast("long").alias("item_id"),
        (F.pmod(F.xxhash64(pair), F.lit(4)) + 2).cast("double").alias("rating"))


def test_run_tables_are_removed_on_request(spark):
    table = workspace.write_run_table(spark.range(3), "sample")
    path = table.inputFiles()[0]
    assert workspace.remove_run_tables(spark) >= 1
    with pytest.raises(Exception):
        spark.read.parquet(path).count()


def test_pairs_of_baskets_set_the_number_of_join_tasks(spark, monkeypatch):
    baskets = spark.range(40).selectExpr("id div 20 order_id", "id % 20 item_id")  # 2 baskets of 20 items
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 20)
    assert similarity.pair_tasks(baskets) == 40
    counts = similarity.item_cooccurrence_counts(baskets)
    assert {tuple(r) for r in counts.collect()} == {(a, b, 2, 2, 2) for b in range(20) for a in range(b)}
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
