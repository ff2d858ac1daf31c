"""Jobs that look back, against hand-written results and month-by-month rebuilds."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from cohortrec.config import DEFAULT
from cohortrec.operators import conversion, recommend
from cohortrec.operators.ratings import prepare_ratings, rating_triples
from cohortrec.plans import extraction, history
from cohortrec.plans.history import THIRTY_DAYS
from cohortrec.sources.tables import load_sources

EVENTS = "user_id bigint, item_id bigint, event_epoch bigint, event_type string"
W = THIRTY_DAYS


def test_conversion_of_hand_written_events(spark):
    events = spark.createDataFrame([
        (1, 10, 5 * W, "View"),                 # bought a second later
        (1, 10, 5 * W + 1, "View"),             # the purchase of the same second does not count; the next does
        (1, 10, 5 * W + 1, "search"),
        (1, 10, 6 * W + 1, "View"),             # 29 days before the last purchase
        (1, 11, 5 * W, "View"),                 # bought exactly one window later
        (1, 12, 5 * W, "View"),                 # bought a second too late
        (2, 10, 5 * W, "search"),               # another buyer's purchase
        (1, 10, 6 * W + 86402, "add-to-cart"),  # its window is not over
    ], EVENTS)
    purchases = spark.createDataFrame([
        (1, 10, 5 * W + 1), (1, 10, 5 * W + 3601), (1, 11, 6 * W), (1, 12, 6 * W + 1), (1, 10, 7 * W - 86399 + 2 * 86400),
    ], "user_id bigint, item_id bigint, event_epoch bigint")
    found = {r["event_type"]: tuple(r)[1:] for r in conversion.conversion_by_type(events, purchases, W).collect()}
    hours = (1 + 3600 + 30 * 86400) / 3 / 3600
    assert found == {"View": (3.0, 5, 3, 0.6, hours), "search": (2.0, 2, 1, 0.5, 1.0)}
    assert conversion.conversion_by_type(events, purchases.limit(0), W).count() == 0


def test_conversion_of_whole_tables(spark, smoke_dir):
    events = {tuple(r) for r in extraction.event_feed_scan(spark, smoke_dir).collect() if r["item_id"]}
    bought = {}
    for user, item, at, _ in extraction.purchase_events(spark, smoke_dir).collect():
        if item:
            bought.setdefault((user, item), set()).add(at)
    last = max(max(times) for times in bought.values())
    expected = {}
    for user, item, at, kind in events:
        if at <= last - W:
            waits = [t - at for t in bought.get((user, item), ()) if 0 < t - at <= W]
            expected.setdefault(kind, []).append(min(waits, default=None))
    found = {r["event_type"]: r for r in history.event_conversion(spark, smoke_dir).collect()}
    assert set(found) == set(expected)
    for kind, waits in expected.items():
        done = [w for w in waits if w is not None]
        assert (found[kind]["events"], found[kind]["converted"]) == (len(waits), len(done))
        assert abs(found[kind]["mean_hours"] - sum(done) / len(done) / 3600) < 1e-6


def known_before(sources, day: date):
    """The source tables as they were when ``day`` began."""
    start = F.lit(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))
    return replace(sources, feed_events=sources.feed_events.where(F.col("timestamp") < start),
                   buyer_orders=sources.buyer_orders.where(F.col("order_date") < start))


def test_backtest_equals_lists_rebuilt_from_cut_tables(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = history.new_buyer_backtest(spark, base).collect()
    assert len({r["user_id"] for r in rows}) == len(rows) > 0
    assert min(r["month"] for r in rows) >= date(2023, 2, 1) and max(r["month"] for r in rows) <= date(2024, 3, 1)
    sources, everyone = load_sources(spark, base), DEFAULT.replace(active_year=None)
    for month in (date(2023, 3, 1), date(2024, 1, 1)):
        ratings = prepare_ratings(known_before(sources, month), everyone)
        top = recommend.cohort_top_items(recommend.cohort_candidates(ratings), rating_triples(ratings), everyone)
        lists = {}
        for r in sorted(top.collect(), key=lambda r: r["rank"]):
            lists.setdefault((r["business_segment"], r["city_name"]), []).append(r["item_id"])
        of_month = [r for r in rows if r["month"] == month]
        assert of_month and any(r["recommended_items"] for r in of_month)
        for r in of_month:
            assert r["recommended_items"] == lists.get((r["business_segment"], r["city_name"]), [])
            basket = set(r["unique_item_ids"])
            assert r["hit_rate"] == (len(basket & set(r["recommended_items"])) / len(basket) if basket else 0)
