"""Drawing held-out buyers, and the settings of the evaluation."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT
from cohortrec.operators import baskets, holdout
from cohortrec.plans import accounts, evaluation, extraction, modeling
from cohortrec.sources.tables import load_sources


@pytest.fixture(scope="module")
def shop(spark):
    """200 made-up buyers; those from 100 on lack a segment, a city, an item or an order."""
    accounts_ = spark.createDataFrame(
        [(u, None if u % 4 == 0 and u >= 100 else "s") for u in range(200)], "user_id bigint, business_segment string")
    orders = spark.createDataFrame(
        [(u * 10 + n, u, None if u % 4 == 1 and u >= 100 else "c") for u in range(200) for n in range(1 + u % 3)
         if u < 100 or u % 4 != 2], "order_id bigint, user_id bigint, city_name string")
    lines = orders.select("order_id", F.when((F.col("user_id") < 100) | (F.col("user_id") % 4 != 3), 7).cast("long").alias("package_id"))
    return accounts_, orders, lines


def drawn(tables, n, seed):
    return sorted(r["user_id"] for r in holdout.draw_buyers(*tables, n, seed).collect())


def test_a_draw_depends_on_eligible_buyers_and_seed_only(shop, monkeypatch):
    accounts_, orders, lines = shop
    first = drawn(shop, 12, 1)
    assert len(set(first)) == 12 and max(first) < 100
    assert drawn(shop, 12, 2) != first
    shuffled = (accounts_.repartition(5), orders.union(orders).repartition(3, "city_name"), lines.union(lines))
    assert drawn(shuffled, 12, 1) == first
    monkeypatch.setattr(holdout, "SPARE", 0.01)  # the front of the order has to grow
    assert drawn(shop, 12, 1) == first
    assert drawn(shop, 1000, 1) == list(range(100))
    assert drawn((accounts_.limit(0), orders, lines), 12, 1) == []


def test_every_buyer_is_drawn_as_often(spark):
    """Over 1,000 seeds, groups fixed beforehand get their share of the draws."""
    order = Window.partitionBy("seed").orderBy("place")
    places = spark.range(90).withColumnRenamed("id", "user_id").crossJoin(spark.range(1000).select(F.col("id").cast("int").alias("seed")))
    chosen = places.withColumn("place", holdout.draw_place(F.col("seed"))).withColumn("n", F.row_number().over(order)).where("n <= 30")
    shares = chosen.agg(F.avg((F.col("user_id") < 30).cast("int")), F.avg((F.col("user_id") % 2).cast("int"))).first()
    assert abs(shares[0] - 1 / 3) < 0.02 and abs(shares[1] - 1 / 2) < 0.02


def test_jobs_hold_out_the_drawn_buyers(spark, smoke_dir):
    config = DEFAULT.replace(holdout_draw=(5, 7))
    with pytest.raises(ValueError, match="run draw_holdout_users"):
        extraction.build_ratings(spark, smoke_dir, config)
    held = {r["user_id"] for r in accounts.draw_holdout_users(spark, smoke_dir, 5, 7).collect()}
    assert len(held) == 5
    assert {r["user_id"] for r in evaluation.order_baskets(spark, smoke_dir, config).collect()} == held
    assert not held & {r["user_id"] for r in extraction.build_ratings(spark, smoke_dir, config).collect()}
    given = {r["user_id"] for r in load_sources(spark, smoke_dir).holdout_users.collect()}
    assert {r["user_id"] for r in evaluation.order_baskets(spark, smoke_dir).collect()} <= given


def test_held_out_segments_without_aliases(spark):
    lines = spark.createDataFrame(
        [(1, " Semi Wholesale", "A", 1, 5), (2, "Semi Wholesale", "A", 2, 5)],
        "user_id bigint, business_segment string, city_name string, order_id bigint, item_id bigint")
    segments = lambda config: [r[0] for r in baskets.order_baskets(lines, config).orderBy("user_id").select("business_segment").collect()]
    assert segments(DEFAULT) == ["semi wholesale", "wholesale"]
    assert segments(DEFAULT.replace(alias_holdout=False)) == ["semi wholesale", "semi wholesale"]


def test_settings_move_only_what_they_may(spark, smoke_dir):
    rows = {(r["rating_column"], r["alias_holdout"]): r for r in modeling.evaluation_settings(spark, smoke_dir).collect()}
    assert set(rows) == {(c, a) for c in ("rating", "decayed_rating") for a in (True, False)}
    assert len({r["baskets"] for r in rows.values()}) == 1
    for aliases in (True, False):
        assert rows["rating", aliases]["empty_lists"] == rows["decayed_rating", aliases]["empty_lists"]
    report = modeling.holdout_report(spark, smoke_dir).collect()
    usual = rows["rating", True]
    assert usual["baskets"] == len(report)
    assert usual["rows_with_hit"] == sum(r["hit_rate"] > 0 for r in report)
    assert usual["mean_hit_rate"] == pytest.approx(sum(r["hit_rate"] for r in report) / len(report))
    decayed = modeling.fit_or_load(spark, smoke_dir, DEFAULT.replace(rating_column="decayed_rating", alias_holdout=False))
    plain = modeling.fit_or_load(spark, smoke_dir)
    assert decayed.source != plain.source and decayed.meta["max_rating"] < 2 < plain.meta["max_rating"]
