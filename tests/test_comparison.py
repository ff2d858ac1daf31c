"""Comparison of recommenders on hand-written baskets and lists."""

from __future__ import annotations

from cohortrec.operators import recommend
from cohortrec.plans import modeling

COHORT = "business_segment string, city_name string"


def test_most_popular_items_rank_by_buyers(spark):
    rows = [(u, i, "view", "s", "a", 3.0) for u, i in [(1, 5), (2, 5), (1, 4), (1, 4), (1, 4), (2, 0), (3, 0), (4, 0), (1, 3)]]
    ratings = spark.createDataFrame(rows, f"user_id bigint, item_id bigint, event_type string, {COHORT}, rating double")
    top = recommend.most_popular_items(recommend.cohort_item_popularity(ratings)).collect()
    assert [r["item_id"] for r in sorted(top, key=lambda r: r["rank"])] == [5, 3, 4]


def test_all_recommenders_are_compared_on_the_same_baskets(spark, smoke_dir):
    rows = {r["recommender"]: r for r in modeling.recommender_comparison(spark, smoke_dir).collect()}
    assert set(rows) == {"popular", "baseline", "model"}
    assert len({r["baskets"] for r in rows.values()}) == 1 and rows["popular"]["better"] == rows["popular"]["worse"] == 0
    assert all(0 <= r["mean_hit_rate"] <= 1 and 0 <= r["mean_ndcg"] <= 1 for r in rows.values())
