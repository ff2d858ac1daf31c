"""Report CSV round trip, reach and heavy-hitter estimates, and the leak check."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortrec.operators import audits as au
from cohortrec.plans import audits, reference_sql
from compare import duck_for


def test_distinct_buyer_estimates_within_bounds(spark, smoke_dir):
    estimate = {r["package_id"]: r["buyers"] for r in audits.approx_distinct_buyers_per_item(spark, smoke_dir).collect()}
    exact = dict(duck_for(smoke_dir).sql(
        "SELECT package_id, count(DISTINCT trim(user_id)) FROM feed_events "
        "WHERE user_id IS NOT NULL AND user_id <> 'null' AND package_id IS NOT NULL GROUP BY package_id"
    ).fetchall())
    assert set(estimate) == set(exact)
    for item, true in exact.items():
        bound = 0.02 if true <= 100 else 0.05
        assert abs(estimate[item] - true) <= bound * true + 1e-9


def test_heavy_hitters_per_city_within_bounds(spark, smoke_dir):
    found = {(r["city_name"], r["item_id"]): r["approx_lines"]
             for r in audits.approx_top_items_per_city(spark, smoke_dir).collect()}
    city = reference_sql.definition("normalize_labels").split(" AS city_name")[0].removeprefix("SELECT order_id, ")
    exact = duck_for(smoke_dir).sql(
        f"WITH l AS (SELECT {city.replace('city_name', 'o.city_name')} AS city, p.package_id AS item FROM order_products p "
        "JOIN buyer_orders o USING (order_id) WHERE p.package_id IS NOT NULL AND o.city_name IS NOT NULL) "
        "SELECT city, item, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share "
        "FROM l GROUP BY city, item"
    ).fetchall()
    for city, item, n, share in exact:
        if share >= 0.015:
            assert (city, item) in found
        if share < 0.005:
            assert (city, item) not in found
        if (city, item) in found:
            assert abs(found[(city, item)] - n) <= 0.1 * n


def test_leak_check_reports_and_fails_on_a_leaked_buyer(spark):
    holdout = spark.createDataFrame([(1,), (2,)], "user_id bigint")
    ratings = spark.createDataFrame([(2, 10), (3, 11)], "user_id bigint, item_id bigint")
    similarity = spark.createDataFrame([(4,)], "user_id bigint")
    leaks = au.holdout_leaks(holdout, ratings=ratings, similarity=similarity)
    assert [tuple(r) for r in leaks.collect()] == [("ratings", 2)]
    assert au.holdout_leaks(holdout, similarity=similarity).isEmpty()


def test_leak_check_job_passes_on_clean_pipeline(spark, smoke_dir):
    assert audits.holdout_leak_check(spark, smoke_dir).count() == 0
