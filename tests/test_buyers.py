"""Personal lists and cart suggestions against plain recomputation."""

from __future__ import annotations
from datetime import datetime, timezone

import numpy as np
import pytest

from cohortrec.config import DEFAULT
from cohortrec.operators import carts, similarity
from cohortrec.sources.tables import load_sources

K = 4


def test_open_carts_of_hand_written_events(spark):
    at = lambda s: datetime.fromtimestamp(s, timezone.utc)
    adds = spark.createDataFrame(
        [(1, 10, 100), (1, 10, 300), (1, 11, 200), (1, 12, 201), (2, 10, 5), (3, 13, 5), (4, 10, 9)],
        "user_id bigint, item_id bigint, event_epoch bigint")
    accounts = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    orders = spark.createDataFrame([(1, at(200.9)), (1, at(50)), (2, at(5)), (None, at(999))], "user_id bigint, order_date timestamp")
    items = carts.open_cart_items(adds, accounts, orders)
    assert {tuple(r) for r in items.collect()} == {(1, 10, 300), (1, 12, 201), (3, 13, 5)}
    near = spark.createDataFrame(
        [(10, 12, 0.9), (10, 20, 0.3), (12, 20, 0.3), (10, 21, 0.6), (12, 22, 0.7), (99, 23, 1.0)],
        "item_id bigint, similar_item_id bigint, score double")
    found = {r["user_id"]: tuple(r)[1:] for r in carts.cart_suggestions(items, near).collect()}
    assert found == {1: ([10, 12], 300, [22, 20, 21]), 3: ([13], 5, [])}


@pytest.mark.parametrize("split", [DEFAULT.pair_split_items, 3])
def test_asked_neighbours_equal_those_of_the_full_table(spark, smoke_dir, split):
    s, config = load_sources(spark, smoke_dir), DEFAULT.replace(pair_split_items=split)
    tables = (s.buyer_orders, s.order_products, s.holdout_users, config)
    full = [tuple(r) for r in similarity.similar_items(*tables).collect()]
    some = sorted({r[0] for r in full})[::7]
    asked = spark.createDataFrame([(i,) for i in [*some, *some, -5]], "item_id bigint")
    found = similarity.similar_items(*tables, asked)
    assert sorted(map(tuple, found.collect())) == sorted(r for r in full if r[0] in set(some))
    # The orders are reduced to those that hold an asked item before pairs form.
    pairs = found._jdf.queryExecution().optimizedPlan().toString()
    assert pairs.count("Join LeftSemi") >= 3
