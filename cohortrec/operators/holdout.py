"""Drawing the buyers that an evaluation keeps out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrec.functions.vectors import unit_uniform
from cohortrec.operators.baskets import holdout_order_lines
from cohortrec.plans.workspace import write_run_table

#: Buyers looked at first, for each buyer to draw.
SPARE = 8


def draw_place(seed: int) -> Column:
    """Where a buyer stands in the random order of a seed, from 0 to 1."""
    return unit_uniform(F.lit("holdout"), F.lit(seed), F.col("user_id"))


def draw_buyers(
    buyer_accounts: DataFrame, buyer_orders: DataFrame, order_products: DataFrame, buyers: int, seed: int
) -> DataFrame:
    """``buyers`` random user_ids, or all eligible ones if they are fewer: those with a
    segment and an order that has a city and an item.

    The seed puts all buyers in a random order, and the first eligible ones are drawn. Only
    the front of that order is checked for orders, and ten times as much of it if that holds
    too few, so the order lines are filtered for few buyers instead of being shuffled.
    """
    named = buyer_accounts.where(F.col("business_segment").isNotNull()).select("user_id").dropna().distinct()
    front = SPARE * buyers / max(named.count(), 1)
    while True:
        asked = write_run_table(named.where(draw_place(seed) < front), "asked-buyers")
        lines = holdout_order_lines(asked, buyer_accounts, buyer_orders, order_products)
        eligible = write_run_table(
            lines.dropna(subset=["business_segment", "city_name", "item_id"]).select("user_id").distinct(),
            "eligible-buyers")
        if front >= 1 or eligible.count() >= buyers:
            return eligible.orderBy(draw_place(seed), "user_id").limit(buyers)
        front *= 10
