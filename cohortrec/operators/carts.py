"""Open carts: what buyers added since their last order, and what goes with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.arrays import or_empty
from cohortrec.functions.time import epoch_seconds


def open_cart_items(adds: DataFrame, buyer_accounts: DataFrame, buyer_orders: DataFrame) -> DataFrame:
    """(user_id, item_id, last_added) of cart adds later than the buyer's last order.

    Repeated adds shrink to one row before orders are looked at, since only the latest
    can still be open; any order closes the whole cart."""
    latest = adds.groupBy("user_id", "item_id").agg(F.max("event_epoch").alias("last_added"))
    closed = buyer_orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        epoch_seconds(F.max("order_date")).alias("closed"))
    buyers = buyer_accounts.select("user_id").join(closed, "user_id", "left")
    still_open = F.col("closed").isNull() | (F.col("last_added") > F.col("closed"))
    return latest.join(buyers, "user_id").where(still_open).select("user_id", "item_id", "last_added")


def cart_suggestions(cart_items: DataFrame, neighbours: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """One row per cart: its items, when it was last added to, and the ``config.k`` items
    whose similarity to the cart's items adds up to most, without those in it."""
    carts = cart_items.groupBy("user_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("cart_items"), F.max("last_added").alias("last_added"))
    scored = cart_items.join(neighbours.select("item_id", "similar_item_id", "score"), "item_id").groupBy(
        "user_id", F.col("similar_item_id").alias("item_id")).agg(
        F.round(F.sum("score"), config.score_decimals).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    ranked = scored.join(cart_items, ["user_id", "item_id"], "left_anti").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= config.k)
    lists = ranked.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("ranked"))
    return carts.join(lists, "user_id", "left").select(
        "user_id", "cart_items", "last_added", or_empty(F.col("ranked.item_id")).alias("suggested_items"))
