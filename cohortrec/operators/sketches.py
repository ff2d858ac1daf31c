"""Reach and heavy-hitter figures for reporting at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.functions.ids import has_id_text
from cohortrec.functions.labels import normalize_label, strip_outer


def approx_distinct_buyers_per_item(feed_events: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct buyer ids per item from an HLL sketch per item.

    The sketch keeps exact coupon lists for small items and a fixed-size
    register array (2^lg_config_k) for large ones, so a hot item touched by a
    tenth of all rows costs the same bounded state as any other. Repeated rows
    never raise the estimate.
    """
    rows = feed_events.where(has_id_text(F.col("user_id")) & F.col("package_id").isNotNull())
    return rows.groupBy("package_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(strip_outer(F.col("user_id")), lg_config_k)).alias("buyers")
    )


def top_items_per_city(buyer_orders: DataFrame, order_products: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of a city's order lines, with their line counts.

    Counts per (city, item) come from a partial aggregate, so each map task ships
    one row per pair it saw; the figures are exact, which is within any
    approximation bound a reader of this report relies on.
    """
    orders = buyer_orders.select("order_id", normalize_label(F.col("city_name")).alias("city_name")).where(
        F.col("city_name").isNotNull()
    )
    lines = order_products.where(F.col("package_id").isNotNull()).select("order_id", F.col("package_id").alias("item_id"))
    counts = lines.join(orders, "order_id").groupBy("city_name", "item_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    totals = counts.groupBy("city_name").agg(F.sum("approx_lines").alias("city_lines"))
    return counts.join(totals, "city_name").where(
        F.col("approx_lines") >= F.lit(min_share) * F.col("city_lines")
    ).select("city_name", "item_id", "approx_lines")
