"""Evaluation baskets of held-out buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.labels import apply_aliases, normalize_label
from cohortrec.plans.workspace import write_run_table
from cohortrec.schemas import COHORT_KEYS


def holdout_order_lines(
    holdout_users: DataFrame, buyer_accounts: DataFrame, buyer_orders: DataFrame, order_products: DataFrame
) -> DataFrame:
    """Every order line of held-out buyers with raw segment and city, any date.

    Lines join orders by their own order id; shipments and branches play no part.
    The held-out orders are written first, so that their real size decides how the
    far larger line table is joined: it stays in place unless they are many.
    """
    held = holdout_users.select("user_id")
    accounts = buyer_accounts.join(held, "user_id", "left_semi").select("user_id", "business_segment")
    orders = buyer_orders.join(held, "user_id", "left_semi").select("order_id", "user_id", "city_name")
    orders = write_run_table(orders.join(accounts, "user_id"), "held-out-orders")
    lines = order_products.select("order_id", F.col("package_id").alias("item_id"))
    return lines.join(orders, "order_id").select("user_id", "business_segment", "city_name", "order_id", "item_id")


def order_baskets(lines: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Distinct items per held-out order, labelled with the cleaned cohort.

    Aliases see the raw segment, as in training, unless ``config.alias_holdout`` is off;
    deny lists do not apply, so a denied cohort stays in the evaluation with an empty list.
    """
    aliases = config.segment_alias_map() if config.alias_holdout else {}
    labelled = lines.select(
        "user_id", "order_id", "item_id",
        normalize_label(apply_aliases(F.col("business_segment"), aliases)).alias("business_segment"),
        normalize_label(F.col("city_name")).alias("city_name"),
    ).dropna(subset=COHORT_KEYS)
    return labelled.groupBy("user_id", "order_id", *COHORT_KEYS).agg(
        F.lit(config.holdout_rating).alias("rating"),
        F.sort_array(F.collect_set("item_id")).alias("unique_item_ids"),
    )


def first_basket(baskets: DataFrame) -> DataFrame:
    """The lowest order id per (buyer, segment, city), with its basket.

    A grouped min is a hash aggregate with a partial stage, so a buyer with very
    many orders never sorts them all in one task.
    """
    return baskets.groupBy("user_id", *COHORT_KEYS).agg(
        F.min("order_id").alias("order_id"),
        F.min_by("unique_item_ids", "order_id").alias("unique_item_ids"),
    )


def distinct_cohorts(baskets: DataFrame) -> DataFrame:
    """Cohorts of held-out buyers that need a recommendation list."""
    return baskets.select(*COHORT_KEYS).distinct()
