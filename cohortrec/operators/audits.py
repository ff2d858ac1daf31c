"""Data checks run before the tables are used: labels, order links, feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.ids import has_id_text, is_integer_text, parse_id
from cohortrec.functions.labels import apply_aliases, in_list, normalize_label
from cohortrec.functions.time import within_year
from cohortrec.operators.interactions import filter_active_users
from cohortrec.schemas import FEED_EVENTS


def canonical_segment(c, config: JobConfig = DEFAULT):
    """Raw segment after aliases, lower-cased and stripped; NULL stays NULL."""
    return normalize_label(apply_aliases(c, config.segment_alias_map()))


def segment_label_audit(buyer_accounts: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """One row per raw segment label (NULL included): buyers, denied flag, cleaned label."""
    seg = F.col("business_segment")
    return buyer_accounts.groupBy(seg.alias("raw_segment")).agg(F.count(F.lit(1)).alias("buyers")).select(
        "raw_segment", "buyers",
        in_list(F.col("raw_segment"), config.denied_segments).alias("denied"),
        canonical_segment(F.col("raw_segment"), config).alias("canonical"),
    )


def active_buyers_per_cohort(buyer_accounts: DataFrame, buyer_orders: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Distinct active buyers and their orders per cleaned (segment, city)."""
    active = filter_active_users(buyer_accounts, config.active_year)
    active = active.where(~in_list(F.col("business_segment"), config.denied_segments)).select(
        "user_id", canonical_segment(F.col("business_segment"), config).alias("business_segment")
    ).where(F.col("business_segment").isNotNull())
    orders = buyer_orders.select("user_id", "order_id", normalize_label(F.col("city_name")).alias("city_name")).where(
        F.col("city_name").isNotNull()
    )
    return active.join(orders, "user_id").groupBy("business_segment", "city_name").agg(
        F.countDistinct("user_id").alias("buyers"), F.countDistinct("order_id").alias("orders")
    )


def _as_rows(agg: DataFrame, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return agg.selectExpr(f"stack({len(checks)}, {pairs}) as (check, rows)")


def order_integrity_report(
    buyer_orders: DataFrame, order_shipments: DataFrame, order_products: DataFrame, branches: DataFrame
) -> DataFrame:
    """Offending row counts for eight link and gap checks; every check has a row.

    Each table is scanned once or twice: one left join per table tags its rows
    and a single aggregate sums the tags.
    """
    shipped_orders = order_shipments.select("order_id").distinct().withColumn("has_shipment", F.lit(True))
    orders = buyer_orders.join(shipped_orders, "order_id", "left").agg(
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("order_without_user"),
        F.count(F.when(F.col("has_shipment").isNull(), 1)).alias("order_without_shipment"),
    )
    known_orders = buyer_orders.select("order_id").withColumn("order_known", F.lit(True))
    known_branches = branches.select(F.col("id").alias("branch_id")).withColumn("branch_known", F.lit(True))
    shipments = order_shipments.join(known_orders, "order_id", "left").join(known_branches, "branch_id", "left").agg(
        F.count(F.when(F.col("order_known").isNull(), 1)).alias("shipment_unknown_order"),
        F.count(F.when(F.col("branch_known").isNull(), 1)).alias("shipment_unknown_branch"),
    )
    ship_keys = order_shipments.select(F.col("id").alias("shipment_id"), F.col("order_id").alias("shipment_order_id"))
    lines = order_products.join(ship_keys, "shipment_id", "left").agg(
        F.count(F.when(F.col("shipment_order_id").isNull(), 1)).alias("line_without_shipment"),
        F.count(F.when(F.col("shipment_order_id").isNotNull() & (F.col("order_id") != F.col("shipment_order_id")), 1)).alias("line_order_mismatch"),
        F.count(F.when(F.col("package_id").isNull(), 1)).alias("line_without_item"),
    )
    repeats = order_products.groupBy(*order_products.columns).count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("repeated_line")
    )
    return (
        _as_rows(orders, ["order_without_user", "order_without_shipment"])
        .unionByName(_as_rows(shipments, ["shipment_unknown_order", "shipment_unknown_branch"]))
        .unionByName(_as_rows(lines, ["line_without_shipment", "line_order_mismatch", "line_without_item"]))
        .unionByName(_as_rows(repeats, ["repeated_line"]))
    )


def tag_feed_rows(feed_events: DataFrame, buyer_accounts: DataFrame) -> DataFrame:
    """Every feed row with the first failing check as ``reason`` (NULL when clean).

    Rows without a usable id skip the account join: they already have a reason,
    and keeping their NULL keys out of the join keeps them from piling into one
    task.
    """
    raw = [c.name for c in FEED_EVENTS]
    parsed = feed_events.withColumn("_id", parse_id(F.col("user_id")))
    with_id = parsed.where(F.col("_id").isNotNull())
    accounts = buyer_accounts.select(F.col("user_id").alias("_id")).withColumn("_known", F.lit(True))
    with_id = with_id.join(accounts, "_id", "left")
    without_id = parsed.where(F.col("_id").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    rows = with_id.unionByName(without_id)
    reason = (
        F.when(~has_id_text(F.col("user_id")), "missing_user")
        .when(~is_integer_text(F.col("user_id")), "bad_user")
        .when(F.col("_known").isNull(), "unknown_user")
        .when(F.col("package_id").isNull(), "missing_item")
        .when(F.col("received_at") < F.col("timestamp"), "arrived_before_event")
    )
    return rows.select(*raw, reason.alias("reason"))


def split_feed_rows(feed_events: DataFrame, buyer_accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason)."""
    tagged = tag_feed_rows(feed_events, buyer_accounts)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean, tagged.where(F.col("reason").isNotNull())


def holdout_leaks(holdout_users: DataFrame, **used_buyers: DataFrame) -> DataFrame:
    """(source, user_id) for every held-out buyer found in a named buyer column."""
    held = holdout_users.select("user_id")
    parts = [
        df.select("user_id").join(held, "user_id", "left_semi").distinct().select(F.lit(name).alias("source"), "user_id")
        for name, df in used_buyers.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def last_order_times(buyer_accounts: DataFrame, buyer_orders: DataFrame) -> DataFrame:
    """Accounts with ``actual_time``, the buyer's latest order; NULL without orders."""
    latest = buyer_orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("order_date").alias("actual_time"))
    return buyer_accounts.join(latest, "user_id", "left")


def with_actual_times(times: DataFrame) -> DataFrame:
    return times.withColumn("last_order_time", F.col("actual_time")).drop("actual_time")


def compare_order_times(times: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """How each stored last order time compares with the orders, and whether it makes the
    buyer count as active wrongly."""
    stored, actual = F.col("last_order_time"), F.col("actual_time")

    def active(time):
        year = config.active_year
        return F.lit(True) if year is None else F.coalesce(within_year(time, year), F.lit(False))

    status = (
        F.when(stored.eqNullSafe(actual), "same").when(stored.isNull(), "missing").when(actual.isNull(), "no_orders")
        .when(stored < actual, "stale").otherwise("ahead"))
    return times.select(
        "user_id", stored.alias("stored_time"), "actual_time", status.alias("status"),
        active(stored).alias("was_active"), active(actual).alias("is_active"))
