"""Interaction log: eight app feeds and purchases merged into one distinct log.

Plan shape at scale: feeds are filtered and projected at the scan (the year
filter is a plain timestamp range, so it is pushed into Parquet); purchases are
one chain of equi-joins that shuffles the large line table once; the union is
deduplicated by one hash aggregate whose partial stage removes repeated
deliveries before the shuffle. Enrichment is a single join of the log with a
per-buyer profile table (segment x distinct locations) instead of two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.ids import has_id_text, parse_id
from cohortrec.functions.labels import lookup
from cohortrec.functions.time import epoch_seconds, since_year, within_year
from cohortrec.schemas import INTERACTION_KEYS, require_columns


def filter_since_year(feed_events: DataFrame, min_year: int = DEFAULT.min_year) -> DataFrame:
    """Feed rows at or after January 1 of ``min_year`` (UTC), unchanged."""
    return feed_events.where(since_year(F.col("timestamp"), min_year))


def filter_valid_user(feed_events: DataFrame) -> DataFrame:
    """Feed rows whose user id text is present and not the text 'null', unchanged."""
    return feed_events.where(has_id_text(F.col("user_id")))


def event_feed_scan(feed_events: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Feed rows as interactions: (user_id, item_id, event_epoch, event_type).

    A missing item becomes item 0. Rows whose id text is not an integer, or whose
    feed has no label, cannot become interactions and are left out.
    """
    require_columns(feed_events, "timestamp", "user_id", "package_id", "feed")
    rows = filter_valid_user(filter_since_year(feed_events, config.min_year))
    out = rows.select(
        parse_id(F.col("user_id")).alias("user_id"),
        F.coalesce(F.col("package_id"), F.lit(0).cast("bigint")).alias("item_id"),
        epoch_seconds(F.col("timestamp")).alias("event_epoch"),
        lookup(F.col("feed"), config.feed_label_map()).alias("event_type"),
    )
    return out.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())


def filter_non_business(order_shipments: DataFrame, branches: DataFrame) -> DataFrame:
    """Shipments sent from a known branch whose business flag is exactly false."""
    consumer = branches.where(F.col("is_for_business") == F.lit(False)).select(F.col("id").alias("branch_id"))
    return order_shipments.join(consumer, "branch_id", "left_semi").select(*order_shipments.columns)


def purchase_events(
    buyer_orders: DataFrame,
    order_shipments: DataFrame,
    order_products: DataFrame,
    branches: DataFrame,
    buyer_accounts: DataFrame,
    config: JobConfig = DEFAULT,
) -> DataFrame:
    """Non-business order lines from ``min_year`` on as purchase interactions.

    Lines reach their order through their shipment; the line's own order id is
    not used. Repeated lines give repeated rows.
    """
    orders = buyer_orders.where(
        F.col("user_id").isNotNull() & since_year(F.col("order_date"), config.min_year)
    ).select("order_id", "user_id", "order_date")
    orders = orders.join(buyer_accounts.select("user_id"), "user_id", "left_semi")
    shipments = filter_non_business(order_shipments, branches).select(
        F.col("id").alias("shipment_id"), "order_id"
    )
    shipped = shipments.join(orders, "order_id").select("shipment_id", "user_id", "order_date")
    lines = order_products.where(F.col("shipment_id").isNotNull()).select("shipment_id", "package_id")
    return lines.join(shipped, "shipment_id").select(
        "user_id",
        F.coalesce(F.col("package_id"), F.lit(0).cast("bigint")).alias("item_id"),
        epoch_seconds(F.col("order_date")).alias("event_epoch"),
        F.lit(config.purchase_label).alias("event_type"),
    )


def union_interactions(feed_rows: DataFrame, purchase_rows: DataFrame) -> DataFrame:
    """Distinct union of feed and purchase interactions."""
    return feed_rows.select(*INTERACTION_KEYS).unionByName(purchase_rows.select(*INTERACTION_KEYS)).distinct()


def interaction_log(sources, config: JobConfig = DEFAULT) -> DataFrame:
    """The raw distinct interaction log from the source tables."""
    feeds = event_feed_scan(sources.feed_events, config)
    purchases = purchase_events(
        sources.buyer_orders, sources.order_shipments, sources.order_products,
        sources.branches, sources.buyer_accounts, config,
    )
    return union_interactions(feeds, purchases)


def filter_active_users(buyer_accounts: DataFrame, active_year: int | None = DEFAULT.active_year) -> DataFrame:
    """Accounts whose recorded last order lies in ``active_year``; None keeps all."""
    if active_year is None:
        return buyer_accounts
    return buyer_accounts.where(within_year(F.col("last_order_time"), active_year))


def filter_event_types(log: DataFrame, event_types) -> DataFrame:
    """Keep the given interaction labels only; None keeps all."""
    if event_types is None:
        return log
    return log.where(F.col("event_type").isin(list(event_types)))


def attach_user_profile(log: DataFrame, buyer_accounts: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Log rows of active buyers with their raw business segment."""
    profiles = filter_active_users(buyer_accounts, config.active_year).select("user_id", "business_segment")
    return log.join(profiles, "user_id").select(*INTERACTION_KEYS, "business_segment")


def order_locations(buyer_orders: DataFrame) -> DataFrame:
    """Distinct raw (user, city, district) over all orders, NULLs kept as values."""
    return buyer_orders.where(F.col("user_id").isNotNull()).select("user_id", "city_name", "district_name").distinct()


def attach_order_locations(profiled_log: DataFrame, buyer_orders: DataFrame) -> DataFrame:
    """Each row paired with every distinct raw location its buyer ordered in."""
    return profiled_log.join(order_locations(buyer_orders), "user_id").select(
        *INTERACTION_KEYS, "business_segment", "city_name", "district_name"
    )


def buyer_profiles(buyer_accounts: DataFrame, buyer_orders: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """One row per active buyer and distinct location: (user, segment, city, district).

    This table has one row per buyer location, so it is far smaller than the
    log; the log joins it once.
    """
    profiles = filter_active_users(buyer_accounts, config.active_year).select("user_id", "business_segment")
    return profiles.join(order_locations(buyer_orders), "user_id")


def extract_interactions(sources, config: JobConfig = DEFAULT) -> DataFrame:
    """Distinct interaction log enriched with raw segment and every buyer location.

    The log is distinct, each buyer has one account and locations are distinct
    per buyer, so the joined rows are distinct without another aggregation.
    """
    log = filter_event_types(interaction_log(sources, config), config.event_types)
    profiles = buyer_profiles(sources.buyer_accounts, sources.buyer_orders, config)
    return log.join(profiles, "user_id").select(
        *INTERACTION_KEYS, "business_segment", "city_name", "district_name"
    )


def sort_interactions(log: DataFrame) -> DataFrame:
    """Log ordered by buyer descending, then time; for output only."""
    return log.orderBy(F.desc("user_id"), F.asc("event_epoch"))
