"""Fixed schemas of the source tables and a required-column check.

Sources are always read with these schemas, never inferred, so a drifted file
fails at the scan instead of producing silently different types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

FEED_EVENTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("package_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BUYER_ACCOUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("business_segment", T.StringType()),
    T.StructField("last_order_time", T.TimestampType()),
])

BUYER_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.TimestampType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("district_name", T.StringType()),
])

ORDER_SHIPMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("branch_id", T.LongType()),
])

ORDER_PRODUCTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("shipment_id", T.LongType()),
    T.StructField("package_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

BRANCHES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_for_business", T.BooleanType()),
])

HOLDOUT_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
])

SIMILARITY_RESPONSES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SOURCE_SCHEMAS = {
    "feed_events": FEED_EVENTS,
    "buyer_accounts": BUYER_ACCOUNTS,
    "buyer_orders": BUYER_ORDERS,
    "order_shipments": ORDER_SHIPMENTS,
    "order_products": ORDER_PRODUCTS,
    "branches": BRANCHES,
    "holdout_users": HOLDOUT_USERS,
    "similarity_responses": SIMILARITY_RESPONSES,
}

INTERACTION_KEYS = ["user_id", "item_id", "event_epoch", "event_type"]
COHORT_KEYS = ["business_segment", "city_name"]


def require_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Fail early, with the missing names, when an input lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input is missing columns {missing}; it has {df.columns}")
    return df
