"""Jobs that look back: what events led to, and how past lists would have done."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.operators import backtest as bt
from cohortrec.operators import conversion as cv
from cohortrec.operators.interactions import filter_event_types, interaction_log
from cohortrec.plans import extraction
from cohortrec.plans.accounts import job_sources
from cohortrec.plans.workspace import write_run_table

THIRTY_DAYS = 30 * 86400


def event_conversion(
    spark: SparkSession, base: str, config: JobConfig = DEFAULT, window: int = THIRTY_DAYS,
) -> DataFrame:
    """How often each kind of app event is followed by a purchase of the same item within
    ``window`` seconds: a check of the ratings that event types are given."""
    known_item = F.col("item_id") != 0
    purchases = write_run_table(
        extraction.purchase_events(spark, base, config).where(known_item)
        .select("user_id", "item_id", "event_epoch").distinct(), "purchases")
    events = extraction.event_feed_scan(spark, base, config).where(known_item).distinct()
    return cv.conversion_by_type(events, purchases, window, config)


def new_buyer_backtest(
    spark: SparkSession, base: str, config: JobConfig = DEFAULT,
    first_month: date = date(2023, 2, 1), last_month: date = date(2024, 3, 1),
) -> DataFrame:
    """For every month, the lists that the data before it would have given, checked
    against the first orders of the buyers who joined in it."""
    s = job_sources(spark, base, config)
    first, last = bt.month_number(first_month), bt.month_number(last_month)
    log = filter_event_types(interaction_log(s, config), config.event_types)
    locations = bt.dated_locations(s.buyer_accounts, s.buyer_orders, config)
    ratings = write_run_table(bt.dated_ratings(log, locations, s.holdout_users, config), "dated-ratings")
    orders = write_run_table(bt.first_orders(s.buyer_accounts, s.buyer_orders, first, last, config), "first-orders")
    lists = bt.lists_by_month(ratings, bt.item_scores_by_month(ratings, first, last, config), orders, config)
    return bt.checked_lists(orders, lists, s.order_products)
