"""Jobs that check inputs and outputs before anyone relies on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.operators import audits as au
from cohortrec.operators import sketches as sk
from cohortrec.operators.ratings import rating_triples
from cohortrec.operators.similarity import order_item_sets
from cohortrec.plans.accounts import job_sources
from cohortrec.plans.extraction import ratings_table
from cohortrec.plans.workspace import run_path, write_run_table, write_table
from cohortrec.sources.tables import load_sources, read_table


class HoldoutLeak(AssertionError):
    """A held-out buyer reached training data, candidates or similarity."""


def segment_label_audit(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return au.segment_label_audit(read_table(spark, base, "buyer_accounts"), config)


def active_buyers_per_cohort(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = load_sources(spark, base)
    return au.active_buyers_per_cohort(s.buyer_accounts, s.buyer_orders, config)


def order_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    s = load_sources(spark, base)
    return au.order_integrity_report(s.buyer_orders, s.order_shipments, s.order_products, s.branches)


def feed_quality_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantined feed rows with their reason; see ``split_feed`` for the clean ones."""
    return split_feed(spark, base)[1]


def split_feed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The clean feed rows and the quarantined ones, each stored as a table."""
    s = load_sources(spark, base)
    clean, quarantined = au.split_feed_rows(s.feed_events, s.buyer_accounts)
    return write_run_table(clean, "clean-feed"), write_run_table(quarantined, "quarantine")


def holdout_leak_check(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Held-out buyers found downstream; raises HoldoutLeak when there is any."""
    s = job_sources(spark, base, config)
    ratings = ratings_table(spark, base, config)
    similarity_orders = order_item_sets(s.buyer_orders, s.order_products, s.holdout_users).select("order_id").distinct()
    similarity_buyers = similarity_orders.join(s.buyer_orders.select("order_id", "user_id"), "order_id")
    leaks = au.holdout_leaks(
        s.holdout_users, ratings=ratings, triples=rating_triples(ratings), similarity=similarity_buyers
    )
    path = run_path(spark, "holdout-leaks")
    leaks = write_table(leaks, path)
    if found := leaks.count():
        raise HoldoutLeak(f"{found} held-out buyers leaked; all are listed in {path}")
    return leaks


def approx_distinct_buyers_per_item(spark: SparkSession, base: str) -> DataFrame:
    return sk.approx_distinct_buyers_per_item(read_table(spark, base, "feed_events"))


def approx_top_items_per_city(spark: SparkSession, base: str) -> DataFrame:
    s = load_sources(spark, base)
    return sk.top_items_per_city(s.buyer_orders, s.order_products)
