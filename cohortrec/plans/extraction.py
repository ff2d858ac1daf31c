"""Jobs from raw tables to the interaction log and the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.ids import parse_id
from cohortrec.operators import interactions as ix
from cohortrec.operators import ratings as rt
from cohortrec.plans.accounts import job_sources
from cohortrec.plans.workspace import job_path, write_run_table, write_table
from cohortrec.sources.tables import load_sources, read_table


def filter_since_year(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return ix.filter_since_year(read_table(spark, base, "feed_events"), config.min_year)


def filter_valid_user(spark: SparkSession, base: str) -> DataFrame:
    return ix.filter_valid_user(read_table(spark, base, "feed_events"))


def event_feed_scan(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return ix.event_feed_scan(read_table(spark, base, "feed_events"), config)


def cast_ids(spark: SparkSession, base: str) -> DataFrame:
    """Feed user ids as 64-bit integers; rows whose text is not one go to a quarantine table."""
    rows = ix.filter_valid_user(read_table(spark, base, "feed_events")).select(
        F.col("user_id").alias("user_id_text"),
        parse_id(F.col("user_id")).alias("user_id"),
        "package_id", "timestamp",
    )
    write_table(rows.where(F.col("user_id").isNull()), job_path(spark, "cast_ids", base, "rejected"))
    return rows.where(F.col("user_id").isNotNull())


def filter_non_business(spark: SparkSession, base: str) -> DataFrame:
    s = load_sources(spark, base)
    return ix.filter_non_business(s.order_shipments, s.branches)


def purchase_events(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = load_sources(spark, base)
    return ix.purchase_events(s.buyer_orders, s.order_shipments, s.order_products, s.branches, s.buyer_accounts, config)


def filter_active_users(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return ix.filter_active_users(read_table(spark, base, "buyer_accounts"), config.active_year)


def union_interactions(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return ix.interaction_log(load_sources(spark, base), config)


def attach_user_profile(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = load_sources(spark, base)
    return ix.attach_user_profile(ix.interaction_log(s, config), s.buyer_accounts, config)


def attach_order_locations(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = load_sources(spark, base)
    profiled = ix.attach_user_profile(ix.interaction_log(s, config), s.buyer_accounts, config)
    return ix.attach_order_locations(profiled, s.buyer_orders)


def extract_interactions(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Enriched interaction log, written as a table and read back."""
    out = ix.extract_interactions(job_sources(spark, base, config), config)
    return write_run_table(out, "interactions")


def filter_event_type(
    spark: SparkSession, base: str, config: JobConfig = DEFAULT, event_types=("Purchase",),
) -> DataFrame:
    """Enriched interactions of the given event types only, by default purchases.
    ``config.event_types`` makes the same choice for every job built on the log."""
    return ix.extract_interactions(load_sources(spark, base), config.replace(event_types=tuple(event_types)))


def drop_missing_cohort(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rt.drop_missing_cohort(ix.extract_interactions(load_sources(spark, base), config))


def exclude_segments(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rt.exclude_segments(read_table(spark, base, "buyer_accounts"), config.denied_segments)


def canonicalize_segment(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    accounts = read_table(spark, base, "buyer_accounts")
    return rt.canonicalize_segment(accounts, config.segment_alias_map()).select("user_id", "business_segment")


def exclude_cities(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rt.exclude_cities(read_table(spark, base, "buyer_orders"), config.denied_cities)


def normalize_labels(spark: SparkSession, base: str) -> DataFrame:
    orders = read_table(spark, base, "buyer_orders").select("order_id", "city_name", "district_name")
    return rt.normalize_labels(orders, ["city_name", "district_name"])


def event_rating(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    log = ix.interaction_log(load_sources(spark, base), config)
    return rt.event_rating(log, config.event_rating_map())


def decayed_rating(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    rated = event_rating(spark, base, config).where(F.col("rating").isNotNull())
    return rt.decayed_rating(rated, config.decay_rate).select(
        "user_id", "item_id", "event_epoch", "event_type", "rating", "decay", "decayed_rating"
    )


def holdout_anti_join(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = job_sources(spark, base, config)
    return rt.holdout_anti_join(ix.interaction_log(s, config), s.holdout_users)


def build_ratings(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The ratings plan, not yet written."""
    return rt.prepare_ratings(job_sources(spark, base, config), config)


def ratings_table(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Ratings written to the shared folder and read back, so that later steps
    (candidates, scores, training) reuse one materialized table."""
    return write_run_table(build_ratings(spark, base, config), "ratings")


def prepare_ratings(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return ratings_table(spark, base, config)


def rating_bounds(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rt.rating_bounds(build_ratings(spark, base, config))


def rating_triples(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rt.rating_triples(build_ratings(spark, base, config))



def sort_interactions(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The raw interaction log by buyer descending, then time. The sort key
    includes the time, so range partitioning splits a buyer with many rows."""
    return ix.sort_interactions(ix.interaction_log(load_sources(spark, base), config))
