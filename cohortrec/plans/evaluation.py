"""Jobs of the baseline evaluation: baskets, lists, similarity and the report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.time import age_decay
from cohortrec.operators import baskets as bk
from cohortrec.operators import evaluate as ev
from cohortrec.operators import recommend as rc
from cohortrec.operators import similarity as sm
from cohortrec.operators.ratings import rating_triples
from cohortrec.plans.accounts import job_sources
from cohortrec.plans.extraction import build_ratings, ratings_table
from cohortrec.plans.workspace import job_path, write_run_table
from cohortrec.schemas import COHORT_KEYS
from cohortrec.sources.report_csv import read_report_csv, write_report_csv
from cohortrec.sources import tables
from cohortrec.sources.tables import load_sources


def holdout_order_lines(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = job_sources(spark, base, config)
    return bk.holdout_order_lines(s.holdout_users, s.buyer_accounts, s.buyer_orders, s.order_products)


def order_baskets(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return bk.order_baskets(holdout_order_lines(spark, base, config), config)


def first_basket(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return bk.first_basket(order_baskets(spark, base, config))


def distinct_cohorts(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return bk.distinct_cohorts(order_baskets(spark, base, config))


def cohort_candidates(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rc.cohort_candidates(build_ratings(spark, base, config), config.exclude_items)


def cold_start_scores(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rc.cold_start_scores(rating_triples(ratings_table(spark, base, config)), config)


def cohort_top_items(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    ratings = ratings_table(spark, base, config)
    candidates = rc.cohort_candidates(ratings, config.exclude_items)
    return rc.cohort_top_items(candidates, rating_triples(ratings), config)


def cohort_recommendation_lists(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rc.recommendation_lists(distinct_cohorts(spark, base, config), cohort_top_items(spark, base, config))


def hit_rate(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return ev.hit_rate(first_basket(spark, base, config), cohort_recommendation_lists(spark, base, config))


def item_cooccurrence_counts(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = job_sources(spark, base, config)
    return sm.item_cooccurrence_counts(sm.order_item_sets(s.buyer_orders, s.order_products, s.holdout_users), config)


def similar_items(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = job_sources(spark, base, config)
    return sm.similar_items(s.buyer_orders, s.order_products, s.holdout_users, config)


def neighbours_of_baskets(spark: SparkSession, base: str, baskets: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Each basket with the neighbours of its items; no other item's neighbours are computed."""
    s = job_sources(spark, base, config)
    asked = write_run_table(baskets.select(F.explode("unique_item_ids").alias("item_id")).distinct(), "asked-items")
    return sm.basket_similar_items(
        baskets, sm.similar_items(s.buyer_orders, s.order_products, s.holdout_users, config, asked))


def stored_baskets(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """First baskets and needed cohorts, from held-out orders that are written once."""
    baskets = write_run_table(order_baskets(spark, base, config), "order-baskets")
    return write_run_table(bk.first_basket(baskets), "first-baskets"), bk.distinct_cohorts(baskets)


def basket_similar_items(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    firsts, _ = stored_baskets(spark, base, config)
    return neighbours_of_baskets(spark, base, firsts, config)


def similar_hit_rate(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return ev.similar_hit_rate(
        basket_similar_items(spark, base, config), cohort_recommendation_lists(spark, base, config)
    )


def baseline_report(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """The report plan with the damped item-bias baseline, not yet written."""
    firsts, cohorts = stored_baskets(spark, base, config)
    lists = rc.recommendation_lists(cohorts, cohort_top_items(spark, base, config))
    return ev.assemble_report(firsts, lists, neighbours_of_baskets(spark, base, firsts, config))


def report_path(spark: SparkSession, base: str, name: str) -> str:
    return job_path(spark, name, base, "report_csv")


def holdout_report_baseline(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Baseline report, also written as CSV; returns the typed rows read from the written result."""
    report = baseline_report(spark, base, config)
    path = job_path(spark, "holdout_report_baseline", base, "report")
    report.write.mode("overwrite").parquet(path)
    write_report_csv(spark.read.parquet(path), report_path(spark, base, "holdout_report_baseline"))
    return spark.read.parquet(path)


def hit_rate_summary(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return ev.hit_rate_summary(baseline_report(spark, base, config))


def report_csv_export(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Write the baseline report as CSV and read it back as text."""
    path = report_path(spark, base, "report_csv_export")
    write_report_csv(baseline_report(spark, base, config), path)
    return read_report_csv(spark, path)


def age_decayed_item_scores(
    spark: SparkSession, base: str, config: JobConfig = DEFAULT, as_of=None, rate: float | None = None
) -> DataFrame:
    """Per cohort and item: sum of rating x exp(-rate x age at as_of), and row count."""
    as_of = as_of or datetime(2024, 4, 1, tzinfo=timezone.utc)
    rate = config.decay_rate if rate is None else rate
    as_of_epoch = int(as_of.timestamp())
    rated = build_ratings(spark, base, config).where(F.col("rating").isNotNull())
    weighted = F.col("rating") * age_decay(F.col("event_epoch"), as_of_epoch, rate)
    return rated.groupBy(*COHORT_KEYS, "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(weighted).alias("weighted")
    )


def cohort_item_popularity(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    return rc.cohort_item_popularity(build_ratings(spark, base, config), config.purchase_label)


def parse_similar_items(spark: SparkSession, base: str) -> DataFrame:
    return sm.parse_similar_items(load_sources(spark, base).similarity_responses)


def basket_similar_items_from_responses(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    s = load_sources(spark, base)
    return sm.basket_similar_items_from_responses(first_basket(spark, base, config), s.similarity_responses)


def filter_cohort(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """Ratings of the cohorts that held-out buyers need lists for: the rows the
    ranking step reads."""
    cohorts = bk.distinct_cohorts(order_baskets(spark, base, config))
    return rc.filter_cohort(ratings_table(spark, base, config), cohorts)


def report_preview(spark: SparkSession, base: str, config: JobConfig = DEFAULT) -> DataFrame:
    """First five rows of the baseline report in key order, a quick look at a run."""
    return ev.report_preview(baseline_report(spark, base, config))


def similarity_responses_failures(spark: SparkSession, base: str) -> DataFrame:
    """Per day and status, how many stored service replies failed, were empty or malformed."""
    return sm.reply_failures(load_sources(spark, base).similarity_responses)


# Spark SQL text that sql_source runs by default: every order line of held-out
# buyers with their raw segment and delivery city (the rows of holdout_order_lines).
HOLDOUT_ORDER_LINES_SQL = """
SELECT h.user_id, a.business_segment, o.city_name, o.order_id, p.package_id AS item_id
FROM holdout_users h
JOIN buyer_accounts a ON a.user_id = h.user_id
JOIN buyer_orders o ON o.user_id = h.user_id
JOIN order_products p ON p.order_id = o.order_id
"""


def sql_source(spark: SparkSession, base: str, query: str = HOLDOUT_ORDER_LINES_SQL) -> DataFrame:
    """Run SQL text over the source tables, each registered as a temporary view
    under its own name, and return the result with its column names. Catalyst
    plans the text like any DataFrame job, so filters and column pruning reach
    the Parquet scans. Views are per session: one base folder at a time."""
    tables.register_views(spark, base)
    return tables.sql_source(spark, query)
