"""Streaming and incremental jobs over the source folder.

Each job keeps its progress and sink tables under the session's shared
checkpoint folder, keyed by job and source folder. Running a job again
resumes: only files added since the last run are read, and the returned
result covers everything consumed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.plans.workspace import job_path
from cohortrec.sources.tables import read_table, stream_table
from cohortrec.streaming import feeds, orders


def stream_hourly_feed_counts(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, base, "feed_events", max_files_per_trigger)
    return feeds.run_hourly_counts(stream, job_path(spark, "stream_hourly_feed_counts", base))


def stream_late_arrivals(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, base, "feed_events", max_files_per_trigger)
    return feeds.run_late_arrivals(stream, job_path(spark, "stream_late_arrivals", base))


def stream_interaction_log(
    spark: SparkSession, base: str, config: JobConfig = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    stream = stream_table(spark, base, "feed_events", max_files_per_trigger)
    return feeds.run_interaction_log(stream, job_path(spark, "stream_interaction_log", base), config)


def incremental_purchase_events(
    spark: SparkSession, base: str, config: JobConfig = DEFAULT, max_files_per_trigger: int | None = None
) -> DataFrame:
    streams = {name: stream_table(spark, base, name, max_files_per_trigger) for name in orders.ORDER_TABLES}
    return orders.run_incremental_purchases(
        spark, streams, read_table(spark, base, "branches"), read_table(spark, base, "buyer_accounts"),
        job_path(spark, "incremental_purchase_events", base), config,
    )


def order_basket_merge(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, base, "order_products", max_files_per_trigger)
    return orders.run_basket_merge(stream, job_path(spark, "order_basket_merge", base))


def similarity_responses_latest(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = stream_table(spark, base, "similarity_responses", max_files_per_trigger)
    return orders.run_reply_cache(stream, job_path(spark, "similarity_responses_latest", base))
