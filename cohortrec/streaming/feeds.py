"""Streaming jobs over the app feeds.

* Hourly counts: every micro-batch adds its rows to a keyed table of counts per
  hour, feed, platform and buyer text, and then counts anew the buckets it touched.
  So the counts can be read between batches, distinct buyers stay exact, the stored
  rows do not pile up, and no row is dropped however late it arrives (there is no
  watermark to fall behind).
* Late arrivals: a stateful streaming aggregation per day and feed in
  complete mode; its state holds one row per day and feed, so it stays small.
* Interaction log: each micro-batch is reduced to distinct interactions,
  stripped of those the log already holds (reading only the days the batch
  touches) and appended. A replayed batch finds its rows present and adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.operators.interactions import event_feed_scan
from cohortrec.schemas import INTERACTION_KEYS
from cohortrec.streaming.runner import run_available
from cohortrec.streaming.tables import BucketTable, read_if_exists

LATE_AFTER_MICROS = 3600 * 1_000_000
MICROS = 1_000_000
DAY_SECONDS = 86_400


def utc_day(micros: F.Column) -> F.Column:
    """Calendar day in UTC of a Unix time in microseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros / F.lit(DAY_SECONDS * MICROS)).cast("int"))


# Hourly counts --------------------------------------------------------------

def hourly_partials(feed_rows: DataFrame) -> DataFrame:
    """Rows per epoch-aligned hour, feed, platform and buyer text (NULL kept)."""
    hour = F.window("timestamp", "1 hour")
    return feed_rows.groupBy(hour.alias("w"), "feed", "platform", "user_id").agg(
        F.count(F.lit(1)).alias("events")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "feed", "platform", "user_id", "events",
    )


def hourly_counts(partials: DataFrame) -> DataFrame:
    """Fold partials into events and distinct buyers per hour, feed and platform."""
    return partials.groupBy("window_start", "window_end", "feed", "platform").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


HOUR = ("window_start", "feed", "platform")


def add_partials(current: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Stored rows per hour and buyer with those of another batch added."""
    rows = partials if current is None else current.unionByName(partials)
    return rows.groupBy("window_start", "window_end", "feed", "platform", "user_id").agg(F.sum("events").alias("events"))


def hourly_tables(state: str) -> tuple[BucketTable, BucketTable]:
    """Events per hour and buyer, and the counts made from them, in buckets by hour."""
    return BucketTable(f"{state}/hour-buckets/buyers", HOUR), BucketTable(f"{state}/hour-buckets/counts", HOUR)


def count_batch(state: str, feed_rows: DataFrame, batch_id: int) -> None:
    """Add a batch to the stored rows and publish the counts of the hours it touched. If a
    run stops in between, the replayed batch adds nothing and publishes them."""
    buyers, counts = hourly_tables(state)
    touched = buyers.merge(hourly_partials(feed_rows), add_partials, batch_id)
    if touched:
        counts.merge(hourly_counts(buyers.read(feed_rows.sparkSession, touched)), lambda _, new: new)


def current_hourly_counts(spark: SparkSession, state: str) -> DataFrame:
    """The counts as of the last batch, also while the stream is running."""
    found = hourly_tables(state)[1].read(spark)
    return found if found is not None else spark.createDataFrame(
        [], "window_start timestamp, window_end timestamp, feed string, platform string, events bigint, distinct_users bigint")


def run_hourly_counts(feed_stream: DataFrame, state: str) -> DataFrame:
    """Count the available feed files and return the counts."""
    writer = feed_stream.writeStream.foreachBatch(lambda batch, batch_id: count_batch(state, batch, batch_id))
    run_available(writer, f"{state}/hour-buckets/checkpoint")
    return current_hourly_counts(feed_stream.sparkSession, state)


# Late arrivals --------------------------------------------------------------

def late_arrival_totals(feed_rows: DataFrame) -> DataFrame:
    """Per UTC day of event time and feed: late rows, all rows and the largest lag."""
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("timestamp"))
    rows = feed_rows.select(utc_day(F.unix_micros(F.col("timestamp"))).alias("event_day"), "feed", lag.alias("lag_us"))
    return rows.groupBy("event_day", "feed").agg(
        F.count(F.when(F.col("lag_us") > F.lit(LATE_AFTER_MICROS), 1)).alias("late_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.max("lag_us").alias("max_lag_us"),
    )


def late_arrivals(totals: DataFrame) -> DataFrame:
    """Days and feeds with at least one late row; the lag in whole seconds, rounded down."""
    lag = F.col("max_lag_us")
    seconds = ((lag - F.pmod(lag, F.lit(MICROS))) / F.lit(MICROS)).cast("bigint")
    return totals.where(F.col("late_rows") > 0).select(
        "event_day", "feed", "late_rows", "total_rows", seconds.alias("max_lag_seconds")
    )


def run_late_arrivals(feed_stream: DataFrame, state: str) -> DataFrame:
    """Stateful aggregation in complete mode; each batch rewrites the small totals table."""
    totals_path = f"{state}/totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    writer = late_arrival_totals(feed_stream).writeStream.outputMode("complete").foreachBatch(publish)
    run_available(writer, f"{state}/checkpoint")
    return late_arrivals(feed_stream.sparkSession.read.parquet(totals_path))


# Interaction log ------------------------------------------------------------

def with_event_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("event_day", utc_day(F.col("event_epoch") * F.lit(MICROS)))


def append_new_interactions(rows: DataFrame, log_path: str) -> None:
    """Append the distinct rows of ``rows`` that the log does not hold yet.

    The log is partitioned by event day; only the days present in ``rows`` are
    read (a short list, at most one entry per calendar day), so the check costs
    the touched days, not the whole log. Rows are rebalanced by day before the
    write: adaptive execution merges small days into one task and splits a day
    that holds most rows by size, so a batch adds about one file per day (more
    only for a large day) instead of one per task and day.
    """
    spark = rows.sparkSession
    fresh = with_event_day(rows.select(*INTERACTION_KEYS).distinct())
    log = read_if_exists(spark, log_path)
    if log is not None:
        days = [r["event_day"] for r in fresh.select("event_day").distinct().collect()]
        held = log.where(F.col("event_day").isin(days)).select(*INTERACTION_KEYS, "event_day")
        fresh = fresh.join(held, [*INTERACTION_KEYS, "event_day"], "left_anti")
    fresh.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path).select(*INTERACTION_KEYS)


def run_interaction_log(feed_stream: DataFrame, state: str, config: JobConfig = DEFAULT) -> DataFrame:
    log_path = f"{state}/log"
    writer = feed_stream.writeStream.foreachBatch(
        lambda batch, batch_id: append_new_interactions(event_feed_scan(batch, config), log_path)
    )
    run_available(writer, f"{state}/checkpoint")
    spark = feed_stream.sparkSession
    log = read_if_exists(spark, log_path)
    if log is None:
        return spark.createDataFrame([], "user_id bigint, item_id bigint, event_epoch bigint, event_type string")
    return log.select(*INTERACTION_KEYS)
