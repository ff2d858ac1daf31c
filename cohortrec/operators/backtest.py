"""Cohort lists as they would have been at the start of each past month.

A rating row exists from the moment both its interaction and its buyer's location are
known. So every row gets the first month that can see it, and what a month knows is the
running sum of all rows up to it. The interactions are read once, whatever the number of
months, and nothing dated later can reach a month's list.

Months are counted from year 0; a month sees only what happened before it began.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.arrays import or_empty, share_found
from cohortrec.functions.labels import apply_aliases, normalize_label
from cohortrec.functions.time import epoch_seconds
from cohortrec.operators.ratings import clean_profiles, event_rating, holdout_anti_join
from cohortrec.operators.recommend import damped_score
from cohortrec.schemas import COHORT_KEYS


def month_number(month: date) -> int:
    return month.year * 12 + month.month - 1


def month_of(epoch: Column) -> Column:
    """Number of the UTC month that holds a Unix second."""
    day = F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def dated_locations(buyer_accounts: DataFrame, buyer_orders: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Cleaned (user, segment, city, district) rows with the month of the first order there."""
    first_seen = buyer_orders.where(F.col("user_id").isNotNull()).groupBy("user_id", "city_name", "district_name").agg(
        F.min(epoch_seconds(F.col("order_date"))).alias("since"))
    profiles = buyer_accounts.select("user_id", "business_segment").join(first_seen, "user_id")
    return clean_profiles(profiles.withColumn("since", month_of(F.col("since"))), config)


def dated_ratings(log: DataFrame, locations: DataFrame, holdout_users: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """(cohort, item, rating, month, n): how many rating rows each month is the first to see."""
    known = holdout_anti_join(locations, holdout_users).select("user_id", *COHORT_KEYS, "since")
    seen = event_rating(log, config.event_rating_map()).select(
        "user_id", "item_id", "rating", month_of(F.col("event_epoch")).alias("happened"))
    return seen.join(known, "user_id").groupBy(
        *COHORT_KEYS, "item_id", "rating", (F.greatest("happened", "since") + 1).alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))


def item_scores_by_month(ratings: DataFrame, first: int, last: int, config: JobConfig = DEFAULT) -> DataFrame:
    """Damped score of every item in each month from ``first`` to ``last`` that knows it."""
    rated = ratings.where(F.col("rating").isNotNull() & (F.col("month") <= last))
    news = rated.groupBy("item_id", F.greatest("month", F.lit(first)).alias("month")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("rating")).alias("total"),
        F.min("rating").alias("low"), F.max("rating").alias("high"))
    months = Window.partitionBy("item_id").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = news.select(
        "item_id", F.sum("n").over(so_far).alias("n"), F.sum("total").over(so_far).alias("total"),
        F.min("low").over(so_far).alias("low"), F.max("high").over(so_far).alias("high"),
        "month", F.coalesce(F.lead("month").over(months) - 1, F.lit(last)).alias("until"))
    # An item's sums hold until its next change.
    known = known.withColumn("month", F.explode(F.sequence("month", "until")))
    scale = known.groupBy("month").agg(
        (F.sum("total") / F.sum("n")).alias("mu"), F.min("low").alias("lowest"), F.max("high").alias("highest"))
    score = damped_score(F.col("total"), F.col("n"), F.col("mu"), F.col("lowest"), F.col("highest"), config.damping)
    # ``scale`` has one row per month.
    return known.join(F.broadcast(scale), "month").select(
        "month", "item_id", F.round(score, config.score_decimals).alias("score"))


def lists_by_month(ratings: DataFrame, scores: DataFrame, wanted: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """(month, cohort, recommended_items) for the ``wanted`` (month, cohort) rows that have
    candidates then."""
    candidates = ratings.where(~F.col("item_id").isin(list(config.exclude_items))).groupBy(*COHORT_KEYS, "item_id").agg(
        F.min("month").alias("since"))
    months = wanted.groupBy(*COHORT_KEYS).agg(F.collect_set("month").alias("months"))
    due = candidates.join(months, COHORT_KEYS).select(
        *COHORT_KEYS, "item_id", F.explode(F.filter("months", lambda m: m >= F.col("since"))).alias("month"))
    best = Window.partitionBy("month", *COHORT_KEYS).orderBy(F.desc("score"), "item_id")
    ranked = due.join(scores, ["month", "item_id"]).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= config.k)
    return ranked.groupBy("month", *COHORT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("ranked")
    ).select("month", *COHORT_KEYS, F.col("ranked.item_id").alias("recommended_items"))


def first_orders(buyer_accounts: DataFrame, buyer_orders: DataFrame, first: int, last: int,
                 config: JobConfig = DEFAULT) -> DataFrame:
    """(month, user, cohort, order_id) of buyers whose first order ever lies in the months."""
    earliest = buyer_orders.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("order_date", "order_id", "city_name")).alias("o"))
    joined = earliest.withColumn("month", month_of(epoch_seconds(F.col("o.order_date")))).where(
        F.col("month").between(first, last)).join(buyer_accounts, "user_id")
    return joined.select(
        "month", "user_id",
        normalize_label(apply_aliases(F.col("business_segment"), config.segment_alias_map())).alias("business_segment"),
        normalize_label(F.col("o.city_name")).alias("city_name"), F.col("o.order_id").alias("order_id"),
    ).dropna(subset=COHORT_KEYS)


def checked_lists(orders: DataFrame, lists: DataFrame, order_products: DataFrame) -> DataFrame:
    """Each first order with its items, its cohort's list and the share the list named."""
    lines = order_products.where(F.col("package_id").isNotNull()).select("order_id", "package_id")
    baskets = lines.join(orders.select("order_id"), "order_id").groupBy("order_id").agg(
        F.sort_array(F.collect_set("package_id")).alias("unique_item_ids"))
    out = orders.join(baskets, "order_id", "left").join(lists, ["month", *COHORT_KEYS], "left")
    return out.select(
        first_day(F.col("month")).alias("month"), "user_id", *COHORT_KEYS, "order_id",
        or_empty(F.col("recommended_items")).alias("recommended_items"),
        or_empty(F.col("unique_item_ids")).alias("unique_item_ids"),
    ).withColumn("hit_rate", share_found(F.col("unique_item_ids"), F.col("recommended_items")))
