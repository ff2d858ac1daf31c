"""Cohort candidates, cold-start scores and top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.arrays import or_empty
from cohortrec.schemas import COHORT_KEYS


def cohort_candidates(ratings: DataFrame, exclude_items=DEFAULT.exclude_items) -> DataFrame:
    """Distinct (segment, city, item) seen in the ratings, without excluded items."""
    out = ratings.select(*COHORT_KEYS, "item_id")
    if exclude_items:
        out = out.where(~F.col("item_id").isin(list(exclude_items)))
    return out.distinct()


def triple_stats(triples: DataFrame) -> tuple[float, float, float]:
    """Global mean, minimum and maximum rating, as driver-side scalars."""
    row = triples.agg(F.avg("rating"), F.min("rating"), F.max("rating")).first()
    if row is None or row[0] is None:
        raise ValueError("no ratings to score")
    return float(row[0]), float(row[1]), float(row[2])


def clip(c, low: float, high: float):
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


def damped_score(total, n, mu, low, high, damping: float):
    """mu + sum(r - mu) / (damping + n), clipped to the rating scale."""
    return F.least(F.greatest(mu + (total - n * mu) / (F.lit(damping) + n), low), high)


def cold_start_scores(triples: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Damped item-bias score of every rated item for an unknown buyer.

    score = mu + sum(r - mu) / (damping + n_i), clipped to the rating scale. Per
    item sums and counts use a partial aggregate, so a hot item costs one
    combined row per map task.
    """
    mu, low, high = triple_stats(triples)
    per_item = triples.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total")
    )
    score = damped_score(F.col("total"), F.col("n_ratings"), F.lit(mu), F.lit(low), F.lit(high), config.damping)
    return per_item.select("item_id", "n_ratings", score.alias("score"))


def top_k_items(candidates: DataFrame, item_scores: DataFrame, k: int, decimals: int) -> DataFrame:
    """Rank each cohort's candidates by rounded score, then lower item id; keep k.

    Filtering directly on row_number lets Spark insert a partial per-group limit
    before the shuffle, so a cohort with millions of candidates ships only k
    rows per map task.
    """
    scored = candidates.join(item_scores.select("item_id", "score"), "item_id").withColumn(
        "score", F.round(F.col("score"), decimals)
    )
    w = Window.partitionBy(*COHORT_KEYS).orderBy(F.desc("score"), F.asc("item_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*COHORT_KEYS, "rank", "item_id", "score")
    )


def cohort_top_items(candidates: DataFrame, triples: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Top-k items per cohort by the damped baseline score."""
    return top_k_items(candidates, cold_start_scores(triples, config), config.k, config.score_decimals)


def cohort_item_popularity(ratings: DataFrame, purchase_label: str = DEFAULT.purchase_label) -> DataFrame:
    """Per cohort and item: ratings, distinct buyers, mean rating and purchase count."""
    purchase = F.lit(purchase_label.lower())
    return ratings.where(F.col("rating").isNotNull()).groupBy(*COHORT_KEYS, "item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.countDistinct("user_id").alias("buyers"),
        F.avg("rating").alias("mean_rating"),
        F.count(F.when(F.col("event_type") == purchase, 1)).alias("purchases"),
    )


def most_popular_items(popularity: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Top-k items per cohort by the number of buyers, ties by lower item id."""
    w = Window.partitionBy(*COHORT_KEYS).orderBy(F.desc("buyers"), F.asc("item_id"))
    return popularity.where(~F.col("item_id").isin(list(config.exclude_items))).withColumn(
        "rank", F.row_number().over(w)).where(F.col("rank") <= config.k).select(*COHORT_KEYS, "rank", "item_id")


def recommendation_lists(cohorts: DataFrame, top_items: DataFrame) -> DataFrame:
    """One row per requested cohort with its items in rank order; [] when it has none."""
    lists = top_items.groupBy(*COHORT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("ranked")
    ).select(*COHORT_KEYS, F.transform("ranked", lambda x: x["item_id"]).alias("recommended_items"))
    return cohorts.select(*COHORT_KEYS).join(lists, COHORT_KEYS, "left").select(
        *COHORT_KEYS, or_empty(F.col("recommended_items")).alias("recommended_items")
    )


def filter_cohort(df: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Rows whose (segment, city) is one of ``cohorts``; labels must already be cleaned.

    A semi join keeps each row at most once however many times a cohort is listed;
    the rows keep their own column order.
    """
    return df.join(cohorts.select(*COHORT_KEYS), COHORT_KEYS, "left_semi").select(*df.columns)
