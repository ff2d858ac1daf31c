"""Cleaning and rating of enriched interactions.

The label rules only look at buyer attributes (segment, city, district), so
they are applied to the small per-buyer profile table before it meets the log.
The large log is then joined once and never re-aggregated. The row-level
functions below are also usable on any enriched table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.labels import apply_aliases, in_list, lookup, normalize_label
from cohortrec.functions.time import time_decay
from cohortrec.operators.interactions import buyer_profiles, filter_event_types, interaction_log
from cohortrec.schemas import INTERACTION_KEYS

RATING_COLUMNS = [*INTERACTION_KEYS, "business_segment", "city_name", "district_name", "rating", "decayed_rating"]


def exclude_segments(df: DataFrame, deny=DEFAULT.denied_segments) -> DataFrame:
    """Drop rows whose raw segment is exactly a deny entry; NULL segments stay."""
    return df.where(~in_list(F.col("business_segment"), deny))


def drop_missing_cohort(df: DataFrame) -> DataFrame:
    """Drop rows without a segment or a city; a missing district is allowed."""
    return df.dropna(subset=["business_segment", "city_name"])


def canonicalize_segment(df: DataFrame, aliases=None) -> DataFrame:
    """Fold raw sub-type segment labels into their parent segment."""
    aliases = DEFAULT.segment_alias_map() if aliases is None else dict(aliases)
    return df.withColumn("business_segment", apply_aliases(F.col("business_segment"), aliases))


def exclude_cities(df: DataFrame, deny=DEFAULT.denied_cities) -> DataFrame:
    """Drop rows whose raw city is exactly a deny entry; NULL cities stay."""
    return df.where(~in_list(F.col("city_name"), deny))


def normalize_labels(df: DataFrame, columns) -> DataFrame:
    """Lower-case and strip outer white space of the given text columns."""
    return df.withColumns({c: normalize_label(F.col(c)) for c in columns})


def event_rating(df: DataFrame, ratings=None) -> DataFrame:
    """Normalize event_type and add its implicit rating (NULL when unknown)."""
    ratings = DEFAULT.event_rating_map() if ratings is None else dict(ratings)
    out = normalize_labels(df, ["event_type"])
    return out.withColumn("rating", lookup(F.col("event_type"), {k: float(v) for k, v in ratings.items()}))


def decayed_rating(df: DataFrame, rate: float = DEFAULT.decay_rate) -> DataFrame:
    """rating * exp(-rate * event_epoch); newer events weigh slightly less."""
    return df.withColumn("decay", time_decay(F.col("event_epoch"), rate)).withColumn(
        "decayed_rating", F.col("rating") * F.col("decay")
    )


def holdout_anti_join(df: DataFrame, holdout_users: DataFrame) -> DataFrame:
    """Rows whose buyer is not held out."""
    return df.join(holdout_users.select("user_id"), "user_id", "left_anti")


def clean_profiles(profiles: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Apply the buyer label rules, in order, to (user, segment, city, district) rows."""
    out = exclude_segments(profiles, config.denied_segments)
    out = drop_missing_cohort(out)
    out = canonicalize_segment(out, config.segment_alias_map())
    out = exclude_cities(out, config.denied_cities)
    return normalize_labels(out, ["city_name", "district_name", "business_segment"])


def prepare_enriched(enriched: DataFrame, holdout_users: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """The cleaning and rating steps on an already enriched interaction table."""
    out = clean_profiles(enriched, config)
    out = decayed_rating(event_rating(out, config.event_rating_map()), config.decay_rate)
    return holdout_anti_join(out, holdout_users).select(*RATING_COLUMNS)


def prepare_ratings(sources, config: JobConfig = DEFAULT) -> DataFrame:
    """Cleaned, rated and decayed interactions without held-out buyers.

    One output row per enriched interaction that survives the rules; rows that
    become equal after cleaning all stay.
    """
    profiles = clean_profiles(buyer_profiles(sources.buyer_accounts, sources.buyer_orders, config), config)
    profiles = holdout_anti_join(profiles, sources.holdout_users)
    log = interaction_log(sources, config)
    log = filter_event_types(log, config.event_types)
    rated = decayed_rating(event_rating(log.join(profiles, "user_id"), config.event_rating_map()), config.decay_rate)
    return rated.select(*RATING_COLUMNS)


def rating_triples(ratings: DataFrame, rating_col: str = "rating") -> DataFrame:
    """(user_id, item_id, rating) for every rated row; repeated pairs stay."""
    return ratings.where(F.col(rating_col).isNotNull()).select(
        "user_id", "item_id", F.col(rating_col).cast("double").alias("rating")
    )


def rating_bounds(ratings: DataFrame) -> DataFrame:
    """One row: count, mean, minimum and maximum of rating and decayed rating."""
    return ratings.agg(
        F.count(F.col("rating")).alias("n"),
        F.avg("rating").alias("mu"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("decayed_rating").alias("min_decayed"),
        F.max("decayed_rating").alias("max_decayed"),
    )
