"""From app events to purchases: which events are followed by buying the same item.

The next purchase is found in one sorted pass per buyer and item, not by joining events
with purchases. Time is cut into stretches as long as the window, and each purchase also
counts for the stretch before its own. So a buyer and item are sorted in pieces, and a
piece has a bounded number of rows: one per second and event type at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.labels import lookup, normalize_label

EVENT = ["user_id", "item_id", "event_epoch", "event_type"]


def next_purchases(events: DataFrame, purchases: DataFrame, window: int) -> DataFrame:
    """``events`` with ``next_purchase``: when the same buyer next bought the item, after
    the event and at most ``window`` seconds later; NULL if they did not."""
    stretch = F.floor(F.col("event_epoch") / F.lit(window))
    bought = purchases.select("user_id", "item_id", "event_epoch", F.col("event_epoch").alias("bought_at"))
    rows = events.select(*EVENT, F.lit(None).cast("bigint").alias("bought_at"), stretch.alias("stretch")).unionByName(
        bought.select("*", F.lit(None).cast("string").alias("event_type"),
                      F.explode(F.array(stretch, stretch - 1)).alias("stretch")))
    # Latest first, so that the frame only grows: all rows at least a second later.
    later = Window.partitionBy("user_id", "item_id", "stretch").orderBy(-F.col("event_epoch")).rangeBetween(
        Window.unboundedPreceding, -1)
    found = rows.withColumn("next_purchase", F.min("bought_at").over(later)).where(F.col("bought_at").isNull())
    in_time = F.col("next_purchase") - F.col("event_epoch") <= F.lit(window)
    return found.select(*EVENT, F.when(in_time, F.col("next_purchase")).alias("next_purchase"))


def conversion_by_type(events: DataFrame, purchases: DataFrame, window: int, config: JobConfig = DEFAULT) -> DataFrame:
    """Per event type: how many events led to a purchase, and how soon. Events whose
    window reaches past the last purchase are left out, as their time is not over."""
    last = purchases.agg(F.max("event_epoch")).first()[0]
    settled = events.where(F.col("event_epoch") <= F.lit(None if last is None else last - window).cast("bigint"))
    ratings = {k: float(v) for k, v in config.event_rating_map().items()}
    waited = F.col("next_purchase") - F.col("event_epoch")
    return next_purchases(settled, purchases, window).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count("next_purchase").alias("converted"), F.avg(waited).alias("waited"),
    ).select(
        "event_type", lookup(normalize_label(F.col("event_type")), ratings).alias("rating"), "events", "converted",
        (F.col("converted") / F.col("events")).alias("conversion_rate"), (F.col("waited") / F.lit(3600.0)).alias("mean_hours"),
    )
