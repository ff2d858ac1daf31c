"""Item-to-item similarity from order baskets, and stored service replies.

Similarity is item-based cosine over baskets: n_ij / sqrt(n_i * n_j), where n_i
counts baskets holding item i and n_ij baskets holding both.

Forming pairs is the expensive step: a basket of m items yields m(m-1)/2
pairs. Every basket is kept whole. To stop one huge basket from landing in one
task, each order is split into ceil(m / pair_split_items) salt buckets by a
hash of the item on one side of the self-join, while the other side repeats the
order's rows once per bucket. Each (order, bucket) join key then holds at most
pair_split_items x m pairs, and the buckets spread over the cluster. Counts are
summed with a partial aggregate right after the join. That aggregate holds the
distinct pairs of its task, so the join has as many tasks as the number of pairs,
not the far smaller number of basket rows, asks for.

Callers that need the neighbours of some items only name them: then only orders that
hold one of them are joined, and pairs start from those items alone, while item counts
still cover all baskets. The results are those rows of the full table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrec.config import DEFAULT, JobConfig
from cohortrec.functions.arrays import or_empty
from cohortrec.functions.replies import reply_items, reply_outcome
from cohortrec.plans.workspace import write_run_table
from cohortrec.schemas import COHORT_KEYS

BASKET_KEYS = ["user_id", *COHORT_KEYS]
PAIRS_PER_TASK = 1 << 21


def order_item_sets(buyer_orders: DataFrame, order_products: DataFrame, holdout_users: DataFrame) -> DataFrame:
    """Distinct (order_id, item_id) of orders with a known, non-held-out buyer."""
    orders = buyer_orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    orders = orders.join(holdout_users.select("user_id"), "user_id", "left_anti").select("order_id")
    lines = order_products.where(F.col("package_id").isNotNull()).select(
        "order_id", F.col("package_id").alias("item_id")
    )
    return lines.join(orders, "order_id", "left_semi").distinct()


def _counted_rows(item_sets: DataFrame, config: JobConfig) -> DataFrame:
    """``item_sets`` rows with the order's number of salt buckets and the item's baskets,
    stored because both sides of the pairs read them."""
    item_sets = write_run_table(item_sets, "item-sets")
    per_item = item_sets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_baskets"))
    per_order = item_sets.groupBy("order_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(float(config.pair_split_items))).cast("int").alias("splits")
    )
    return write_run_table(item_sets.join(per_order, "order_id").join(per_item, "item_id"), "counted-items")


def pair_tasks(paired: DataFrame) -> int:
    """Number of tasks among which the pairs within each order are to be formed."""
    sizes = paired.groupBy("order_id").agg(F.count(F.lit(1)).alias("m"))
    pairs = sizes.agg(F.sum(F.col("m") * F.col("m"))).first()[0] or 0
    return max(paired.sparkSession.sparkContext.defaultParallelism, -(-pairs // PAIRS_PER_TASK))


def _join_in_orders(left: DataFrame, right: DataFrame, tasks: int) -> DataFrame:
    keys = ["order_id", "salt"]
    return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys)


def item_cooccurrence_counts(item_sets: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """(item_a < item_b, together, count_a, count_b) for every pair sharing a basket."""
    rows = _counted_rows(item_sets, config)
    left = rows.select(
        "order_id",
        F.pmod(F.xxhash64("item_id"), F.col("splits")).cast("int").alias("salt"),
        F.col("item_id").alias("item_a"),
        F.col("n_baskets").alias("count_a"),
    )
    right = rows.select(
        "order_id",
        F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("salt"),
        F.col("item_id").alias("item_b"),
        F.col("n_baskets").alias("count_b"),
    )
    pairs = _join_in_orders(left, right, pair_tasks(rows)).where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b", "count_a", "count_b").agg(
        F.count(F.lit(1)).alias("together")
    ).select("item_a", "item_b", "together", "count_a", "count_b")


def similar_items_from_counts(counts: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """Top neighbours per item by cosine score rounded for ranking, ties by lower id."""
    return nearest_items(counts.select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("similar_item_id"),
        "together", F.col("count_a").alias("n_i"), F.col("count_b").alias("n_j"),
    ).unionByName(counts.select(
        F.col("item_b").alias("item_id"), F.col("item_a").alias("similar_item_id"),
        "together", F.col("count_b").alias("n_i"), F.col("count_a").alias("n_j"),
    )), config)


def nearest_items(counted: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """The best neighbours per item of (item_id, similar_item_id, together, n_i, n_j) rows."""
    scored = counted.withColumn(
        "score", F.col("together") / F.sqrt(F.col("n_i").cast("double") * F.col("n_j").cast("double"))
    ).withColumn("rank_score", F.round(F.col("score"), config.similarity_decimals))
    w = Window.partitionBy("item_id").orderBy(F.desc("rank_score"), F.asc("similar_item_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= config.neighbours)
        .select("item_id", "similar_item_id", "score", "rank")
    )


def cooccurrence_of(item_sets: DataFrame, asked: DataFrame, config: JobConfig = DEFAULT) -> DataFrame:
    """(item_id, similar_item_id, together, n_i, n_j) for the ``asked`` items only."""
    asked = asked.select("item_id").distinct()
    rows = _counted_rows(item_sets, config)
    asked_rows = rows.join(asked, "item_id", "left_semi")
    paired = rows.join(asked_rows.select("order_id").distinct(), "order_id", "left_semi")
    left = asked_rows.select(
        "order_id", "item_id", F.col("n_baskets").alias("n_i"),
        F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("salt"))
    right = paired.select(
        "order_id", F.col("item_id").alias("similar_item_id"), F.col("n_baskets").alias("n_j"),
        F.pmod(F.xxhash64("item_id"), F.col("splits")).cast("int").alias("salt"))
    pairs = _join_in_orders(left, right, pair_tasks(paired)).where(F.col("item_id") != F.col("similar_item_id"))
    return pairs.groupBy("item_id", "similar_item_id", "n_i", "n_j").agg(F.count(F.lit(1)).alias("together"))


def similar_items(
    buyer_orders, order_products, holdout_users, config: JobConfig = DEFAULT, asked: DataFrame | None = None,
) -> DataFrame:
    """Nearest neighbours of every item, or of the ``asked`` (item_id) rows only."""
    sets = order_item_sets(buyer_orders, order_products, holdout_users)
    if asked is not None:
        return nearest_items(cooccurrence_of(sets, asked, config), config)
    return similar_items_from_counts(item_cooccurrence_counts(sets, config), config)


def expand_baskets(baskets: DataFrame, neighbours: DataFrame, join_keys) -> DataFrame:
    """Sorted distinct union of the neighbours of every basket item; [] when none.

    ``neighbours`` has the join keys plus ``similar_item_id`` (one row per
    neighbour); basket items found among neighbours stay.
    """
    items = baskets.select(*BASKET_KEYS, F.explode("unique_item_ids").alias("item_id"))
    found = items.join(neighbours, join_keys).groupBy(*BASKET_KEYS).agg(
        F.sort_array(F.collect_set("similar_item_id")).alias("similar_items")
    )
    return baskets.select(*BASKET_KEYS).join(found, BASKET_KEYS, "left").select(
        *BASKET_KEYS, or_empty(F.col("similar_items")).alias("similar_items")
    )


def basket_similar_items(first_baskets: DataFrame, neighbours: DataFrame) -> DataFrame:
    return expand_baskets(first_baskets, neighbours.select("item_id", "similar_item_id"), ["item_id"])


def parse_similar_items(responses: DataFrame) -> DataFrame:
    """Item list of each stored reply; failed or malformed replies give []."""
    return responses.select(
        "user_id", "item_id", "fetched_at", "status",
        reply_items(F.col("status"), F.col("body")).alias("similar_items"),
    )


def reply_failures(responses: DataFrame) -> DataFrame:
    """Per UTC day of fetch and status: replies, and the count and share that
    failed, came back with an empty list or were malformed.

    (day, status) groups are few, and the counts combine map-side, so a day or
    status holding most replies costs one partial row per task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("fetched_at")) / F.lit(86400)).cast("int"))
    outcomes = responses.select(day.alias("fetch_day"), "status", reply_outcome(F.col("status"), F.col("body")).alias("o"))
    counts = outcomes.groupBy("fetch_day", "status").agg(
        F.count(F.lit(1)).alias("replies"),
        *[F.count(F.when(F.col("o") == F.lit(o), 1)).alias(o) for o in ("failed", "empty", "malformed")],
    )
    return counts.select(
        "fetch_day", "status", "replies", "failed", "empty", "malformed",
        *[(F.col(o) / F.col("replies")).alias(f"{o}_share") for o in ("failed", "empty", "malformed")],
    )


def latest_replies(responses: DataFrame) -> DataFrame:
    """Newest reply per (user_id, item_id): latest fetched_at, then higher status,
    then greater body in binary order with NULL lowest.

    A grouped max over a struct is order-insensitive, so merging batches in any
    order or grouping gives the same cache.
    """
    newest = responses.groupBy("user_id", "item_id").agg(
        F.max(F.struct("fetched_at", "status", "body")).alias("r")
    )
    return newest.select("user_id", "item_id", "r.fetched_at", "r.status", "r.body")


def basket_similar_items_from_responses(first_baskets: DataFrame, responses: DataFrame) -> DataFrame:
    """Expand each basket with the stored neighbours of (buyer, item)."""
    parsed = parse_similar_items(latest_replies(responses)).select(
        "user_id", "item_id", F.explode("similar_items").alias("similar_item_id")
    )
    return expand_baskets(first_baskets, parsed, ["user_id", "item_id"])
