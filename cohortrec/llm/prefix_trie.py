"""The trie of shared beginnings among conversations that borrow each other's turns.

A rebuilt conversation is the first turns of a base conversation followed by its own
later turns. Its texts are never put together. Instead every turn has a key, and a run
of turns has a product of its keys. Products of neighbouring runs combine into that of
both, so the product of "head of the base, then own turns" follows from stored products
of the original conversations. Equal products mean equal beginnings, a node of the trie.

1. Turns are sorted across the cluster and get the running product of their
   conversation. Tasks start in the middle of long conversations; what each task lacks
   is folded in afterwards from one row per task.
2. Each beginning of each rebuilt conversation is one small row: its product and a
   reference to its last turn. Rows with equal products are a node.
3. Two beginnings of equal length and product are equal if their last turns are, since
   then the products without them are equal too. So comparing the references in each
   node proves it, once no two different turns share a key. Should either check ever
   fail, all is done again with other keys.
4. Sums over subtrees need no walk through the tree: a node's descendants are the later
   beginnings of its members, and each is counted for its smallest member only.

Defined cases: a null role or text counts as empty; turns are ordered by turn (null
first), then role, then text, and repeated rows all stay; rows without a conversation id
are left out; a base that is absent gives no turns; a rebuilt conversation without turns
belongs to the root only; an empty table gives no nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.llm.text import word_count
from cohortrec.plans.workspace import write_run_table

PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F % PRIME
_UNBASE = pow(BASE, -1, PRIME)
SEEDS = 5
#: Ids of one conversation range (2 to this power) are joined into one text before hashing.
RANGE_BITS = 12
NODE = ["depth", "node"]


def turn_key(seed: int, role: Column, text: Column) -> Column:
    """120 bits of a hash of the turn; the role's length keeps role and text apart."""
    told = F.concat_ws(":", F.lit(str(seed)), F.length(role).cast("string"), F.concat(role, text))
    return F.unhex(F.substring(F.sha2(told, 256), 1, 30))


def _number(data: bytes | None) -> int:
    return int.from_bytes(data or b"", "big")


def _combined(first: tuple, then: tuple) -> tuple:
    """(turns, words, product) of two neighbouring runs of turns."""
    return (first[0] + then[0], first[1] + then[1], (first[2] * pow(BASE, then[0], PRIME) + then[2]) % PRIME)


_PLACED = "part int, conv_id long, place long, key binary, words long, words_to long, product binary"


def _running_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, conv, run = TaskContext.get().partitionId(), None, (0, 0, 0)
    for batch in batches:
        rows = []
        for conv_id, key, words in zip(batch["conv_id"], batch["key"], batch["words"]):
            if conv_id != conv:
                conv, run = conv_id, (0, 0, 0)
            run = (run[0] + 1, run[1] + words, (run[2] * BASE + _number(key)) % PRIME)
            rows.append((part, conv_id, run[0], key, words, run[1], run[2].to_bytes(16, "big")))
        yield pd.DataFrame(rows, columns=["part", "conv_id", "place", "key", "words", "words_to", "product"])


def _carried_runs(placed: DataFrame) -> dict[int, tuple]:
    """Task -> (conversation, run): what earlier tasks hold of the conversation the task
    starts with. The driver reads one row per task."""
    edges = placed.groupBy("part").agg(
        F.min("conv_id").alias("first"),
        F.max(F.struct("conv_id", "place", "words_to", "product")).alias("last")).orderBy("part").collect()
    carried, before = {}, None
    for part, first, (last, place, words, product) in edges:
        run = (place, words, _number(product))
        if before and before[0] == first:
            carried[part] = before
            if last == first:
                run = _combined(before[1], run)
        before = (last, run)
    return carried


def placed_turns(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation, with the words and the product up to it."""
    order = ["conv_id", "turn", "role", "text"]
    placed = write_run_table(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "key", "words")
        .mapInPandas(_running_products, _PLACED), "turn-products")
    carried = _carried_runs(placed)
    if not carried:
        return placed

    def add_carried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = list(zip(batch["place"], batch["words_to"], batch["product"]))
            for i, (part, conv_id) in enumerate(zip(batch["part"], batch["conv_id"])):
                if part in carried and carried[part][0] == conv_id:
                    place, words, product = _combined(carried[part][1], (*runs[i][:2], _number(runs[i][2])))
                    runs[i] = (place, words, product.to_bytes(16, "big"))
            batch[["place", "words_to", "product"]] = pd.DataFrame(runs, index=batch.index, dtype=object)
            yield batch

    return write_run_table(placed.mapInPandas(add_carried, _PLACED), "turn-products")


def _nodes_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The product of each beginning, and of the same without its last turn."""
    for batch in batches:
        found = []
        for product, key, span, head, skipped in zip(
                batch["product"], batch["key"], batch["span"], batch["head_product"], batch["skipped_product"]):
            whole = _number(product)
            if span:  # own turns: the base's head takes the place of the skipped ones
                whole = (whole + (_number(head) - _number(skipped)) * pow(BASE, span, PRIME)) % PRIME
            found.append((whole.to_bytes(16, "big"),
                          ((whole - _number(key)) * _UNBASE % PRIME).to_bytes(16, "big")))
        out = batch[["conv_id", "depth", "key", "words", "words_left", "ends"]].copy()
        out["node"], out["parent"] = [f[0] for f in found], [f[1] for f in found]
        yield out


_BEGINNINGS = ("conv_id long, depth long, key binary, words long, words_left long, ends boolean, "
               "node binary, parent binary")


def beginnings(placed: DataFrame, base: Column, head: Column) -> DataFrame:
    """One row per rebuilt conversation and number of first turns, none included."""
    in_head = F.col("place") <= F.col("head")
    run = F.struct("place", "words_to", "product")
    own = write_run_table(
        placed.withColumn("head", head).groupBy("conv_id").agg(
            F.max("place").alias("turns"), F.max("words_to").alias("words"), F.max(F.when(in_head, run)).alias("skipped"))
        .withColumn("base", base).withColumn("head", head), "conversations")
    of_base = placed.select(F.col("conv_id").alias("base"), "place", "key", "words", "words_to", "product")
    heads = write_run_table(
        own.select("conv_id", "base", "head").join(of_base, "base").where(in_head).drop("base", "head"), "heads")
    rebuilt = write_run_table(
        own.join(heads.groupBy("conv_id").agg(F.max(run).alias("start")), "conv_id", "left").select(
            "conv_id", "head",
            F.coalesce("start.place", F.lit(0)).alias("head_turns"), F.coalesce("start.words_to", F.lit(0)).alias("head_words"),
            F.col("start.product").alias("head_product"), F.col("skipped.product").alias("skipped_product"),
            F.coalesce("skipped.words_to", F.lit(0)).alias("skipped_words"),
            F.greatest(F.col("turns") - F.col("head"), F.lit(0)).alias("own_turns"), F.col("words").alias("own_words"),
        ).withColumns({
            "length": F.col("head_turns") + F.col("own_turns"),
            "total": F.col("head_words") + F.col("own_words") - F.col("skipped_words"),
        }), "rebuilt")

    def rows(turns: DataFrame, span: Column, depth: Column, words_before: Column) -> DataFrame:
        return turns.select(
            "conv_id", depth.alias("depth"), "key", "words", (F.col("total") - words_before).alias("words_left"),
            (depth == F.col("length")).alias("ends"), "product", span.alias("span"), "head_product", "skipped_product")

    before = F.col("words_to") - F.col("words")
    from_head = rows(heads.join(rebuilt, "conv_id"), F.lit(0).cast("long"), F.col("place"), before)
    span = F.col("place") - F.col("head")
    from_own = rows(placed.join(rebuilt, "conv_id").where(~in_head), span, F.col("head_turns") + span,
                    F.col("head_words") + before - F.col("skipped_words"))
    nothing = F.lit(b"")
    root = rebuilt.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), nothing.alias("key"), F.lit(0).cast("long").alias("words"),
        F.col("total").alias("words_left"), (F.col("length") == 0).alias("ends"),
        F.lit(bytes(16)).alias("node"), nothing.alias("parent"))
    return write_run_table(
        from_head.unionByName(from_own).mapInPandas(_nodes_of, _BEGINNINGS).unionByName(root), "beginnings")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over each node's id texts, which arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, product, ids in zip(batch["depth"], batch["node"], batch["ids"]):
            if (depth, product) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, product), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["depth", "node", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "node", "ends_sha256"])


def ends_digest(starts: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, in ascending order. The ids are
    joined by id range first, in parallel; only the hashing itself runs in sequence."""
    ranges = starts.where("ends").groupBy(*NODE, F.shiftright("conv_id", RANGE_BITS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids").mapInPandas(
        _digests, "depth long, node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """The trie's nodes. ``base`` and ``head`` say, from ``conv_id``, whose first turns a
    conversation borrows and how many of its own first turns they replace.

    A node is named by its depth and its smallest member (``conv_id``); see
    ``shared_beginnings`` for the columns."""
    empty = F.lit("")
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    for seed in range(SEEDS):
        keyed = told.withColumns({"key": turn_key(seed, F.col("role"), F.col("text")), "words": word_count(F.col("text"))})
        if not keyed.select("key", "role", "text").distinct().groupBy("key").count().where("count > 1").isEmpty():
            continue
        starts = beginnings(placed_turns(keyed), base, head)
        nodes = write_run_table(starts.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"),
            F.min("key").alias("key"), F.max("key").alias("other_key"), F.sum("words_left").alias("words_left"),
            F.min_by("words_left", "conv_id").alias("owned"), F.every("ends").alias("leaf")), "trie-nodes")
        if nodes.where("key != other_key").isEmpty():
            return _with_subtrees(starts, nodes)
    raise RuntimeError(f"different turns shared a key with each of {SEEDS} seeds")


def _with_subtrees(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    # A conversation is the smallest member of its beginnings from some length on.
    owners = nodes.groupBy("conv_id").agg(F.max("owned").alias("owned"), F.count_if("leaf").alias("leaves"))
    below = starts.join(owners, "conv_id", "left").groupBy(*NODE).agg(
        F.sum(F.least("words_left", F.coalesce("owned", F.lit(0)))).alias("words_once"),
        F.sum(F.coalesce("leaves", F.lit(0))).alias("n_leaves"))
    above = (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    root = nodes.where("depth = 0").select("conv_id").first()
    lower = nodes.where("depth > 1").join(nodes.where("depth > 0").select(*above), ["depth", "parent"])
    # All nodes of depth 1 have the same parent, so no join has to find it.
    first = nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(root and root["conv_id"]).cast("long"))
    top = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    no_ids = F.lit(hashlib.sha256().hexdigest())
    return (
        top.unionByName(first).unionByName(lower)
        .join(below, NODE).join(children, NODE, "left").join(ends_digest(starts), NODE, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                (F.col("words_left") - F.col("words_once")).alias("saved_tokens"),
                F.coalesce("ends_sha256", no_ids).alias("ends_sha256"))
    )


def shared_beginnings(spark: SparkSession, base: str) -> DataFrame:
    """What could be saved by storing shared beginnings once, if every conversation began
    with up to three turns of the one that opens its block of twenty.

    Per node: ``n_convs`` conversations begin this way, ``n_children`` ways lead on from
    here, ``n_leaves`` ends lie below, ``saved_tokens`` words would be stored once instead
    of again and again from here on, and ``ends_sha256`` is the hash of the ids of
    conversations that end here."""
    conv_id = F.col("conv_id")
    return prefix_trie(spark.read.parquet(f"{base}/conversations.parquet"),
                       base=conv_id - conv_id % 20, head=F.crc32(conv_id.cast("string")) % 4)
