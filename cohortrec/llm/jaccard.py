"""Jaccard join of documents on word shingles: who is nearly a copy of whom.

The distance of two documents is 1 less the Jaccard similarity of their shingle
sets, a metric. The join works by regions around pivots:

1. Documents with equal sets become one.
2. Regions: documents with a common min-hash key lie in one region, and each document
   lies in as many regions as it has keys. With 64 keys of 4 hashes, two documents at
   the similarity threshold share no region with a chance below 1e-10.
3. The document with the smallest id is a region's pivot. Exact distances to pivots
   link most of a region at once, and the links found so far give components.
4. Around a pivot whose documents are still in several components, the regions join
   again, without the pivot. By the triangle inequality two documents can be linked
   only if their distances to the pivot differ by at most the join distance: large
   groups are cut into rings of that width, each document enters the windows of its own
   and the neighbouring rings, and a window compares its documents exactly.

Windows hold a bounded number of documents and return one link for two components,
not all pairs, so a group of copies gives as many rows as it has members.

Defined cases: a null text, or one without words, has an empty set and is linked with
nothing; rows that repeat an id count as one document; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.llm.components import connected_components
from cohortrec.llm.idfilter import bit_positions, build_filter, maybe_wanted
from cohortrec.llm.shingles import scramble, shingle_set
from cohortrec.plans.workspace import write_run_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
KEYS, HASHES_PER_KEY = 64, 4
#: Documents of one part of a ring; a window holds at most two parts.
WINDOW_DOCS = 1500


def _min_hash_keys(shingles: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(5)
    factors = rng.integers(1 << 31, size=KEYS * HASHES_PER_KEY, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(1 << 32, size=KEYS * HASHES_PER_KEY, dtype=np.uint32)
    least = np.full(KEYS * HASHES_PER_KEY, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        part = short[start : start + 1024, None] * factors
        part += shifts
        np.minimum(least, part.min(axis=0), out=least)
    keys = np.arange(KEYS, dtype=np.uint64)
    for column in least.reshape(KEYS, HASHES_PER_KEY).T:
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text, SHINGLE_WORDS)
            mark = [int(f(scramble(shingles ^ np.uint64(k)), initial=0).view(np.int64)) for k, f in (
                (1, np.sum), (2, np.bitwise_xor.reduce))] if len(shingles) else [0, 0]
            rows.append((doc_id, len(shingles), *mark, _min_hash_keys(shingles) if len(shingles) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "mark_1", "mark_2", "keys"])


def _shingle_sets(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(doc, shingles) for every document in a pair, and a few others. Texts stay where
    they are read: a filter of fixed size tells which of them to work on."""
    wanted = build_filter(pairs.select("a").union(pairs.select("b")), "a")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[maybe_wanted(wanted, batch["bits"])]
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                yield pd.DataFrame({"doc": part["doc_id"], "shingles": [
                    shingle_set(text, width).view(np.int64) for text in part["text"]]})

    return write_run_table(
        docs.select("doc_id", "text", bit_positions("doc_id").alias("bits"))
        .mapInPandas(sets, "doc long, shingles array<long>"), "shingle-sets")


def _distances(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Exact distance of each (a, b) pair, and whether it is a link."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return write_run_table(
        pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", (1 - common / union).alias("distance"),
                (100 * common >= percent * union).alias("linked")),
        "distances")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document; the component is the
    smallest id that links lead to."""
    docs = docs.select("doc_id", "text")
    sketches = write_run_table(docs.mapInPandas(
        _sketch, "doc_id long, n_shingles long, mark_1 long, mark_2 long, keys array<long>"), "sketches")
    marks = ["n_shingles", "mark_1", "mark_2"]
    distinct = write_run_table(
        sketches.where("n_shingles > 0").groupBy(*marks)
        .agg(F.min("doc_id").alias("doc"), F.first("keys").alias("keys")), "distinct-sets")

    found = linked_components(
        distinct.select("doc", F.explode("keys").alias("region")), docs, SHINGLE_WORDS, SIMILARITY_PERCENT)
    of_set = distinct.select(*marks, "doc").join(
        found.withColumnRenamed("node", "doc"), "doc", "left").select(
        *marks, F.coalesce("component", "doc").alias("component"))
    return sketches.select("doc_id", *marks).join(
        write_run_table(of_set, "set-components"), marks, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def linked_components(placed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of all documents linked with another one. ``placed`` has (doc,
    region) rows, each document in one or more regions, and documents of a region are
    compared on their full sets of ``width``-word shingles."""
    pivots = write_run_table(
        placed.groupBy("region").agg(F.min("doc").alias("pivot"), F.count("*").alias("docs"))
        .where("docs > 1").drop("docs"), "pivots")
    around = write_run_table(
        placed.join(pivots, "region", "left").where(F.coalesce("pivot", "doc") != F.col("doc")), "regions")
    pairs = write_run_table(around.select(F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct(), "pairs")
    sets = _shingle_sets(pairs, docs, width)
    to_pivot = _distances(pairs, sets, percent)
    links = to_pivot.where("linked").select("a", "b")
    found = write_run_table(connected_components(links), "components")

    more = _window_links(to_pivot, found, sets, percent)
    if not more.isEmpty():
        found = write_run_table(connected_components(links.unionByName(more)), "components")
    return found


def _window_links(to_pivot: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components, among the documents around each pivot."""
    placed = (
        to_pivot.select(F.col("a").alias("doc"), F.col("b").alias("pivot"), "distance")
        .join(found.withColumnRenamed("node", "doc"), "doc", "left")
        .withColumn("component", F.coalesce("component", "doc"))
    )
    mixed = placed.groupBy("pivot").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("size"),
    ).where("first < last").select("pivot", F.ceil(F.col("size") / WINDOW_DOCS).alias("parts"))
    members = write_run_table(placed.join(mixed, "pivot"), "around-mixed")

    # A unit is one part of one ring; a window holds two units, or one against itself.
    # Rings are a hair wider than the join distance, so that rounding can't part a link.
    ring = F.when(F.col("parts") == 1, 0).otherwise(F.floor(F.col("distance") / (1 - percent / 100 + 1e-9))).cast("long")
    rings = F.when(F.col("parts") == 1, F.array(ring)).otherwise(F.array(ring - 1, ring, ring + 1))
    parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    units = F.flatten(F.transform(rings, lambda r: F.transform(parts, lambda p: r * F.col("parts") + p)))
    windows = (
        members.withColumn("unit", ring * F.col("parts") + F.pmod(F.xxhash64("doc"), F.col("parts")))
        .withColumn("other", F.explode(units))
        .select("pivot", F.least("unit", "other").alias("low"), F.greatest("unit", "other").alias("high"),
                "unit", "doc", "component")
    )
    return write_run_table(
        windows.join(sets, "doc").groupBy("pivot", "low", "high")
        .applyInPandas(lambda window: _compare_window(window, percent), "a long, b long"), "window-links")


def _compare_window(window: pd.DataFrame, percent: int = SIMILARITY_PERCENT) -> pd.DataFrame:
    """One link for each two components that are linked in this window."""
    window = window.drop_duplicates("doc")
    component = window["component"].to_numpy()
    sizes = np.array([len(s) for s in window["shingles"]])
    nothing = pd.DataFrame({"a": [], "b": []})
    if len(window) < 2 or (component == component[0]).all():
        return nothing
    # Shingles of a single document can't be common to two.
    flat, owner = np.concatenate(window["shingles"].to_numpy()), np.repeat(np.arange(len(window)), sizes)
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    common = np.zeros((len(window), len(window)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        at = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(window), 4096), np.float32)
        has[owner[at], column[at] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    a, b = np.nonzero((100 * common >= percent * union) & (component[:, None] < component[None, :]))
    if not len(a):
        return nothing
    links = pd.DataFrame({"from": component[a], "to": component[b], "a": a, "b": b}).drop_duplicates(["from", "to"])
    ids = window["doc"].to_numpy()
    return pd.DataFrame({"a": ids[links["a"]], "b": ids[links["b"]]})


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id, with the columns of
    the input."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(write_run_table(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
