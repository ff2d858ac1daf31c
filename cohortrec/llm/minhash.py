"""Near copies among documents by circulant MinHash, banding and exact comparison.

Plain MinHash needs one permutation for each coordinate of a signature. Here two do for
all: the first scatters a document's shingles over a circle of 2^32 places, and
coordinate k is the smallest value that the second, shifted by k places around the
circle, gives to any of them. Both are mixing functions that map the circle onto itself,
so no table of it is kept.

Bands of five coordinates are keys. Documents that share a key are compared on their full
shingle sets, so a wrong candidate costs work but is never a link. Two documents at the
similarity threshold share none of 40 keys with a chance of 7e-11, more similar ones with
less. Documents with equal sets are one until the end, so a large group of copies is
compared once.

Defined cases: a text with fewer words than a shingle has one shingle, of all its words;
a null text, or one without words, is linked with nothing; rows that repeat an id count
as one document; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.llm.jaccard import linked_components
from cohortrec.llm.shingles import scramble, shingle_set
from cohortrec.plans.workspace import write_run_table

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 85
BANDS, ROWS = 40, 5
_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)


def _permuted(x: np.ndarray, multiplier: int) -> np.ndarray:
    """A permutation of the 2^32 places, for each odd multiplier; works in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(multiplier)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """All coordinates of a set of 64-bit shingles."""
    places = _permuted((shingles >> np.uint64(32)).astype(np.uint32), 0x7FEB352D)
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), 512):
        shifted = places[start : start + 512, None] + _SHIFTS
        np.minimum(least, _permuted(shifted, 0x21F0AAAD).min(axis=0), out=least)
    return least


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal bands of different numbers have different keys."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T:
        keys = scramble(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text, SHINGLE_WORDS)
            if len(shingles):
                total = int(scramble(shingles ^ np.uint64(3)).sum().view(np.int64))
                rows.append((doc_id, len(shingles), total, band_keys(signature(shingles))))
            else:
                rows.append((doc_id, 0, 0, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "keys"])


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document. Links lead from
    ``component_id``, the one that stays, to all others of its component."""
    docs = docs.select("doc_id", "text")
    signed = write_run_table(
        docs.mapInPandas(_signed, "doc_id long, n_shingles long, set_hash long, keys array<long>"), "signatures")
    same_set = ["n_shingles", "set_hash"]
    sets = write_run_table(
        signed.where("n_shingles > 0").groupBy(*same_set)
        .agg(F.min("doc_id").alias("doc"), F.first("keys").alias("keys")), "distinct-sets")
    found = linked_components(
        sets.select("doc", F.explode("keys").alias("region")), docs, SHINGLE_WORDS, SIMILARITY_PERCENT)
    components = write_run_table(
        sets.join(found.withColumnRenamed("node", "doc"), "doc", "left")
        .select(*same_set, F.coalesce("component", "doc").alias("component")), "set-components")
    component_id = F.coalesce("component", "doc_id")
    return signed.join(components, same_set, "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), (F.col("doc_id") == component_id).alias("kept"))


def documents_with_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the near copy that stays in its place."""
    return near_copies(spark.read.parquet(f"{base}/documents.parquet"))
