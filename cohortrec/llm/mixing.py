"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of fixed length. The
mix has as many words as the input; each source gets a number of block slots that
follows its target. A multinomial draw spreads a source's slots over the output
shards, and a pseudorandom permutation of the source's block numbers, a new one
for each pass through the source, says which block fills which slot. Run backwards,
it gives the slots of a block, so each text is cut and placed where it is read. Every
draw is seeded, so reruns agree.

Defined cases: a null or empty text has size 0, takes part in no block and is
taken 0 times; a null source is a source of its own, last in order; repeated rows
count as rows of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrec.llm.running import running_total
from cohortrec.llm.text import WORD, word_count
from cohortrec.plans.workspace import run_path, write_run_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 20


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per source of (source, size) rows: ``source_no``, ``source_size`` and
    ``target``. A target stops at ``max_repeats`` times the source; what it leaves
    is shared among the others by weight, until none is above."""
    # One row per source: the only global order in this job.
    place = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = write_run_table(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(place) - 1)
        .withColumn("weight", F.get(cycle, F.col("source_no") % len(weights))),
        "mix-sources",
    )
    most = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        full = F.col("weight") * level > most
        total, taken, free = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))),
        ).first()
        raised = ((total or 0) - (taken or 0.0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * level, most))


def permute(index: np.ndarray, size: int, key: np.ndarray, back: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key, or its inverse: a four-round
    Feistel network over the next even number of bits, walked until it lands inside."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        if back:
            left, right = right, left
        for turn in range(4, 0, -1) if back else range(1, 5):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        if back:
            left, right = right, left
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


@lru_cache(maxsize=1024)
def _shard_ends(source_no: int, slots: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The output shards that get slots of a source, and the slot each one ends before."""
    rng = np.random.default_rng([seed, source_no])
    if slots > shards:
        counts = rng.multinomial(slots, np.full(shards, 1 / shards))
        at = np.flatnonzero(counts)
        counts = counts[at]
    else:
        at, counts = np.unique(rng.integers(shards, size=slots), return_counts=True)
    return at, np.cumsum(counts)


def _taken_blocks(
    first: np.ndarray, last: np.ndarray, source_no: int, blocks: int, slots: int, seed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For texts in blocks ``first`` to ``last`` of one source: (text, block, slot) of what
    each pass through the source takes, in the order of the texts."""
    count = last - first + 1
    text = np.repeat(np.arange(len(first)), count)
    block = np.arange(len(text)) - np.repeat(np.cumsum(count) - count - first, count)
    for turn in range(-(-slots // blocks)):
        key = np.full(len(block), turn + (source_no << 20) + (seed << 40), np.uint64)
        slot = turn * blocks + permute(block, blocks, key, back=True)
        taken = slot < slots
        yield text[taken], block[taken], slot[taken]


def _word_starts(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8)
    space = (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))
    return np.flatnonzero(~space & np.append(True, space[:-1]))


def _deflated(text: str) -> Column:
    """Whole texts, deflated one by one: they take less room between tasks than with
    Spark's own fast codec."""

    @F.pandas_udf("binary")
    def deflate(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: zlib.compress(t.encode()))

    return deflate(text)


def _cut(block_words: int, shards: int, seed: int, whole: bool):
    """The parts of each deflated text that the mix takes. With ``whole``, neighbouring blocks that
    the same pass takes stay one part."""

    @F.pandas_udf("array<struct<shard: long, slot: long, block: long, words: long, text: string>>")
    def cut(text: pd.Series, start: pd.Series, size: pd.Series, source_no: pd.Series,
            blocks: pd.Series, slots: pd.Series) -> pd.Series:
        found = [[] for _ in text]
        for source, rows in source_no.groupby(source_no).indices.items():
            begin, end = start.to_numpy()[rows], (start + size).to_numpy()[rows]
            data = [zlib.decompress(text.iloc[i]) for i in rows]
            words = [np.append(_word_starts(d), len(d)) for d in data]
            n_slots = int(slots.iloc[rows[0]])
            shard, ends = _shard_ends(int(source), n_slots, shards, seed)
            for owner, block, slot in _taken_blocks(
                    begin // block_words, (end - 1) // block_words, int(source),
                    int(blocks.iloc[rows[0]]), n_slots, seed):
                opens = np.ones(len(owner), bool)
                if whole:
                    opens[1:] = (np.diff(owner) != 0) | (np.diff(block) != 1)
                heads = np.flatnonzero(opens)
                tails = np.append(heads[1:], len(owner))[: len(heads)] - 1
                at = owner[heads]
                low = np.maximum(block[heads] * block_words, begin[at]) - begin[at]
                high = np.minimum((block[tails] + 1) * block_words, end[at]) - begin[at]
                goes = shard[np.searchsorted(ends, slot[heads], "right")]
                for i, a, b, *place in zip(*(x.tolist() for x in (at, low, high, goes, slot[heads], block[heads]))):
                    piece = data[i][words[i][a] if a else 0 : words[i][b]].decode()
                    found[rows[i]].append(dict(zip(("shard", "slot", "block"), place), words=b - a, text=piece))
        return pd.Series(found)

    return cut


class Mix:
    """The mix of (doc_id, text, source) rows."""

    def __init__(
        self, docs: DataFrame, block_words: int = BLOCK_WORDS, weights: Sequence[int] = WEIGHTS,
        max_repeats: int = MAX_REPEATS, shard_words: int = SHARD_WORDS, seed: int = 0,
    ):
        self.docs, self.block_words, self.seed = docs, block_words, seed
        sizes = write_run_table(docs.select("doc_id", "source", *self._measures()), "mix-sizes")
        total, self.n_rows = sizes.agg(F.sum("size"), F.count("*")).first()
        self.shards = max(1, math.ceil((total or 0) / shard_words))
        blocks = F.ceil(F.col("source_size") / block_words)
        self.targets = write_run_table(
            source_targets(sizes, weights, max_repeats).select(
                "source", F.col("source_no").cast("long"), "source_size", "target", blocks.alias("blocks"),
                F.coalesce(F.try_divide(F.col("target") * blocks, "source_size"), F.lit(0.0)).alias("share"))
            .withColumn("slots", F.round("share").cast("long")).drop("share"), "mix-targets")
        self.sizes = sizes

    @staticmethod
    def _measures() -> tuple[Column, Column]:
        return word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key")

    def placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their source's figures and ``start``, their first word's place in the
        source. Texts are placed by id and content, so every call gives the same places."""
        targets = self.targets.withColumnRenamed("source", "__source")
        known, summed = (
            r.join(targets, r["source"].eqNullSafe(targets["__source"])).drop("__source") for r in (rows, self.sizes))
        return running_total(known, ["source_no"], ["doc_id", "text_key"], "size", "start", self.n_rows, summed)

    def parts(self, whole: bool) -> DataFrame:
        """(doc, source_no, start, slots, part) for every part of a text that the mix takes;
        ``doc`` holds the other columns of the document."""
        others = F.struct(*[self.docs[c] for c in self.docs.columns if c != "text"]).alias("doc")
        texts = self.docs.where(F.col("text").rlike(WORD)).select(
            others, "doc_id", "source", _deflated("text").alias("text"), *self._measures())
        cut = _cut(self.block_words, self.shards, self.seed, whole)
        return self.placed(texts).select("doc", "source_no", "start", "slots", F.explode(
            cut("text", "start", "size", "source_no", "blocks", "slots")).alias("part"))

    def blocks(self) -> DataFrame:
        """The mixed text, stored by shard: (shard, place, source_no, slot, block, start, doc_id,
        words, text), a row for each document in a block. ``place`` orders a shard so that
        the sources alternate; ``start`` is where the document begins in its source."""
        path = run_path(self.docs.sparkSession, "mix-blocks")
        (self.parts(whole=False).select(
                "part.shard", (F.col("part.slot") / F.col("slots")).alias("place"), "source_no", "part.slot",
                "part.block", "start", "doc.doc_id", "part.words", "part.text")
            .repartition("shard").sortWithinPartitions("shard", "place", "source_no", "start")
            .write.option("compression", "zstd").parquet(path))
        return self.docs.sparkSession.read.parquet(path)


def mixed_blocks(docs: DataFrame, **settings) -> DataFrame:
    """The mix of (doc_id, text, source) rows, block by block; see ``Mix``."""
    return Mix(docs, **settings).blocks()


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """Per document of (doc_id, text, source): its size, its source's size and target,
    and the words that the mixed blocks hold of it, repeats counted."""
    mix = Mix(docs, **settings)
    taken = mix.blocks().groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    placed = mix.placed(mix.sizes)
    # Documents without words share their start with the next one.
    start = F.when(F.col("size") > 0, F.col("start"))
    return placed.withColumn("start", start).join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def remix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The parts of documents that the mix takes, as often as it takes them, with the
    columns of the input. Documents without words stay once."""
    parts = Mix(docs, seed=seed).parts(whole=True)
    return parts.select(*[
        (F.col("part.text") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns
    ]).union(docs.where(word_count(F.col("text")) == 0))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return taken_words(spark.read.parquet(f"{base}/documents.parquet"))
