"""Removal of passages that occurred before, found by sorting suffixes.

Every byte covered by a string of ``MATCH_BYTES`` bytes that also starts earlier (in a
document with a smaller id, or earlier in the same one) goes. Sorting all suffixes of a
corpus would move every byte many times, so suffixes are sorted only where a repeat is
possible:

1. Each window of ``MATCH_BYTES`` bytes is named by the ``SEED_BYTES``-byte seed in it
   with the smallest hash. Equal windows have equal seeds at equal places, so a window
   whose seed occurs once in the corpus has no copy. Neighbouring windows share a seed
   and form a stretch.
2. Equal stretches are copies as a whole: all but the first go.
3. Where one seed has different stretches, at the edges of repeated passages, the
   suffixes at each window are sorted: by their first words to a shallow depth, then
   only the groups still tied by the remaining words. Neighbours that agree over the
   whole window are copies, judged by their bytes. A seed with more stretches than one
   task should sort has its windows grouped by their bytes instead.

Defined cases: a null text counts as empty; texts below ``MATCH_BYTES`` bytes stay as
they are; matches are judged on the input and never cross documents; repeated ids make
one document's rows equal in order, so copies among them stay; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.llm.shingles import scramble
from cohortrec.plans.workspace import write_run_table

MATCH_BYTES = 100
SEED_BYTES = 32
SEEDS = MATCH_BYTES - SEED_BYTES + 1
PART_BYTES = 1 << 22
SORT_ROWS = 20_000
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTES = scramble(np.arange(1, 257, dtype=np.uint64))


class Prefixes:
    """Hashes of substrings of one text, from running sums."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Prefixes._up) <= len(data):
            n = 2 * len(data) + 2
            for name, base in (("_up", _BASE), ("_down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(n, base & (2**64 - 1), np.uint64)
                factors[0] = 1
                setattr(Prefixes, name, np.multiply.accumulate(factors))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * Prefixes._up[: len(data)])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * Prefixes._down[starts])


def _stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, seed hash and content hash of each stretch."""
    hashes = Prefixes(data)
    places = np.arange(len(data) - SEED_BYTES + 1)
    seeds = hashes.of(places, places + SEED_BYTES)
    least = (seeds & ~_PLACE) | places.astype(np.uint64)  # ties go to the first place
    span = 1
    while span * 2 <= SEEDS:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - SEEDS + span], least[SEEDS - span :])
    at = (least & _PLACE).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    ends = np.append(starts[1:], len(at))
    return starts, ends - starts, seeds[at[starts]].view(np.int64), hashes.of(
        starts, ends - 1 + MATCH_BYTES).view(np.int64)


def _find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts, size = [], 0
        for doc, text in zip(batch["doc"], batch["text"]):
            data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
            for base in range(0, max(0, len(data) - MATCH_BYTES + 1), PART_BYTES):
                start, windows, seed, content = _stretches(data[base : base + PART_BYTES + MATCH_BYTES - 1])
                parts.append((np.full(len(start), doc), start + base, windows, seed, content))
                size += len(start)
            if size > 200_000:
                yield _frame(parts)
                parts, size = [], 0
        if parts:
            yield _frame(parts)


def _frame(parts: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(
        ["doc", "start", "windows", "seed", "content"], (np.concatenate(c) for c in zip(*parts)))))


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the listed stretches of each text."""
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(batch["doc"], batch["text"], batch["wanted"]):
            data = text.encode("utf-8")
            for part in wanted:
                end = part["start"] + part["windows"] - 1 + MATCH_BYTES
                rows.append((doc, part["start"], part["place"], data[part["start"] : end]))
            if len(rows) > 50_000:
                yield pd.DataFrame(rows, columns=["doc", "start", "place", "body"])
                rows = []
        yield pd.DataFrame(rows, columns=["doc", "start", "place", "body"])


def sort_suffixes(words: np.ndarray, shallow: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of ``words`` and, for each but the first, whether it equals the
    row before it. Columns after the first ``shallow`` ones sort only what is tied."""
    order = np.lexsort(words[:, shallow - 1 :: -1].T) if shallow > 1 else np.argsort(words[:, 0], kind="stable")
    same = (words[order[1:], :shallow] == words[order[:-1], :shallow]).all(axis=1)
    tied = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    at = np.flatnonzero(tied)
    if len(at):
        group = np.cumsum(~np.concatenate([[False], same]))[at]
        rest = words[order[at], shallow:]
        deep = np.lexsort([*rest.T[::-1], group])
        order[at] = order[at][deep]
        same = (words[order[1:]] == words[order[:-1]]).all(axis=1)
    return order, same


def _repeated_windows(stretches: pd.DataFrame) -> pd.DataFrame:
    """Windows of these stretches that another one holds earlier: (doc, start, windows)."""
    stretches = stretches.sort_values(["doc", "start"], kind="stable")
    sizes = stretches["body"].str.len().to_numpy()
    data = np.frombuffer(b"".join(stretches["body"]) + bytes(8), np.uint8)
    counts = sizes - MATCH_BYTES + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = (np.cumsum(sizes) - sizes)[row] + offset
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    steps = [*range(0, MATCH_BYTES - 8, 8), MATCH_BYTES - 8]
    table = np.column_stack([np.ascontiguousarray(words[first + s]).view(np.uint64)[:, 0] for s in steps])
    order, same = sort_suffixes(table)
    # Stable sorts keep copies in document order: the first of each group stays.
    again = np.sort(order[1:][same])
    if not len(again):
        return pd.DataFrame({"doc": [], "start": [], "windows": []})
    cut = np.flatnonzero((np.diff(again) != 1) | (np.diff(row[again]) != 0)) + 1
    begin, end = np.concatenate([[0], cut]), np.append(cut, len(again))
    at = again[begin]
    return pd.DataFrame({
        "doc": stretches["doc"].to_numpy()[row[at]],
        "start": stretches["start"].to_numpy()[row[at]] + offset[at], "windows": end - begin})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Runs of windows that occurred before, as (doc, start, windows) rows of byte
    positions, for (doc, text) rows."""
    stretches = docs.mapInPandas(
        _find_stretches, "doc long, start long, windows long, seed long, content long")
    seeds = write_run_table(
        stretches.groupBy("seed").agg(
            F.count("*").alias("times"), (F.min("content") != F.max("content")).alias("edge"))
        .where("times > 1"), "repeated-seeds")
    found = write_run_table(stretches.join(seeds.drop("times"), "seed"), "repeated-stretches")
    firsts = write_run_table(
        found.groupBy("seed", "content", "edge", "windows")
        .agg(F.min(F.struct("doc", "start")).alias("first")), "first-stretches")
    whole = found.join(firsts.drop("edge", "windows"), ["seed", "content"]).where(
        F.struct("doc", "start") != F.col("first")).select("doc", "start", "windows")

    edges = firsts.where("edge")
    places = max(1, edges.count() // SORT_ROWS)
    crowded = seeds.where(F.col("edge") & (F.col("times") > SORT_ROWS)).select("seed")
    if not crowded.isEmpty():
        by_content = _windows_seen_before(_bodies(docs, edges.join(crowded, "seed", "left_semi"), places))
        whole = whole.unionByName(by_content)
        edges = edges.join(crowded, "seed", "left_anti")
    return whole.unionByName(_bodies(docs, edges, places).groupBy("place").applyInPandas(
        _repeated_windows, "doc long, start long, windows long"))


def _bodies(docs: DataFrame, edges: DataFrame, places: int) -> DataFrame:
    """(doc, start, place, body): the bytes of these stretches, seeds dealt over places."""
    wanted = edges.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct(
        F.col("first.start").alias("start"), "windows", F.pmod("seed", F.lit(places)).alias("place"))).alias("wanted"))
    return docs.join(wanted, "doc").mapInPandas(_cut_out, "doc long, start long, place long, body binary")


def _windows_seen_before(bodies: DataFrame) -> DataFrame:
    """What ``_repeated_windows`` finds, one window a row, by grouping instead of sorting:
    windows spread over all tasks, and equal ones are reduced before they are moved."""
    step = F.explode(F.sequence(F.lit(0), F.length("body") - MATCH_BYTES))
    windows = write_run_table(
        bodies.select("doc", "start", "body", step.alias("step"))
        .select("doc", (F.col("start") + F.col("step")).alias("start"),
                F.col("body").substr(F.col("step") + 1, F.lit(MATCH_BYTES)).alias("window")), "crowded-windows")
    firsts = windows.groupBy("window").agg(
        F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("times")).where("times > 1")
    return windows.join(firsts, "window").where(F.struct("doc", "start") != F.col("first")).select(
        "doc", "start", F.lit(1).cast("long").alias("windows"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["doc"], batch["text"], batch["spans"]):
            data = (text or "").encode("utf-8")
            kept, end, runs, removed = [], 0, 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else [])):
                if start > end or not runs:
                    kept.append(data[end:start])
                    runs += 1
                    end = start
                removed += max(0, stop - end)
                end = max(end, stop)
            kept.append(data[end:])
            rows.append((doc, len(data), removed, runs, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without its repeated passages: doc_id, n_bytes, n_removed, n_spans
    (removed runs) and ``kept``, the remaining bytes."""
    docs = docs.select(F.col("doc_id").alias("doc"), "text")
    stop = F.col("start") + F.col("windows") - 1 + MATCH_BYTES
    spans = write_run_table(
        repeated_spans(docs).groupBy("doc").agg(
            F.collect_list(F.struct("start", stop.alias("stop"))).alias("spans")), "repeated-spans")
    return docs.join(spans, "doc", "left").mapInPandas(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What the removal of repeated passages takes from each document."""
    return remove_repeats(spark.read.parquet(f"{base}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
