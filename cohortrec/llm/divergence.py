"""How the sources of each language differ in their choice of words.

Arrow kernels cut the texts into terms inside each task and count them there, so only
(language, source, term) counts leave a task, a few rows for a common term however many
documents hold it. The merged counts are dealt into shards of terms; each shard is a
matrix of terms by sources, from which the divergences of all pairs of sources are
summed at once.

A source's share of a term is a whole number of billionths, smoothed as if each term had
been seen twice more. Shares p and q diverge by (p - q)^2 / (p + q), rounded down, so
all sums are exact and the same on every run.

Defined cases: a null text, language or source counts as empty; a source without any
term is compared like any other; a language without kept terms has divergences of 0
between its sources and no term rows; repeated documents count again; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrec.plans.workspace import write_run_table

#: What separates terms: every ASCII character that is not a letter.
NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS, TOP_TERMS = 10, 10
BILLION, SMOOTHING = 1_000_000_000, 2
#: Bytes of text worked on at once, rows of counts a task holds, and cells of a shard.
SLICE_BYTES, HELD_ROWS, SHARD_CELLS = 8 << 20, 1 << 20, 1 << 16
GROUP = ["lang", "source"]
_COUNTS = "lang string, source string, term string, n long, docs long"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """The batch in runs of rows whose texts are not much longer than SLICE_BYTES."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield pa.Table.from_batches([batch.slice(start, end - start)])


def _count_slice(docs: pa.Table) -> pa.Table:
    """(lang, source, term) with occurrences and documents; each group also has a row for
    the empty term, with neither."""
    lang, source, text = (pc.fill_null(docs[c], "").combine_chunks() for c in ("lang", "source", "text"))
    terms = pc.split_pattern_regex(pc.ascii_lower(text), pattern=NOT_TERM)
    coded = pc.list_flatten(terms).dictionary_encode()
    found = pa.table({"doc": pc.list_parent_indices(terms), "code": coded.indices})
    in_doc = found.group_by(["doc", "code"]).aggregate([([], "count_all")])
    in_doc = pa.table({
        "lang": lang.take(in_doc["doc"]), "source": source.take(in_doc["doc"]), "code": in_doc["code"],
        "n": in_doc["count_all"]})
    counts = in_doc.group_by([*GROUP, "code"]).aggregate([("n", "sum"), ("n", "count")])
    counts = pa.table({
        "lang": counts["lang"], "source": counts["source"], "term": coded.dictionary.take(counts["code"]),
        "n": counts["n_sum"], "docs": counts["n_count"]})
    counts = counts.filter(pc.not_equal(counts["term"], ""))
    groups = pa.table({"lang": lang, "source": source}).group_by(GROUP).aggregate([])
    nothing = pa.array(np.zeros(groups.num_rows, np.int64))
    return pa.concat_tables([counts, pa.table({
        "lang": groups["lang"], "source": groups["source"], "term": pa.array([""] * groups.num_rows, pa.string()),
        "n": nothing, "docs": nothing})])


def _merged(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by([*GROUP, "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select([*GROUP, "term", "n_sum", "docs_sum"]).rename_columns([*GROUP, "term", "n", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in batches:
        for part in _slices(batch):
            held.append(_count_slice(part))
            rows += held[-1].num_rows
            if rows > HELD_ROWS:
                held = [_merged(held)]
                rows = held[0].num_rows
                if rows > HELD_ROWS // 2:  # merging no longer helps: pass the counts on
                    yield from held[0].to_batches(max_chunksize=100_000)
                    held, rows = [], 0
    if held:
        yield from _merged(held).to_batches(max_chunksize=100_000)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences, and documents with the term."""
    return (
        docs.select(*GROUP, "text").mapInArrow(_partial_counts, _COUNTS)
        .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, plus one, in whole numbers of any size."""
    wide = (count + F.lit(SMOOTHING)).cast("decimal(28,0)") * F.lit(BILLION)
    return (F.lit(1) + F.call_function("div", wide, (total + F.lit(SMOOTHING) * terms).cast("decimal(28,0)"))).cast("long")


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(key: tuple, sources: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each two sources over one shard's terms."""
    term, terms = pd.factorize(counts["term"])
    place = pd.Series(np.arange(len(sources)), index=sources["source"])
    shares = np.tile(sources["unseen"].to_numpy(np.int64), (len(terms), 1))
    shares[term, place[counts["source"]].to_numpy()] = counts["p"]
    names, out = sources["source"].to_numpy(), []
    for i in range(len(names) - 1):
        p, q = shares[:, i : i + 1], shares[:, i + 1 :]
        out.append(pd.DataFrame({
            "lang": key[0], "source": names[i], "item": names[i + 1 :], "value": ((p - q) ** 2 // (p + q)).sum(axis=0)}))
    return pd.concat(out) if out else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})


def source_divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank). Part ``pair`` compares a source with each
    other source of its language over all terms that ``min_docs`` documents of the
    language hold; part ``term`` lists the terms that the source uses more than its
    language does, the ``top_terms`` most telling ones."""
    counts = write_run_table(term_counts(docs), "term-counts")
    of_lang = write_run_table(
        counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    kept = counts.join(of_lang, ["lang", "term"])
    langs = of_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = write_run_table(
        counts.where("term = ''").select(*GROUP).join(totals, GROUP, "left").join(langs, "lang", "left").select(
            *GROUP, F.coalesce("total", none).alias("total"), F.coalesce("terms", none).alias("terms"), "lang_total"),
        "source-totals")
    shares = write_run_table(
        kept.join(groups, GROUP).select(
            *GROUP, "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
            share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q")), "term-shares")

    telling = shares.where("p > q").select(
        *GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    ranked = Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    telling = telling.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    pairs = _source_pairs(groups, shares).withColumn("rank", F.row_number().over(ranked))
    return pairs.unionByName(telling)


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Every source with each other one of its language, and their summed divergence."""
    unseen = share(F.lit(0), F.col("total"), F.col("terms"))
    per_lang = groups.where("terms > 0").groupBy("lang").agg(
        F.ceil(F.count("*") * F.max("terms") / SHARD_CELLS).alias("shards"))
    dealt = groups.join(per_lang, "lang").withColumn("unseen", unseen)
    sources = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
    cells = shares.join(per_lang, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), F.col("shards")))
    sums = (
        sources.select("lang", "shard", "source", "unseen").groupBy("lang", "shard")
        .cogroup(cells.select("lang", "shard", "source", "term", "p").groupBy("lang", "shard"))
        .applyInPandas(_pair_sums, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    sums = write_run_table(sums, "pair-sums")
    both = sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where(
        "source != item")
    return others.join(both, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def audit_sources(spark: SparkSession, base: str) -> DataFrame:
    """Divergence of the sources of each language over the documents table."""
    return source_divergences(spark.read.parquet(f"{base}/documents.parquet"))
