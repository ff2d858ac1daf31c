"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams of a language, most frequent
first. A document gets the language whose profile puts its own most frequent
n-grams least out of place. N-grams of one to three letters are counted over the
lower-cased letters, with one gap between words.

Defined cases: a null text, or one without any letter, is ``und`` with score 0, as
is every text when nothing was labelled; ties go to the language first in order;
repeated rows get equal answers; an empty table gives an empty result; other
columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROFILE_GRAMS = 300
UNKNOWN = "und"
#: Texts further from every profile than this count as no language: lists, codes, noise.
LEAST_SCORE = 0.2


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, packed into integers, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    points = np.where(_letters()[points], points, 0).astype(np.int64)
    points = np.concatenate([[0], points, [0]])
    points = points[(points != 0) | np.concatenate([[True], points[:-1] != 0])]
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    # A longer gram has its first letter, or the gap marked by bit 63 less one, on top.
    grams = np.concatenate([points[points != 0], pairs | 1 << 42, triples | 1 << 62])
    return np.unique(grams, return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The n most frequent grams, most frequent first; ties by gram."""
    if len(counts) > 4 * n:  # grams below the n-th count can't be among them
        enough = counts >= np.partition(counts, len(counts) - n)[len(counts) - n]
        grams, counts = grams[enough], counts[enough]
    return grams[np.argsort(-counts, kind="stable")[:n]]


def fit_profiles(labelled: DataFrame, n_grams: int = PROFILE_GRAMS) -> dict[str, np.ndarray]:
    """Profiles from all (text, lang) rows: ``n_grams`` n-grams for each language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), 500):
                    grams, counts = gram_counts("\n".join(texts.iloc[start : start + 500]))
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (
        labelled.select("text", "lang").dropna().mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_grams)
        .select("lang", "rank", "gram").orderBy("lang", "rank").toPandas()
    )
    return {lang: part["gram"].to_numpy() for lang, part in rows.groupby("lang")}


def predict_language(text: Column, profiles: dict[str, np.ndarray], n_grams: int = PROFILE_GRAMS) -> Column:
    """``struct<lang, score>``: the nearest profile, and 1 less the share of the
    greatest possible distance."""
    languages = sorted(profiles)
    tables = []
    for lang in languages:
        order = np.argsort(profiles[lang])
        tables.append((profiles[lang][order], order))

    def nearest(text: str | None) -> tuple[str, float]:
        grams = most_frequent(*gram_counts(text), n_grams) if text and tables else ()
        if len(grams) <= 1:
            return UNKNOWN, 0.0
        ranks, scores = np.arange(len(grams)), []
        for known, place in tables:
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            off = np.where(known[at] == grams, np.minimum(np.abs(place[at] - ranks), n_grams), n_grams)
            scores.append(1 - off.sum() / (n_grams * len(grams)))
        best = int(np.argmax(scores))
        return languages[best], float(scores[best])

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def keep_known_languages(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents written in one of the languages that ``lang`` labels, with the
    columns of the input; without any label, all documents stay."""
    profiles = fit_profiles(docs)
    if not profiles:
        return docs
    found = predict_language(F.col("text"), profiles)
    return (
        docs.withColumn("__found", found)
        .where((F.col("__found.lang") != UNKNOWN) & (F.col("__found.score") >= least_score))
        .select(*docs.columns)
    )


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others
    (``held_out``) show how well it works on unseen texts."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    profiles = fit_profiles(docs.where(fold != 1))
    return docs.select("doc_id", (fold == 1).alias("held_out"), predict_language(
        F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
