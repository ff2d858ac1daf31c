"""Exact duplicates of documents, with DataFrame operations only.

Texts are grouped by their 128-bit hash together with the text itself, so the
bytes are compared inside each hash group while Spark aggregates; equal texts
shrink to one row per map task before anything is shuffled, however many copies
there are. Only (hash, kept id, size) of repeated texts is then joined back.

Defined cases: a null text counts as empty, and empty texts are copies of each
other; a null id never wins over another id; rows that repeat the kept id are all
kept; an empty table gives an empty result; other columns of the input pass
through. Where columns are added, they replace columns of the same name; where copies
are dropped, all columns of the input keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.plans.workspace import write_run_table

_HASH, _BODY = "__hash", "__body"
_MARKS = ("keep_id", "group_size", "kept")


def content_hash(text: Column) -> Column:
    """128-bit hash of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def mark_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
    hash_of=content_hash,
) -> DataFrame:
    """``docs`` with ``keep_id`` (id of the row that stays for this text),
    ``group_size`` and ``kept``. ``keep`` is ``smallest`` or ``largest`` id."""
    pick = {"smallest": F.min, "largest": F.max}[keep]
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = (
        docs.select(F.col(id_col).alias("id"), body.alias("body"))
        .withColumn("hash", hash_of(F.col("body")))
        .groupBy("hash", "body").agg(pick("id").alias("keep"), F.count("*").alias("size"))
    )
    groups = write_run_table(
        texts.groupBy("hash")
        .agg(F.count("*").alias("texts"), F.max("keep").alias("keep"), F.sum("size").alias("size"))
        .where("size > 1"),
        "exact-groups",
    )
    marked = docs.withColumn(_HASH, hash_of(body))
    clashes = groups.where("texts > 1").select(F.col("hash").alias(_HASH))
    if clashes.isEmpty():
        return _attach(marked, groups.select(F.col("hash").alias(_HASH), "keep", "size"), [_HASH], id_col)
    # Different texts share a hash: those few are told apart by the text itself.
    alone = groups.where("texts = 1").select(F.col("hash").alias(_HASH), "keep", "size")
    shared = texts.select(F.col("hash").alias(_HASH), F.col("body").alias(_BODY), "keep", "size")
    return _attach(marked.join(clashes, _HASH, "left_anti"), alone, [_HASH], id_col).unionByName(
        _attach(
            marked.join(clashes, _HASH, "left_semi").withColumn(_BODY, body),
            shared.join(clashes, _HASH, "left_semi"), [_HASH, _BODY], id_col,
        )
    )


def _attach(rows: DataFrame, groups: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Add the group's columns to each row; a text without a group is alone."""
    groups = groups.withColumnsRenamed({"keep": "__keep", "size": "__size"})
    alone = F.col("__size").isNull()
    return (
        rows.join(groups, keys, "left")
        .withColumns({
            "keep_id": F.when(alone, F.col(id_col)).otherwise(F.col("__keep")),
            "group_size": F.coalesce("__size", F.lit(1).cast("long")),
            "kept": alone | F.col(id_col).eqNullSafe(F.col("__keep")),
        })
        .drop("__keep", "__size", *keys)
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One document of each text, with the columns of the input."""
    aside = {c: f"__input_{c}" for c in docs.columns if c in _MARKS}
    marked = mark_exact_duplicates(docs.withColumnsRenamed(aside), keep=keep)
    return marked.where("kept").select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays: of equal texts, the latest (largest
    id), and the SHA-256 of its text."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return mark_exact_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
