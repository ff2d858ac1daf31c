"""Packing tokenized documents into fixed-length training sequences.

Documents are cut into full sequences and a rest. Only the histogram of piece
lengths, at most one row per possible length, reaches the driver. There the
lengths are placed longest first, each into the emptiest open packs that take it,
by updating counts of packing patterns rather than single packs. A pattern says
which lengths share a sequence and how many sequences look alike; pieces find
their place in it by their rank among the pieces of equal length.

Defined cases: a null or empty text holds the end token alone; repeated rows are
packed as often as they occur; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrec.llm.running import running_total
from cohortrec.llm.tokens import word_encoder
from cohortrec.plans.workspace import write_run_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 1


def deflate(ids: bytes) -> bytes:
    """Unsigned 32-bit ids, halved in width where all fit, and compressed."""
    wide = np.frombuffer(ids, "<u4")
    return zlib.compress(ids if wide.max() >> 16 else wide.astype("<u2").tobytes(), 1)


def inflate(ids: Column, length: Column) -> Column:
    """Restore the deflated ids of pieces of ``length`` tokens."""

    @F.pandas_udf("binary")
    def restore(ids: pd.Series, length: pd.Series) -> pd.Series:
        raw = [zlib.decompress(i) for i in ids]
        return pd.Series([np.frombuffer(r, f"<u{len(r) // n}").astype("<u4").tobytes() for r, n in zip(raw, length)])

    return restore(ids, length)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN, deflated: bool = False,
) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` tokens: doc_id, start, length, doc_tokens
    and ``ids``, the piece's ids as little-endian unsigned 32-bit integers. ``deflated``
    ids take about a third of the room until ``inflate`` restores them."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    end = end_token.to_bytes(4, "little")
    schema = pa.schema([
        *[(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")], ("ids", pa.binary())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            rows, size = [], 0
            for doc_id, raw in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                raw += end
                total = len(raw) // 4
                for start in range(0, total, sequence_tokens):
                    ids = raw[4 * start : 4 * (start + sequence_tokens)]
                    rows.append((doc_id, start, len(ids) // 4, total, deflate(ids) if deflated else ids))
                size += len(raw)
                if size > 1 << 22:
                    yield table(rows)
                    rows, size = [], 0
            if rows:
                yield table(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def packing_patterns(histogram: dict[int, int], sequence_tokens: int) -> list[tuple[int, list]]:
    """(number of sequences, [(length, copies), ...]) for each pattern."""
    packs: dict[int, list[tuple[int, list]]] = {sequence_tokens: []}  # by free tokens
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = max((f for f, group in packs.items() if group and f >= length), default=None)
            count, parts = packs[free].pop() if free else (left, [])
            free = free or sequence_tokens
            copies = min(free // length, left)
            used = min(count, left // copies)
            left -= used * copies
            packs.setdefault(free - copies * length, []).append((used, [*parts, (length, copies)]))
            if parts and count > used:
                packs[free].append((count - used, parts))
    return [pattern for group in packs.values() for pattern in group]


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, start, length and any payload; a stored table, read several
    times) plus ``sequence_id`` and ``offset``, their place in the packed sequences."""
    counts = pieces.groupBy("length").count().collect()  # at most sequence_tokens rows
    histogram = {row["length"]: row["count"] for row in counts}
    places, next_rank, next_sequence = [], dict.fromkeys(histogram, 0), 0
    for sequences, parts in packing_patterns(histogram, sequence_tokens):
        offset = 0
        for length, copies in parts:
            first = next_rank[length]
            next_rank[length] += sequences * copies
            places.append((length, first, next_rank[length], copies, next_sequence, offset))
            offset += length * copies
        next_sequence += sequences
    # The number of patterns depends on the sequence length, not on the data.
    places = F.broadcast(pieces.sparkSession.createDataFrame(
        places, "length long, first long, stop long, copies long, sequence long, at long"))
    ranked = running_total(
        pieces.withColumn("__one", F.lit(1).cast("long")), ["length"], ["doc_id", "start"],
        "__one", "rank", sum(histogram.values())).drop("__one")
    step = F.col("rank") - F.col("first")
    return (
        ranked.join(places, "length").where("rank >= first and rank < stop")
        .withColumn("sequence_id", F.col("sequence") + F.floor(step / F.col("copies")))
        .withColumn("offset", F.col("at") + step % F.col("copies") * F.col("length"))
        .drop("rank", "first", "stop", "copies", "sequence", "at")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The pieces of all documents with their token ``ids``, each with its place in the
    packed sequences. The ids are stored and shuffled deflated."""
    pieces = write_run_table(tokenize_pieces(docs, tokenizer_file, deflated=True), "pack-pieces")
    return pack_pieces(pieces).withColumn("ids", inflate(F.col("ids"), F.col("length")))


def packed_documents(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where all documents lie in sequences of 2048 tokens, with a checksum of each piece's
    ids. ``tokenizer_file`` is by default ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize_pieces(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(write_run_table(pieces, "pack-pieces"))
