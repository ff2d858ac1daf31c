"""The corpus pipeline and the jobs over a documents table, on a small made-up corpus."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from cohortrec.llm import exact_dedup, language

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, size string, kept string, start string"
WORDS = {
    "en": "the of and that with this from which have their would there about other".split(),
    "de": "der die und das nicht mit sich auch auf eine werden nach wird einer".split(),
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    prose = {n: " ".join(rng.choice(WORDS[lang]) for _ in range(200)) for n, lang in enumerate(["en", "de"] * 20)}
    made = [(n, text, ["en", "de"][n % 2], f"s{n % 3}" if n % 5 else None) for n, text in prose.items()]
    near = made[4][1].split()
    near[100] = "changed"
    made += [
        (50, made[2][1], "en", "s1"), (51, made[2][1], None, None), (52, " ".join(near), "en", "s2"),
        (53, None, "en", "s1"), (54, "", None, "s1"), (55, "12 34 !", "de", "s2"), (56, " ".join(rng.choices(WORDS["de"], k=6000)), "de", "s0")]
    return [(*r, f"keep {r[0]}", f"size {r[0]}", None, "start") for r in made]


@pytest.fixture(scope="module")
def base(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/corpus/documents.parquet")
    return f"{scratch}/corpus"


def others(rows):
    return {r[0]: r[4:] for r in rows}


def test_stages_keep_columns_and_drop_copies(spark, base, rows):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, base)
        assert docs.columns == columns
        found = docs.collect()
        ids[name] = Counter(r["doc_id"] for r in found)
        assert all((r["keep_id"], r["size"], r["kept"], r["start"]) == others(rows)[r["doc_id"]] for r in found)
    texts = set(range(40))
    assert set(ids["language"]) == texts | {50, 51, 52, 56}
    assert set(ids["exact_dedup"]) == texts | {52, 56}
    assert set(ids["near_dedup"]) == texts | {56} and set(ids["near_dedup"].values()) == {1}
    assert set(ids["mixing"]) <= set(ids["near_dedup"])


def test_whole_pipeline_fills_sequences_without_gaps(spark, base):
    sequences = {}
    for r in corpus_pipeline.run(spark, base).collect():
        assert len(r["ids"]) == 4 * r["length"]
        assert r["ids"].endswith(b"\1\0\0\0") or r["start"] + r["length"] < r["doc_tokens"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sequences
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_pipeline_takes_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/no-corpus/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/no-corpus").count() == 0


def test_job_of_exact_copies_keeps_the_latest(spark, base, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    groups = {i: [j for j in texts if texts[j] == texts[i]] for i in texts}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(spark, base).collect()} == {
        (i, max(g), len(g), i == max(g), hashlib.sha256(texts[i].encode()).hexdigest()) for i, g in groups.items()}


def test_job_of_languages_learns_from_its_folds(spark, base, rows):
    found = {r["doc_id"]: r for r in language.predicted_languages(spark, base).collect()}
    assert set(found) == {r[0] for r in rows}
    for doc_id, text, lang, *_ in rows:
        r = found[doc_id]
        assert r["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= r["score"] <= 1
        assert r["lang_pred"] == ("und" if doc_id in (53, 54, 55) else lang or "en")
