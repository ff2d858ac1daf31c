"""Circulant MinHash: signatures against true similarity, components against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cohortrec.llm import idfilter, jaccard, minhash


def shingles_of(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def expected_rows(texts: list[tuple[int, str | None]], width: int, percent: int) -> set[tuple]:
    """Components over every pair of different sets that share a shingle."""
    sets = {i: shingles_of(t, width) for i, t in texts}
    component, holders, first = {i: i for i in sets}, {}, {}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i in sorted(sets):
        s = sets[i]
        near = {first[s]} if s in first else {j for g in s for j in holders.get(g, ())}
        for j in near:
            if 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                a, b = sorted((root(i), root(j)))
                component[b] = a
        if s and s not in first:
            first[s] = i
            for g in s:
                holders.setdefault(g, []).append(i)
    return {(i, len(s), root(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: chains of ever more changed copies, large groups, short texts."""
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(900)}"
    out = []
    for _ in range(12):
        now = [word() for _ in range(rng.choice([30, 80, 200]))]
        for _ in range(12):
            out.append(" ".join(now))
            now = list(now)
            for _ in range(rng.choice([1, 1, 2, 4])):
                now[rng.randrange(len(now))] = word()
    common = [word() for _ in range(60)]
    out += [" ".join([*common, *(word() for _ in range(12))]) for _ in range(60)]  # alike, but not enough
    out += ["Same text here"] * 30 + ["one", "ONE", "one two", "", None, " \n", "é " * 9000 + "end"]
    return list(enumerate(out))


def test_signature_agrees_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    for share in (0.2, 0.5, 0.9):
        agreed = []
        for _ in range(60):
            pool = rng.integers(1 << 63, size=400, dtype=np.uint64)
            shared = int(400 * share)
            half = (400 - shared) // 2
            a, b = pool[: shared + half], np.concatenate([pool[:shared], pool[shared + half :]])
            agreed.append((minhash.signature(a) == minhash.signature(b)).mean())
        assert abs(np.mean(agreed) - share) < 0.02


def test_both_permutations_keep_places_apart():
    places = np.arange(1 << 20, dtype=np.uint32)
    for multiplier in (0x7FEB352D, 0x21F0AAAD):
        assert len(np.unique(minhash._permuted(places.copy(), multiplier))) == len(places)


@pytest.mark.parametrize("window_docs", [jaccard.WINDOW_DOCS, 7])
def test_components_match_all_pairs(spark, texts, monkeypatch, window_docs):
    monkeypatch.setattr(jaccard, "WINDOW_DOCS", window_docs)
    docs = spark.createDataFrame([(*t, "x", "y") for t in texts + texts[:9]], "doc_id long, text string, keys string, kept string")
    got = minhash.near_copies(docs).collect()
    assert len(got) == len(texts) + 9 and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert {tuple(r)[:3] for r in got} == expected_rows(texts, 3, 85)


def test_whole_table(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r)[:3] for r in minhash.documents_with_copies(spark, f"{data_root}/odd").collect()} == expected_rows(rows, 3, 85)
    assert {tuple(r) for r in jaccard.document_components(spark, f"{data_root}/odd").collect()} == expected_rows(rows, 5, 75)


def test_no_documents(spark):
    assert minhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_keeps_every_wanted_id(spark):
    wanted = idfilter.build_filter(spark.range(0, 30_000, 3), "id")
    rows = spark.range(30_000).select("id", idfilter.bit_positions("id").alias("bits")).toPandas()
    kept = idfilter.maybe_wanted(wanted, rows["bits"])
    assert kept[rows["id"] % 3 == 0].all() and kept[rows["id"] % 3 > 0].mean() < 0.001
