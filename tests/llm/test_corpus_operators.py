"""The corpus operators against plain recomputation, on small made-up tables that
hold nulls, empty and long texts, ties, repeated rows and clashing column names."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortrec.llm import (
    chat, exact_dedup, jaccard, language, mixing, neighbors, packing, repeats, warc)
from cohortrec.plans.workspace import run_path

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, size string, keys string"
WORDS = "amber birch cedar delta ember flint grove heron inlet juniper kelp larch maple nettle otter".split()


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    long, passage = prose(120), prose(30)
    near = long.split()
    near[60] = "changed"
    return {
        1: long, 2: long, 3: " ".join(near), 4: None, 5: "", 6: "two words", 7: "Two  Words",
        8: prose(50) + "\n" + passage, 9: passage + " " + prose(40), 10: prose(3000), 11: "é" * 300, 12: " \n\t",
    }


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("hash_of", [exact_dedup.content_hash, lambda text: F.length(text) % 2])
def test_exact_dedup_compares_texts_even_when_hashes_clash(docs, texts, hash_of):
    found = exact_dedup.mark_exact_duplicates(docs, keep="largest", hash_of=hash_of).collect()
    copies = {i: [j for j in texts if (texts[j] or "") == (texts[i] or "")] for i in texts}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == {
        i: (max(c), len(c), i == max(c)) for i, c in copies.items()}


def test_exact_dedup_keeps_columns_and_repeated_rows(docs, no_docs):
    doubled = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert doubled.columns == docs.columns and doubled.count() == 2 * 10
    assert exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def test_jaccard_components_match_all_pairs(docs, no_docs, texts):
    sets = {}
    for i, text in texts.items():
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                component = {i: component[a] if c == component[b] else c for i, c in component.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in texts}
    assert component[3] == 1 and component[7] == 6
    assert jaccard.near_duplicates(no_docs).count() == 0


def test_windows_link_components_across_a_pivot():
    import pandas as pd

    common = list(range(100))
    window = pd.DataFrame({"pivot": 0, "low": 0, "high": 0, "unit": 0, "doc": [5, 6, 7], "component": [5, 6, 7],
                           "shingles": [np.array(common + [200]), np.array(common + [300]), np.array([1, 2, 900])]})
    assert jaccard._compare_window(window)[["a", "b"]].values.tolist() == [[5, 6]]


@pytest.mark.parametrize("sort_rows", [repeats.SORT_ROWS, 1])
def test_repeats_match_a_scan_of_all_windows(docs, no_docs, texts, monkeypatch, sort_rows):
    monkeypatch.setattr(repeats, "SORT_ROWS", sort_rows)
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        expected[i] = (int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    found = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert found == expected and expected[9][0] > 100 and expected[11][0] > 0
    assert repeats.remove_repeats(no_docs).count() == 0


def test_mix_meets_targets_and_repeats_nothing_too_often(spark, docs, no_docs):
    many = spark.range(400).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 90).cast("int")).alias("text"),
        F.when(F.col("id") % 4 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"))
    rows = mixing.taken_words(many).collect()
    assert rows == mixing.taken_words(many.repartition(5)).collect() or sorted(rows) == sorted(
        mixing.taken_words(many.repartition(5)).collect())
    assert all(r["taken"] <= 3 * r["size"] for r in rows) and len(rows) == 400
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source_size"], r["target"]] += r["taken"]
        target[r["source_size"], r["target"]] = r["target"]
    assert all(abs(taken[k] - target[k]) <= 0.05 * target[k] for k in target)
    assert mixing.taken_words(no_docs).count() == 0
    assert mixing.remix_documents(docs).columns == docs.columns


def test_mix_holds_the_text_of_its_blocks(spark):
    # Made-up numbered words, so that every part of a text can be told from the others.
    rows = [(i, " " + " \n".join(f"{i}:{k}" for k in range(n)), s, i * 7)
            for i, (n, s) in enumerate([(5000, "a"), (30, "a"), (1, "b"), (700, "b"), (64, None), (900, None)])]
    many = spark.createDataFrame(rows + [(9, None, "a", 1)], "doc_id long, text string, source string, extra long")
    taken = {r["doc_id"]: r for r in mixing.taken_words(many).collect()}
    blocks, shards = {}, {}
    for r in mixing.mixed_blocks(many, shard_words=1000).orderBy("shard", "place", "source_no", "start").collect():
        assert len(r["text"].split()) == r["words"]
        blocks.setdefault((r["source_no"], r["slot"]), []).append(r)
        shards.setdefault(r["shard"], set()).add(r["source_no"])
    assert len(shards) == 7 and max(map(len, shards.values())) == 3
    assert all(sum(r["words"] for r in b) <= 64 and len({r["block"] for r in b}) == 1 for b in blocks.values())
    held = Counter(w for b in blocks.values() for r in b for w in r["text"].split())
    mixed = mixing.remix_documents(many).collect()
    assert Counter(w for r in mixed for w in (r["text"] or "").split()) == held
    assert all(r["extra"] == (r["doc_id"] * 7 if r["doc_id"] < 9 else 1) for r in mixed)
    for i, text, _, _ in rows:
        assert sum(held[w] for w in text.split()) == taken[i]["taken"]
        assert all(r["text"] in text for r in mixed if r["doc_id"] == i)
    assert 0 < taken[0]["taken"] < 5000 and [r["text"] for r in mixed if r["doc_id"] == 9] == [None]


def test_permutation_visits_every_index():
    for size in (1, 2, 17, 1000):
        key = np.full(size, 9, np.uint64)
        found = mixing.permute(np.arange(size), size, key)
        assert sorted(found.tolist()) == list(range(size))
        assert mixing.permute(found, size, key, back=True).tolist() == list(range(size))


def test_packing_loses_no_token(docs, no_docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.tokenize_pieces(docs, path)
    ids = {i: b"" for i in texts}
    for r in pieces.orderBy("doc_id", "start").collect():
        ids[r["doc_id"]] += bytes(r["ids"])
    assert ids == {i: np.array(plain.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
                   for i, t in texts.items()}
    used = {}
    for r in packing.pack_documents(docs, path).orderBy("sequence_id", "offset").collect():
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= 2048 and sum(used.values()) == sum(len(b) // 4 for b in ids.values())
    assert packing.pack_documents(no_docs, path).count() == 0


def test_texts_share_the_words_they_learn(monkeypatch):
    from cohortrec.llm import tokens

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, texts = Tokenizer.from_file(path), [
        "The cat, the CAT. the\ncat", None, "", "a., b.. 3. it's 'S É. éa, x\ty", "the  end. ", "ǅ, İ. K\u0331."]
    expected = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    encoder, learned = tokens.WordEncoder(Path(path).read_text("utf-8")), []
    learn = encoder._learn
    encoder._learn = lambda words: learned.extend(words) or learn(words)
    assert list(encoder.encode(pa.array(texts[:3]))) == expected[:3]
    assert sorted(learned) == ["", ",", ".", "cat", "the"]
    monkeypatch.setattr(tokens, "GROUP_BYTES", 8)
    monkeypatch.setattr(tokens, "MAX_WORDS", 3)
    assert list(encoder.encode(pa.array(texts * 3))) == expected * 3
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_packing_moves_deflated_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "the cat and the dog " * 3000), (2, None)], "doc_id long, text string")
    plain, small = packing.tokenize_pieces(docs, path), packing.tokenize_pieces(docs, path, deflated=True)
    assert small.select(*small.columns[:-1], packing.inflate(small["ids"], small["length"])).collect() == plain.collect()
    room = [p.agg(F.sum(F.octet_length("ids"))).first()[0] for p in (plain, small)]
    assert room[1] < room[0] / 2
    wide = np.array([1, 70000, 3], "<u4").tobytes()
    one = spark.createDataFrame([(bytearray(packing.deflate(wide)), 3)], "ids binary, length long")
    assert bytes(one.select(packing.inflate(one["ids"], one["length"])).first()[0]) == wide


def test_patterns_place_every_length():
    histogram = {2048: 3, 1000: 7, 700: 10, 48: 5, 1: 40}
    placed = Counter()
    for times, parts in packing.packing_patterns(histogram, 2048):
        assert sum(length * copies for length, copies in parts) <= 2048
        for length, copies in parts:
            placed[length] += times * copies
    assert placed == histogram


def test_language_is_found_from_profiles(spark):
    # Made-up texts of two invented languages.
    rows = [(i, " ".join(random.Random(i).choices(["kola", "mira", "tavo"] if i % 2 else ["schtz", "pfrung", "wrk"], k=40)),
             "a" if i % 2 else "b") for i in range(40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.fit_profiles(known)
    asked = spark.createDataFrame([("mira tavo kola",), ("pfrung wrk",), (None,), ("12 34 !!",), ("",)], "text string")
    found = [r[0]["lang"] for r in asked.select(language.predict_language(F.col("text"), profiles)).collect()]
    assert found == ["a", "b", "und", "und", "und"]
    assert language.keep_known_languages(known.union(known.limit(0))).count() == 40
    assert language.fit_profiles(known.limit(0)) == {}


def test_neighbours_are_exact_where_all_cells_are_visited(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(120, 8)).astype(np.float32)
    points[7] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0, None] * 4), (204, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbors.nearest_neighbors(table, F.col("vec_id") % 20 == 0, n=5, visit_share=99).collect()
    exact = points.astype(float)
    for q in range(0, 120, 20):
        scores = (exact * exact[q]).sum(axis=1)
        best = sorted((i for i in range(120) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best
    assert neighbors.nearest_neighbors(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [2, 12, 45])
def test_small_tables_give_every_neighbour_owed(spark, size):
    rng = np.random.default_rng(size)
    rows = [(i, p.tolist()) for i, p in enumerate(rng.normal(size=(size, 8)))] + [(1, [9.0] * 8)] * 30
    found = neighbors.nearest_neighbors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    assert Counter(r["query_id"] for r in found) == {q: min(20, size - 1) for q in range(0, size, 20)}


def test_recall_at_the_default_setting(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    rows = [(r["vec_id"], np.array(r["embedding"], float)) for r in table.select("vec_id", "embedding").collect()]
    found = {(r["query_id"], r["vec_id"]) for r in neighbors.embedding_neighbors(spark, f"{data_root}/sf0.01").collect()}
    best = {(i, j) for i, v in rows if i % 20 == 0
            for _, j in sorted((-float(v @ w), j) for j, w in rows if j != i)[:20]}
    assert len(found) == len(best) and len(found & best) >= 0.9 * len(best)


def test_archives_read_back_and_reject_damage(spark):
    pages = [(1, "http://a/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 200_000)]
    folder = run_path(spark, "archives")
    listed = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r["record_id"]: r for r in warc.read_archives(listed, folder).collect()}
    assert {k[9:]: r["refers_to"] for k, r in found.items()} == {
        "1": None, "2": "urn:page:1", "3": None, "4": "urn:page:3", "5": None}
    for page_id, _, html in pages:
        record, data = found[f"urn:page:{page_id}"], (html or "").encode()
        assert record["payload_bytes"] == len(data)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    good = warc.record_member("urn:a", b"text")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(good + good))] == [b"text"] * 2
    with pytest.raises(ValueError, match="cut off"):
        list(warc.read_records(io.BytesIO(good[:-9])))


def test_chat_reads_back_and_masks_only_learned_texts(spark):
    # Made-up turns that hold what looks like the template's own markers.
    said = [(1, 0, "user", "<|end|>\n"), (1, 1, "assistant", r"a \ <\| b"), (1, 1, "assistant", None),
            (1, 2, None, "<|role|>assistant<|text|>no"), (1, 3, "assistant", "é<"), (2, None, "user", "")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_back(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    order = sorted(said[:5], key=lambda t: (t[1], t[2] or "", t[3] or ""))
    assert [tuple(t) for t in rows[1]["turns"]] == [(r or "", t or "") for _, _, r, t in order]
    assert rows[1]["learned"] == r"a \ <\| b" + "é<" and rows[1]["formatted"].count("<|role|>") == 4
    assert rows[2]["learned"] == "" and chat.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("folder, address", [
    ("s3a://bucket/a/s3a://b", "s3://bucket/a/s3a://b"), ("s3n://bucket/a", "s3://bucket/a"), ("dbfs:/a/b", "/dbfs/a/b"),
    ("dbfs:///a", "/dbfs/a"), ("hdfs://host:8020/a", "hdfs://host:8020/a"), ("file:/a", "file:/a"), ("/a/b", "/a/b")])
def test_archives_accept_folders_as_spark_names_them(folder, address):
    assert warc.arrow_address(folder) == address
