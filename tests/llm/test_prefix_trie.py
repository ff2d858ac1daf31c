"""The trie of shared conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortrec.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, head string, depth string"


def made_up_turns() -> list[tuple]:
    """Turns of 90 made-up conversations that often begin alike."""
    rng = random.Random(8)
    said = ["hello there", "what now", "", None, "a b c", "é  ü", "hello  there"]
    rows = []
    for conv_id in range(90):
        if conv_id in (20, 33):
            continue
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            rows.append((conv_id, turn if turn != 1 else None, rng.choice(["user", None, "assistant"]), rng.choice(said[:4] if turn < 2 else said)))
    rows += [r for r in rows if r[0] in (3, 44)]
    rows += [(91, i, "user", f"turn {i}") for i in range(400)] + [(92, i, "user", f"turn {i}") for i in range(390)]
    return [(*r, "x", "y") for r in rows]


def expected_nodes(rows: list[tuple]) -> set[tuple]:
    told = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        told[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    told = {c: [t[1:] for t in sorted(turns)] for c, turns in told.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(told):
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt = told.get(c - c % 20, [])[:h] + told[c][h:]
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].append(c)
        ends[tuple(rebuilt)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()}


def trie(turns):
    conv_id = F.col("conv_id")
    return prefix_trie.prefix_trie(turns, conv_id - conv_id % 20, F.crc32(conv_id.cast("string")) % 4)


def test_nodes_match_a_trie_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RANGE_BITS", 2)
    rows = made_up_turns()
    assert {tuple(r) for r in trie(spark.createDataFrame(rows, SCHEMA)).collect()} == expected_nodes(rows)


def test_long_conversations_are_put_together_from_several_tasks(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        keyed = turns.withColumns({"key": prefix_trie.turn_key(0, F.lit(""), F.coalesce("text", F.lit(""))), "words": F.lit(1)})
        assert len(prefix_trie._carried_runs(prefix_trie.placed_turns(keyed))) > 2
        assert {tuple(r) for r in trie(turns).collect()} == expected_nodes(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_clashing_keys_are_drawn_again(spark, monkeypatch):
    rows, real = made_up_turns(), prefix_trie.turn_key
    monkeypatch.setattr(prefix_trie, "turn_key", lambda seed, role, text: real(seed, role, text if seed else F.lit("")))
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in trie(turns).collect()} == expected_nodes(rows)
    monkeypatch.setattr(prefix_trie, "turn_key", lambda seed, role, text: F.lit(b"1"))
    with pytest.raises(RuntimeError, match="shared a key"):
        trie(turns)


def test_no_turns_give_no_nodes(spark):
    assert trie(spark.createDataFrame([], SCHEMA)).count() == 0
    turnless = spark.createDataFrame([(21, 0, "user", "gone", "", "")], SCHEMA)
    only = prefix_trie.prefix_trie(turnless, F.lit(20), F.lit(1)).collect()
    assert [tuple(r)[:7] for r in only] == [(21, 0, None, 1, 0, 1, 0)]


def test_whole_table(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/conversations.parquet").select("conv_id", "turn", "role", "text").collect()
    assert {tuple(r) for r in prefix_trie.shared_beginnings(spark, f"{data_root}/odd").collect()} == expected_nodes(rows)
