"""Source divergences against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cohortrec.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string"


def expected_rows(rows: list[tuple], min_docs: int) -> set[tuple]:
    groups, lang_counts, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang, source].update(terms)
        lang_counts[lang].update(terms)
        docs[lang].update(set(terms))
    found = set()

    def ranked(lang, source, part, values, limit):
        order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))
        found.update((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order[:limit]))

    for lang in lang_counts:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}

        p = {s: shares(c) for (of, s), c in groups.items() if of == lang}
        q = shares(lang_counts[lang])
        for s in p:
            far = lambda a, b, t: (a[t] - b[t]) ** 2 // (a[t] + b[t])
            ranked(lang, s, "pair", {o: sum(far(p[s], p[o], t) for t in kept) for o in p if o != s}, None)
            ranked(lang, s, "term", {t: far(p[s], q, t) for t in kept if groups[lang, s][t] and p[s][t] > q[t]}, 10)
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts whose words depend on their source."""
    rng = random.Random(4)
    words = ["Oak", "oak", "élan", "ÉLAN", "x1y", "a-b", "Ünit", "tide", "fern", "moss", "日本", "q\x00r"] + [f"w{c}" for c in "abcdefghij"]
    out = []
    for i in range(300):
        source = rng.choice(["s1", "s2", "s10", None, "é"])
        pool = words if source != "s1" else words[:7]
        out.append((" ".join(rng.choices(pool, k=rng.randrange(30))), rng.choice(["en", "en", "fr", None]), source))
    return out + [(None, "en", "only null"), ("", "zz", "empty"), ("1 2 3", "zz", None), ("oak " * 5000, "en", "s2")] + out[:20]


@pytest.mark.parametrize("small", [False, True])
def test_divergences_match_plain_counting(spark, rows, monkeypatch, small):
    if small:  # many slices and shards; tasks pass counts on before they end
        for name, value in (("SLICE_BYTES", 200), ("HELD_ROWS", 30), ("SHARD_CELLS", 10)):
            monkeypatch.setattr(divergence, name, value)
    docs = spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], SCHEMA)
    got = [tuple(r) for r in divergence.source_divergences(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_rows(rows, 10)


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text", "lang", "source").collect()]
    got = divergence.audit_sources(spark, f"{data_root}/odd")
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == expected_rows(rows, 10)
