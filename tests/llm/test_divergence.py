"""The audit of sources against a plain version, and skybands against plain ranking."""

from __future__ import annotations

import random
import re
from collections import Counter

import pandas as pd
import pytest

from ctrkit.llm import divergence

SCHEMA = "doc_id long, lang string, source string, text string"


def plain_audit(docs, least_documents, top):
    """All shares of all groups at once, with Python's whole numbers."""
    docs = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                                        for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")])
            for _, lang, source, text in docs]
    out = []
    for lang in {d[0] for d in docs}:
        spread = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        terms = [t for t, n in spread.items() if n >= least_documents]

        def shares(words):
            count = Counter(w for w in words if w in set(terms))
            return count, {t: 1 + 10**9 * (count[t] + 2) // (count.total() + 2 * len(terms)) for t in terms}

        sources = {s: shares([w for d in docs if d[:2] == (lang, s) for w in d[2]]) for _, s in {d[:2] for d in docs if d[0] == lang}}
        whole = shares([w for d in docs if d[0] == lang for w in d[2]])[1]
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for source, (count, p) in sources.items():
            pairs = [(sum(far(p[t], q[t]) for t in terms), s) for s, (_, q) in sources.items() if s != source]
            telling = [(far(p[t], whole[t]), t) for t in terms if count[t] and p[t] > whole[t]]
            for part, found, last in (("pair", pairs, None), ("term", telling, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(found[:last], 1)]
    return sorted(out)


@pytest.fixture
def docs():
    """Made-up texts of made-up words, with nulls, empty texts and a source without terms."""
    draw = random.Random(5)
    words = ["Über", "éa", "zoo", "ZOO", "fin", "x1y", "naïve", "b", "\U0001f600k", *(f"w{chr(97 + i)}" for i in range(20))]
    made = [(i, draw.choice(["en", "de", None]), draw.choice(["web", "news", "forum", None]),
             " ".join(draw.choices(words, k=draw.choice([0, 3, 40])))) for i in range(200)]
    return [*made, (900, "en", "numbers", "12 34"), (901, "fr", "only", "un deux"), (902, "en", "web", None), made[0]]


@pytest.mark.parametrize("block_sources, shard_rows", [(200, 500_000), (2, 10)])
def test_audit_equals_plain_version(table, docs, monkeypatch, block_sources, shard_rows):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", block_sources)
    monkeypatch.setattr(divergence, "SHARD_ROWS", shard_rows)
    got = divergence.audit_sources(table(docs, SCHEMA), least_documents=5, top=3)
    assert sorted(map(tuple, got.collect())) == plain_audit(docs, 5, 3)


def test_skyband_holds_the_best_terms(monkeypatch):
    draw = random.Random(3)
    counts = pd.DataFrame([("x", "y", f"t{draw.randrange(10**6)}", (n := draw.randint(1, 9)), n + draw.randint(0, 9))
                           for _ in range(400)], columns=["lang", "source", "term", "n", "lang_n"]).drop_duplicates("term")
    band = divergence.skyband(counts, 4)
    others = [tuple(r) for r in counts[["n", "lang_n", "term"]].itertuples(index=False)]
    want = {t for n, l, t in others if sum(a >= n and b <= l and c < t for a, b, c in others) < 4}
    assert set(band["term"]) == want and len(want) < len(counts)
    monkeypatch.setattr(divergence, "HELD_ROWS", 60)
    merged = pd.concat(divergence._bands((counts[i:i + 50] for i in range(0, 400, 50)), 4))
    assert want <= set(merged["term"]) and len(merged) < len(counts)


def test_empty_table_and_language_without_common_terms(table, rows):
    assert rows(divergence.audit_sources(table([], SCHEMA))) == []
    few = table([(1, "en", "a", "one"), (2, "en", "b", "two")], SCHEMA)
    assert rows(divergence.audit_sources(few)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
