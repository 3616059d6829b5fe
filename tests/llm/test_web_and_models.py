"""The web archive, the URL filter, and the trained models on held-out rows."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrkit.llm import attention, perplexity, scoring, toxicity, url_filter, warc
from ctrkit.llm.url_filter import ALLOW, BLOCK, Rule

from .test_text_operators import prose


def test_archive_round_trip(spark, table, tmp_path):
    page = "<p>" + "é" * 60 + "\r\n\r\n</p>"
    pages = {5: page, 3: page, 9: page, 1: "short", 2: "short", 4: None, 6: "", 7: "x" * 100, 8: "x" * 99 + "y"}
    rows = [(i, None if i == 7 else f"http://h.example/{i}\r\n", h, "z") for i, h in pages.items()]
    warc.write_archive(table(rows, "page_id long, url string, html string, digest string"), f"{tmp_path}/a", "2024")
    records = warc.read_archive(spark, f"{tmp_path}/a")
    found = {r.page_id: r for r in warc.describe_records(records).collect()}
    for i, html in pages.items():
        raw = (html or "").encode()
        revisits = html == page and i != 3
        assert tuple(found[i])[:5] == (i, len(raw), hashlib.sha256(raw).hexdigest(),
                                       "revisit" if revisits else "response", 3 if revisits else None)
        assert found[i].target == (None if i == 7 else f"http://h.example/{i}")
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == len({h or "" for h in pages.values()})

    warc.write_warc_files(records.coalesce(1), f"{tmp_path}/w")
    name = next(n for n in os.listdir(tmp_path / "w") if n.endswith(".gz") and n[0] != ".")
    data, seen = gzip.open(tmp_path / "w" / name).read(), 0
    while data:  # a plain reader that trusts the lengths in the headers
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4:], seen + 1
    assert seen == len(pages)


def test_url_rules_and_learned_verdicts(table):
    rules = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "example.com", "/en/"), Rule(ALLOW, "www.example.com", "/en/")]
    urls = {1: "http://A.Example.com/en/1?x=1", 2: "https://www.example.com/en/", 3: "http://notexample.com/en/",
            4: "http://example.com", 5: None, 6: "no url", 7: "http://x.org/a#b", 8: "http://example.com/EN/"}
    docs = table([(i, u, "x") for i, u in urls.items()], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.judge_urls(docs, rules).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == {
        1: ("a.example.com", "/en/1", "example.com/en/"), 2: ("www.example.com", "/en/", "www.example.com/en/"),
        3: ("notexample.com", "/en/", "com/"), 4: ("example.com", "", None), 5: ("", "", None), 6: ("", "", None),
        7: ("x.org", "/a", None), 8: ("example.com", "/EN/", "com/")}
    assert found[1].verdict == BLOCK and {found[i].verdict for i in (2, 3, 8)} == {ALLOW}
    assert all(r.verdict in (ALLOW, BLOCK) for r in found.values())

    pick = random.Random(1)
    spam = [f"http://win-{pick.randrange(10**9)}-now.biz/a/b/c?id={pick.random()}&x=1&y=2" for _ in range(300)]
    good = [f"http://{prose(i, 1).strip('.')}.edu/{prose(i, 1)}" for i in range(300)]
    labelled = [(u, BLOCK) for u in spam[:200]] + [(u, ALLOW) for u in good[:200]]
    asked = table(list(enumerate(spam[200:] + good[200:])), "page_id long, url string")
    verdicts = url_filter.judge_urls(asked, [], table(labelled, "url string, verdict string")).collect()
    assert sum((r.verdict == BLOCK) == (r.page_id < 100) for r in verdicts) >= 190
    assert {r.verdict for r in url_filter.judge_urls(asked, []).collect()} == {ALLOW}


def test_toxicity_on_held_out_texts_with_gaps(table):
    insults = ["blorfing", "snarkwit", "gruzzle"]  # made up for the test
    pick = random.Random(2)
    texts, labels = [], []
    for i in range(600):
        words = prose(i, 60).split()
        if i % 4 == 0:
            words.insert(pick.randrange(50), pick.choice(insults))
        texts.append((i, " ".join(words), "x"))
        labels.append((i, int(i % 4 == 0)))
    texts += [(1001, "you " + "-".join("snarkwit") + " there", ""), (1005, "so " + " ".join("gruzzle") + " it is", ""),
              (1009, "a blor*fiing", ""), (1002, None, ""), (1003, "", "")]
    scores = toxicity.score_toxicity(table(texts, "doc_id long, text string, score string"),
                                     table(labels, "doc_id long, toxic int"), F.col("doc_id") % 3 == 1)
    found = {r.doc_id: r.score for r in scores.collect()}
    held = [i for i in range(600) if i % 3 == 1]
    assert np.mean([(found[i] >= 0.7) == (i % 4 == 0) for i in held]) > 0.97
    assert min(found[i] for i in (1001, 1005, 1009)) >= 0.7 > 0.3 > found[1002] == found[1003]


def test_perplexity_keeps_text_like_the_trusted(table):
    good, junk = [(i, prose(i, 80), "en") for i in range(200)], [
        (i, "".join(random.Random(i).choices("qxzjvw%$#@", k=300)), "en") for i in range(200, 220)]
    docs = table([*good, *junk, (900, None, "en"), (901, "", None), (902, prose(902, 50), None)],
                 "doc_id long, text string, lang string")
    judged = perplexity.judge_quality(docs, table([(i,) for i in range(100)], "doc_id long"))
    kept = {r.doc_id for r in judged.collect() if r.kept}
    assert kept == {*range(200), 902}
    assert perplexity.judge_quality(docs, table([], "doc_id long")).where("kept").count() == 221


def test_perplexity_levels_are_distributions(table):
    counts = perplexity.count_grams(table([(prose(i, 50),) for i in range(30)], "text string"))
    chances = 10 ** perplexity.log_table(perplexity.build_levels(counts)).reshape(-1, perplexity.CLASSES)
    assert np.allclose(chances.sum(axis=1), 1, atol=0.02)


def test_attention_scores_each_id_once_and_learns():
    pick = np.random.default_rng(0)
    texts = [np.resize(pick.permutation(5), pick.integers(1, 90)).astype(np.int16) for _ in range(200)]
    weights = attention.train(texts)
    ended = [np.append(t, attention.END).astype(np.int16) for t in texts]
    scores = attention.log_chances(weights, ended)
    assert len(scores) == sum(map(len, ended)) and (scores <= 1e-4).all()
    assert scores.mean() > math.log(1 / 5)  # better than guessing among the five ids in use
    alone = np.concatenate([attention.log_chances(weights, [t]) for t in ended])
    assert np.allclose(scores, alone, atol=1e-3)
    changed = ended[0].copy()
    changed[-2] = 7
    assert np.allclose(attention.log_chances(weights, [changed])[:-2], alone[:len(changed) - 2], atol=1e-3)


def test_attention_tells_rare_ids_apart():
    size, cycle = 600, np.array([3, 500, 140, 320, 590])
    weights = attention.train([np.resize(np.roll(cycle, i), 40 + i % 30) for i in range(100)], np.ones(size))
    scores = attention.log_chances(weights, [np.append(np.resize(cycle, 50), attention.END)])
    assert scores[1:-1].mean() > math.log(0.8)  # each id tells which one follows
    asked = [np.array([cycle[1], i, attention.END]) for i in range(size)]
    chances = np.exp(attention.log_chances(weights, asked).reshape(-1, 3)[:, 1])
    assert chances.argmax() == cycle[2] and math.isclose(chances.sum(), 1, abs_tol=1e-3)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")
def test_text_scores_match_plain_counts(table):
    texts = {i: prose(i, 40 + i % 50) for i in range(80)} | {90: None, 91: "", 92: "ÉT É Zzz \x0b zzz", 93: " "}
    docs = table([(i, t, "en", 1) for i, t in texts.items()], "doc_id long, text string, lang string, n long")
    path = f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    found = scoring.score_texts(docs, F.col("doc_id") % 10 == 0, path).collect()
    split = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    counts = Counter(w for i, words in split.items() if i % 10 for w in words)
    total = sum(counts.values())
    for r in found:
        words = split[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 10 == 0, len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert len(found) == len(texts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")
def test_frequencies_of_all_words_count(table, monkeypatch):
    docs = table([(i, prose(i, 60), "en" if i % 3 else "fr") for i in range(60)], "doc_id long, text string, lang string")
    path = f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    scores = []
    for common in (100_000, 1):
        monkeypatch.setattr(scoring, "COMMON_WORDS", common)
        found = scoring.score_texts(docs, F.col("doc_id") % 10 == 0, path).collect()
        scores.append(np.array([r.score / r.n_tokens for r in sorted(found)]))
    assert np.abs(scores[0] - scores[1]).max() < 0.1  # only the weights of the languages differ


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a public vocabulary")
def test_attention_learns_from_every_text(table, monkeypatch):
    monkeypatch.setattr(scoring, "FIRST_TEXTS", 0)  # nothing to start from: all is learned in the tasks
    read = scoring.read_all
    models = []
    monkeypatch.setattr(scoring, "read_all", lambda lessons, model: models.extend(
        [model, read(lessons, model)]) or models[-1])
    texts = [prose(i, 300) for i in range(300)]
    docs = table([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    path = f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    assert scoring.score_texts(docs, F.col("doc_id") % 10 == 0, path).count() == len(texts)
    held_out = [scoring.words_of(t.encode()) for t in texts[::10]]
    before, after = (attention.log_chances(m.weights, scoring.TextScorer(m).classes(held_out)[1]).mean() for m in models)
    assert after > before + 0.1
