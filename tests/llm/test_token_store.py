"""Token stores: exact round trips, random access, and grammars of odd sequences."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ctrkit.llm import token_store
from ctrkit.llm.grammar import compress

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = 2


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 4), max_size=200), st.data())
def test_grammar_gives_back_every_span(ids, data):
    found = compress(np.array(ids, np.uint32), 5, 40)
    assert found.expand(found.body).tolist() == found.whole().tolist() == ids
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert found.span(start, stop, found.body_ends()).tolist() == ids[start:stop]


def test_grammar_replaces_repeated_pairs():
    found = compress(np.array([1, 2, 3] * 1000, np.uint32), 5, 1000)
    assert len(found.body) < 300 and len(found.rules) == len(found.lengths) > 2


@settings(deadline=None, max_examples=100)
@given(st.lists(st.text(st.sampled_from("ab'sé1 \n\t\x1c ,.!"), max_size=30), max_size=5))
def test_encoding_by_words_equals_encoding_whole_texts(texts):
    encoder = token_store.word_encoder(open(TOKENIZER, encoding="utf-8").read())
    assert encoder.encode(texts) == encoder.direct(texts)


@pytest.fixture
def stored(table, spark, tmp_path):
    """Write made-up texts, nulls, repeats and a very long one included; the expected rows and the path."""
    texts = [(5, "One  two   three"), (1, "Hello, world"), (None, "no id"), (3, None), (3, "again"), (3, "again"),
             (9, "a long text. " * 20_000), (7, ""), (8, "last <|endoftext|> \n word ")]
    docs = table([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, id string, key string")
    token_store.write_tokens(docs, str(tmp_path / "tokens"), TOKENIZER, END, block_tokens=10)
    encoder = Tokenizer.from_file(TOKENIZER)
    want = sorted(((i, encoder.encode(t or "", add_special_tokens=False).ids + [END]) for i, t in texts),
                  key=lambda row: (row[0] is not None, row[0] or 0))
    return want, str(tmp_path / "tokens")


def _ids(rows):
    return [(r.id, np.frombuffer(r.tokens, "<u4").tolist()) for r in rows]


def test_round_trip(spark, stored):
    want, path = stored
    got = token_store.read_tokens(spark, path).orderBy("start").collect()
    assert sorted(_ids(got), key=repr) == sorted(want, key=repr)
    assert [r.id for r in got] == [i for i, _ in want]
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]
    assert all(r.n_tokens * 4 == len(r.tokens) for r in got)


def test_reading_single_documents(spark, stored):
    want, path = stored
    got = token_store.read_tokens(spark, path, only=[9, 1, 3, 404]).collect()
    assert sorted(_ids(got), key=repr) == sorted([row for row in want if row[0] in (9, 1, 3)], key=repr)


def test_words_in_use_are_never_encoded_again(monkeypatch):
    monkeypatch.setattr(token_store, "KNOWN_WORDS", 20)
    encoder, learned = token_store.WordEncoder(open(TOKENIZER, encoding="utf-8").read()), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: learned.extend(words) or learn(words))
    texts = [f"always the same and word{i}" for i in range(100)]
    assert [encoder.encode([text])[0] for text in texts] == encoder.direct(texts)
    assert len(learned) == len(set(learned)) == 103 and len(encoder.known) + len(encoder.older) < 25


def test_blocks_end_with_the_document_that_fills_them(table, spark, tmp_path):
    docs = table([(i, "one two three four") for i in range(400)], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "tokens"), TOKENIZER, END, block_tokens=10)
    blocks = spark.read.parquet(str(tmp_path / "tokens")).collect()
    assert sum(len(b.sizes) for b in blocks) == 400
    assert all(b.n_tokens - b.sizes[-1] < 10 for b in blocks)


def test_empty_table(table, spark, tmp_path):
    token_store.write_tokens(table([], "doc_id string, text string"), str(tmp_path / "none"), TOKENIZER, END)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).collect() == []
