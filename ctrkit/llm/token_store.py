"""Token ids of a corpus in compressed blocks that can be read document by document.

Documents are written in ascending order of their id.  A block holds the ids
of neighbouring documents as a Re-Pair grammar: its rules, how many ids each
rule expands to, and the remaining sequence.  With the lengths, the ids of one
document are decoded without expanding the rest of its block.  Blocks are rows
of a Parquet table, so Spark commits, retries and finds them like any table.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ctrkit.llm.grammar import Grammar, compress
from ctrkit.llm.ragged import join_pieces

BLOCK_TOKENS = 1_000_000
# Characters of documents encoded together, so that a word they share is looked up once.
CHARS_TOGETHER = 2_000_000
# Distinct words remembered by a worker process; beyond it, it forgets those not met for long.
KNOWN_WORDS = 1_000_000
# New words that go through the tokenizer as one text.
WORDS_TOGETHER = 64
# A space between white space, or at the end after white space: no word boundary for the tokenizer.
JOINED_SPACES = re.compile(r" (?=\s|$)(?<=\s )")
# Symbols take two bytes if that leaves room for enough rules beside the vocabulary, else four.
SHORT_VOCABULARY = 56_000
MOST_SYMBOLS = {2: 2**16, 4: 2**20}
BLOCK = ("part int, start long, n_tokens long, first_symbol int, width int, "
         "rules binary, lengths binary, body binary, sizes array<long>")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, every distinct word once.

    Such a tokenizer never joins a space to what stands before it, so the ids
    of a text are those of its words, each with the space before it.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Ids whose text starts with a space, which byte-level vocabularies write as this letter.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def direct(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as unsigned 32-bit integers."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words with a space before each.

        Several go through the tokenizer as one text, which costs it less;
        their ids part where one starts with a space.  Words with white space
        at an end would run into their neighbours and are encoded alone.
        """
        alone = [word for word in words if not word or word.strip() != word]
        self.known.update(zip(alone, self.direct([f" {word}" for word in alone]), strict=True))
        joined = [word for word in words if word and word.strip() == word]
        texts = [f" {' '.join(joined[i:i + WORDS_TOGETHER])}" for i in range(0, len(joined), WORDS_TOGETHER)]
        data = b"".join(self.direct(texts))
        places = [*(4 * np.flatnonzero(self.spaced[np.frombuffer(data, np.uint32)])).tolist(), len(data)]
        self.known.update((word, data[a:b]) for word, a, b in zip(joined, places[:-1], places[1:], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """As ``direct``, by words."""
        parts = [(text, None, None) if JOINED_SPACES.search(text) else text.partition(" ") for text in texts]
        heads = [head for head, _, _ in parts]
        # Equal words are found in Arrow, so that only distinct ones are looked up here.
        split = pc.split_pattern(pa.array([rest if space else None for _, space, rest in parts], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > KNOWN_WORDS // 2:
            self.older, self.known = self.known, {}
        pieces = list(map(self.known.get, distinct))
        new = [i for i, piece in enumerate(pieces) if piece is None]
        self.known.update({distinct[i]: self.older[distinct[i]] for i in new if distinct[i] in self.older})
        self.learn([distinct[i] for i in new if distinct[i] not in self.known])
        for i in new:
            pieces[i] = self.known[distinct[i]]
        lengths = pc.list_value_length(split).fill_null(0).to_numpy()
        stops = np.cumsum(lengths)
        order = np.insert(words.indices.to_numpy() + len(heads), stops - lengths, np.arange(len(heads)))
        tokens, ends = join_pieces(self.direct(heads) + pieces, order, np.uint32)
        ends = [0, *ends[stops + np.arange(len(heads))].tolist()]
        return [tokens[a:b].tobytes() for a, b in pairwise(ends)]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_json)


def _together(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a stream of rows, as many at a time as are encoded together."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            size += len(text) + 1
            if size >= CHARS_TOGETHER:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _blocks(batches: Iterable[pa.RecordBatch], encoder: WordEncoder, end_id: int,
            block_tokens: int) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and their encoded texts, cut into blocks of whole documents."""
    end = array("I", [end_id]).tobytes()
    ids, encoded, held = [], [], 0
    for some_ids, texts in _together(batches):
        for doc_id, tokens in zip(some_ids, encoder.encode(texts), strict=True):
            ids.append(doc_id)
            encoded.append(tokens + end)
            held += len(tokens) // 4 + 1
            if held >= block_tokens:
                yield ids, encoded
                ids, encoded, held = [], [], 0
    if ids:
        yield ids, encoded


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode all documents, add ``end_id`` to each, and write their ids to ``path``.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer on the
    driver.  Special tokens are not added.  A null text counts as empty.
    Documents follow each other by id, nulls first; rows that repeat an id are
    all kept, in the order of a hash of their text.  A document is never split
    over blocks, so a block may exceed ``block_tokens`` by its last document.
    Other columns are not read.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = docs.select(id_col).schema[0].dataType
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
            .repartitionByRange("id", "key").sortWithinPartitions("id", "key").select("id", "text"))
    block = StructType.fromDDL(BLOCK).add("ids", ArrayType(id_type))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        first = encoder.tokenizer.get_vocab_size()
        width = 2 if first < SHORT_VOCABULARY else 4
        part, start = TaskContext.get().partitionId(), 0
        for ids, encoded in _blocks(batches, encoder, end_id, block_tokens):
            tokens = np.frombuffer(b"".join(encoded), "<u4")
            found = compress(tokens, first, MOST_SYMBOLS[width])
            yield pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n_tokens": len(tokens), "first_symbol": first, "width": width,
                "rules": found.rules.astype(f"<u{width}").tobytes(), "lengths": found.lengths.astype("<u4").tobytes(),
                "body": found.body.astype(f"<u{width}").tobytes(), "sizes": [len(t) // 4 for t in encoded],
                "ids": ids}], to_arrow_schema(block))
            start += len(tokens)

    rows.mapInArrow(encode, block).write.option("compression", "zstd").parquet(path)


def _grammar(block: dict) -> Grammar:
    kind = f"<u{block['width']}"
    return Grammar(block["first_symbol"], np.frombuffer(block["rules"], kind).reshape(-1, 2).astype(np.uint32),
                   np.frombuffer(block["lengths"], "<u4"), np.frombuffer(block["body"], kind).astype(np.uint32))


def read_tokens(spark: SparkSession, path: str, only: list | None = None) -> DataFrame:
    """The documents of a token store, or those whose ids are listed in ``only``.

    Returns ``id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``tokens``, the ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    # One row per written partition: small, whatever the corpus holds.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    if only is not None:
        stored = stored.where(F.arrays_overlap("ids", F.array(*[F.lit(i) for i in only])))
    blocks = stored.join(offsets, "part").select(
        (F.col("offset") + F.col("start")).alias("start"), "first_symbol", "width", "rules", "lengths", "body", "ids",
        "sizes")
    wanted = None if only is None else frozenset(only)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield _decoded(batch.slice(at, 1), wanted)

    id_type = stored.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"id {id_type}, start long, n_tokens long, tokens binary")


def _decoded(row: pa.RecordBatch, wanted: frozenset | None) -> pa.RecordBatch:
    """The documents of one block; of them only the wanted ones are expanded."""
    block = {c: row[c][0].as_py() for c in ("start", "first_symbol", "width", "rules", "lengths", "body")}
    grammar = _grammar(block)
    ids, sizes = row["ids"].flatten(), row["sizes"].flatten().to_numpy()
    stops = np.cumsum(sizes)
    if wanted is None:
        data = grammar.whole().astype("<u4").tobytes()
        tokens = [data[4 * (b - n):4 * b] for b, n in zip(stops.tolist(), sizes.tolist(), strict=True)]
    else:
        keep = np.flatnonzero([i in wanted for i in ids.to_pylist()])
        ids, sizes, stops, ends = ids.take(pa.array(keep)), sizes[keep], stops[keep], grammar.body_ends()
        tokens = [grammar.span(b - n, b, ends).astype("<u4").tobytes()
                  for b, n in zip(stops.tolist(), sizes.tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(stops - sizes + block["start"]), pa.array(sizes), pa.array(tokens, pa.binary())],
        names=["id", "start", "n_tokens", "tokens"])
