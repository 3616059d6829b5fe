"""Language-model scores of whole texts, with word statistics of the whole corpus.

A word's probability mixes two models that both look at the words before it
only.  One is the self-attention model over subword ids, which can spell any
word.  The other holds the frequencies of training words in each language and
weighs the languages by how well they explain the text so far.

The attention model starts from a few texts and then learns from all training
texts: each task reads its share, and the weights of all tasks are averaged.

Counts of all training words are a table that Spark shards by word.  The most
frequent ``COMMON_WORDS`` of them go to every task; all other words of a text
find their counts in a join, and their two probabilities are mixed after it.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.llm import attention
from ctrkit.operators.model import sum_chunks
from ctrkit.session import materialize

COMMON_WORDS = 100_000
# Languages with their own word frequencies; all others share one set.
LANGUAGES = 7
COMMON_SHARE = 0.7
# The attention model starts from about so many texts, chosen by hash, before it learns from all.
FIRST_TEXTS = 2_000
# The training texts are read in so many parts; after each, the weights of all tasks are averaged.
ROUNDS = 2
SMOOTHING = 0.1
END = b""  # the end of a text, counted as a word
CHUNK_WORDS = 100_000
REMEMBERED = 300_000
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


class Subwords:
    """Splits words into subword ids of a public vocabulary, ``ranks`` in its file's format."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.codec = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.size = max(table.values()) + 1
        self.begins = np.zeros(self.size, bool)
        self.begins[[i for piece, i in table.items() if piece[:1] == b" "]] = True

    def split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, as if a blank stood before each, and each word's first place."""
        texts = [w.decode("utf-8", "replace") for w in words]
        ids = np.array(self.codec.encode_ordinary("".join(f" {t}" for t in texts)), np.int64)
        first = np.flatnonzero(self.begins[ids])
        if len(first) != len(words) or first[:1].any():  # odd white space within words
            each = [self.codec.encode_ordinary(f" {t}") for t in texts]
            ids, sizes = np.array([i for e in each for i in e], np.int64), np.array([len(e) for e in each])
            first = np.cumsum(sizes) - sizes
        return ids, first


class Model(NamedTuple):
    """All that a task needs to score texts."""

    ranks: bytes
    weights: attention.Weights
    numbers: np.ndarray  # of each subword id in the attention model
    common: list[bytes]
    counts: np.ndarray  # of common words in all texts
    chances: np.ndarray  # of common words by language
    languages: np.ndarray  # share of each language


class TextScorer:
    """Scores texts and remembers the words it has met."""

    def __init__(self, model: Model):
        self.model, self.subwords = model, Subwords(model.ranks)
        self.common = {w: i for i, w in enumerate(model.common)}
        # The last row, number -1, stands for all other words: they tell nothing of the language.
        self.chances = np.vstack([model.chances, np.zeros(len(model.languages))]).astype(np.float32)
        self.logs = np.log(np.vstack([model.chances, np.ones(len(model.languages))])).astype(np.float32)
        self.forget()

    def forget(self) -> None:
        self.known = {END: 0}
        self.pieces = [np.array([attention.END], np.int32).tobytes()]
        self.sizes, self.row = np.ones(1, np.int64), np.array([self.common.get(END, -1)])

    def learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self.known]
        if not new:
            return
        ids, starts = self.subwords.split(new)
        ends = np.append(starts[1:], len(ids))
        raw = self.model.numbers[ids].tobytes()
        self.known.update(zip(new, range(len(self.pieces), len(self.pieces) + len(new)), strict=True))
        self.pieces += [raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        self.sizes = np.append(self.sizes, ends - starts)
        self.row = np.append(self.row, [self.common.get(w, -1) for w in new])

    def classes(self, texts: list[list[bytes]]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The number of each word of some texts, and the subwords that spell each text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        self.learn({w for words in texts for w in words})
        at = [[self.known[w] for w in words] for words in texts]
        return (np.concatenate([np.array(a) for a in at]),
                [np.frombuffer(b"".join([self.pieces[i] for i in a]), np.int32) for a in at])

    def usual_chances(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each common word of a text, and the weights of the languages at all other words."""
        belief = np.empty((len(row), len(self.model.languages)), np.float32)
        belief[0] = np.log(self.model.languages)
        np.cumsum(self.logs.take(row[:-1], 0, mode="wrap"), axis=0, out=belief[1:])
        belief[1:] += belief[0]
        belief -= belief.max(axis=1, keepdims=True)
        np.exp(belief, out=belief)
        belief /= belief.sum(axis=1, keepdims=True)
        return np.einsum("ij,ij->i", belief, self.chances.take(row, 0, mode="wrap")), belief[row < 0]

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scores of common words, and what the scores of all other words are made of.

        By text: the log10 probability of its common words.  By word: its
        common-word number or -1.  By text: its first word.  By word that is
        not common: the natural log of its spelled probability, and the
        weights of the languages.
        """
        flat, pieces = self.classes(texts)
        sizes = self.sizes[flat]
        spelled = np.add.reduceat(attention.log_chances(self.model.weights, pieces), np.cumsum(sizes) - sizes)

        ends = np.cumsum([len(words) for words in texts])
        starts, row = np.concatenate(([0], ends[:-1])), self.row[flat]
        usual, weights = map(np.concatenate, zip(*(self.usual_chances(row[a:b]) for a, b in
                                                   zip(starts, ends, strict=True)), strict=True))
        with np.errstate(divide="ignore"):
            logs = np.logaddexp(np.log(COMMON_SHARE * usual), np.log(1 - COMMON_SHARE) + spelled) / np.log(10)
        return np.add.reduceat(np.where(row < 0, 0, logs), starts), row, starts, spelled[row < 0], weights


def language_chances(by_language, totals, distinct: int):
    """The probability of a word in a language from its count there, smoothed over all training words."""
    return (by_language + SMOOTHING / distinct) / (totals + SMOOTHING)


def count_words(texts: DataFrame, languages: list[str]) -> DataFrame:
    """Counts of all words of rows ``(text, lang)``: ``(word, n, by_language)``."""
    numbers = {lang: i for i, lang in enumerate(languages)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[Counter] = [Counter() for _ in range(len(languages) + 1)]
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                counts[numbers.get(lang, len(languages))].update(words_of(text.as_py()))
            if sum(map(len, counts)) > 2 * REMEMBERED:
                yield from _count_rows(counts)
        yield from _count_rows(counts)

    rows = texts.select(F.col("text").cast("binary"), "lang").mapInArrow(counted, "word binary, lang int, n long")
    by_language = [F.coalesce(F.sum(F.when(F.col("lang") == i, F.col("n"))), F.lit(0))
                   for i in range(len(languages) + 1)]
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.array(*by_language).alias("by_language"))


def _count_rows(counts: list[Counter]) -> Iterator[pa.RecordBatch]:
    for i, counter in enumerate(counts):
        if counter:
            yield pa.RecordBatch.from_arrays(
                [pa.array(counter.keys(), pa.binary()), pa.array([i] * len(counter), pa.int32()),
                 pa.array(counter.values(), pa.int64())], names=["word", "lang", "n"])
            counter.clear()


def count_subwords(counts: DataFrame, ranks: Broadcast, size: int) -> np.ndarray:
    """How often each subword id occurs in all training texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, seen = None, np.zeros(size)
        for batch in batches:
            if len(batch):
                subwords = subwords or Subwords(ranks.value)
                ids, first = subwords.split(batch.column(0).to_pylist())
                n = np.repeat(batch.column(1).to_numpy(), np.diff(np.append(first, len(ids))))
                seen += np.bincount(ids, n, size)
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(seen[ids])], names=["id", "n"])

    rows = counts.where(F.col("word") != F.lit(END)).select("word", "n").mapInArrow(counted, "id long, n double")
    found = rows.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["id"].to_numpy(np.int64), found["n"].to_numpy(float), size)


def read_all(lessons: DataFrame, model: Model) -> Model:
    """Let the attention model learn once from every training text."""
    rows = lessons.select(F.col("text").cast("binary").alias("text"))
    for part in range(ROUNDS):
        # Only what spells words is needed here.
        shared = lessons.sparkSession.sparkContext.broadcast(
            model._replace(common=[], counts=model.counts[:0], chances=model.chances[:0]))

        def learned(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            scorer, learner, n = None, attention.Learner(shared.value.weights), 0
            for batch in batches:
                scorer = scorer or TextScorer(shared.value)
                texts: list[list[bytes]] = []
                for i, text in enumerate(batch.column(0), 1):
                    texts.append(words_of(text.as_py()))
                    if i == len(batch) or sum(map(len, texts)) > CHUNK_WORDS:
                        n += learner.read(scorer.classes(texts)[1])
                        texts = []
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([learner.shares().tobytes()])],
                                                 names=["chunk", "blob"])

        mine = rows.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part)
        for row in sum_chunks(mine.mapInArrow(learned, "chunk int, blob binary")).collect():
            model = model._replace(weights=attention.average(model.weights, np.frombuffer(row["blob"], np.float32)))
    return model


def fit(texts: list[bytes], counts: DataFrame, totals: np.ndarray, distinct: int, ranks: bytes) -> Model:
    """Start the attention model from some texts and take the common words from the counts.

    ``totals`` has the number of words in each language, ``distinct`` that of different words.
    """
    subwords = Subwords(ranks)
    ids = [subwords.split(words_of(t)[:-1])[0] for t in texts]
    seen = count_subwords(counts, counts.sparkSession.sparkContext.broadcast(ranks), subwords.size)
    order = np.argsort(-seen, kind="stable")
    numbers = np.empty(subwords.size, np.int32)
    numbers[order] = np.delete(np.arange(subwords.size + 1), attention.END)
    weights = attention.train([numbers[i] for i in ids], np.insert(seen[order] + SMOOTHING, attention.END, 1))

    # Counts fall into narrow classes; the cut is the lowest class that keeps the number of words in bounds.
    size = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    within = [r["size"] for r, n in zip(sizes, np.cumsum([r["count"] for r in sizes]), strict=True) if n <= COMMON_WORDS]
    common = counts.where(size >= (within or [sizes[0]["size"]])[-1]).toPandas().sort_values(
        ["n", "word"], ascending=[False, True])
    by_language = np.stack(common["by_language"].to_numpy()).astype(float)
    return Model(ranks, weights, numbers, [bytes(w) for w in common["word"]], common["n"].to_numpy(),
                 language_chances(by_language, totals, distinct), (totals + 1) / (totals + 1).sum())


def score_texts(docs: DataFrame, held_out: Column, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                lang_col: str = "lang") -> DataFrame:
    """Score the whole text of every document with a model of those not held out.

    ``held_out`` is a condition on ``id_col``; ``ranks_path`` names a public
    byte-pair vocabulary as a file of ranks, read by Spark.  Returns one row
    per document: ``n_tokens`` (its words and one end), ``n_known`` (those in
    training texts), ``train_tokens`` (all training tokens), ``base_score``
    (log10 probability under smoothed word frequencies) and ``score`` (log10
    probability under the model).  Null texts count as empty: one end.  A null
    id is held out or not as the condition says, null meaning not held out.
    Without training texts nothing is known and scores rest on the prior.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"))
    lessons = rows.where("not held_out")
    by_size = lessons.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    counts = materialize(count_words(lessons, [r["lang"] for r in by_size]), "word_counts")
    total, distinct, *totals = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
        *(F.coalesce(F.sum(F.col("by_language")[i]), F.lit(0)) for i in range(len(by_size) + 1))).first()
    if not total:
        counts = spark.createDataFrame([(END, 1, [1])], "word binary, n long, by_language array<long>")
    part = F.pmod(F.xxhash64(id_col, "text"), F.lit(1_000_000)) < 1_000_000 * FIRST_TEXTS / max(lessons.count(), 1)
    texts = [bytes(r[0]) for r in lessons.where(part & F.col("text").isNotNull()).select(
        F.col("text").cast("binary")).toLocalIterator()]
    ranks = bytes(spark.read.format("binaryFile").load(ranks_path).select("content").first()[0])
    model = read_all(lessons, fit(texts, counts, np.array(totals, float), max(distinct, 1), ranks))
    shared = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, key = TextScorer(shared.value), TaskContext.get().partitionId() << 40
        known = np.log10((shared.value.counts if total else 0 * shared.value.counts) + SMOOTHING)
        for batch in batches:
            held: list[tuple] = []
            for i, out, text in zip(*(batch.column(c) for c in range(3)), strict=True):
                key += 1
                held.append((key, i.as_py(), out.as_py(), words_of(text.as_py())))
                if sum(len(h[3]) for h in held[-1:]) > CHUNK_WORDS or len(held) == 150:
                    yield _score_rows(scorer, known, held)
                    held = []
            if held:
                yield _score_rows(scorer, known, held)

    schema = ("key long, id long, held_out boolean, n_tokens long, n_common long, common_log double, score double, "
              "rare array<struct<word: binary, spelled: double, weights: array<float>>>")
    scores = materialize(rows.select(id_col, "held_out", F.col("text").cast("binary")).mapInArrow(scored, schema),
                         "text_scores")
    usual = sum(F.col("weights")[i] * language_chances(F.col("by_language")[i], n, max(distinct, 1))
                for i, n in enumerate(totals))
    counted, spelled = F.log(usual * COMMON_SHARE), F.col("spelled") + float(np.log(1 - COMMON_SHARE))
    mixed = F.when(F.col("n").isNull(), spelled).otherwise(
        F.greatest(counted, spelled) + F.log1p(F.exp(-F.abs(counted - spelled))))
    seen = (scores.select("key", F.explode("rare").alias("rare")).select("key", "rare.*").join(counts, "word", "left")
            .groupBy("key").agg(F.count("n").alias("n_rare"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"),
                                (F.sum(mixed) / float(np.log(10))).alias("rare_score")))
    scale = float(np.log10(total + SMOOTHING * (distinct + 1)))
    zero = F.lit(0)
    return scores.join(seen, "key", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.when(F.lit(total > 0), F.col("n_common")).otherwise(0) + F.coalesce("n_rare", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_log") + F.coalesce("rare_log", zero) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero)).alias("score"))


def _score_rows(scorer: TextScorer, known: np.ndarray, held: list[tuple]) -> pa.RecordBatch:
    keys, ids, out, texts = zip(*held, strict=True)
    score, row, starts, spelled, weights = scorer.score(list(texts))
    common = row >= 0
    sizes = [len(t) for t in texts]
    rare = pa.StructArray.from_arrays(
        [pa.array([w for w, c in zip((w for t in texts for w in t), common.tolist(), strict=True) if not c], pa.binary()),
         pa.array(spelled.astype(float)),
         pa.ListArray.from_arrays(np.arange(len(weights) + 1, dtype=np.int32) * weights.shape[1],
                                  pa.array(weights.astype(np.float32).ravel()))], names=["word", "spelled", "weights"])
    ends = np.cumsum([0, *np.add.reduceat((~common).astype(np.int64), starts)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(out, pa.bool_()), pa.array(sizes, pa.int64()),
         pa.array(np.add.reduceat(common.astype(np.int64), starts)),
         pa.array(np.add.reduceat(np.where(common, known[row], 0.0), starts)), pa.array(score.astype(float)),
         pa.ListArray.from_arrays(ends, rare)],
        names=["key", "id", "held_out", "n_tokens", "n_common", "common_log", "score", "rare"])
