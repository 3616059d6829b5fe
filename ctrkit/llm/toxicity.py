"""Toxic text found with a subsequence string kernel and a support vector machine.

The kernel of two words counts the three-letter subsequences they share, each
weighted by ``DECAY`` to the power of the letters it spans.  Gaps cost little,
so ``id-iot`` and ``i d i o t`` stay close to ``idiot``.  A sentence is
compared with each landmark by its best word.  Landmarks are words of the
training texts; the Nyström map turns kernels with them into coordinates, in
which a linear support vector machine separates sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize

DECAY = 0.6
LANDMARKS = 64
# The machine is fitted on about so many labelled texts at most, chosen by hash.
MAX_TRAINING_TEXTS = 20_000
LONGEST, WIDEST = 16, 8  # letters of a word compared at once, letters a subsequence may span
LETTERS = 48
# Kernels below this share of a perfect match count as none.
FAINT = 0.42
# A landmark must occur this much more in toxic texts than by chance (log likelihood ratio).
LEAST_SURPRISE = 10
# Words that a task remembers before it starts afresh.
REMEMBERED = 300_000
SPELLED_OUT = re.compile(r"(?:(?<!\S)\S\s){3,}\S(?!\S)")
SENTENCE_END = re.compile(r"(?<=[.!?])\s|\n")

TRIPLES = [t for t in combinations(range(LONGEST), 3) if t[2] - t[0] < WIDEST]
WEIGHTS = {t: np.float32(DECAY ** (t[2] - t[0] + 1)) for t in TRIPLES}
# The length of a word of n different letters in the space of subsequences.
NORMS = np.array([max(sum(WEIGHTS[t] ** 2 for t in TRIPLES if t[2] < n), DECAY**6) ** 0.5
                  for n in range(LONGEST + 1)])


def spell(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters by place and word as numbers from 1, 0 for other characters and padding; and the lengths."""
    bare = [w if w.isalpha() else "".join(filter(str.isalnum, w)) for w in words]
    joined = "".join(w.ljust(LONGEST, "\0") for w in bare)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, LONGEST).T
    letters = np.where((points >= 97) & (points <= 122), points - 96, 0)
    letters = np.where(points > 127, 27 + points % (LETTERS - 27), letters)
    return np.ascontiguousarray(letters, np.int32), np.array([len(w) for w in bare])


def _subsequences(letters: np.ndarray) -> Iterator[tuple[np.float32, np.ndarray]]:
    """The weight of each choice of three places, and the letters there as one number."""
    first, second = letters * LETTERS**2, letters * LETTERS
    for i, j, k in TRIPLES:
        yield WEIGHTS[i, j, k], first[i] + second[j] + letters[k]


class Landmarks(NamedTuple):
    """Words to compare with, as a table of their weighted subsequences."""

    words: list[str]
    table: np.ndarray  # subsequence by landmark
    most: np.ndarray  # the largest weight of each subsequence

    @classmethod
    def of(cls, words: list[str]) -> Landmarks:
        table = np.zeros((LETTERS**3, len(words)), np.float32)
        letters, lengths = spell(words)
        for weight, codes in _subsequences(letters):
            np.add.at(table, (codes, np.arange(len(words))), weight)
        table.reshape(LETTERS, LETTERS, LETTERS, -1)[0] = 0
        table.reshape(LETTERS, LETTERS, LETTERS, -1)[:, 0] = 0
        table.reshape(LETTERS, LETTERS, LETTERS, -1)[:, :, 0] = 0
        table /= NORMS[lengths]
        return cls(words, table, table.max(axis=1, initial=0))

    def kernels(self, words: list[str]) -> np.ndarray:
        """Kernel of each word with each landmark, about 1 for a word with itself."""
        letters, lengths = spell(words)
        bound = np.zeros(len(words), np.float32)
        for weight, codes in _subsequences(letters):
            bound += self.most[codes] * weight
        result = np.zeros((len(words), len(self.words)), np.float32)
        near = np.flatnonzero(bound >= FAINT * NORMS[lengths])
        for weight, codes in _subsequences(letters[:, near]):
            hit = np.flatnonzero(self.most[codes])
            result[near[hit]] += self.table[codes[hit]] * weight
        result /= NORMS[lengths][:, None]
        result[result < FAINT] = 0
        return result


def split_words(text: str) -> list[str]:
    """The words of a text; very long ones are cut into overlapping parts."""
    words = text.split()
    if max(map(len, words), default=0) > LONGEST:
        half = LONGEST // 2
        words = [w[i:i + LONGEST] for w in words for i in range(0, max(len(w) - half, 1), half)]
    return words


class SentenceReader:
    """Compares the sentences of many texts with landmarks and remembers words."""

    def __init__(self, landmarks: Landmarks):
        self.landmarks = landmarks
        self.known: dict[str, np.ndarray | None] = {}

    def learn(self, texts: list[list[str]]) -> None:
        new = list({w for words in texts for w in words if w not in self.known})
        self.known.update(dict.fromkeys(new))
        for at in range(0, len(new), 8192):
            part = new[at:at + 8192]
            kernels = self.landmarks.kernels(part)
            for i in np.flatnonzero(kernels.any(axis=1)):
                self.known[part[i]] = kernels[i].copy()

    def sentences(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the kernels of its sentences that are close to any landmark."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        texts = [SPELLED_OUT.sub(lambda m: "".join(m.group().split()), t.lower()) for t in texts]
        texts_words = [split_words(t) for t in texts]
        self.learn(texts_words)
        for text, words in zip(texts, texts_words, strict=True):
            found = []
            if any(self.known[w] is not None for w in set(words)):
                for part in SENTENCE_END.split(text):
                    near = [k for w in split_words(part) if (k := self.known[w]) is not None]
                    if near:
                        found.append(np.max(near, axis=0))
            yield np.array(found, np.float32).reshape(-1, len(self.landmarks.words))


def choose_landmarks(words: list[str], count: int) -> list[str]:
    """The first words of a list that are not close to one before them."""
    chosen: list[str] = []
    for word in words:
        if len(chosen) < count and (not chosen or Landmarks.of(chosen).kernels([word]).max() < 0.7):
            chosen.append(word)
    return chosen


class Machine(NamedTuple):
    """A fitted classifier: margin ``kernels @ weights + bias``, made a probability."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, sentences: np.ndarray) -> float:
        """The probability that the worst of some sentences is toxic."""
        margin = max((sentences @ self.weights).max(initial=0.0), 0.0) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit(landmarks: Landmarks, kernels: np.ndarray, toxic: np.ndarray) -> Machine:
    """Train a linear support vector machine on Nyström coordinates, then scale its margins."""
    among = landmarks.kernels(landmarks.words).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    x, y = kernels @ root, np.where(toxic, 1.0, -1.0)
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    w, b, step_w, step_b = np.zeros(x.shape[1]), 0.0, 0.0, 0.0
    for _ in range(600):  # squared hinge loss, classes weighted alike
        slack = np.maximum(1 - y * (x @ w + b), 0) * y * share
        step_w = 0.9 * step_w + 0.1 * (2 * x.T @ slack - 1e-4 * w)
        step_b = 0.9 * step_b + 0.1 * 2 * slack.sum()
        w, b = w + 2 * step_w, b + 2 * step_b
    margin, slope, shift = x @ w + b, 1.0, 0.0
    target = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    for _ in range(50):  # Newton steps of a logistic fit of the labels on the margins
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        v, e = p * (1 - p) + 1e-9, target - p
        hessian = np.array([[(v * margin**2).sum() + 1e-3, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-3]])
        change = np.linalg.solve(hessian, [(e * margin).sum(), e.sum()])
        slope, shift = slope + np.clip(change[0], -1, 1), shift + np.clip(change[1], -1, 1)
    return Machine(landmarks, (root @ w).astype(np.float32), float(b), max(slope, 1e-3), float(shift))


def train(labelled: DataFrame, landmarks: int = LANDMARKS) -> Machine | None:
    """Fit a machine on rows ``(text, toxic)``; None unless both labels occur.

    A clean text teaches its sentence closest to a landmark; a toxic one its
    sentence closest to a landmark of toxic texts, as its other sentences may
    be clean.
    """
    spoken = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    words = (labelled.select("toxic", F.explode(spoken).alias("word"))
             .where(F.length("word").between(4, LONGEST)).groupBy("word")
             .agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")))
    toxic, clean = labelled.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or not clean:
        return None
    share = toxic / (toxic + clean)
    surprise = (F.col("a") * F.log(F.col("a") / (F.col("a") + F.col("b")) / share)
                + F.coalesce(F.col("b") * F.log(F.col("b") / (F.col("a") + F.col("b")) / (1 - share)), F.lit(0.0)))
    telling = (words.where((F.col("a") > 1) & (F.col("a") / (F.col("a") + F.col("b")) > share)).withColumn(
        "surprise", surprise).where(F.col("surprise") > LEAST_SURPRISE).orderBy(F.desc("surprise"), "word")
        .select("word").limit(40 * landmarks))
    marks = Landmarks.of(choose_landmarks([r[0] for r in telling.collect()], landmarks) or ["none"])

    def lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SentenceReader(marks)
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            best = [s[s.max(axis=1).argmax()].tolist() if len(s) else [0.0] * s.shape[1]
                    for s in reader.sentences(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(best, pa.list_(pa.float32())), batch.column(1)],
                                             names=["kernels", "toxic"])

    seen = labelled.select("text", "toxic").mapInArrow(lessons, "kernels array<float>, toxic boolean").toPandas()
    return fit(marks, np.stack(seen["kernels"].to_numpy()), seen["toxic"].to_numpy(bool))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
                   text_col: str = "text", max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Score the whole text of every document for toxicity.

    ``labels`` has rows ``(id_col, toxic)`` with 0 or 1; null labels, and rows
    for which ``held_out``, a condition on ``id_col``, holds, teach nothing.
    Returns ``(id_col, held_out, score)`` per row of ``docs``: the probability
    that its worst sentence is toxic.  Null and empty texts get the score of a
    text without any telling word.  If the labels know one class only, every
    score is that class.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias(id_col), "toxic").where(
        F.col("toxic").isNotNull() & ~held_out).dropDuplicates([id_col])
    part = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < 1_000_000 * max_texts / max(known.count(), 1)
    sample = known.where(part).select(id_col, (F.col("toxic") == 1).alias("toxic"))
    labelled = materialize(rows.join(F.broadcast(sample), id_col).where("text is not null")
                           .select("text", "toxic").dropDuplicates(["text"]), "toxicity_training")
    machine = train(labelled)
    if machine is None:
        only = 1.0 if labelled.where("toxic").limit(1).count() else 0.0
        return rows.select(id_col, held_out.alias("held_out"), F.lit(only).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = SentenceReader(shared.value.landmarks)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                scores = [shared.value.score(s) for s in reader.sentences(texts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())],
                                                 names=["id", "score"])

    return (rows.mapInArrow(scored, "id long, score double").withColumnRenamed("id", id_col)
            .select(id_col, held_out.alias("held_out"), "score"))
