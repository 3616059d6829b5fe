"""Quality by perplexity under a modified Kneser-Ney model of trusted text.

The model predicts each character's class from the classes of the three before
it.  There are ``CLASSES`` classes whatever the corpus holds, so the counts,
the model's tables and the copy of them that scoring tasks hold have at most
``CLASSES ** ORDER`` entries at any scale.

Counting, discounting and interpolation are joins between tables of n-gram
counts, sharded by n-gram; an n-gram is a number with ``CLASSES`` as its base.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize

ORDER = 4
LETTERS_BEYOND_ASCII = 16
PUNCTUATION = [".", ",", "!", "?", "\"'", "-", "()", ":;"]
CLASSES = 26 + 3 + len(PUNCTUATION) + 2 + LETTERS_BEYOND_ASCII
BLANK = 28
# A text is rejected if its perplexity exceeds this quantile of trusted texts in its language by more than MARGIN.
QUANTILE = 0.995
MARGIN = 1.15
# One trusted text in so many does not train the model; the quantiles come from these.
HELD_OUT = 4
# Short texts vary by chance; each is judged as if so many characters of usual text followed it.
STEADY_CHARS = 100
# The model is trained on about so many trusted texts at most, chosen by hash.
MAX_TRAINING_TEXTS = 20_000
# Characters that a task counts at once.
CHUNK_CHARS = 4_000_000


@cache
def class_table() -> np.ndarray:
    """The class of every code point of the basic plane."""
    table = np.full(0x10000, 26 + 3 + len(PUNCTUATION), np.int64)
    for point in range(0x80, 0x10000):
        table[point] += 2 + point % LETTERS_BEYOND_ASCII if chr(point).isalpha() else 1
    table[97:123] = np.arange(26)
    table[65:91], table[48:58] = 26, 27
    table[[9, 10, 11, 12, 13, 32]] = BLANK
    for i, marks in enumerate(PUNCTUATION):
        table[[ord(m) for m in marks]] = BLANK + 1 + i
    return table


def grams(text: str | None) -> np.ndarray:
    """The n-gram that ends at each character; blanks stand before the text."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.concatenate([np.full(ORDER - 1, BLANK), class_table()[np.minimum(points, 0xFFFF)]])
    code = np.zeros(len(points), np.int64)
    for i in range(ORDER):
        code = code * CLASSES + classes[i:i + len(points)]
    return code


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the column ``text``: ``(gram, n)``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(CLASSES**ORDER, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(grams(text.as_py()))
                size += len(held[-1])
                if size > CHUNK_CHARS:
                    total += np.bincount(np.concatenate(held), minlength=len(total))
                    held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    return texts.select("text").mapInArrow(counted, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """The modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    ones = [r or 0 for r in counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()]
    if not all(ones):
        return [0.5, 0.75, 0.9]  # too few rare n-grams to estimate them
    y = ones[0] / (ones[0] + 2 * ones[1])
    return [min(max(i - (i + 1) * y * ones[i] / ones[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]


class Level(NamedTuple):
    """Interpolated probabilities of n-grams, and the weight each context leaves to shorter ones."""

    chances: DataFrame  # gram, p
    contexts: DataFrame  # context, rest


def build_levels(counts: DataFrame) -> list[Level]:
    """The model's levels from bigrams up to the order of ``counts``."""
    tables = [counts]
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters before them
        tables.append(materialize(tables[-1].groupBy((F.col("gram") % CLASSES**order).alias("gram"))
                                  .agg(F.count("*").alias("n")), "gram_counts"))
    ones = tables.pop()
    total = ones.agg(F.sum("n")).first()[0] or 0
    shorter = ones.select("gram", ((F.col("n") + 1) / (total + CLASSES)).alias("p"))
    levels = []
    for table in reversed(tables):
        once, twice, more = _discounts(table)
        cut = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        split = table.withColumns({"context": F.floor(F.col("gram") / CLASSES), "cut": cut})
        contexts = materialize(split.groupBy("context").agg(
            F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest")), "gram_contexts")
        suffix = shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
        size = CLASSES**(len(levels) + 1)
        chances = materialize(
            split.join(contexts, "context").join(suffix, F.col("gram") % size == F.col("suffix"))
            .select("gram", ((F.col("n") - F.col("cut")) / F.col("total") + F.col("rest") * F.col("shorter")).alias("p")),
            "gram_chances")
        levels.append(Level(chances, contexts))
        shorter = chances
    return [Level(ones.select("gram", ((F.col("n") + 1) / (total + CLASSES)).alias("p")), None), *levels]


def log_table(levels: list[Level]) -> np.ndarray:
    """The log10 probability of every possible n-gram; its size depends on ``CLASSES`` only."""
    table = None
    for order, (chances, contexts) in enumerate(levels, 1):
        seen = chances.toPandas()
        if contexts is None:  # classes never seen share what the others leave
            now = np.full(CLASSES, (1 - seen["p"].sum()) / max(CLASSES - len(seen), 1), np.float32)
        else:
            rest, known = np.ones(CLASSES**(order - 1), np.float32), contexts.select("context", "rest").toPandas()
            rest[known["context"]] = known["rest"]
            now = (rest.reshape(CLASSES, -1)[:, :, None] * table.reshape(1, -1, CLASSES)).ravel()
        now[seen["gram"]] = seen["p"]
        table = now
    return np.log10(table, out=table)


def perplexities(docs: DataFrame, table: np.ndarray, usual: float) -> DataFrame:
    """``(id, lang, perplexity)`` of rows ``(id, lang, text)``: per character, null without any.

    ``usual`` is the mean log10 probability of a character of trusted text;
    ``STEADY_CHARS`` characters of that kind are added to each text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (grams(t.as_py()) for t in batch.column(2))
            result = [_perplexity(shared.value[c], usual) if len(c) else None for c in codes]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(result, pa.float64())],
                                             names=["id", "lang", "perplexity"])

    return docs.mapInArrow(scored, "id long, lang string, perplexity double")


def _perplexity(logs: np.ndarray, usual: float) -> float:
    total = float(logs.sum(dtype=np.float64)) + usual * STEADY_CHARS
    return 10 ** (-total / (len(logs) + STEADY_CHARS))


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", quantile: float = QUANTILE,
                  max_training_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Keep the documents that read like trusted text of their language.

    ``trusted`` lists the ids of trusted documents; the model learns from the
    whole text of at most about ``max_training_texts`` of them, and one in
    ``HELD_OUT`` sets the thresholds instead.  Returns ``(id_col, lang, perplexity, threshold, kept)``
    per row of ``docs``.  A document is kept if its perplexity is at most
    ``MARGIN`` times the quantile of its language's trusted texts, or of all
    trusted texts if that language has none; a null language is a language of its own.
    Texts without characters have no perplexity and are not kept.  Without any
    trusted text every other document is kept, with a null threshold.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                       F.col(text_col).alias("text"))
    trusted = materialize(trusted.select(F.col(id_col).cast("long").alias("id")).distinct(), "trusted_ids")
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    lessons = trusted.where(~held_out)
    part = F.pmod(F.xxhash64("id", F.lit("training")), F.lit(1_000_000)) < (
        1_000_000 * max_training_texts / max(lessons.count(), 1))
    counts = materialize(count_grams(rows.join(F.broadcast(lessons.where(part)), "id", "left_semi")), "gram_counts")
    table, seen = log_table(build_levels(counts)), counts.toPandas()
    usual = float(np.average(table[seen["gram"]], weights=seen["n"])) if len(seen) else 0.0
    scores = materialize(perplexities(rows, table, usual), "perplexities")

    limit = MARGIN * F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    sure = scores.join(trusted.where(held_out), "id", "left_semi")
    overall = sure.agg(limit).first()[0]
    limits = sure.groupBy("lang").agg(limit.alias("threshold"))
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    judged = scores.join(F.broadcast(limits) if limits.count() < 10_000 else limits, "lang", "left")
    return judged.select(F.col("id").alias(id_col), "lang", "perplexity", threshold.alias("threshold"),
                         (F.col("perplexity").isNotNull()
                          & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept"))
