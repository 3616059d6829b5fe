"""How far the sources of a language differ in their words, and by which words.

Each language keeps its common terms.  A share, a smoothed frequency in parts
of a thousand million, is computed for every kept term in every source and in
the whole language, in whole numbers only.  ``divergence`` compares two shares.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.session import materialize

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
UNIT = 10**9
# Upper-case letters become lower-case; all ASCII but letters separates terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Distinct terms that a task counts before it passes them on.
HELD_TERMS = 1_000_000
# Bounds of one task that compares sources: counted terms, sources on each side, table cells at a time.
SHARD_ROWS, BLOCK_SOURCES, CELLS = 500_000, 200, 2_000_000
# Rows that a task gathers before it drops dominated terms.
HELD_ROWS = 200_000


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; the empty term stands for the group itself."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in uses.items():
            known = docs[lang, source]
            terms = [b"", *found]
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(terms), "source": [source] * len(terms),
                "term": pa.array(terms).cast(pa.string()), "n": [0, *found.values()],
                "docs": [0, *map(known.__getitem__, found)]})
        uses.clear()
        docs.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text")), strict=True):
            terms = text.translate(FOLD).split()
            group, before = uses[lang, source], len(uses[lang, source])
            group.update(terms)
            docs[lang, source].update(set(terms))
            held += len(group) - before
            if held > HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``term`` in each (lang, source), and the ``docs`` it occurs in.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower
    case.  Null text, lang and source count as ''.  Every group also has a row
    for the empty term.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    found = docs.select(*text).withColumn("text", F.col("text").cast("binary")).mapInArrow(
        _counts, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """One more than the smoothed frequency, in decimal arithmetic that can't overflow."""
    return F.expr(f"1 + ({UNIT}BD * ({count} + 2)) div ({total} + 2 * {terms})")


def divergence(p, q):
    """How far two shares lie apart; for whole-number columns and arrays alike."""
    return (p - q) * (p - q) // (p + q)


def skyband(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """The terms of each group that fewer than ``k`` others dominate.

    One term dominates another if it is no less frequent in the group, no more
    frequent in the language, and earlier in the order of UTF-8.
    """
    kept = []
    for _, group in counts.groupby(["lang", "source"], sort=False):
        group = group.sort_values(["n", "lang_n", "term"], ascending=[False, True, True])
        lang_n = group["lang_n"].to_numpy()
        term = np.argsort(np.argsort(group["term"].to_numpy(object), kind="stable"), kind="stable")
        band = np.empty(len(group), np.int64)
        size = 0
        for i in range(len(group)):
            held = band[:size]
            if np.count_nonzero((lang_n[held] <= lang_n[i]) & (term[held] < term[i])) < k:
                band[size], size = i, size + 1
        kept.append(group.iloc[band[:size]])
    return pd.concat(kept) if kept else counts


def _bands(frames: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The skybands of a stream of rows; dominated terms are dropped as it passes."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) > HELD_ROWS:
            held = [skyband(pd.concat(held), k)]
            if len(held[0]) > HELD_ROWS // 2:  # many groups, or few dominated terms: let the next step rank them
                yield held.pop()
    if held:
        yield skyband(pd.concat(held), k)


def telling_terms(shares: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms of each group that are most over-represented there against the language.

    The value of a term grows with its count in the group and falls with that
    in the language, so a term that ``k`` others dominate can't be among the
    first ``k``.  Partitions keep their skybands, which are merged by group,
    and only what remains is ranked.
    """
    over = shares.where("n > 0 and p > q").select("lang", "source", "term", "n", "lang_n", "value")

    def bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _bands(frames, k)

    merged = over.mapInPandas(bands, over.schema).repartition("lang", "source").mapInPandas(bands, over.schema)
    return _ranked(merged.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
                   ).where(F.col("rank") <= k)


def _ranked(values: DataFrame) -> DataFrame:
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(best))


def _compare(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed divergence of every two sources of two blocks, over some terms of their language."""
    empty = pd.DataFrame({"lang": [], "one": [], "other": [], "value": []})
    if not len(sources):
        return empty
    sources = sources.sort_values("place")
    lang, a, b = sources[["lang", "a", "b"]].iloc[0]
    number, absent = sources["place"].to_numpy(), sources["absent"].to_numpy()
    left, right = (np.flatnonzero(sources["own"].to_numpy() == block) for block in (a, b))
    total = np.zeros((len(left), len(right)), np.int64)
    codes, names = pd.factorize(terms["term"])
    order = np.argsort(codes, kind="stable")
    codes, column = codes[order], np.searchsorted(number, terms["number"].to_numpy()[order])
    p = terms["p"].to_numpy()[order]
    step = max(1, CELLS // len(number))
    for start in range(0, len(names), step):
        low, high = np.searchsorted(codes, [start, start + step])
        table = np.repeat(absent[:, None], min(step, len(names) - start), axis=1)
        table[column[low:high], codes[low:high] - start] = p[low:high]
        for i, row in enumerate(left):
            total[i] += divergence(table[row], table[right]).sum(axis=1)
    one, other = np.repeat(number[left], len(right)), np.tile(number[right], len(left))
    pairs = pd.DataFrame({"lang": lang, "one": one, "other": other, "value": total.ravel()})
    return pairs[pairs["one"] < pairs["other"]]


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each source from each other source of its language, summed over all kept terms.

    Terms are dealt over tasks by hash, and sources by blocks, so that a task
    holds a bounded number of both.
    """
    by_source = Window.partitionBy("lang").orderBy("source")
    numbered = materialize(groups.withColumn("number", F.row_number().over(by_source) - 1)
                           .withColumn("block", F.floor(F.col("number") / BLOCK_SOURCES)), "numbered_sources")
    blocks = numbered.groupBy("lang").agg(F.max("block").alias("last_block"))
    shards = shares.count() // SHARD_ROWS + 1

    def paired(rows: DataFrame) -> DataFrame:
        """Each row once for every block that its own is compared with."""
        return (rows.join(blocks, "lang").withColumn("with", F.explode(F.expr("sequence(0L, last_block)")))
                .withColumns({"a": F.least("block", "with"), "b": F.greatest("block", "with")}))

    terms = paired(shares.join(numbered.select("lang", "source", "number", "block"), ["lang", "source"])).select(
        "lang", "a", "b", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "number", "term", "p")
    sources = paired(numbered).select(
        "lang", "a", "b", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
        F.col("number").alias("place"), F.col("block").alias("own"), "absent")
    keys = ["lang", "a", "b", "shard"]
    pairs = (terms.groupBy(*keys).cogroup(sources.groupBy(*keys))
             .applyInPandas(_compare, "lang string, one int, other int, value long")
             .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    both = materialize(pairs.select("lang", F.inline(F.array(
        F.struct("one", "other", "value"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"), "value")))),
        "source_pairs")
    name = numbered.select("lang", "source", "number")
    return _ranked(both.join(name.withColumnRenamed("number", "one"), ["lang", "one"])
                   .join(name.select("lang", F.col("source").alias("item"), F.col("number").alias("other")), ["lang", "other"])
                   .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Reads ``text``, ``lang`` and ``source``; nulls count as ''.  A language
    keeps the terms that occur in ``least_documents`` of its documents.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` has a row for each other source of the language, part
    ``term`` the ``top`` terms more frequent in the source than in its
    language.  Ranks go by falling value, then by ``item``.
    """
    counts = materialize(term_counts(docs), "term_counts")
    kept = (counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_documents).drop("docs"))
    found = materialize(counts.drop("docs").join(kept, ["lang", "term"]), "kept_terms")
    langs = found.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sizes = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("absent", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(1)), "source_sizes")
    shares = materialize(
        found.join(groups.drop("absent"), ["lang", "source"])
        .withColumns({"p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")})
        .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
        .select("lang", "source", "term", "n", "lang_n", "p", "q", "value"), "term_shares")
    return source_distances(shares, groups).unionByName(telling_terms(shares, top))
