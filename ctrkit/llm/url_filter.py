"""URL filter: listed rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize

ALLOW, BLOCK = "allow", "block"
# The trees are fitted on about this many labelled urls at most, chosen by hash.
MAX_TRAINING_ROWS = 100_000
TREES, DEPTH = 20, 3
FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio",
            "entropy", "parameters", "hyphens", "suffix_blocked"]


class Rule(NamedTuple):
    """A verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a url; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(whole, pattern, 1)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(whole, pattern, 2))


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct or null."""
    ordered = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in reversed(ordered):
        fits = ((F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path))
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of a short text."""
    size = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")),
                         lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def _count(text: str | Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _with_parts(urls: DataFrame) -> DataFrame:
    host, path = split_url(F.col("url"))
    return urls.withColumns({"host": host, "path": path})


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the columns of ``FEATURES``, but for ``suffix_blocked``, to ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    return urls.select(
        "*", F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        _count("host", r"\.").alias("host_depth"), _count("path", "/[^/]").alias("path_depth"),
        (_count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        _entropy(url).alias("entropy"), _count(url, "[?&][^?&#]*=").alias("parameters"),
        _count("host", "-").alias("hyphens"), F.substring_index("host", ".", -1).alias("suffix"))


def judge_urls(urls: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Allow or block every url.

    A url that a rule fits gets the verdict of the longest such rule.  The
    others are judged by gradient-boosted trees on lexical features, trained
    on ``labelled``, rows ``(url, verdict)``; by default those are the urls
    that the rules decide.  ``suffix_blocked`` is the share of blocked urls
    among all labelled ones with the same last host label.  If the labels know
    one verdict only, it holds for all; without labels everything is allowed.

    Returns ``(id_col, host, path, rule, verdict)`` per row of ``urls``; a
    null url has empty host and path.  Other columns are not read.
    """
    ruled = _with_parts(urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))).withColumn(
        "match", matching_rule(rules)).select("id", "url", "host", "path", "match.rule", "match.verdict")
    known = (ruled.where("rule is not null") if labelled is None else _with_parts(labelled)).select(
        "url", "host", "path", (F.col("verdict") == BLOCK).cast("double").alias("label"))

    rated = lexical_features(known)
    suffixes = materialize(
        rated.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")), "url_suffixes")
    n, blocked = suffixes.agg(F.sum("n"), F.sum("blocked")).first()
    result = ["id", "host", "path", "rule", "verdict"]
    names = [id_col, *result[1:]]
    if not n or blocked in (0, n):
        only = BLOCK if n and blocked == n else ALLOW
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit(only))).select(*result).toDF(*names)

    share = suffixes.select("suffix", ((F.col("blocked") + blocked / n) / (F.col("n") + 1)).alias("suffix_blocked"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def vectorised(df: DataFrame) -> DataFrame:
        return vectors.transform(df.join(share, "suffix", "left").fillna(blocked / n, ["suffix_blocked"]))

    part = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < 1_000_000 * max_training_rows / n
    sample = materialize(rated.where(part), "url_training")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vectorised(sample).select("features", "label"))
    judged = model.transform(vectorised(lexical_features(ruled)))
    learned = F.when(F.col("prediction") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("verdict", learned)).select(*result).toDF(*names)
