"""From raw documents to packed training sequences, one operator per stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, base_dir)``
and returns a table; all but the last return documents with their columns.
``run`` writes every stage's result to the shared checkpoint folder and reads
it back, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.llm import cleaning, decontamination, jobs, packing, perplexity, simhash
from ctrkit.session import materialize
from ctrkit.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not listed; rows without an id stay.

    The list grows with the documents, so it is never gathered for a broadcast.
    """
    ids = materialize(rejected.select("doc_id").distinct(), "rejected_ids")
    return docs.join(ids.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that are not content; drop documents that are short, repetitive or mostly such lines."""
    judged = cleaning.clean_documents(docs.select(F.struct("*").alias("row"), "text"), id_col="row")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.where("kept").select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_fluent_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that do not read like trusted text of their language."""
    judged = perplexity.judge_quality(docs, jobs.trusted_ids(spark, base_dir))
    return _without(docs, judged.where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return _without(docs, decontamination.benchmark_passages(docs, read_table(spark, base_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place all documents in fixed-size training sequences."""
    return packing.pack_documents(docs, jobs.SEQUENCE_CHARS)


STAGES = [
    ("quality rules", clean_lines),
    ("quality classifier", keep_fluent_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), f"stage_{name.replace(' ', '_')}")
    return docs
