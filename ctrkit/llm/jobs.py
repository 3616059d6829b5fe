"""Named jobs over the web-text tables; each takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.llm import cleaning, decontamination, divergence, packing, perplexity, scoring, sharding, simhash, token_store, toxicity, url_filter, warc
from ctrkit.llm.url_filter import ALLOW, BLOCK, Rule
from ctrkit.session import run_folder
from ctrkit.sources.tables import read_table

TOXIC_SCORE = 0.7
SEQUENCE_CHARS = 16_384
SHARD_BYTES = 32 * 2**20
END_OF_TEXT = 2
URL_RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"),
                                   shingle_words=4, max_bits=4)


def line_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-first quality verdict of every document, with the counts behind it."""
    return cleaning.clean_documents(read_table(spark, base_dir, "documents")).drop("clean_text")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and describe its records."""
    path = run_folder(spark, "web_archive")
    warc.write_archive(read_table(spark, base_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return warc.describe_records(warc.read_archive(spark, path))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign every document to a training shard of bounded size."""
    return sharding.assign_shards(read_table(spark, base_dir, "documents"), SHARD_BYTES)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's url, by rule or else by learned lexical features."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences without two pieces of one source or text."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), SEQUENCE_CHARS)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages that occur in the documents, exactly or with a few edits."""
    return decontamination.benchmark_passages(read_table(spark, base_dir, "documents"),
                                              read_table(spark, base_dir, "benchmark"))


def trusted_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that reviewers labelled as good text."""
    return read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id")


def perplexity_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and the verdict on it."""
    return perplexity.judge_quality(read_table(spark, base_dir, "documents"), trusted_ids(spark, base_dir))


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """The part, from 0, that a document falls into when ids are split by checksum."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; a third of the labels is held out."""
    scores = toxicity.score_toxicity(read_table(spark, base_dir, "documents"),
                                     read_table(spark, base_dir, "labels"), held_out=fold(3) == 1)
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them.

    The subword vocabulary is ``byte_bpe_50k.tiktoken`` in ``tokenizer_dir``,
    by default the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return scoring.score_texts(read_table(spark, base_dir, "documents"), held_out=fold(10) == 0,
                               ranks_path=f"file://{folder}/byte_bpe_50k.tiktoken")


def token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back, and give each document's place and checksum.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    folder, path = tokenizer_dir or os.environ["TOKENIZER_DIR"], run_folder(spark, "token_ids")
    token_store.write_tokens(read_table(spark, base_dir, "documents"), path, f"{folder}/byte_bpe_50k.json", END_OF_TEXT)
    return token_store.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that mark each source."""
    return divergence.audit_sources(read_table(spark, base_dir, "documents"))
