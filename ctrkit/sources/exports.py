"""Sinks for exported samples, predictions and embeddings.

Every writer overwrites only the partitions it writes (dynamic partition
overwrite).  Text exports are gzip shards, one folder per day; after the
data commits, a small manifest table records each finished day and its line
count, which is the completion marker readers wait for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, part_col: str) -> None:
    """Parquet partitioned by ``part_col``, replacing only those partitions."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(path))


def read_partitions(spark: SparkSession, path: str, part_col: str) -> DataFrame:
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn(part_col, F.col(part_col).cast("string"))


def write_text_days(lines: DataFrame, root: str, day_col: str,
                    shards_per_day: int | None = None) -> None:
    """Gzip text shards under ``<root>/<day_col>=<day>/`` plus a manifest.

    ``lines`` has ``day_col`` and ``line``.  Gzip files cannot be split on
    read, so big days should be written as many shards.
    """
    out = lines.select("line", day_col)
    if shards_per_day:
        out = out.repartition(shards_per_day, day_col, F.xxhash64("line"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy(day_col).text(f"{root}/data"))
    written = (read_text_days(lines.sparkSession, root, day_col)
               .groupBy(day_col).agg(F.count(F.lit(1)).alias("lines")))
    written.write.mode("overwrite").parquet(f"{root}/manifest")


def read_text_days(spark: SparkSession, root: str, day_col: str) -> DataFrame:
    df = spark.read.option("basePath", f"{root}/data").text(f"{root}/data")
    return df.select(F.col(day_col).cast("string").alias(day_col),
                     F.col("value").alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Plain text lines into a fresh folder."""
    lines.select("line").write.mode("overwrite").text(path)


def quarantine_and_report(classified: DataFrame, root: str) -> None:
    """Rejected lines with their reason, and good/rejected counts per day."""
    bad = classified.where(F.col("status") == "rejected")
    bad.select("idx_date", "reason", "line").write.mode("overwrite").parquet(
        f"{root}/quarantine")
    (classified.groupBy("idx_date").agg(
        F.sum(F.when(F.col("status") == "good", 1).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("status") == "rejected", 1).otherwise(0)).alias("rejected"))
     .write.mode("overwrite").parquet(f"{root}/report"))


def write_embeddings(table: DataFrame, root: str) -> None:
    """Three exports: vectors alone, ids with vectors, ids with tokens."""
    vec = F.array_join(F.transform("emb", lambda x: x.cast("string")), ",")
    table.select(vec.alias("line")).write.mode("overwrite").text(f"{root}/vectors")
    table.select(F.concat_ws("\t", F.col("id").cast("string"), vec).alias("line")) \
        .write.mode("overwrite").text(f"{root}/ids")
    table.select("id", "feature", "value", "slot", "emb").write.mode("overwrite").parquet(
        f"{root}/tokens")
