"""Exported packed-sample text files: gzip TSV lines in day folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_packed_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(idx_date, line) from text files under ``idx_date=<yyyyMMdd>`` folders.

    ``paths`` may be folders, globs of day folders or single files; the day
    is taken from the folder name of each file, so a glob over many days
    reads them in one scan.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.text(paths)
    day = F.regexp_extract(F.input_file_name(), r"idx_date=(\d{8})", 1)
    return df.select(F.when(day != "", day).alias("idx_date"), F.col("value").alias("line"))
