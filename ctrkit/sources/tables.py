"""Reading the stored tables and selecting days from day-partitioned logs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _as_day(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    s = str(d).replace("-", "")
    return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))


def scan_days(log: DataFrame, start=None, end=None) -> DataFrame:
    """Rows filed under the partition days ``start`` to ``end``, both inclusive.

    Days are dates or ``yyyyMMdd`` text; a missing end leaves that side open.
    The conditions compare the plain year, month and day columns, so Parquet
    skips the row groups, and a partitioned table the folders, of other days.
    """
    if start is not None:
        log = log.where(_beyond(_as_day(start), Column.__gt__, Column.__ge__))
    if end is not None:
        log = log.where(_beyond(_as_day(end), Column.__lt__, Column.__le__))
    return log


def _beyond(day: dt.date, past: Callable, reached: Callable) -> Column:
    """Whether (year, month, day) lies past ``day`` in one direction, or on it."""
    year, month = F.col("year"), F.col("month")
    y, m, d = f"{day:%Y-%m-%d}".split("-")
    return past(year, y) | ((year == y) & (past(month, m) | ((month == m) & reached(F.col("day"), d))))
