"""Bucketing by boundary lists.

A bucket is the number of boundaries at or below the value, so values below
the first boundary land in bucket 0 and the first boundary opens bucket 1.
NaN is bucket 0 (Spark orders NaN above everything, so it is guarded).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Count boundaries of the stored user profile (decayed counts).
PROFILE_COUNT_BOUNDS = (0, 1, 2, 3, 5, 10, 15, 20, 25, 40, 80, 150)
# Click-rate boundaries of the stored user profile: i * (1/14) for i = 0..14,
# rounded to 9 places (the products differ from i/14 in the last bits).
PROFILE_CTR_BOUNDS = tuple(round(i * (1 / 14), 9) for i in range(15))
# Serving boundaries for rolling count features.
FEATURE_COUNT_BOUNDS = (0, 1, 2, 3, 4, 5, 6, 8)
# Boundary lists longer than this are searched with a comparison tree.
TREE_MIN_BOUNDS = 16


def _count_tree(v: Column, bounds: list[float], dtype: str, lo: int, hi: int) -> Column:
    """Number of sorted ``bounds`` <= v, known to lie in [lo, hi]."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(v >= F.lit(bounds[mid - 1]).cast(dtype),
                  _count_tree(v, bounds, dtype, mid, hi)).otherwise(
        _count_tree(v, bounds, dtype, lo, mid - 1))


def bucket_index(value: Column, bounds: Sequence[float],
                 dtype: str = "double") -> Column:
    """Number of ``bounds`` that are <= ``value`` (NULL or NaN -> 0).

    ``dtype`` selects the comparison type; serving buckets compare in
    float32, profile buckets in double.  Long sorted boundary lists are
    searched with a balanced tree of comparisons (about log2(n) per value);
    short lists are filtered directly, which keeps the expression small.
    """
    v = value.cast(dtype)
    bounds = [float(b) for b in bounds]
    if len(bounds) > TREE_MIN_BOUNDS and bounds == sorted(bounds):
        n = _count_tree(v, bounds, dtype, 0, len(bounds))
    else:
        arr = F.array(*[F.lit(b).cast(dtype) for b in bounds])
        n = F.size(F.filter(arr, lambda b: v >= b))
    return F.when(v.isNull() | F.isnan(v), F.lit(0)).otherwise(n)


def bucket_text(value: Column, bounds: Sequence[float],
                dtype: str = "double") -> Column:
    """``bucket_index`` written as text, the form the model consumes."""
    return bucket_index(value, bounds, dtype).cast("string")


def discretize(df: DataFrame, cols: Sequence[str],
               bounds: Sequence[float] = PROFILE_COUNT_BOUNDS,
               suffix: str = "_bucket", dtype: str = "double") -> DataFrame:
    """Add ``<col><suffix>`` text buckets for each column in ``cols``."""
    return df.withColumns({
        f"{c}{suffix}": bucket_text(F.col(c), bounds, dtype) for c in cols
    })


def bounds_from_table(bucket_bounds: DataFrame, rule: str) -> list[float]:
    """Read one rule's ordered boundaries from a ``bucket_bounds`` table.

    Boundary lists are configuration: a few hundred values at most, so they
    are read to the driver once and inlined into expressions.
    """
    rows = (bucket_bounds.where(F.col("rule") == rule)
            .dropDuplicates(["rule", "idx"])
            .orderBy("idx").select("bound").collect())
    return [float(r[0]) for r in rows]
