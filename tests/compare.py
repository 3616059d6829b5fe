"""Result comparison helpers: DuckDB reference rows and multiset equality."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np

TABLES = ("ad_log", "labelled_log", "conversion_log", "profile_snapshot",
          "packed_samples", "feature_spec", "bucket_bounds", "embedding_state",
          "done_days")


def duck_rows(base_dir: str, sql: str):
    """Run ``sql`` in DuckDB with the stored tables as views; rows + names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return cur.fetchall(), names


def norm(v, digits: int = 6):
    """A hashable, precision-tolerant form of a value for comparison."""
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return float(f"{f:.{digits}g}")
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False), digits)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_enough(extra, missing) -> bool:
    """Rows left over after exact matching differ only by float noise."""
    if len(extra) != len(missing):
        return False
    def key(r):
        return repr(_coarse(r))
    return all(_close(a, b) for a, b in zip(sorted(extra, key=key),
                                            sorted(missing, key=key)))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got, want, digits: int = 6):
    """Compare two row lists as multisets after normalisation."""
    g = Counter(tuple(norm(x, digits) for x in r) for r in got)
    w = Counter(tuple(norm(x, digits) for x in r) for r in want)
    if g != w and _close_enough(list((g - w).elements()), list((w - g).elements())):
        return
    if g != w:
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(g.values())} got vs {sum(w.values())} expected;\n"
            f"unexpected: {extra}\nmissing: {missing}")


def check_against_sql(df, base_dir: str, sql: str, digits: int = 6):
    want, names = duck_rows(base_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    assert_same_rows(spark_rows(df), want, digits)
