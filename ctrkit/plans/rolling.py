"""Rolling feature jobs over ad_log, each taking ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrkit.operators import rolling as R
from ctrkit.operators import samples as S
from ctrkit.plans.sqltext import PARTITION_DAY, parse_float as sql_float
from ctrkit.sources.tables import read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.with_partition_day(read_table(spark, base_dir, "ad_log"))


_ROWS = f"""
r AS (SELECT {PARTITION_DAY} AS day, CAST(show_type = '1' AS INTEGER) AS imp,
             CAST(click_type = '1' AS INTEGER) AS clk,
             coalesce(nullif(deviceid, ''), '_') AS u, coalesce(nullif(adid, ''), '_') AS i,
             * EXCLUDE (day) FROM ad_log)"""


def _windowed(agg: str, names: list[str]) -> str:
    parts = []
    for n in R.WINDOWS:
        for name in names:
            parts.append(agg.format(n=n, name=name))
    return ",\n  ".join(parts)


ROLLING_COUNTS_SQL = f"""
WITH {_ROWS},
e AS (SELECT day, 'user' AS entity_type, u AS entity, imp, clk FROM r
      UNION ALL SELECT day, 'item', i, imp, clk FROM r),
d AS (SELECT day, entity_type, entity, sum(imp) AS imp, sum(clk) AS clk FROM e GROUP BY ALL)
SELECT p.day, p.entity_type, p.entity,
  {_windowed("CAST(coalesce(sum(h.{name}) FILTER (WHERE h.day >= p.day - {n}), 0) AS BIGINT) AS {name}_cnt_{n}d", ["imp", "clk"])}
FROM (SELECT DISTINCT day, entity_type, entity FROM d) p
LEFT JOIN d h ON h.entity_type = p.entity_type AND h.entity = p.entity
  AND h.day < p.day AND h.day >= p.day - {max(R.WINDOWS)}
GROUP BY p.day, p.entity_type, p.entity
"""


def rolling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior 1, 7 and 15 day impressions and clicks of each user and item."""
    return R.rolling_counts(_log(spark, base_dir))


ROLLING_DISTINCT_SQL = f"""
WITH {_ROWS},
e AS (SELECT day, 'user' AS entity_type, u AS entity, i AS other, imp, clk FROM r
      UNION ALL SELECT day, 'item', i, u, imp, clk FROM r),
p AS (SELECT DISTINCT day, entity_type, entity FROM e)
SELECT p.day, p.entity_type, p.entity,
  {_windowed("count(DISTINCT h.other) FILTER (WHERE h.day >= p.day - {n} AND h.{name} = 1) AS {name}_dcnt_{n}d", ["imp", "clk"])}
FROM p LEFT JOIN e h ON h.entity_type = p.entity_type AND h.entity = p.entity
  AND h.day < p.day AND h.day >= p.day - {max(R.WINDOWS)}
GROUP BY p.day, p.entity_type, p.entity
"""


def rolling_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior distinct items per user and users per item, shown and clicked."""
    return R.rolling_distinct(_log(spark, base_dir))


def _cross_union() -> str:
    parts = [f"SELECT day, 'user' AS entity_type, u AS entity, '{d}' AS dim, "
             f"coalesce(nullif({d}, ''), '_') AS value, imp, clk FROM r" for d in R.USER_CROSS_DIMS]
    parts += [f"SELECT day, 'item', i, '{d}', coalesce(nullif({d}, ''), '_'), imp, clk FROM r"
              for d in R.ITEM_CROSS_DIMS]
    return "\n      UNION ALL ".join(parts)


_CROSS = f"""
WITH {_ROWS},
e AS ({_cross_union()}),
d AS (SELECT day, entity_type, entity, dim, value, sum(imp) AS imp, sum(clk) AS clk
      FROM e GROUP BY ALL),
c AS (SELECT p.day, p.entity_type, p.entity, p.dim, p.value,
  {_windowed("CAST(coalesce(sum(h.{name}) FILTER (WHERE h.day >= p.day - {n}), 0) AS BIGINT) AS {name}_cnt_{n}d", ["imp", "clk"])}
FROM (SELECT DISTINCT day, entity_type, entity, dim, value FROM d) p
LEFT JOIN d h ON h.entity_type = p.entity_type AND h.entity = p.entity AND h.dim = p.dim
  AND h.value = p.value AND h.day < p.day AND h.day >= p.day - {max(R.WINDOWS)}
GROUP BY p.day, p.entity_type, p.entity, p.dim, p.value)"""

ROLLING_CROSS_COUNTS_SQL = _CROSS + "\nSELECT * FROM c"

ROLLING_CROSS_CTR_SQL = _CROSS + "\nSELECT day, entity_type, entity, dim, value, " + ", ".join(
    f"CASE WHEN imp_cnt_{n}d = 0 THEN 0.0 ELSE clk_cnt_{n}d / imp_cnt_{n}d END "
    f"AS clk_div_imp_cnt_{n}d" for n in R.WINDOWS) + " FROM c"


def rolling_cross_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior impressions and clicks per entity and context value of the day."""
    return R.rolling_cross_counts(_log(spark, base_dir))


def rolling_cross_ctr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior click-through ratio per entity and context value of the day."""
    return R.rolling_cross_ctr(R.rolling_cross_counts(_log(spark, base_dir)))


def _stat(n: int, agg: str, col: str) -> str:
    return (f"CASE WHEN count(h.v) FILTER (WHERE h.day >= p.day - {n}) = 0 THEN 0.0 "
            f"ELSE {agg}(h.v) FILTER (WHERE h.day >= p.day - {n}) END AS {col}_bid_floor_{n}d")


ROLLING_STATS_SQL = f"""
WITH {_ROWS},
v AS (SELECT day, i AS adid, CASE WHEN show_type = '1' AND
        isfinite({sql_float('bid_floor', typ='DOUBLE')})
        THEN {sql_float('bid_floor', typ='DOUBLE')} END AS v FROM r)
SELECT p.day, p.adid,
  {", ".join(f"{_stat(n, 'sum', 'sum')}, {_stat(n, 'max', 'max')}, {_stat(n, 'min', 'min')}, {_stat(n, 'avg', 'avg')}" for n in R.WINDOWS)}
FROM (SELECT DISTINCT day, adid FROM v) p
LEFT JOIN v h ON h.adid = p.adid AND h.day < p.day AND h.day >= p.day - {max(R.WINDOWS)}
GROUP BY p.day, p.adid
"""


def rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior sum, max, min and mean of each item's impression bid floors."""
    return R.rolling_stats(_log(spark, base_dir))
