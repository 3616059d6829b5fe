"""Reports on conversion delays and on the model's input, ``(spark, base_dir)`` jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrkit.functions.cleaning import day_from_yyyymmdd
from ctrkit.operators import encoding as E
from ctrkit.operators import samples as S
from ctrkit.operators.rolling import day_number
from ctrkit.plans.encoding import SLOT_TOKENS_SQL, feature_spec, good_samples
from ctrkit.plans.sqltext import PARTITION_DAY, ymd
from ctrkit.session import materialize
from ctrkit.sources.tables import read_table

CONVERSION_DELAY_REPORT_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS n, uid, {PARTITION_DAY} AS click_day
           FROM ad_log WHERE click_type = '1'),
d AS (SELECT c.n, c.click_day, CAST(min({ymd('v.day')}) - c.click_day AS INTEGER) AS delay_days
      FROM c LEFT JOIN conversion_log v
        ON v.affpub = c.uid AND v.aff_id = '157' AND {ymd('v.day')} >= c.click_day
      GROUP BY c.n, c.click_day),
t AS (SELECT click_day, count(*) AS clicks FROM c GROUP BY 1),
g AS (SELECT click_day, delay_days, count(*) AS converted FROM d
      WHERE delay_days IS NOT NULL GROUP BY 1, 2)
SELECT g.click_day, g.delay_days, t.clicks, g.converted,
       sum(g.converted) OVER (PARTITION BY g.click_day ORDER BY g.delay_days) / t.clicks AS cum_rate
FROM g JOIN t USING (click_day)
"""


def conversion_delays(clicks: DataFrame, conversions: DataFrame, channel: str = S.MAIN_CHANNEL) -> DataFrame:
    """Per click day and delay: how many clicks first convert after so many days.

    ``clicks`` has ``uid`` and the click day ``p_day``.  Both logs are first
    reduced to one row per user and day, so the search for a user's next
    conversion orders at most one row per calendar day, however active the user.
    """
    clicked = clicks.groupBy("uid", F.col("p_day").alias("day")).agg(F.count("*").alias("clicks"))
    converted = (conversions.where((F.col("aff_id") == channel) & F.col("affpub").isNotNull())
                 .select(F.col("affpub").alias("uid"), day_from_yyyymmdd(F.col("day")).alias("day"))
                 .distinct().withColumn("converted_on", day_number(F.col("day"))))
    ahead = (Window.partitionBy("uid").orderBy(day_number(F.col("day")))
             .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    first = (clicked.unionByName(converted, allowMissingColumns=True)
             .withColumn("converted_on", F.min("converted_on").over(ahead)).where("clicks IS NOT NULL"))
    delays = first.groupBy(F.col("day").alias("click_day"),
                           (F.col("converted_on") - day_number(F.col("day"))).alias("delay_days")
                           ).agg(F.sum("clicks").alias("converted"))
    whole = Window.partitionBy("click_day")
    so_far = whole.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("delay_days").isNotNull(), F.col("converted"))
    return (delays.select("click_day", "delay_days", F.sum("converted").over(whole).alias("clicks"), "converted",
                          (F.sum(known).over(so_far) / F.sum("converted").over(whole)).alias("cum_rate"))
            .where("delay_days IS NOT NULL"))


def conversion_delay_report(spark: SparkSession, base_dir: str, channel: str = S.MAIN_CHANNEL) -> DataFrame:
    """How many days after each click day its clicks first convert.

    Shows which attribution window catches most conversions, and when a
    day's conversion labels are complete.
    """
    clicks = S.select_clicks(S.with_partition_day(read_table(spark, base_dir, "ad_log")))
    return conversion_delays(clicks, read_table(spark, base_dir, "conversion_log"), channel)


SLOT_DRIFT_REPORT_SQL = SLOT_TOKENS_SQL + """
, n AS (SELECT idx_date, slot, name, token, count(*) AS n, count(*) FILTER (value = '') AS missing
        FROM slot_tokens GROUP BY ALL),
days AS (SELECT idx_date, count(*) AS cnt, lag(idx_date) OVER (ORDER BY idx_date) AS previous
         FROM good GROUP BY 1),
share AS (SELECT n.*, n.n / days.cnt AS share FROM n JOIN days USING (idx_date)),
both_days AS (
  SELECT idx_date, slot, token, share FROM share
  UNION ALL SELECT d.idx_date, s.slot, s.token, -s.share FROM share s JOIN days d ON d.previous = s.idx_date),
moved AS (SELECT idx_date, slot, sum(abs(change)) / 2 AS shift
          FROM (SELECT idx_date, slot, token, sum(share) AS change FROM both_days GROUP BY ALL) GROUP BY ALL),
facts AS (SELECT idx_date, slot, name, sum(missing)::BIGINT AS missing, count(*) AS distinct_tokens,
                 coalesce(sum(n) FILTER (token IN (SELECT token FROM embedding_state)), 0)::BIGINT AS known
          FROM n GROUP BY ALL)
SELECT f.idx_date, f.slot, f.name, d.cnt, f.missing, f.distinct_tokens, f.known,
       CASE WHEN d.previous IS NOT NULL THEN m.shift END AS shift
FROM facts f JOIN days d USING (idx_date) JOIN moved m USING (idx_date, slot)
"""


def slot_drift(good: DataFrame, spec: E.FeatureSpec, table: DataFrame) -> DataFrame:
    """Missing values, known tokens and day-to-day shift of each model slot.

    Lines are counted once into one row per (day, slot, token).  The shift is
    the distance between the shares of today's and the previous day's tokens:
    the previous day's rows are moved to the next day with a negative share,
    and one aggregation adds up what is left of each token.
    """
    slots = F.arrays_zip(spec.slot_numbers().alias("slot"), spec.slot_meta()["name"].alias("name"),
                         E.slot_values(spec).alias("value"), E.slot_tokens(spec).alias("token"))
    counts = materialize(good.select("idx_date", F.inline(slots)).groupBy("idx_date", "slot", "name", "token")
                         .agg(F.count("*").alias("n"), F.count_if(F.col("value") == "").alias("missing")), "slot_tokens")
    first_slot = spec.slots[0].slot
    sizes = dict(counts.where(F.col("slot") == first_slot).groupBy("idx_date").agg(F.sum("n")).collect())
    order = sorted(sizes)  # one entry per calendar day
    days = good.sparkSession.createDataFrame(
        [(day, sizes[day], before, after) for day, before, after in zip(order, [None, *order], [*order[1:], None])],
        "idx_date string, cnt bigint, previous string, next string")
    shares = counts.join(F.broadcast(days), "idx_date").withColumn("share", F.col("n") / F.col("cnt"))
    shift = (shares.select("idx_date", "slot", "token", "share")
             .union(shares.where("next IS NOT NULL").select("next", "slot", "token", -F.col("share")))
             .groupBy("idx_date", "slot", "token").agg(F.abs(F.sum("share")).alias("change"))
             .groupBy("idx_date", "slot").agg((F.sum("change") / 2).alias("shift")))
    known = table.select("token", F.lit(True).alias("known")).distinct()
    facts = (shares.join(known, "token", "left").groupBy("idx_date", "slot", "name", "cnt", "previous")
             .agg(F.sum("missing").alias("missing"), F.count("*").alias("distinct_tokens"),
                  F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known")))
    return facts.join(shift, ["idx_date", "slot"]).select(
        "idx_date", "slot", "name", "cnt", "missing", "distinct_tokens", "known",
        F.when(F.col("previous").isNotNull(), F.col("shift")).alias("shift"))


def slot_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily check of the model's input: what is missing, unknown or moving, per slot."""
    spec = feature_spec(spark, base_dir)
    return slot_drift(good_samples(spark, base_dir, spec), spec, read_table(spark, base_dir, "embedding_state"))
