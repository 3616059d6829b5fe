"""Labelled sample sets built from the serving logs.

Three daily sample sets exist:

* CTR samples: shown impressions labelled by whether they were clicked.
* CVR samples: clicks labelled by a conversion of the same user on the main
  channel within seven days of the click.
* Profile samples: valid labelled traffic enriched with the device's stored
  profile of two days earlier.

Each is one lazy plan over any range of days.  A day is emitted only if it
has enough rows (a volume gate); the gate is a per-day count joined back as
a broadcast semi-join, since its size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.functions.cleaning import (coerce_float, day_from_yyyymmdd,
                                       fill_strings, label_from_text,
                                       partition_day)

# Main conversion channel and attribution window of the CVR samples.
MAIN_CHANNEL = "157"
ATTRIBUTION_DAYS = 7
# Minimum rows for a day to be emitted (strictly more are needed).
CTR_MIN_ROWS = 10_000
CVR_MIN_ROWS = 1_000


def with_partition_day(log: DataFrame, name: str = "p_day") -> DataFrame:
    """Add the partition day (a date) built from year, month and day."""
    return log.withColumn(name, partition_day())


def label_impressions(log: DataFrame) -> DataFrame:
    """Shown rows (``show_type`` exactly '1') with ``label`` = click flag."""
    return (log.where(F.col("show_type") == "1")
            .withColumn("label", label_from_text(F.col("click_type"))))


def select_clicks(log: DataFrame) -> DataFrame:
    """Clicked rows (``click_type`` exactly '1'), shown or not."""
    return log.where(F.col("click_type") == "1")


def filter_valid_traffic(log: DataFrame, label_col: str = "isclick") -> DataFrame:
    """Rows with a clean 0/1 label, dropping traffic type '2' (NULL kept).

    ``label`` is the click label renamed.
    """
    return (log.where(F.col(label_col).isin(0, 1)
                      & ~F.col("btype").eqNullSafe("2"))
            .withColumn("label", F.col(label_col)))


def coerce_prices(df: DataFrame, cols=("bid_floor", "modelprice"),
                  default: float = -1.0) -> DataFrame:
    """Price text columns to float32, ``default`` for missing or unreadable."""
    return df.withColumns({c: coerce_float(F.col(c), default) for c in cols})


def day_counts(df: DataFrame, day_col: str) -> DataFrame:
    """Rows per day (repeats counted)."""
    return df.groupBy(day_col).agg(F.count(F.lit(1)).alias("n_rows"))


def gate_by_volume(df: DataFrame, day_col: str, min_rows: int) -> DataFrame:
    """Days whose rows number strictly more than ``min_rows``."""
    return day_counts(df, day_col).where(F.col("n_rows") > F.lit(min_rows))


def apply_gate(df: DataFrame, day_col: str, min_rows: int) -> DataFrame:
    """Keep the rows of days passing the volume gate.

    The gate table holds one row per day, so broadcasting it is safe at any
    data volume; the big side is never shuffled for the gate.
    """
    passing = gate_by_volume(df, day_col, min_rows).select(day_col)
    return df.join(F.broadcast(passing), on=day_col, how="left_semi")


def label_stats(df: DataFrame, by=("p_day",), label: str = "label") -> DataFrame:
    """Row count and mean label per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.avg(label).alias("mean_label"))


def _conversion_days(conversions: DataFrame, channel: str) -> DataFrame:
    """Conversion rows of one channel as (user, filing day, count)."""
    return (conversions
            .where((F.col("aff_id") == channel) & F.col("affpub").isNotNull())
            .select(F.col("affpub").alias("c_user"),
                    day_from_yyyymmdd(F.col("day")).alias("conv_day"))
            .where(F.col("conv_day").isNotNull())
            .groupBy("c_user", "conv_day").agg(F.count(F.lit(1)).alias("n_conv")))


def attribute_conversions(clicks: DataFrame, conversions: DataFrame,
                          user_col: str = "uid", day_col: str = "p_day",
                          channel: str = MAIN_CHANNEL,
                          days: int = ATTRIBUTION_DAYS,
                          dedupe: bool = False) -> DataFrame:
    """Label clicks by conversions of the same user within ``days`` days.

    A conversion filed on day c can only match clicks of days c-days+1..c,
    so each (user, filing day) is expanded to those click days and joined
    on (user, click day): an equi-join whose output is exactly the matches,
    with no pairs generated inside a user.  Without ``dedupe`` every
    matching conversion row repeats the click (``matched_day`` its filing
    day); with ``dedupe`` each click gives one row with the earliest match.
    Clicks without a user never match and skip the shuffle.
    """
    conv = _conversion_days(conversions, channel)
    conv = (conv.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .withColumn("click_day", F.date_sub("conv_day", F.col("k")))
            .drop("k"))
    keyed = clicks.where(F.col(user_col).isNotNull())
    no_user = clicks.where(F.col(user_col).isNull())
    cond = [keyed[user_col] == F.col("c_user"), keyed[day_col] == F.col("click_day")]
    if dedupe:
        first = conv.groupBy("c_user", "click_day").agg(
            F.min("conv_day").alias("matched_day"))
        joined = (keyed.join(first, on=cond, how="left")
                  .drop("c_user", "click_day"))
    else:
        matches = conv.select("c_user", "click_day", "conv_day", "n_conv")
        joined = (keyed.join(matches, on=cond, how="left")
                  .withColumn("matched_day", F.explode_outer(
                      F.array_repeat(F.col("conv_day"), F.col("n_conv").cast("int"))))
                  .drop("c_user", "click_day", "conv_day", "n_conv"))
    no_user = no_user.withColumn("matched_day", F.lit(None).cast("date"))
    out = joined.unionByName(no_user)
    return out.withColumn(
        "label", F.when(F.col("matched_day").isNotNull(), 1.0).otherwise(0.0)
        .cast("float"))


def clean_samples(df: DataFrame) -> DataFrame:
    """Price to float32 (-1.0 when unreadable) and '_' for missing text."""
    return fill_strings(df.withColumn("bid_floor", coerce_float(F.col("bid_floor"))))


def build_ctr_samples(log: DataFrame, min_rows: int = CTR_MIN_ROWS) -> DataFrame:
    """CTR samples: labelled impressions of days with enough impressions.

    Keeps the log's columns (price as float32, text filled) plus ``label``
    and the partition day ``p_day``.
    """
    shown = label_impressions(with_partition_day(log))
    return clean_samples(apply_gate(shown, "p_day", min_rows))


def build_cvr_samples(log: DataFrame, conversions: DataFrame,
                      min_rows: int = CVR_MIN_ROWS, dedupe: bool = False,
                      channel: str = MAIN_CHANNEL,
                      days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """CVR samples: clicks labelled by conversions, gated by output rows."""
    clicks = select_clicks(with_partition_day(log))
    labelled = attribute_conversions(clicks, conversions, channel=channel,
                                     days=days, dedupe=dedupe).drop("matched_day")
    return clean_samples(apply_gate(labelled, "p_day", min_rows))


def daily_label_report(log: DataFrame, conversions: DataFrame,
                       ctr_min_rows: int = CTR_MIN_ROWS,
                       cvr_min_rows: int = CVR_MIN_ROWS) -> DataFrame:
    """Rows and mean label per sample kind and day, before any gate."""
    logd = with_partition_day(log)
    ctr = (label_impressions(logd)
           .select(F.lit("ctr").alias("sample_kind"), "p_day", "label"))
    cvr = (attribute_conversions(select_clicks(logd), conversions)
           .select(F.lit("cvr").alias("sample_kind"), "p_day", "label"))
    both = ctr.unionByName(cvr)
    stats = both.groupBy("sample_kind", "p_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("label").cast("double").alias("mean_label"))
    gate = F.when(F.col("sample_kind") == "ctr", F.lit(ctr_min_rows)).otherwise(
        F.lit(cvr_min_rows))
    return stats.withColumn("passes_gate", F.col("n_rows") > gate)
