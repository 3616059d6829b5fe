"""Sample-building jobs over the serving logs, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the stored tables.  Jobs that write
(sample sets, bookkeeping) put their output in a fresh run folder under the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions.buckets import PROFILE_COUNT_BOUNDS, bucket_text
from ctrkit.functions.cleaning import coerce_float, day_from_yyyymmdd
from ctrkit.functions.cleaning import fill_strings as fill_text_columns
from ctrkit.operators import samples as S
from ctrkit.plans.sqltext import (PARTITION_DAY, coerce_float as sql_coerce,
                                  fill as sql_fill, parse_float as sql_float, ymd)
from ctrkit.session import run_folder
from ctrkit.sources.samplesets import (append_bookkeeping, finished_days,
                                       read_bookkeeping, write_day_partitions)
from ctrkit.sources.tables import read_table
from ctrkit.sources.tables import scan_days as scan_log_days

AD_LOG_COLUMNS = (
    "request_id", "year", "month", "day", "hour", "ts", "show_type", "click_type",
    "uid", "deviceid", "bid_floor", "pctr", "display", "cid", "bundle", "pub",
    "subcat", "adid", "advertiser_id", "tagid", "size", "crid", "make", "state",
    "adtype", "camera_pixels", "osv", "reward", "appcat", "os", "chipset",
    "devicetype", "city", "model")
SAMPLE_COLUMNS = AD_LOG_COLUMNS + ("label",)
_TEXT_COLUMNS = [c for c in AD_LOG_COLUMNS if c not in ("ts", "pctr", "bid_floor")]


def _ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.with_partition_day(read_table(spark, base_dir, "ad_log"))


SCAN_DAYS_SQL = "SELECT * FROM ad_log WHERE year || month || day BETWEEN '20250308' AND '20250314'"


def scan_days(spark: SparkSession, base_dir: str, start="20250308", end="20250314") -> DataFrame:
    """The serving log as filed under the days ``start`` to ``end``, both inclusive."""
    return scan_log_days(read_table(spark, base_dir, "ad_log"), start, end)


def _labelled_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.with_partition_day(read_table(spark, base_dir, "labelled_log"))


# ---------------------------------------------------------------- selections

LABEL_IMPRESSIONS_SQL = f"""
SELECT request_id, {PARTITION_DAY} AS day, deviceid, click_type,
       {sql_float('click_type')} AS label
FROM ad_log WHERE show_type = '1'
"""


def label_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shown ad_log rows with the click flag as a float label."""
    return (S.label_impressions(_ad_log(spark, base_dir))
            .select("request_id", F.col("p_day").alias("day"), "deviceid",
                    "click_type", "label"))


SELECT_CLICKS_SQL = f"""
SELECT request_id, {PARTITION_DAY} AS day, show_type, uid, deviceid
FROM ad_log WHERE click_type = '1'
"""


def select_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicked ad_log rows, whether or not the show was recorded."""
    return (S.select_clicks(_ad_log(spark, base_dir))
            .select("request_id", F.col("p_day").alias("day"), "show_type", "uid",
                    "deviceid"))


FILTER_VALID_TRAFFIC_SQL = f"""
SELECT request_id, {PARTITION_DAY} AS day, btype, isclick AS label
FROM labelled_log WHERE isclick IN (0, 1) AND btype IS DISTINCT FROM '2'
"""


def filter_valid_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled traffic with a 0/1 label, without invalid traffic type '2'."""
    return (S.filter_valid_traffic(_labelled_log(spark, base_dir))
            .select("request_id", F.col("p_day").alias("day"), "btype", "label"))


COERCE_FLOATS_SQL = f"""
SELECT request_id, {sql_coerce('bid_floor')} AS bid_floor,
       {sql_coerce('modelprice')} AS modelprice
FROM labelled_log
"""


def coerce_floats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price text of labelled_log as float32, -1.0 when unreadable."""
    return (S.coerce_prices(read_table(spark, base_dir, "labelled_log"))
            .select("request_id", "bid_floor", "modelprice"))


FILL_STRINGS_SQL = "SELECT " + ", ".join(
    f"{sql_fill(c)} AS {c}" if c in _TEXT_COLUMNS + ["bid_floor"] else c
    for c in AD_LOG_COLUMNS) + " FROM ad_log"


def fill_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every string column of ad_log with NULL and '' replaced by '_'."""
    return fill_text_columns(read_table(spark, base_dir, "ad_log"))


DISCRETIZE_SQL = f"""
SELECT request_id, {sql_coerce('modelprice')} AS modelprice,
       CAST(CASE WHEN isnan(v) THEN 0 ELSE
         len(list_filter([{', '.join(f'CAST({b} AS FLOAT)' for b in PROFILE_COUNT_BOUNDS)}],
                         lambda b: v >= b)) END AS VARCHAR) AS bucket
FROM (SELECT *, {sql_coerce('modelprice')} AS v FROM labelled_log)
"""


def discretize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket labelled_log's model price by the profile count boundaries."""
    df = read_table(spark, base_dir, "labelled_log").select(
        "request_id", coerce_float(F.col("modelprice")).alias("modelprice"))
    return df.withColumn("bucket", bucket_text(F.col("modelprice"),
                                               PROFILE_COUNT_BOUNDS, "float"))


# ---------------------------------------------------------------- day gates

_VALID = "isclick IN (0, 1) AND btype IS DISTINCT FROM '2'"

GATE_BY_VOLUME_SQL = f"""
SELECT {PARTITION_DAY} AS day, count(*) AS n_rows FROM labelled_log
WHERE {_VALID} GROUP BY 1 HAVING count(*) > {S.CTR_MIN_ROWS}
"""


def gate_by_volume(spark: SparkSession, base_dir: str,
                   min_rows: int = S.CTR_MIN_ROWS) -> DataFrame:
    """Days of valid labelled traffic with more than ``min_rows`` rows."""
    valid = S.filter_valid_traffic(_labelled_log(spark, base_dir))
    return (S.gate_by_volume(valid, "p_day", min_rows)
            .select(F.col("p_day").alias("day"), "n_rows"))


LABEL_STATS_SQL = f"""
SELECT {PARTITION_DAY} AS day, btype, count(*) AS n_rows,
       avg(isclick)::DOUBLE AS mean_label
FROM labelled_log WHERE {_VALID} GROUP BY 1, 2
"""


def label_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean click label of valid traffic per day and traffic type."""
    valid = S.filter_valid_traffic(_labelled_log(spark, base_dir))
    return (S.label_stats(valid, by=("p_day", "btype"))
            .select(F.col("p_day").alias("day"), "btype", "n_rows",
                    F.col("mean_label").cast("double")))


# ---------------------------------------------------------------- conversions

_CONV_MATCH = f"""
  FROM (SELECT request_id, uid, {PARTITION_DAY} AS click_day FROM ad_log
        WHERE click_type = '1') c
  LEFT JOIN (SELECT affpub, {ymd('day')} AS conv_day FROM conversion_log
             WHERE aff_id = '157') v
    ON v.affpub = c.uid AND v.conv_day BETWEEN c.click_day AND c.click_day + 6
"""

ATTRIBUTE_CONVERSIONS_SQL = f"""
SELECT request_id, uid, click_day, conv_day AS matched_day,
       CAST(CASE WHEN conv_day IS NULL THEN 0 ELSE 1 END AS FLOAT) AS label
{_CONV_MATCH}
"""


def attribute_conversions(spark: SparkSession, base_dir: str,
                          dedupe: bool = False) -> DataFrame:
    """Clicks labelled by main-channel conversions within seven days."""
    clicks = S.select_clicks(_ad_log(spark, base_dir))
    conv = read_table(spark, base_dir, "conversion_log")
    return (S.attribute_conversions(clicks, conv, dedupe=dedupe)
            .select("request_id", "uid", F.col("p_day").alias("click_day"),
                    "matched_day", "label"))


DAILY_LABEL_REPORT_SQL = f"""
WITH ctr AS (SELECT 'ctr' AS sample_kind, {PARTITION_DAY} AS day,
                    {sql_float('click_type')} AS label
             FROM ad_log WHERE show_type = '1'),
cvr AS (SELECT 'cvr' AS sample_kind, click_day AS day,
               CASE WHEN conv_day IS NULL THEN 0.0 ELSE 1.0 END AS label {_CONV_MATCH}),
u AS (SELECT sample_kind, day, CAST(label AS DOUBLE) AS label FROM ctr
      UNION ALL SELECT sample_kind, day, label FROM cvr)
SELECT sample_kind, day, count(*) AS n_rows, avg(label) AS mean_label,
       count(*) > CASE WHEN sample_kind = 'ctr' THEN {S.CTR_MIN_ROWS}
                       ELSE {S.CVR_MIN_ROWS} END AS passes_gate
FROM u GROUP BY 1, 2
"""


def daily_label_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and mean label per sample kind and day, with the gate verdict."""
    out = S.daily_label_report(read_table(spark, base_dir, "ad_log"),
                               read_table(spark, base_dir, "conversion_log"))
    return out.select("sample_kind", F.col("p_day").alias("day"), "n_rows",
                      "mean_label", "passes_gate")


# ---------------------------------------------------------------- sample sets

def _ctr_sample_sql(min_rows: int) -> str:
    cols = []
    for c in AD_LOG_COLUMNS:
        if c == "bid_floor":
            cols.append(f"{sql_coerce('bid_floor')} AS bid_floor")
        elif c in _TEXT_COLUMNS:
            cols.append(f"{sql_fill(c)} AS {c}")
        else:
            cols.append(c)
    return f"""
WITH shown AS (SELECT *, {PARTITION_DAY} AS p_day FROM ad_log WHERE show_type = '1'),
days AS (SELECT p_day FROM shown GROUP BY 1 HAVING count(*) > {min_rows})
SELECT {', '.join(cols)}, {sql_float('click_type')} AS label
FROM shown WHERE p_day IN (SELECT p_day FROM days)
"""


BUILD_CTR_SAMPLES_SQL = _ctr_sample_sql(S.CTR_MIN_ROWS)


def run_ctr_sample_days(spark: SparkSession, base_dir: str, out_path: str,
                        bookkeeping_path: str, min_rows: int = S.CTR_MIN_ROWS,
                        start=None, end=None, task: str = "ctr_samples") -> list[tuple]:
    """Build the CTR sample days that have input and are not finished.

    Returns the bookkeeping rows appended (task, day, status, row_count).
    """
    log = scan_log_days(_ad_log(spark, base_dir), start, end)
    return _run_gated_days(spark, task, log, S.label_impressions(log), min_rows,
                           out_path, bookkeeping_path)


def _run_gated_days(spark: SparkSession, task: str, log: DataFrame, rows: DataFrame,
                    min_rows: int, out_path: str, bookkeeping_path: str,
                    buildable: DataFrame | None = None, finish=None) -> list[tuple]:
    done = finished_days(read_bookkeeping(spark, bookkeeping_path), task)
    todo = (log.select(F.date_format("p_day", "yyyyMMdd").alias("day"))
            .where(F.col("day").isNotNull()).distinct()
            .join(done, "day", "left_anti"))
    if buildable is not None:
        todo = todo.join(buildable, "day", "left_semi")
    # One row per calendar day: bounded, so it is read to the driver.
    days = sorted(r[0] for r in todo.collect())
    if not days:
        return []
    wanted = [dt.datetime.strptime(d, "%Y%m%d").date() for d in days]
    rows = rows.where(F.col("p_day").isin(wanted))
    counts = dict(rows.groupBy(F.date_format("p_day", "yyyyMMdd")).count().collect())
    emitted = [d for d in days if counts.get(d, 0) > min_rows]
    if emitted:
        keep = [dt.datetime.strptime(d, "%Y%m%d").date() for d in emitted]
        out = (finish or S.clean_samples)(rows.where(F.col("p_day").isin(keep)))
        write_day_partitions(out, out_path, "p_day")
    marks = [(task, d, "done" if d in emitted else "rejected", int(counts.get(d, 0)))
             for d in days]
    append_bookkeeping(spark, bookkeeping_path, marks)
    return marks


def _read_samples(spark: SparkSession, path: str) -> DataFrame:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:  # nothing was emitted
        return None
    return df


def build_ctr_samples(spark: SparkSession, base_dir: str, min_rows: int = S.CTR_MIN_ROWS,
                      out: str | None = None) -> DataFrame:
    """Daily CTR samples written as a day-partitioned set; returns its rows.

    The set and its bookkeeping live in ``out``, where a rerun skips finished
    days; by default in a new folder.
    """
    root = out or run_folder(spark, "ctr_samples")
    run_ctr_sample_days(spark, base_dir, f"{root}/samples", f"{root}/bookkeeping",
                        min_rows=min_rows)
    written = _read_samples(spark, f"{root}/samples")
    if written is None:
        return (S.build_ctr_samples(_ad_log(spark, base_dir), min_rows)
                .select(*SAMPLE_COLUMNS).limit(0))
    return written.select(*SAMPLE_COLUMNS)


def _cvr_sample_sql(min_rows: int) -> str:
    cols = []
    for c in AD_LOG_COLUMNS:
        if c == "bid_floor":
            cols.append(f"{sql_coerce('c.bid_floor')} AS bid_floor")
        elif c in _TEXT_COLUMNS:
            cols.append(f"{sql_fill('c.' + c)} AS {c}")
        else:
            cols.append(f"c.{c}")
    return f"""
WITH c AS (SELECT *, {PARTITION_DAY} AS click_day FROM ad_log WHERE click_type = '1'),
j AS (SELECT c.*, CAST(CASE WHEN v.conv_day IS NULL THEN 0 ELSE 1 END AS FLOAT) AS label
      FROM c LEFT JOIN (SELECT affpub, {ymd('day')} AS conv_day FROM conversion_log
                        WHERE aff_id = '157') v
      ON v.affpub = c.uid AND v.conv_day BETWEEN c.click_day AND c.click_day + 6),
days AS (SELECT click_day FROM j GROUP BY 1 HAVING count(*) > {min_rows})
SELECT {', '.join(cols).replace('c.', '')}, label FROM j c
WHERE click_day IN (SELECT click_day FROM days)
"""


BUILD_CVR_SAMPLES_SQL = _cvr_sample_sql(S.CVR_MIN_ROWS)


def run_cvr_sample_days(spark: SparkSession, base_dir: str, out_path: str,
                        bookkeeping_path: str, min_rows: int = S.CVR_MIN_ROWS,
                        dedupe: bool = False, start=None, end=None,
                        task: str = "cvr_samples") -> list[tuple]:
    """Build CVR sample days whose seven-day conversion window has passed.

    A click day d is buildable once a conversion filed after d+6 has been
    seen, as conversions of d+6 may arrive until that day ends.
    """
    log = scan_log_days(_ad_log(spark, base_dir), start, end)
    conv = read_table(spark, base_dir, "conversion_log")
    latest = conv.select(F.max(day_from_yyyymmdd(F.col("day"))).alias("m"))
    buildable = (log.select("p_day").distinct()
                 .join(latest, F.date_add("p_day", S.ATTRIBUTION_DAYS - 1) < F.col("m"))
                 .select(F.date_format("p_day", "yyyyMMdd").alias("day")))
    rows = S.attribute_conversions(S.select_clicks(log), conv, dedupe=dedupe).drop(
        "matched_day")
    return _run_gated_days(spark, task, log, rows, min_rows, out_path,
                           bookkeeping_path, buildable=buildable)


def build_cvr_samples(spark: SparkSession, base_dir: str, min_rows: int = S.CVR_MIN_ROWS,
                      dedupe: bool = False, out: str | None = None) -> DataFrame:
    """Daily CVR samples written as a day-partitioned set; returns its rows.

    The set and its bookkeeping live in ``out``, where a rerun skips finished
    days; by default in a new folder.
    """
    root = out or run_folder(spark, "cvr_samples")
    run_cvr_sample_days(spark, base_dir, f"{root}/samples", f"{root}/bookkeeping",
                        min_rows=min_rows, dedupe=dedupe)
    written = _read_samples(spark, f"{root}/samples")
    if written is None:
        return (S.build_cvr_samples(_ad_log(spark, base_dir),
                                    read_table(spark, base_dir, "conversion_log"),
                                    min_rows).select(*SAMPLE_COLUMNS).limit(0))
    return written.select(*SAMPLE_COLUMNS)


# ---------------------------------------------------------------- backfill

# The log whose days each daily task turns into output.
TASK_INPUTS = {"ctr_samples": "ad_log", "cvr_samples": "ad_log",
               "profile_samples": "labelled_log", "user_profile": "ad_log"}

BACKFILL_MISSING_DAYS_SQL = f"""
WITH d AS (
  SELECT unnest(['ctr_samples', 'cvr_samples', 'user_profile']) AS task, day, input_rows
  FROM (SELECT year || month || day AS day, count(*) AS input_rows FROM ad_log GROUP BY 1)
  UNION ALL SELECT 'profile_samples', year || month || day, count(*) FROM labelled_log GROUP BY ALL)
SELECT d.task, d.day, d.input_rows FROM d
WHERE NOT EXISTS (SELECT 1 FROM done_days x WHERE x.task = d.task AND x.day = d.day
                  AND x.status IN ('done', 'rejected'))
"""


def missing_days(inputs: DataFrame, bookkeeping: DataFrame) -> DataFrame:
    """Rows ``(task, day, input_rows)`` of ``inputs`` without a finished run."""
    finished = bookkeeping.where(F.col("status").isin("done", "rejected")).select("task", "day").distinct()
    return inputs.join(finished, ["task", "day"], "left_anti").select("task", "day", "input_rows")


def _task_inputs(spark: SparkSession, base_dir: str, tasks, start, end) -> DataFrame:
    """Input rows per task and day; each log is counted once."""
    found = None
    for log in sorted({TASK_INPUTS[t] for t in tasks}):
        rows = scan_log_days(read_table(spark, base_dir, log), start, end)
        names = F.array(*[F.lit(t) for t in tasks if TASK_INPUTS[t] == log])
        days = (rows.groupBy(F.concat("year", "month", "day").alias("day")).agg(F.count("*").alias("input_rows"))
                .select(F.explode(names).alias("task"), "day", "input_rows"))
        found = found.union(days) if found else days
    return found


def backfill_missing_days(spark: SparkSession, base_dir: str, task: str | None = None, start=None, end=None,
                          out: str | None = None) -> DataFrame:
    """Find the days of each daily task that have input but no finished output, and build them.

    ``task`` is one of ``TASK_INPUTS``, by default all; ``start`` and ``end``
    are inclusive.  Output and bookkeeping live in ``out``, by default a new
    folder; a new bookkeeping starts from the table ``done_days``.  A day is
    marked only after its data is written, so the next run over the same
    folder builds what an interrupted one left.  Returns the days that were
    found missing: ``(task, day, input_rows)``.
    """
    from ctrkit.plans import profiles as profile_jobs
    builders = {"ctr_samples": run_ctr_sample_days, "cvr_samples": run_cvr_sample_days,
                "profile_samples": profile_jobs.run_profile_sample_days,
                "user_profile": profile_jobs.run_user_profile_days}
    tasks = [task] if task else list(TASK_INPUTS)
    root = out or run_folder(spark, "backfill")
    book = f"{root}/bookkeeping"
    if read_bookkeeping(spark, book).isEmpty():
        read_table(spark, base_dir, "done_days").write.mode("overwrite").parquet(book)
    # One row per task and calendar day, read before the builds change it.
    found = missing_days(_task_inputs(spark, base_dir, tasks, start, end), read_bookkeeping(spark, book)).collect()
    for name in sorted({row["task"] for row in found}):
        builders[name](spark, base_dir, f"{root}/{name}", book, start=start, end=end)
    return spark.createDataFrame([tuple(r) for r in found], "task string, day string, input_rows bigint")
