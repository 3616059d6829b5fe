"""User-profile jobs, each taking ``(spark, base_dir)``.

Snapshot defaults come from the data: the *base* snapshot is the latest one
filed before the first log day, the state the daily step continues from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.functions.cleaning import day_from_yyyymmdd
from ctrkit.functions.cleaning import fill_strings as fill_text_columns
from ctrkit.operators import profiles as PR
from ctrkit.operators import samples as S
from ctrkit.plans.sqltext import PARTITION_DAY
from ctrkit.session import materialize, run_folder
from ctrkit.sources import profile_store
from ctrkit.sources.samplesets import append_bookkeeping, finished_days, read_bookkeeping
from ctrkit.sources.tables import read_table, scan_days


def _snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profile_snapshot")


def _ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.with_partition_day(read_table(spark, base_dir, "ad_log"))


def snapshot_days(spark: SparkSession, base_dir: str) -> list[str]:
    """Distinct snapshot days (one row per day, read to the driver)."""
    return sorted(r[0] for r in _snapshot(spark, base_dir)
                  .select("snapshot_day").distinct().collect() if r[0] is not None)


def log_day_range(spark: SparkSession, base_dir: str) -> tuple[dt.date, dt.date]:
    """First and last partition day of ad_log."""
    r = _ad_log(spark, base_dir).agg(F.min("p_day"), F.max("p_day")).first()
    return r[0], r[1]


def base_snapshot_days(spark: SparkSession, base_dir: str, n: int = 1) -> list[str]:
    """The ``n`` latest snapshot days filed before the first log day."""
    first, _ = log_day_range(spark, base_dir)
    days = [d for d in snapshot_days(spark, base_dir)
            if first is None or d < first.strftime("%Y%m%d")]
    if not days:
        days = snapshot_days(spark, base_dir)
    return days[-n:]


# ------------------------------------------------------------ SQL pieces

_GOOD_LINES = r"""
WITH l AS (SELECT DISTINCT snapshot_day, line FROM profile_snapshot),
p AS (SELECT snapshot_day, line, instr(line, chr(9) || chr(9)) AS pos FROM l),
g AS (SELECT snapshot_day, substr(line, 1, pos - 1) AS uid, substr(line, pos + 2) AS doc
      FROM p WHERE pos > 0 AND json_valid(substr(line, pos + 2))
        AND json_type(substr(line, pos + 2)) = 'OBJECT'),
b AS (SELECT snapshot_day, uid, doc, e.event,
             CAST(json_extract(doc, '$.' || e.event) AS MAP(VARCHAR, JSON)) AS blk
      FROM g, (VALUES ('imp'), ('clk')) e(event)),
flat AS (
  SELECT snapshot_day, uid, doc, event, NULL::VARCHAR AS dim, NULL::VARCHAR AS value,
         coalesce(TRY_CAST(blk['cnt'] AS DOUBLE), 0.0) AS weight
  FROM b WHERE blk IS NOT NULL
  UNION ALL
  SELECT snapshot_day, uid, doc, event, k AS dim, unnest(map_keys(vm)) AS value,
         unnest(map_values(vm)) AS weight
  FROM (SELECT snapshot_day, uid, doc, event, kv.key AS k,
               TRY_CAST(kv.value AS MAP(VARCHAR, DOUBLE)) AS vm
        FROM (SELECT snapshot_day, uid, doc, event, unnest(map_entries(blk)) AS kv
              FROM b WHERE blk IS NOT NULL) x
        WHERE kv.key <> 'cnt') y
  WHERE vm IS NOT NULL)
"""

_TIME = "coalesce(TRY_CAST(json_extract(doc, '$.time') AS BIGINT), -1)"

LOAD_PROFILE_SNAPSHOT_SQL = _GOOD_LINES + f"""
SELECT strptime(snapshot_day, '%Y%m%d')::DATE AS as_of, uid AS deviceid, event, dim,
       value, weight,
       CASE WHEN {_TIME} > 0 THEN CAST(to_timestamp({_TIME}) AS DATE) END AS last_active
FROM flat
"""


def load_profile_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored snapshot lines as long rows; malformed lines are quarantined."""
    good, bad = PR.split_profile_lines(_snapshot(spark, base_dir))
    profile_store.quarantine(bad, run_folder(spark, "profile_quarantine"))
    return PR.flatten_documents(PR.parse_documents(good))


def parse_profile_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored snapshot lines as typed nested records."""
    return PR.read_profile_documents(_snapshot(spark, base_dir)).drop("line")


PROFILE_BUCKETS_SQL = r"""
WITH l AS (SELECT DISTINCT snapshot_day, line FROM profile_snapshot),
p AS (SELECT snapshot_day, line, instr(line, chr(9) || chr(9)) AS pos FROM l),
g AS (SELECT snapshot_day, substr(line, 1, pos - 1) AS uid, substr(line, pos + 2) AS doc
      FROM p WHERE pos > 0 AND json_valid(substr(line, pos + 2))
        AND json_type(substr(line, pos + 2)) = 'OBJECT'),
t AS (SELECT snapshot_day, uid,
        coalesce(TRY_CAST(json_extract(doc, '$.imp.cnt') AS DOUBLE), 0.0) AS imp,
        coalesce(TRY_CAST(json_extract(doc, '$.clk.cnt') AS DOUBLE), 0.0) AS clk FROM g)
SELECT snapshot_day, uid, imp, clk,
  CAST(len(list_filter([0,1,2,3,5,10,15,20,25,40,80,150],
       lambda b: b <= round(imp, 9))) AS VARCHAR) AS u_imp_cnt_d90,
  CAST(len(list_filter([0,1,2,3,5,10,15,20,25,40,80,150],
       lambda b: b <= round(clk, 9))) AS VARCHAR) AS u_clk_cnt_d90,
  CAST(len(list_filter(list_transform(range(15), lambda i: round(i * (1 / 14), 9)),
       lambda b: b <= round(clk / (imp + 1e-20), 9))) AS VARCHAR) AS u_ctr_d90
FROM t
"""


def profile_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucketed impression count, click count and click rate per stored line."""
    return PR.profile_buckets(PR.read_profile_documents(_snapshot(spark, base_dir)))


def profile_feature_rows(spark: SparkSession, base_dir: str, k: int = PR.TOP_K,
                         dims=PR.FEATURE_DIMS, seq_dims=PR.SEQUENCE_DIMS) -> DataFrame:
    """Every stored line's model features: buckets, top-k tokens and sequences.

    ``dims`` and ``seq_dims`` choose which top-k arrays to build.
    """
    return PR.profile_features(PR.read_profile_documents(_snapshot(spark, base_dir)), k,
                               dims, seq_dims)


def top_value_tokens(spark: SparkSession, base_dir: str, k: int = PR.TOP_K) -> DataFrame:
    """Top-k value_bucket tokens per stored line, event and dim present."""
    return PR.dim_top_tokens(PR.read_profile_documents(_snapshot(spark, base_dir)), k)


def top_value_sequences(spark: SparkSession, base_dir: str,
                        k: int = PR.TOP_K) -> DataFrame:
    """Bare top values of the advertiser, campaign, creative and ad dims."""
    return PR.dim_top_sequences(PR.read_profile_documents(_snapshot(spark, base_dir)), k)


def padding_mask(spark: SparkSession, base_dir: str, k: int = PR.TOP_K) -> DataFrame:
    """Masks of the advertiser sequence features: 0.0 on padding, else 1.0."""
    feats = profile_feature_rows(spark, base_dir, k, dims=(), seq_dims=("advertiser_id",))
    return feats.select(
        "snapshot_day", "uid",
        PR.padding_mask(F.col(PR.sequence_column("advertiser_id", "imp"))).alias("mask_imp"),
        PR.padding_mask(F.col(PR.sequence_column("advertiser_id", "clk"))).alias("mask_clk"))


JOIN_LAGGED_PROFILE_SQL = _GOOD_LINES + f"""
, lines AS (SELECT DISTINCT snapshot_day, uid, doc FROM g)
SELECT x.request_id, x.day, x.deviceid,
       CASE WHEN l.uid IS NOT NULL THEN x.day - 2 END AS profile_day,
       CASE WHEN l.uid IS NOT NULL THEN
         coalesce(TRY_CAST(json_extract(l.doc, '$.imp.cnt') AS DOUBLE), 0.0) END AS imp_cnt,
       CASE WHEN l.uid IS NOT NULL THEN
         coalesce(TRY_CAST(json_extract(l.doc, '$.clk.cnt') AS DOUBLE), 0.0) END AS clk_cnt
FROM (SELECT request_id, {PARTITION_DAY} AS day, deviceid,
             coalesce(nullif(deviceid, ''), '_') AS dev FROM labelled_log) x
LEFT JOIN lines l ON l.uid = x.dev
 AND strptime(l.snapshot_day, '%Y%m%d')::DATE = x.day - 2
"""


def join_lagged_profile(spark: SparkSession, base_dir: str, lag: int = 2) -> DataFrame:
    """Each labelled row with the device's stored profile of ``lag`` days before."""
    log = S.with_partition_day(read_table(spark, base_dir, "labelled_log"))
    docs = PR.read_profile_documents(_snapshot(spark, base_dir))
    prof = docs.select("snapshot_day", "uid",
                       F.coalesce(F.col("imp.cnt"), F.lit(0.0)).alias("imp_cnt"),
                       F.coalesce(F.col("clk.cnt"), F.lit(0.0)).alias("clk_cnt"))
    out = PR.join_lagged_profile(log.select("request_id", "p_day", "deviceid"), prof, lag)
    return out.select(
        "request_id", F.col("p_day").alias("day"), "deviceid",
        day_from_yyyymmdd(F.col("profile_snapshot_day")).alias("profile_day"),
        "imp_cnt", "clk_cnt")


def fill_profile_defaults(spark: SparkSession, base_dir: str, k: int = PR.TOP_K,
                          lag: int = 2) -> DataFrame:
    """Labelled rows joined to lagged profile features, defaults where absent."""
    log = S.with_partition_day(read_table(spark, base_dir, "labelled_log"))
    feats = profile_feature_rows(spark, base_dir, k, dims=("advertiser_id",),
                                 seq_dims=("advertiser_id",)).select(
        "snapshot_day", "uid", "u_imp_cnt_d90", "u_clk_cnt_d90", "u_ctr_d90",
        PR.token_column("advertiser_id", "imp"), PR.sequence_column("advertiser_id", "imp"))
    out = PR.join_lagged_profile(log.select("request_id", "p_day", "deviceid"), feats, lag)
    out = PR.fill_profile_defaults(out, k)
    return out.select("request_id", F.col("p_day").alias("day"), "uid",
                      "u_imp_cnt_d90", "u_clk_cnt_d90", "u_ctr_d90",
                      PR.token_column("advertiser_id", "imp"),
                      PR.sequence_column("advertiser_id", "imp"))


# ------------------------------------------------------------ daily counts

DAILY_PROFILE_SQL = f"""
WITH r AS (SELECT {PARTITION_DAY} AS day, coalesce(nullif(deviceid, ''), '_') AS deviceid,
                  show_type, click_type, osv, advertiser_id, bundle, cid, crid FROM ad_log),
e AS (SELECT *, 'imp' AS event FROM r WHERE show_type = '1'
      UNION ALL SELECT *, 'clk' AS event FROM r WHERE click_type = '1'),
kv AS (SELECT day, deviceid, event, NULL::VARCHAR AS dim, NULL::VARCHAR AS value FROM e
  UNION ALL SELECT day, deviceid, event, 'osv', coalesce(nullif(osv, ''), '_') FROM e
  UNION ALL SELECT day, deviceid, event, 'advertiser_id',
                   coalesce(nullif(advertiser_id, ''), '_') FROM e
  UNION ALL SELECT day, deviceid, event, 'bundle', coalesce(nullif(bundle, ''), '_') FROM e
  UNION ALL SELECT day, deviceid, event, 'cid', coalesce(nullif(cid, ''), '_') FROM e
  UNION ALL SELECT day, deviceid, event, 'crid', coalesce(nullif(crid, ''), '_') FROM e)
SELECT day, deviceid, event, dim, value, count(*) AS cnt FROM kv GROUP BY ALL
"""


def daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, device and event: total rows and rows per tracked dim value."""
    return PR.daily_profile(_ad_log(spark, base_dir))


def combine_event_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """A device's impression and click counts of a day as one nested record."""
    return PR.combine_event_profiles(PR.daily_profile(_ad_log(spark, base_dir)))


# ------------------------------------------------------------ state changes

def decay_profile(spark: SparkSession, base_dir: str, snapshot_day: str | None = None,
                  rate: float = PR.DECAY_RATE) -> DataFrame:
    """A stored snapshot aged by one day."""
    day = snapshot_day or base_snapshot_days(spark, base_dir)[-1]
    return PR.decay_profile(PR.load_profile_snapshot(_snapshot(spark, base_dir), day), rate)


def merge_profiles(spark: SparkSession, base_dir: str, a: str | None = None,
                   b: str | None = None) -> DataFrame:
    """Two stored snapshots merged device by device."""
    if a is None or b is None:
        a, b = base_snapshot_days(spark, base_dir, 2)
    snap = _snapshot(spark, base_dir)
    later = max(a, b)
    return PR.merge_profiles(PR.load_profile_snapshot(snap, a),
                             PR.load_profile_snapshot(snap, b),
                             dt.datetime.strptime(later, "%Y%m%d").date())


def expire_profiles(spark: SparkSession, base_dir: str, snapshot_day: str | None = None,
                    day=None, ttl: int = PR.TTL_DAYS) -> DataFrame:
    """Devices of a stored snapshot that survive expiry on ``day``."""
    s = snapshot_day or base_snapshot_days(spark, base_dir)[-1]
    d = day or dt.datetime.strptime(s, "%Y%m%d").date()
    docs = PR.read_profile_documents(_snapshot(spark, base_dir).where(
        F.col("snapshot_day") == s))
    return PR.expire_documents(docs, F.lit(d).cast("date"), ttl)


def advance_user_profile(spark: SparkSession, base_dir: str, previous_day: str | None = None,
                         rate: float = PR.DECAY_RATE, ttl: int = PR.TTL_DAYS) -> DataFrame:
    """One daily profile step from a stored snapshot; writes the new snapshot.

    The new day's snapshot is written as text lines under its own folder
    (replacing it); the job returns the long rows of the new state.
    """
    p = previous_day or base_snapshot_days(spark, base_dir)[-1]
    d = dt.datetime.strptime(p, "%Y%m%d").date() + dt.timedelta(days=1)
    prev = PR.load_profile_snapshot(_snapshot(spark, base_dir), p)
    counts = PR.daily_profile(_ad_log(spark, base_dir).where(F.col("p_day") == F.lit(d)))
    state = PR.advance_profile(prev, counts, d, rate, ttl)
    root = run_folder(spark, "user_profile")
    profile_store.write_snapshot_day(state, root, d)
    return profile_store.read_snapshot_rows(spark, root, d)


def rebuild_profiles_as_of(spark: SparkSession, base_dir: str, days=None,
                           rate: float = PR.DECAY_RATE, ttl: int = PR.TTL_DAYS) -> DataFrame:
    """Decayed profiles for every as-of day, from an empty start, in one job.

    Defaults to every day from the first to the last log day.
    """
    if days is None:
        first, last = log_day_range(spark, base_dir)
        days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    # The daily counts feed both the activity runs and the contributions.
    counts = materialize(PR.daily_profile(_ad_log(spark, base_dir)))
    return PR.profiles_as_of(counts, days, rate, ttl)


def write_profile_snapshot(spark: SparkSession, base_dir: str, snapshot_day: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Stored lines loaded and written back as text, one folder per day.

    Writes ``snapshot_day`` (``yyyyMMdd``), by default every stored day, under
    ``out``, by default a new folder.  Returns (as_of, deviceid, line) of what
    was written.
    """
    flat = PR.load_profile_snapshot(_snapshot(spark, base_dir), snapshot_day)
    root = out or run_folder(spark, "profile_snapshots")
    profile_store.write_snapshots(flat, root)
    return profile_store.read_snapshot_lines(spark, root)


def build_profile_samples(spark: SparkSession, base_dir: str,
                          min_rows: int = S.CTR_MIN_ROWS, k: int = PR.TOP_K,
                          lag: int = 2) -> DataFrame:
    """Profile samples: valid labelled traffic with the device's lagged profile.

    Keeps labelled_log rows with a 0/1 click label and traffic type other
    than '2', drops days with ``min_rows`` rows or fewer, parses prices to
    float32 (-1.0 when unreadable), fills missing text with '_', and joins
    each row to the profile features stored ``lag`` days before its day.
    Rows without a profile get bucket '1' and all-padding arrays.
    """
    log = S.with_partition_day(read_table(spark, base_dir, "labelled_log"))
    valid = S.apply_gate(S.filter_valid_traffic(log), "p_day", min_rows)
    cleaned = fill_text_columns(S.coerce_prices(valid))
    feats = profile_feature_rows(spark, base_dir, k)
    joined = PR.join_lagged_profile(cleaned, feats, lag)
    out = PR.fill_profile_defaults(joined.drop("profile_snapshot_day"), k)
    return out.drop("isclick").withColumnRenamed("p_day", "sample_day")


# ------------------------------------------------------------ more reference SQL

_BASE_DAYS = """
, base AS (SELECT max(snapshot_day) AS b FROM profile_snapshot
           WHERE snapshot_day < (SELECT min(year || month || day) FROM ad_log)),
prior AS (SELECT max(snapshot_day) AS a FROM profile_snapshot
          WHERE snapshot_day < (SELECT b FROM base)),
rows_ AS (SELECT snapshot_day, uid AS deviceid, event, dim, value, weight,
                 CASE WHEN {t} > 0 THEN CAST(to_timestamp({t}) AS DATE) END AS last_active
          FROM flat)""".format(t=_TIME)

DECAY_PROFILE_SQL = _GOOD_LINES + _BASE_DAYS + """
SELECT strptime(snapshot_day, '%Y%m%d')::DATE + 1 AS as_of, deviceid, event, dim, value,
       weight * 0.98 AS weight, last_active
FROM rows_ WHERE snapshot_day = (SELECT b FROM base)
"""

MERGE_PROFILES_SQL = _GOOD_LINES + _BASE_DAYS + """
, both_ AS (SELECT *, CASE WHEN snapshot_day = (SELECT a FROM prior) THEN 0 ELSE 1 END AS side
            FROM rows_ WHERE snapshot_day IN ((SELECT a FROM prior), (SELECT b FROM base))),
k AS (SELECT deviceid, event, dim, value, sum(weight) AS weight FROM both_ GROUP BY ALL),
dims AS (SELECT deviceid, event, dim, count(DISTINCT side) AS sides FROM both_
         WHERE dim IS NOT NULL GROUP BY ALL),
dev AS (SELECT deviceid, max(last_active) AS last_active FROM both_ GROUP BY 1)
SELECT strptime((SELECT b FROM base), '%Y%m%d')::DATE AS as_of, k.deviceid, k.event, k.dim,
       k.value, k.weight, dev.last_active
FROM k JOIN dev USING (deviceid)
LEFT JOIN dims ON dims.deviceid = k.deviceid AND dims.event = k.event AND dims.dim = k.dim
WHERE NOT (k.dim IS NOT NULL AND dims.sides = 2 AND k.weight <= 0)
"""

EXPIRE_PROFILES_SQL = _GOOD_LINES + _BASE_DAYS + """
SELECT snapshot_day, uid AS deviceid, max({t}) AS time_s FROM g
WHERE snapshot_day = (SELECT b FROM base) GROUP BY 1, 2
HAVING max({t}) <= 0
    OR date_diff('day', CAST(to_timestamp(max({t})) AS DATE),
                 strptime(snapshot_day, '%Y%m%d')::DATE) <= 90
""".format(t=_TIME)


def run_profile_sample_days(spark: SparkSession, base_dir: str, out_path: str,
                            bookkeeping_path: str, min_rows: int = S.CTR_MIN_ROWS,
                            k: int = PR.TOP_K, lag: int = 2, start=None, end=None,
                            task: str = "profile_samples") -> list[tuple]:
    """Build the profile-sample days that have input and are not finished."""
    from ctrkit.plans.samples import _run_gated_days
    log = S.with_partition_day(scan_days(read_table(spark, base_dir, "labelled_log"), start, end))
    rows = S.filter_valid_traffic(log)
    feats = profile_feature_rows(spark, base_dir, k)

    def finish(day_rows: DataFrame) -> DataFrame:
        cleaned = fill_text_columns(S.coerce_prices(day_rows))
        joined = PR.join_lagged_profile(cleaned, feats, lag).drop("profile_snapshot_day")
        return PR.fill_profile_defaults(joined, k)
    return _run_gated_days(spark, task, log, rows, min_rows, out_path, bookkeeping_path,
                           finish=finish)


def run_user_profile_days(spark: SparkSession, base_dir: str, out_path: str,
                          bookkeeping_path: str, start=None, end=None, task: str = "user_profile",
                          rate: float = PR.DECAY_RATE, ttl: int = PR.TTL_DAYS) -> list[tuple]:
    """Write the profile snapshots of days with input and no finished snapshot.

    Each stretch of missing days continues from the nearest day before it
    whose snapshot is stored, in ``out_path`` or in the table
    ``profile_snapshot``, and reads only the logs since then; without such a
    day it starts from nothing.  A stretch is marked finished once written.
    """
    log = _ad_log(spark, base_dir)
    finished = finished_days(read_bookkeeping(spark, bookkeeping_path), task)
    todo = (scan_days(log, start, end).select(F.date_format("p_day", "yyyyMMdd").alias("day")).distinct()
            .join(finished, "day", "left_anti"))
    days = sorted(r[0] for r in todo.collect())
    if not days:
        return []
    own = profile_store.stored_days(spark, out_path)
    stored = sorted({*own, *snapshot_days(spark, base_dir)})
    stretches: dict[str | None, list[str]] = {}
    for day in days:
        stretches.setdefault(max((d for d in stored if d < day), default=None), []).append(day)
    first = min(stretches, key=lambda d: d or "")
    counts = materialize(PR.daily_profile(scan_days(log, first, days[-1])), "daily_counts")
    marks = []
    for base, missing in stretches.items():
        state = None if base is None else (profile_store.read_snapshot_rows(spark, out_path, base) if base in own
                                           else PR.load_profile_snapshot(_snapshot(spark, base_dir), base))
        wanted = [_date(d) for d in missing]
        spans = PR.profile_spans(counts, wanted, rate, ttl, state, base and _date(base))
        profile_store.write_lines(PR.span_lines(spans, wanted, rate), out_path)
        lines = profile_store.read_snapshot_text(spark, out_path).where(F.col("snapshot_day").isin(missing))
        sizes = dict(lines.groupBy("snapshot_day").count().collect())
        built = [(task, day, "done", int(sizes.get(day, 0))) for day in missing]
        append_bookkeeping(spark, bookkeeping_path, built)
        marks += built
    return marks


def _date(day: str) -> dt.date:
    return dt.datetime.strptime(day, "%Y%m%d").date()


def catch_up_profiles(spark: SparkSession, base_dir: str, stored_day: str = "20250228", last_day: str = "20250331",
                      rate: float = PR.DECAY_RATE, ttl: int = PR.TTL_DAYS, out: str | None = None) -> DataFrame:
    """Continue a stored profile snapshot through all log days up to ``last_day``.

    Every day in between gets its own snapshot, written as text lines under
    ``out`` (by default a new folder); days without events age everyone.  A
    day is marked finished after its snapshot is written, and a rerun over
    the same folder continues from the last finished day's snapshot.  Returns
    the rows of ``last_day``'s snapshot.
    """
    root = out or run_folder(spark, "caught_up_profiles")
    snapshots, book, task = f"{root}/snapshots", f"{root}/bookkeeping", f"profiles_from_{stored_day}"
    done = finished_days(read_bookkeeping(spark, book), task).where(F.col("day") <= last_day).agg(F.max("day")).first()[0]
    state = (profile_store.read_snapshot_rows(spark, snapshots, done) if done
             else PR.load_profile_snapshot(_snapshot(spark, base_dir), stored_day))
    before, last = _date(done or stored_day), _date(last_day)
    days = [before + dt.timedelta(days=i + 1) for i in range((last - before).days)]
    if days:
        counts = materialize(PR.daily_profile(scan_days(_ad_log(spark, base_dir), days[0], last)), "daily_counts")
        spans = PR.profile_spans(counts, days, rate, ttl, state, before)
        profile_store.write_lines(PR.span_lines(spans, days, rate), snapshots)
        append_bookkeeping(spark, book, [(task, f"{day:%Y%m%d}", "done", None) for day in days])
    return (profile_store.read_snapshot_rows(spark, snapshots, last) if days or done else state).select(
        F.lit(last).alias("as_of"), *PR.FLAT_COLUMNS[1:])
