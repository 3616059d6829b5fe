"""Jobs over the exported packed samples, each taking ``(spark, base_dir)``."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrkit.functions.cleaning import day_from_yyyymmdd
from ctrkit.functions.signatures import sign_string
from ctrkit.operators import encoding as E
from ctrkit.plans.sqltext import parse_float as sql_float
from ctrkit.session import materialize, run_folder
from ctrkit.sources import exports
from ctrkit.sources.tables import read_table


def feature_spec(spark: SparkSession, base_dir: str, with_bounds: bool = True) -> E.FeatureSpec:
    """The packed layout and serving boundaries from the stored spec tables."""
    bounds = read_table(spark, base_dir, "bucket_bounds") if with_bounds else None
    return E.FeatureSpec.from_tables(read_table(spark, base_dir, "feature_spec"), bounds)


def _packed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "packed_samples")


# Parts that a shard is ranked in.
HASH_RANGES = 4096


def good_samples(spark: SparkSession, base_dir: str, spec: E.FeatureSpec,
                 check_label: bool = False) -> DataFrame:
    return E.good_lines(_packed(spark, base_dir), spec.width, check_label)


# ------------------------------------------------------------ SQL pieces

_SQL_LINES = """
WITH w AS (SELECT count(*) AS width FROM feature_spec),
meta AS (SELECT list(struct_pack(slot := slot, pos := feature_pos, name := name, kind := kind)
                     ORDER BY slot) AS mlist FROM feature_spec WHERE slot IS NOT NULL),
cb AS (SELECT list(CAST(bound AS FLOAT) ORDER BY idx) AS b FROM
       (SELECT DISTINCT rule, idx, bound FROM bucket_bounds) WHERE rule = 'count'),
rb AS (SELECT list(CAST(bound AS FLOAT) ORDER BY idx) AS b FROM
       (SELECT DISTINCT rule, idx, bound FROM bucket_bounds) WHERE rule = 'ratio'),
p AS (SELECT idx_date, line, string_split(line, chr(9)) AS f FROM packed_samples),
good AS (SELECT idx_date, line, f[1] AS user_id, f[2] AS requestid, f[3] AS cu, f[4] AS is_click,
                string_split(f[5], chr(2)) AS v
         FROM p, w WHERE len(f) = 5 AND len(string_split(f[5], chr(2))) = w.width)"""

_SQL_BUCKET = ("CAST(CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE "
               "len(list_filter(bb, lambda b: x >= b)) END AS VARCHAR)")


def _sql_tokens() -> str:
    x = sql_float("v[m.pos]")
    bucket = (f"CAST(CASE WHEN {x} IS NULL OR isnan({x}) THEN 0 ELSE "
              f"len(list_filter(CASE WHEN m.kind = 'count' THEN cb.b ELSE rb.b END, "
              f"lambda b: {x} >= b)) END AS VARCHAR)")
    return (f"list_transform(meta.mlist, lambda m: m.name || chr(1) || chr(1) || "
            f"CASE WHEN m.kind IN ('count', 'ratio') THEN {bucket} ELSE v[m.pos] END)")


# One row per good line and model slot: the value as written and its token.
SLOT_TOKENS_SQL = _SQL_LINES + f"""
, slot_tokens AS (
  SELECT idx_date, unnest({_sql_tokens()}) AS token,
         unnest(list_transform(meta.mlist, lambda m: m.slot)) AS slot,
         unnest(list_transform(meta.mlist, lambda m: m.name)) AS name,
         unnest(list_transform(meta.mlist, lambda m: v[m.pos])) AS value
  FROM good, meta, cb, rb)
"""


SPLIT_MALFORMED_SQL = """
WITH w AS (SELECT count(*) AS width FROM feature_spec),
p AS (SELECT idx_date, string_split(line, chr(9)) AS f FROM packed_samples),
q AS (SELECT idx_date, f[2] AS requestid, CAST(len(f) AS INTEGER) AS fields,
             CASE WHEN len(f) >= 5 THEN CAST(len(string_split(f[5], chr(2))) AS INTEGER) END
               AS value_count FROM p)
SELECT idx_date, requestid, fields, value_count,
       CASE WHEN fields = 5 AND value_count = w.width THEN 'good' ELSE 'rejected' END AS status,
       CASE WHEN fields <> 5 THEN 'fields' WHEN value_count <> w.width THEN 'width' END
         AS reason
FROM q, w
"""


def split_malformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exported line classified good or rejected, with the reason."""
    spec = feature_spec(spark, base_dir, with_bounds=False)
    parsed = E.classify_lines(E.parse_packed(_packed(spark, base_dir)), spec.width, False)
    return parsed.select("idx_date", "requestid", F.col("fields").cast("int"),
                         F.col("value_count").cast("int"), "status", "reason")


PROJECT_SLOTS_SQL = _SQL_LINES + """
SELECT idx_date, requestid, list_transform(meta.mlist, lambda m: v[m.pos]) AS slot_values
FROM good, meta
"""


def project_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model's slot values of each good line, in slot order."""
    spec = feature_spec(spark, base_dir, with_bounds=False)
    return good_samples(spark, base_dir, spec).select(
        "idx_date", "requestid", E.slot_values(spec).alias("slot_values"))


BUCKETIZE_FEATURES_SQL = _SQL_LINES + f"""
, s AS (SELECT idx_date, requestid, unnest(list_filter(meta.mlist,
           lambda m: m.kind IN ('count', 'ratio'))) AS m, v FROM good, meta)
SELECT idx_date, requestid, m.slot AS slot, v[m.pos] AS value,
       {_SQL_BUCKET.replace('x', sql_float('v[m.pos]')).replace('bb',
        "CASE WHEN m.kind = 'count' THEN cb.b ELSE rb.b END")} AS bucket
FROM s, cb, rb
"""


def bucketize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and ratio slot values with their serving buckets."""
    spec = feature_spec(spark, base_dir)
    return (good_samples(spark, base_dir, spec)
            .select("idx_date", "requestid", F.inline(E.bucketized_slots(spec))))


TOKENIZE_FEATURES_SQL = _SQL_LINES + f"""
SELECT idx_date, requestid, {_sql_tokens()} AS tokens FROM good, meta, cb, rb
"""


def tokenize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One token per model slot for each good line."""
    spec = feature_spec(spark, base_dir)
    return good_samples(spark, base_dir, spec).select(
        "idx_date", "requestid", E.slot_tokens(spec).alias("tokens"))


BUILD_VOCABULARY_SQL = _SQL_LINES + f"""
, t AS (SELECT unnest({_sql_tokens()}) AS token,
               unnest(list_transform(meta.mlist, lambda m: m.slot)) AS slot
        FROM good, meta, cb, rb)
SELECT token, slot, count(*) AS occurrences FROM t GROUP BY 1, 2
"""


def build_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct slot tokens of the good lines and how often each occurs."""
    spec = feature_spec(spark, base_dir)
    return E.build_vocabulary(good_samples(spark, base_dir, spec), spec)


def hash_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed SipHash ids of every distinct slot token."""
    spec = feature_spec(spark, base_dir)
    vocab = E.build_vocabulary(good_samples(spark, base_dir, spec), spec).select("token")
    return E.hash_tokens(vocab)


def sign_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """64-bit signatures of the creative and bundle of every ad_log row."""
    log = read_table(spark, base_dir, "ad_log")
    return log.select("request_id", "crid", sign_string(F.col("crid")).alias("crid_sig"),
                      "bundle", sign_string(F.col("bundle")).alias("bundle_sig"))


def sign_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One slot-form signature id per model slot of each good line."""
    spec = feature_spec(spark, base_dir, with_bounds=False)
    return good_samples(spark, base_dir, spec).select(
        "idx_date", "requestid", E.slot_ids(spec).alias("ids"))


def build_request_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The serving request JSON of each good line."""
    spec = feature_spec(spark, base_dir, with_bounds=False)
    return good_samples(spark, base_dir, spec).select(
        "idx_date", "requestid", E.request_payload(spec).alias("payload"))


def lookup_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input vectors of each good line from the current embedding table."""
    spec = feature_spec(spark, base_dir)
    table = read_table(spark, base_dir, "embedding_state")
    return E.lookup_vectors(good_samples(spark, base_dir, spec), spec, table,
                            ["idx_date", "requestid"])


ENCODE_SAMPLES_SQL = _SQL_LINES + f"""
, t AS (SELECT idx_date, requestid, unnest({_sql_tokens()}) AS token,
               unnest(list_transform(meta.mlist, lambda m: m.slot)) AS slot
        FROM good, meta, cb, rb WHERE is_click IN ('0', '1'))
SELECT t.idx_date, t.requestid, t.slot, t.token, e.id
FROM t LEFT JOIN embedding_state e ON e.token = t.token
"""


def encode_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per good line and slot: the bucketed token and its embedding id."""
    spec = feature_spec(spark, base_dir)
    good = good_samples(spark, base_dir, spec, check_label=True)
    tokens = E.explode_tokens(good, spec, ["idx_date", "requestid"])
    table = read_table(spark, base_dir, "embedding_state")
    return E.lookup_ids(tokens, table).select("idx_date", "requestid", "slot", "token", "id")


def shard_and_batch(spark: SparkSession, base_dir: str, workers: int = 4,
                    batch: int = 1024, epochs: int = 1, seed: int = 0) -> DataFrame:
    """Good lines split among ``workers`` and cut into batches per epoch.

    A line's shard and order follow from a seeded hash of the line and the
    epoch, so the same seed gives the same batches however the files are
    split.  Positions inside a shard come from a rank within ``HASH_RANGES``
    ranges of the hash plus an offset per range, so no window ever holds a
    whole shard.
    """
    spec = feature_spec(spark, base_dir, with_bounds=False)
    rows = (good_samples(spark, base_dir, spec)
            .select("idx_date", "requestid", F.xxhash64("idx_date", "line").alias("_line"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
            .withColumn("_h", F.xxhash64(F.lit(seed), F.col("epoch"), F.col("_line")))
            .withColumn("shard", F.pmod(F.col("_h"), F.lit(workers)).cast("int"))
            .withColumn("_part", F.pmod(F.xxhash64("_h"), F.lit(HASH_RANGES))))
    local_w = Window.partitionBy("epoch", "shard", "_part").orderBy("_h", "idx_date", "requestid")
    rows = rows.withColumn("_local", F.row_number().over(local_w) - 1)
    counts = rows.groupBy("epoch", "shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    off_w = (Window.partitionBy("epoch", "shard").orderBy("_part")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("epoch", "shard", "_part",
                            F.coalesce(F.sum("_n").over(off_w), F.lit(0)).alias("_off"))
    g = F.col("_off") + F.col("_local")
    return (rows.join(offsets, ["epoch", "shard", "_part"])
            .select("idx_date", "requestid", F.col("epoch").cast("int"), "shard",
                    F.floor(g / batch).cast("long").alias("batch"),
                    F.pmod(g, F.lit(batch)).cast("int").alias("pos")))


# ------------------------------------------------------------ exports

def _range_end(df: DataFrame, end: str | None) -> str | None:
    if end is not None:
        return end
    r = df.agg(F.max("idx_date")).first()
    return r[0]


COMPACT_PARTITIONS_SQL = """
SELECT strftime(least(last_day(strptime(idx_date, '%Y%m%d')),
                      (SELECT max(strptime(idx_date, '%Y%m%d')) FROM packed_samples)),
                '%Y%m%d') AS part_day, idx_date, line
FROM packed_samples
"""


def compact_partitions(spark: SparkSession, base_dir: str, start: str | None = None,
                       end: str | None = None) -> DataFrame:
    """Daily partitions rewritten into month partitions clipped to the range."""
    packed = _packed(spark, base_dir)
    end = _range_end(packed, end)
    if start is not None:
        packed = packed.where(F.col("idx_date") >= start)
    packed = packed.where(F.col("idx_date") <= end)
    end_day = F.lit(dt.datetime.strptime(end, "%Y%m%d").date())
    out = packed.select(E.month_partition(day_from_yyyymmdd(F.col("idx_date")), end_day)
                        .alias("part_day"), "idx_date", "line")
    path = run_folder(spark, "compacted_samples")
    exports.write_partitions(out, path, "part_day")
    return exports.read_partitions(spark, path, "part_day").select("part_day", "idx_date", "line")


def build_signed_samples(spark: SparkSession, base_dir: str, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Good lines with every feature signed, compacted into month partitions."""
    spec = feature_spec(spark, base_dir, with_bounds=False)
    packed = _packed(spark, base_dir)
    end = _range_end(packed, end)
    if start is not None:
        packed = packed.where(F.col("idx_date") >= start)
    packed = packed.where(F.col("idx_date") <= end)
    good = E.good_lines(packed, spec.width, check_label=True)
    end_day = F.lit(dt.datetime.strptime(end, "%Y%m%d").date())
    out = good.select(E.month_partition(day_from_yyyymmdd(F.col("idx_date")), end_day)
                      .alias("part_day"), "user_id", "requestid", "combination_un_id",
                      "is_click", E.signed_features().alias("features"))
    path = run_folder(spark, "signed_samples")
    exports.write_partitions(out, path, "part_day")
    return exports.read_partitions(spark, path, "part_day").select(
        "part_day", "user_id", "requestid", "combination_un_id", "is_click", "features")


READ_PACKED_SAMPLES_SQL = """
WITH w AS (SELECT count(*) AS width FROM feature_spec),
p AS (SELECT idx_date, string_split(line, chr(9)) AS f FROM packed_samples)
SELECT idx_date, f[1] AS user_id, f[2] AS requestid, f[3] AS combination_un_id,
       CAST(f[4] AS FLOAT) AS label, string_split(f[5], chr(2)) AS features
FROM p, w WHERE len(f) = 5 AND len(string_split(f[5], chr(2))) = w.width
  AND f[4] IN ('0', '1')
"""


def read_packed_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good exported lines as typed columns; rejected lines are quarantined."""
    spec = feature_spec(spark, base_dir, with_bounds=False)
    parsed = E.classify_lines(E.parse_packed(_packed(spark, base_dir)), spec.width, True)
    root = run_folder(spark, "packed_reader")
    exports.quarantine_and_report(parsed, root)
    good = parsed.where(F.col("status") == "good")
    return good.select("idx_date", "user_id", "requestid", "combination_un_id",
                       F.col("is_click").cast("float").alias("label"), "features")


EXPORT_PACKED_SAMPLES_SQL = """
WITH w AS (SELECT count(*) AS width FROM feature_spec),
p AS (SELECT idx_date, line, string_split(line, chr(9)) AS f FROM packed_samples)
SELECT idx_date, line FROM p, w
WHERE len(f) = 5 AND len(string_split(f[5], chr(2))) = w.width AND f[4] IN ('0', '1')
"""


def export_packed_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good lines rebuilt from columns and written as gzip TSV per day."""
    spec = feature_spec(spark, base_dir, with_bounds=False)
    good = good_samples(spark, base_dir, spec, check_label=True)
    lines = good.select("idx_date", F.concat_ws(
        E.FIELD_SEP, "user_id", "requestid", "combination_un_id", "is_click",
        F.array_join("features", E.VALUE_SEP)).alias("line"))
    root = run_folder(spark, "packed_export")
    exports.write_text_days(lines, root, "idx_date")
    return exports.read_text_days(spark, root, "idx_date")


WRITE_PREDICTIONS_SQL = f"""
SELECT request_id, concat_ws(chr(9), coalesce(deviceid, ''), CAST(isclick AS VARCHAR),
       CAST(isconv AS VARCHAR), CAST(pctr AS VARCHAR), CAST(pcvr AS VARCHAR)) AS line
FROM labelled_log
WHERE isclick IN (0, 1) AND isconv IN (0, 1) AND pctr IS NOT NULL AND pcvr IS NOT NULL
"""


def write_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels and logged probabilities of both tasks written as TSV lines."""
    log = read_table(spark, base_dir, "labelled_log").where(
        F.col("isclick").isin(0, 1) & F.col("isconv").isin(0, 1)
        & F.col("pctr").isNotNull() & F.col("pcvr").isNotNull())
    out = log.select("request_id", F.concat_ws(
        "\t", F.coalesce("deviceid", F.lit("")), F.col("isclick").cast("string"),
        F.col("isconv").cast("string"), F.col("pctr").cast("string"),
        F.col("pcvr").cast("string")).alias("line"))
    exports.write_lines(out.select("line"), run_folder(spark, "predictions"))
    return out


EXPORT_EMBEDDINGS_SQL = """
SELECT id, split_part(token, chr(1) || chr(1), 1) AS feature,
       substr(token, instr(token, chr(1) || chr(1)) + 2) AS value, slot, emb
FROM embedding_state
"""


def export_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embedding table with ids, source feature and value, and vectors.

    Writes three outputs: vectors alone, ids with vectors, and ids with
    tokens and vectors.
    """
    table = read_table(spark, base_dir, "embedding_state")
    pos = F.instr(F.col("token"), E.TOKEN_SEP)
    out = table.select(
        "id",
        F.when(pos > 0, F.expr("substring(token, 1, instr(token, '\u0001\u0001') - 1)"))
        .otherwise(F.col("token")).alias("feature"),
        F.when(pos > 0, F.expr("substring(token, instr(token, '\u0001\u0001') + 2)"))
        .alias("value"),
        "slot", "emb")
    exports.write_embeddings(out, run_folder(spark, "embeddings"))
    return out


def evict_embeddings(spark: SparkSession, base_dir: str, keep: int = 100_000_000) -> DataFrame:
    """Refresh last-seen dates from the samples and keep the ``keep`` newest ids."""
    spec = feature_spec(spark, base_dir)
    good = good_samples(spark, base_dir, spec, check_label=True)
    seen = (E.explode_tokens(good, spec, ["idx_date"])
            .groupBy("token").agg(F.max(day_from_yyyymmdd(F.col("idx_date"))).alias("seen")))
    table = read_table(spark, base_dir, "embedding_state")
    refreshed = (table.join(seen, "token", "left")
                 .select("id", "token", F.greatest("last_seen", "seen").alias("last_seen")))
    return keep_most_recent(refreshed, keep)


def keep_most_recent(table: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` rows with the latest ``last_seen``, ties by smaller id; null dates come last.

    A per-day histogram (one row per day) finds the cut-off day; days after
    it are kept whole, and of that day the smallest ids.
    """
    table = materialize(table, "embedding_dates")
    per_day = sorted(table.groupBy("last_seen").count().collect(),
                     key=lambda r: r[0] or dt.date.min, reverse=True)
    room = keep
    for cutoff, n in per_day:
        if n > room:
            newer = F.col("last_seen").isNotNull() if cutoff is None else F.col("last_seen") > F.lit(cutoff)
            on_cut = table.where(F.col("last_seen").eqNullSafe(F.lit(cutoff)))
            return table.where(newer).unionByName(smallest_ids(on_cut, room))
        room -= n
    return table


# Rows that may be sorted at once to pick the smallest ids.
SORTED_ROWS = 1_000_000


def smallest_ids(rows: DataFrame, k: int, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """The ``k`` rows with the smallest ``id`` (a long), found by counting ids by their leading bits.

    Ranges below the one that holds the ``k``-th id are kept whole.  That
    range is divided by the next ten bits until few enough rows are left.
    """
    kept, shift = [], 64
    in_order = F.col("id").bitwiseXOR(F.lit(-2**63))  # as unsigned numbers, in the order of the ids
    while shift > 4:
        shift -= 10
        leading = F.shiftrightunsigned(in_order, shift)
        ranges = sorted(rows.groupBy(leading.alias("leading")).count().collect())  # 1,024 at most
        for start, n in ranges:
            if n > k:
                break
            k -= n
        else:
            return reduce(DataFrame.unionByName, [*kept, rows])
        kept.append(rows.where(leading < start))
        rows = rows.where(leading == start)
        if n <= sorted_rows:
            break
    return reduce(DataFrame.unionByName, [*kept, rows.orderBy("id").limit(k)])


EVICT_EMBEDDINGS_SQL = _SQL_LINES + f"""
, t AS (SELECT idx_date, unnest({_sql_tokens()}) AS token FROM good, meta, cb, rb
        WHERE is_click IN ('0', '1')),
s AS (SELECT token, max(strptime(idx_date, '%Y%m%d')::DATE) AS seen FROM t GROUP BY 1)
SELECT e.id, e.token, greatest(e.last_seen, coalesce(s.seen, e.last_seen)) AS last_seen
FROM embedding_state e LEFT JOIN s USING (token)
"""

LOOKUP_EMBEDDINGS_SQL = _SQL_LINES + f"""
, t AS (SELECT row_number() OVER () AS rn, idx_date, requestid, {_sql_tokens()} AS toks
        FROM good, meta, cb, rb),
u AS (SELECT rn, idx_date, requestid, unnest(toks) AS token,
             unnest(range(len(toks))) AS i FROM t),
j AS (SELECT u.*, e.emb FROM u LEFT JOIN embedding_state e ON e.token = u.token)
SELECT idx_date, requestid,
       flatten(list(coalesce(emb, list_transform(range(9), lambda k: CAST(0 AS FLOAT)))
                    ORDER BY i)) AS model_input,
       CAST(count(emb) AS INTEGER) AS hits
FROM j GROUP BY rn, idx_date, requestid
"""
