"""Time-decayed per-device profiles.

A profile counts, per device and event type (``imp`` impressions, ``clk``
clicks), the total events and the events per value of a few ad and device
dimensions.  Each day the previous state is decayed by ``rate`` and the
day's counts are added; devices idle for more than ``ttl`` days are dropped:

    state(D) = expire(rate * state(D-1) + counts(D))

Stored snapshots are text lines ``<device id>\\t\\t<JSON document>``.  Inside
the jobs a profile is *long*: one row per (device, event, dim, value) with
a ``weight``, totals having NULL ``dim`` and ``value``, plus the device's
``last_active`` date.  Decay is then a multiplication and merging a
``sum``; both combine map-side, and no row grows with a device's history.

Per-line features (top values, buckets) are computed with higher-order
functions on the parsed document, so they need no shuffle at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrkit.functions.buckets import (PROFILE_COUNT_BOUNDS, PROFILE_CTR_BOUNDS,
                                      bucket_text)
from ctrkit.functions.cleaning import PAD, day_from_yyyymmdd, fill_text

EVENTS = ("imp", "clk")
DECAY_RATE = 0.98
TTL_DAYS = 90
TOP_K = 50
# Dimensions the daily profile job tracks.
TRACKED_DIMS = ("osv", "advertiser_id", "bundle", "cid", "crid")
# Dimensions the profile feature reader expects (untracked ones give padding).
FEATURE_DIMS = ("display", "cid", "bundle", "pub", "subcat", "adid",
                "advertiser_id", "tagid", "size", "crid", "make", "state",
                "adtype", "month", "camera_pixels", "osv", "reward", "appcat",
                "os", "chipset", "devicetype", "city", "model", "hour")
# Dimensions whose bare top values form the ordered sequence features.
SEQUENCE_DIMS = ("advertiser_id", "cid", "crid", "adid")

BLOCK_TYPE = "struct<cnt:double,dims:map<string,map<string,double>>>"
FLAT_COLUMNS = ("as_of", "deviceid", "event", "dim", "value", "weight",
                "last_active")


# ---------------------------------------------------------------------------
# Stored lines <-> parsed documents <-> long rows
# ---------------------------------------------------------------------------

def _block(raw: Column) -> Column:
    """A parsed event block: ``cnt`` (0 when absent) and the dim maps."""
    dims = F.map_filter(
        F.transform_values(
            F.map_filter(raw, lambda k, v: k != "cnt"),
            lambda k, v: F.from_json(v, "map<string,double>")),
        lambda k, v: v.isNotNull())
    cnt = F.coalesce(raw["cnt"].try_cast("double"), F.lit(0.0))
    return F.when(raw.isNotNull(), F.struct(cnt.alias("cnt"), dims.alias("dims")))


def split_profile_lines(snapshot: DataFrame, day_col: str = "snapshot_day",
                        line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Separate valid lines from malformed ones.

    A valid line is an id, two tab characters and a JSON object.  Returns
    ``(good, bad)``: ``good`` holds distinct (day, line) pairs with ``uid``
    and the raw ``doc``; ``bad`` the day and raw line of rejected lines.
    """
    df = snapshot.select(F.col(day_col).alias("snapshot_day"),
                         F.col(line_col).alias("line"))
    pos = F.instr(F.col("line"), "\t\t")
    with_parts = df.select(
        "snapshot_day", "line",
        F.when(pos > 0, F.expr("substring(line, 1, instr(line, '\t\t') - 1)")).alias("uid"),
        F.when(pos > 0, F.expr("substring(line, instr(line, '\t\t') + 2)")).alias("doc"))
    ok = (F.col("doc").isNotNull()
          & F.col("doc").rlike(r"^\s*\{[\s\S]*\}\s*$")
          & F.from_json(F.col("doc"), "map<string,string>").isNotNull())
    flagged = with_parts.withColumn("ok", F.coalesce(ok, F.lit(False)))
    good = (flagged.where("ok").drop("ok")
            .dropDuplicates(["snapshot_day", "line"]))
    bad = flagged.where(~F.col("ok")).select("snapshot_day", "line")
    return good, bad


def parse_documents(good_lines: DataFrame) -> DataFrame:
    """Typed documents: ``time_s`` and ``imp``/``clk`` blocks (NULL if absent)."""
    top = F.from_json(
        F.col("doc"),
        "struct<time:bigint,imp:map<string,string>,clk:map<string,string>>")
    return (good_lines.withColumn("_p", top)
            .select("snapshot_day", "uid",
                    F.coalesce(F.col("_p.time"), F.lit(-1)).cast("long").alias("time_s"),
                    _block(F.col("_p.imp")).alias("imp"),
                    _block(F.col("_p.clk")).alias("clk"),
                    "line"))


def read_profile_documents(snapshot: DataFrame) -> DataFrame:
    """Distinct valid snapshot lines parsed into nested records."""
    good, _ = split_profile_lines(snapshot)
    return parse_documents(good)


def last_active_of(time_s: Column) -> Column:
    """The UTC date of an activity time in epoch seconds; unknown if <= 0."""
    return F.when(time_s > 0, F.to_date(F.timestamp_seconds(time_s)))


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Nested documents to long rows (one per total and per dim value)."""
    def entries(event: str) -> Column:
        b = F.col(event)
        total = F.array(F.struct(F.lit(event).alias("event"),
                                 F.lit(None).cast("string").alias("dim"),
                                 F.lit(None).cast("string").alias("value"),
                                 b["cnt"].alias("weight")))
        per_value = F.flatten(F.transform(
            F.map_entries(b["dims"]),
            lambda d: F.transform(
                F.map_entries(d["value"]),
                lambda v: F.struct(F.lit(event).alias("event"),
                                   d["key"].alias("dim"),
                                   v["key"].alias("value"),
                                   v["value"].alias("weight")))))
        return F.when(b.isNotNull(), F.concat(total, F.coalesce(
            per_value, F.array().cast(
                "array<struct<event:string,dim:string,value:string,weight:double>>"))))
    empty = F.array().cast(
        "array<struct<event:string,dim:string,value:string,weight:double>>")
    rows = F.concat(F.coalesce(entries("imp"), empty), F.coalesce(entries("clk"), empty))
    return (docs.select(day_from_yyyymmdd(F.col("snapshot_day")).alias("as_of"),
                        F.col("uid").alias("deviceid"),
                        last_active_of(F.col("time_s")).alias("last_active"),
                        F.explode(rows).alias("r"))
            .select("as_of", "deviceid", "r.event", "r.dim", "r.value",
                    "r.weight", "last_active"))


def load_profile_snapshot(snapshot: DataFrame, day: str | None = None) -> DataFrame:
    """Stored lines (optionally of one ``yyyyMMdd`` day) as long rows."""
    if day is not None:
        snapshot = snapshot.where(F.col("snapshot_day") == day)
    return flatten_documents(read_profile_documents(snapshot))


def _json_number(c: Column) -> Column:
    return c.cast("string")


def nest_profiles(flat: DataFrame) -> DataFrame:
    """Long rows to one JSON document per (as_of, device).

    The document holds ``time`` (epoch seconds of ``last_active`` at
    00:00 UTC, or -1) and one object per event present with ``cnt`` and
    one object per dim mapping value to weight.
    """
    keys = ["as_of", "deviceid", "event"]
    # Rows repeating a key (two stored lines of one device) are added up:
    # a JSON document holds each key once.
    flat = flat.groupBy(*keys, "dim", "value").agg(F.sum("weight").alias("weight"),
                                                   F.max("last_active").alias("last_active"))
    per_dim = (flat.where(F.col("dim").isNotNull())
               .groupBy(*keys, "dim")
               .agg(F.map_from_entries(F.collect_list(F.struct("value", "weight")))
                    .alias("vals")))
    dims = per_dim.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("dim", "vals"))).alias("dims"))
    totals = (flat.groupBy(*keys)
              .agg(F.sum(F.when(F.col("dim").isNull(), F.col("weight"))).alias("cnt"),
                   F.max("last_active").alias("last_active")))
    blocks = totals.join(dims, on=keys, how="left")
    block_json = F.concat(
        F.lit('{"cnt":'), _json_number(F.coalesce(F.col("cnt"), F.lit(0.0))),
        F.when((F.col("dims").isNull()) | (F.size("dims") == 0), F.lit("}"))
        .otherwise(F.concat(F.lit(","), F.expr("substring(to_json(dims), 2)"))))
    blocks = blocks.select("as_of", "deviceid", "event", "last_active",
                           block_json.alias("block"))
    docs = blocks.groupBy("as_of", "deviceid").agg(
        F.max("last_active").alias("last_active"),
        F.first(F.when(F.col("event") == "imp", F.col("block")), ignorenulls=True).alias("imp"),
        F.first(F.when(F.col("event") == "clk", F.col("block")), ignorenulls=True).alias("clk"))
    return docs.select("as_of", "deviceid", _stored_line("imp", "clk").alias("line"))


def _stored_line(imp: Column | str, clk: Column | str) -> Column:
    """The stored line of a row's ``deviceid`` and ``last_active``, from the text of its blocks (NULL if absent)."""
    time_s = F.coalesce(F.unix_timestamp(F.col("last_active").cast("timestamp")), F.lit(-1).cast("long"))
    blocks = [F.coalesce(F.concat(F.lit(f',"{ev}":'), block), F.lit("")) for ev, block in (("imp", imp), ("clk", clk))]
    return F.concat("deviceid", F.lit("\t\t"), F.lit('{"time":'), time_s.cast("string"), *blocks, F.lit("}"))


def _json_name(c: str) -> Column:
    """A text as the name of a JSON field, colon included; NULL stays NULL."""
    field = F.to_json(F.create_map(F.coalesce(F.col(c), F.lit("")), F.lit(0)))
    return F.when(F.col(c).isNotNull(), field.substr(F.lit(2), F.length(field) - 3))


def span_lines(spans: DataFrame, days: Sequence[dt.date], rate: float = DECAY_RATE) -> DataFrame:
    """The stored lines ``(as_of, deviceid, line)`` of each of ``days``, from their ``profile_spans``.

    A device's spans are gathered once, and the lines of all days are made from
    them, so what is exchanged grows with the counts and not with the days.
    """
    first = min(days)
    asked = F.array(*[F.struct(F.lit(d).alias("day"), F.pow(F.lit(rate), F.lit(float((d - first).days))).alias("decay"))
                      for d in sorted(set(days))])
    devices = (spans.repartition("deviceid")
               .select("deviceid", "event", _json_name("dim").alias("dim"), F.struct(
                   "since", "until", "weight", "last_active", F.coalesce(_json_name("value"), F.lit("")).alias("name"))
                   .alias("span"))
               .groupBy("deviceid", "event", "dim").agg(F.collect_list("span").alias("spans"))
               .groupBy("deviceid").agg(F.collect_list(F.struct("event", "dim", "spans")).alias("parts")))

    def part_on(part: Column, at: Column) -> Column:
        valid = F.filter(part["spans"], lambda s: (s["since"] <= at["day"]) & (s["until"] >= at["day"]))
        weights = F.transform(valid, lambda s: F.concat(s["name"], _json_number(s["weight"] * at["decay"])))
        seen = F.when(part["dim"].isNull(), F.array_max(F.transform(valid, lambda s: s["last_active"])))
        return F.struct(part["event"].alias("event"), part["dim"].alias("dim"),
                        F.array_join(weights, ",").alias("weights"), seen.alias("seen"))

    by_day = devices.select("deviceid", F.inline(F.transform(asked, lambda at: F.struct(
        at["day"].alias("as_of"), F.filter(F.transform("parts", lambda p: part_on(p, at)),
                                           lambda p: p["weights"] != "").alias("parts")))))

    def block(event: str) -> Column:
        parts = F.filter("parts", lambda p: p["event"] == event)
        total = F.get(F.filter(parts, lambda p: p["dim"].isNull()), F.lit(0))["weights"]
        dims = F.transform(F.filter(parts, lambda p: p["dim"].isNotNull()),
                           lambda p: F.concat(F.lit(","), p["dim"], F.lit("{"), p["weights"], F.lit("}")))
        return F.when(F.size(parts) > 0, F.concat(F.lit('{"cnt":'), F.coalesce(total, F.lit("0.0")),
                                                  F.array_join(dims, ""), F.lit("}")))

    return (by_day.where(F.size("parts") > 0)
            .withColumn("last_active", F.array_max(F.transform("parts", lambda p: p["seen"])))
            .select("as_of", "deviceid", _stored_line(block("imp"), block("clk")).alias("line")))


# ---------------------------------------------------------------------------
# Daily counts and state transitions
# ---------------------------------------------------------------------------

def daily_profile(log: DataFrame, dims: Sequence[str] = TRACKED_DIMS,
                  day_col: str = "p_day") -> DataFrame:
    """Per day, device and event: the total and the count per dim value.

    ``imp`` counts rows shown (``show_type`` '1'), ``clk`` rows clicked
    (``click_type`` '1'); a row can be both.  Device ids and values take
    '_' for NULL or ''.  Counting is a partial (map-side) aggregation, so a
    hot device never sends more than one row per key from each task.
    """
    pairs = F.array(
        F.struct(F.lit(None).cast("string").alias("dim"),
                 F.lit(None).cast("string").alias("value")),
        *[F.struct(F.lit(d).alias("dim"), fill_text(F.col(d)).alias("value"))
          for d in dims])
    ev = F.filter(
        F.array(F.when(F.col("show_type") == "1", F.lit("imp")),
                F.when(F.col("click_type") == "1", F.lit("clk"))),
        lambda e: e.isNotNull())
    return (log.select(F.col(day_col).alias("day"),
                       fill_text(F.col("deviceid")).alias("deviceid"),
                       F.explode(ev).alias("event"),
                       pairs.alias("pairs"))
            .select("day", "deviceid", "event", F.inline("pairs"))
            .groupBy("day", "deviceid", "event", "dim", "value")
            .agg(F.count(F.lit(1)).alias("cnt")))


def combine_event_profiles(daily: DataFrame) -> DataFrame:
    """One record per (day, device): ``imp`` and ``clk`` blocks, NULL if absent."""
    keys = ["day", "deviceid", "event"]
    per_dim = (daily.where(F.col("dim").isNotNull())
               .groupBy(*keys, "dim")
               .agg(F.map_from_entries(F.collect_list(
                   F.struct("value", F.col("cnt").cast("double")))).alias("vals")))
    dims = per_dim.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("dim", "vals"))).alias("dims"))
    totals = (daily.where(F.col("dim").isNull())
              .select(*keys, F.col("cnt").cast("double").alias("cnt")))
    empty = F.create_map().cast("map<string,map<string,double>>")
    blocks = (totals.join(dims, on=keys, how="left")
              .select(*keys, F.struct("cnt", F.coalesce("dims", empty).alias("dims"))
                      .alias("b")))
    return blocks.groupBy("day", "deviceid").agg(
        F.first(F.when(F.col("event") == "imp", F.col("b")), ignorenulls=True).alias("imp"),
        F.first(F.when(F.col("event") == "clk", F.col("b")), ignorenulls=True).alias("clk"))


def decay_profile(flat: DataFrame, rate: float = DECAY_RATE) -> DataFrame:
    """Age a snapshot by one day: weights times ``rate``, ``as_of`` + 1."""
    return flat.select(F.date_add("as_of", 1).alias("as_of"), "deviceid", "event",
                       "dim", "value", (F.col("weight") * F.lit(rate)).alias("weight"),
                       "last_active")


def _merge_sides(sides: DataFrame, as_of: Column) -> DataFrame:
    """Sum tagged sides per key; drop values <= 0 where both sides had the dim.

    ``sides`` has deviceid, event, dim, value, weight, last_active and
    ``side`` (0 or 1).  A device's last activity is aggregated on its own and
    joined back, so a device with very many values is never in one task.
    """
    keyed = sides.groupBy("deviceid", "event", "dim", "value").agg(
        F.sum("weight").alias("weight"),
        F.max(F.when(F.col("side") == 0, 1).otherwise(0)).alias("s0"),
        F.max(F.when(F.col("side") == 1, 1).otherwise(0)).alias("s1"))
    dim_w = Window.partitionBy("deviceid", "event", "dim")
    active = sides.groupBy(F.col("deviceid").alias("_device")).agg(F.max("last_active").alias("_active"))
    both = (F.max("s0").over(dim_w) == 1) & (F.max("s1").over(dim_w) == 1)
    judged = keyed.withColumn("both", both)
    out = judged.join(active, F.col("deviceid").eqNullSafe(F.col("_device"))).select(
        "deviceid", "event", "dim", "value", "weight", F.col("_active").alias("last_active"),
        (F.col("dim").isNotNull() & F.col("both") & (F.col("weight") <= 0)).alias("drop"))
    return out.where(~F.col("drop")).select(
        as_of.alias("as_of"), "deviceid", "event", "dim", "value", "weight",
        "last_active")


def merge_profiles(a: DataFrame, b: DataFrame, as_of) -> DataFrame:
    """Add two snapshots key by key; keep the later activity date.

    ``as_of`` (a date) labels the result, normally the later snapshot day.
    """
    sides = (a.withColumn("side", F.lit(0)).unionByName(b.withColumn("side", F.lit(1)))
             .drop("as_of"))
    return _merge_sides(sides, F.lit(as_of).cast("date"))


def expire(flat: DataFrame, day: Column, ttl: int = TTL_DAYS) -> DataFrame:
    """Drop rows of devices idle for more than ``ttl`` days before ``day``."""
    return flat.where(F.col("last_active").isNull()
                      | (F.datediff(day, F.col("last_active")) <= ttl))


def expire_documents(docs: DataFrame, day: Column, ttl: int = TTL_DAYS) -> DataFrame:
    """Distinct ids of parsed lines that survive expiry, with their latest time."""
    per_id = docs.groupBy("snapshot_day", F.col("uid").alias("deviceid")).agg(
        F.max("time_s").alias("time_s"))
    la = last_active_of(F.col("time_s"))
    return per_id.where((F.col("time_s") <= 0) | (F.datediff(day, la) <= ttl))


def advance_profile(previous: DataFrame, counts: DataFrame, day,
                    rate: float = DECAY_RATE, ttl: int = TTL_DAYS) -> DataFrame:
    """One daily step: decay ``previous``, add the day's ``counts``, expire.

    ``previous`` are long rows of the day before (may be empty); ``counts``
    are ``daily_profile`` rows of ``day`` (other days are ignored).
    """
    d = F.lit(day).cast("date")
    prev = previous.select("deviceid", "event", "dim", "value",
                           (F.col("weight") * F.lit(rate)).alias("weight"),
                           "last_active", F.lit(0).alias("side"))
    today = (counts.where(F.col("day") == d)
             .select("deviceid", "event", "dim", "value",
                     F.col("cnt").cast("double").alias("weight"),
                     d.alias("last_active"), F.lit(1).alias("side")))
    merged = _merge_sides(prev.unionByName(today), d)
    return expire(merged, d, ttl)


def day_span(start: Column, end: Column | str) -> Column:
    """The dates from ``start`` to ``end`` inclusive; empty when start > end."""
    end = F.col(end) if isinstance(end, str) else end
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>"))


def profiles_as_of(counts: DataFrame, as_of_days: Sequence, rate: float = DECAY_RATE, ttl: int = TTL_DAYS,
                   start: DataFrame | None = None, start_day: dt.date | None = None) -> DataFrame:
    """Closed form of stepping the daily profile, for many days in one job.

    ``counts`` are ``daily_profile`` rows; ``as_of_days`` a list of dates.
    Stepping begins with the long rows ``start``, the state of ``start_day``,
    or with nothing.  A device's active days split into runs at gaps of
    ``ttl + 2`` days or more (its state was dropped in between); a run is
    visible from its first day until ``ttl`` days after its last.

    The decayed sum of each value is kept running over the days on which the
    value occurs.  Such a sum holds, decayed further, until the value's next
    day, and is written out once for each requested day up to then; rows are
    not exchanged after that.  They are spread by device and value before, so a
    device with very many is never in one task.
    """
    days = sorted(set(as_of_days))
    lo = F.lit(days[0]).cast("date")
    spread = profile_spans(counts, days, rate, ttl, start, start_day).withColumn(
        "as_of", F.explode(day_span(F.col("since"), F.col("until"))))
    if len(days) <= (days[-1] - days[0]).days:  # one row per day asked for: bounded by the calendar
        asked = counts.sparkSession.createDataFrame([(d,) for d in days], "as_of date")
        spread = spread.join(F.broadcast(asked), "as_of", "left_semi")
    seen = F.array_max(F.filter("event_days", lambda d: d <= F.col("as_of")))
    return spread.withColumns({"weight": F.col("weight") * F.pow(F.lit(rate), F.datediff("as_of", lo)),
                               "last_active": F.coalesce(seen, "last_active")}).select(*FLAT_COLUMNS)


def profile_spans(counts: DataFrame, days: Sequence[dt.date], rate: float = DECAY_RATE, ttl: int = TTL_DAYS,
                  start: DataFrame | None = None, start_day: dt.date | None = None) -> DataFrame:
    """The weights behind ``profiles_as_of``, one row for each span of days without a new count of the value.

    ``weight`` is as of the first of ``days``: on a day from ``since`` to
    ``until`` it has decayed by the days between.  ``last_active`` is the
    device's last activity when the span begins, and ``event_days`` are all
    its days with events, one for each calendar day at most.
    """
    lo, hi = F.lit(min(days)).cast("date"), F.lit(max(days)).cast("date")
    placed = _placed_weights(counts, hi, ttl, start, start_day)
    own = Window.partitionBy("deviceid", "event", "dim", "value", "run").orderBy("day")
    # Weights are summed as of the first day asked for, from which each later day's follow.
    as_of_first = F.pow(F.lit(rate), F.datediff(lo, "day"))
    return placed.select(
        "deviceid", "event", "dim", "value", F.greatest("day", lo).alias("since"),
        F.least(F.date_sub(F.lead("day").over(own), 1), "visible_to", "gone_after", hi).alias("until"),
        F.when(F.col("weight") <= 0, F.col("weight") * as_of_first)
        .otherwise(F.sum(F.greatest("weight", F.lit(0.0)) * as_of_first).over(own)).alias("weight"),
        F.col("_last").alias("last_active"), "event_days").where("since <= until")


def _placed_weights(counts: DataFrame, hi: Column, ttl: int, start: DataFrame | None,
                    start_day: dt.date | None) -> DataFrame:
    """Each day's weights with the run of their device, its last visible day and the device's days with events."""
    counts = counts.where(F.col("day") <= hi)
    given = counts.select("deviceid", "event", "dim", "value", F.col("cnt").cast("double").alias("weight"), "day",
                          F.col("day").alias("active"), F.col("day").alias("_last"), hi.alias("gone_after"))
    happened = F.col("day")
    if start is not None:
        counts = counts.where(F.col("day") > F.lit(start_day))
        given = given.where(F.col("day") > F.lit(start_day)).unionByName(_stored_weights(start, start_day, counts, hi, ttl))
        happened = F.when(F.col("day") > F.lit(start_day), F.col("day"))
    active = given.where(F.col("dim").isNull()).groupBy("deviceid", "active").agg(F.max(happened).alias("happened"))
    w = Window.partitionBy("deviceid").orderBy("active")
    runs = (active
            .withColumn("prev", F.lag("active").over(w))
            .withColumn("brk", F.when(F.col("prev").isNull()
                                      | (F.datediff("active", "prev") >= ttl + 2), 1)
                        .otherwise(0))
            .withColumn("run", F.sum("brk").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    run_w = Window.partitionBy("deviceid", "run")
    spans = runs.select("deviceid", "active", "run",
                        F.date_add(F.max("active").over(run_w), ttl).alias("visible_to"),
                        F.collect_list("happened").over(run_w).alias("event_days"))
    # Both sides grow with the log, so neither is broadcast, however well it compresses.
    return given.join(spans.hint("merge"), ["deviceid", "active"])


def _stored_weights(start: DataFrame, start_day: dt.date, counts: DataFrame, end: Column, ttl: int) -> DataFrame:
    """A stored state as weights of ``start_day``, with the day each device counts as ``active``.

    Expiry is judged from the day after ``start_day`` on, so a device idle for
    longer counts as active ``ttl`` days before it.  A device whose activity
    is unknown never expires before its next event: it counts as active on
    that day.  A value without weight is gone once its dimension gets counts.
    """
    day = F.lit(start_day).cast("date")
    seen = counts.groupBy("deviceid").agg(F.min("day").alias("next_event"))
    touched = (counts.where(F.col("dim").isNotNull()).groupBy("deviceid", "event", "dim")
               .agg(F.date_sub(F.min("day"), 1).alias("untouched_to")))
    state = start.groupBy("deviceid", "event", "dim", "value").agg(F.sum("weight").alias("weight"))
    known = start.groupBy("deviceid").agg(F.max("last_active").alias("_last"))
    active = (F.when(F.col("_last").isNull(), F.coalesce("next_event", end))
              .otherwise(F.greatest("_last", F.date_sub(day, ttl))))
    gone = F.when(F.col("weight") <= 0, F.col("untouched_to"))
    return (state.join(known.hint("merge"), "deviceid").join(seen.hint("merge"), "deviceid", "left")
            .join(touched.hint("merge"), ["deviceid", "event", "dim"], "left")
            .select("deviceid", "event", "dim", "value", "weight", day.alias("day"), active.alias("active"), "_last",
                    F.coalesce(gone, end).alias("gone_after")))


# ---------------------------------------------------------------------------
# Per-line features
# ---------------------------------------------------------------------------

def _ranked_entries(m: Column) -> Column:
    """Map entries ordered by weight rounded to 9 places desc, then value."""
    def cmp(l, r):
        lw, rw = F.round(l["value"], 9), F.round(r["value"], 9)
        return (F.when(lw > rw, -1).when(lw < rw, 1)
                .when(l["key"] < r["key"], -1).when(l["key"] > r["key"], 1)
                .otherwise(0))
    return F.array_sort(F.map_entries(m), cmp)


def pad_to(arr: Column, k: int, pad: str = PAD) -> Column:
    """First ``k`` items of ``arr`` padded with ``pad`` to exactly ``k``."""
    return F.slice(F.concat(F.coalesce(arr, F.array().cast("array<string>")),
                            F.array_repeat(F.lit(pad), k)), 1, k)


def top_value_tokens(m: Column, k: int = TOP_K,
                     bounds: Sequence[float] = PROFILE_COUNT_BOUNDS) -> Column:
    """The heaviest ``k`` values of a value->weight map as ``value_bucket``."""
    top = F.slice(_ranked_entries(m), 1, k)
    toks = F.transform(top, lambda e: F.concat(
        e["key"], F.lit("_"), bucket_text(F.round(e["value"], 9), bounds)))
    return pad_to(toks, k)


def top_values(m: Column, k: int = TOP_K) -> Column:
    """The heaviest ``k`` values of a value->weight map, padded."""
    top = F.slice(_ranked_entries(m), 1, k)
    return pad_to(F.transform(top, lambda e: e["key"]), k)


def _ranked_sql(m: str) -> str:
    rounded = f"transform(map_entries({m}), e -> struct(e.key AS key, round(e.value, 9) AS value))"
    return (f"array_sort({rounded}, (l, r) -> CASE "
            "WHEN l.value > r.value THEN -1 WHEN l.value < r.value THEN 1 "
            "WHEN l.key < r.key THEN -1 WHEN l.key > r.key THEN 1 ELSE 0 END)")


def _pad_sql(arr: str, k: int) -> str:
    return (f"slice(concat(coalesce({arr}, CAST(array() AS array<string>)), "
            f"array_repeat('{PAD}', {k})), 1, {k})")


def top_value_tokens_sql(m: str, k: int = TOP_K,
                         bounds: Sequence[float] = PROFILE_COUNT_BOUNDS) -> Column:
    """``top_value_tokens`` of the map named by SQL text ``m``, as one expression.

    Built from SQL text so that many such columns cost one call each.
    """
    b = "array(" + ", ".join(f"CAST({float(x)!r} AS DOUBLE)" for x in bounds) + ")"
    w = "e.value"
    bucket = (f"CASE WHEN {w} IS NULL OR isnan({w}) THEN 0 "
              f"ELSE size(filter({b}, x -> {w} >= x)) END")
    toks = (f"transform(slice({_ranked_sql(m)}, 1, {k}), "
            f"e -> concat(e.key, '_', CAST({bucket} AS STRING)))")
    return F.expr(_pad_sql(toks, k))


def top_values_sql(m: str, k: int = TOP_K) -> Column:
    """``top_values`` of the map named by SQL text ``m``, as one expression."""
    return F.expr(_pad_sql(f"transform(slice({_ranked_sql(m)}, 1, {k}), e -> e.key)", k))


def _bucket_columns(imp: Column, clk: Column) -> list[Column]:
    """Count buckets of the rounded totals; rate bucket of the unrounded ratio."""
    ctr = F.round(clk / (imp + F.lit(1e-20)), 9)
    return [bucket_text(F.round(imp, 9), PROFILE_COUNT_BOUNDS).alias("u_imp_cnt_d90"),
            bucket_text(F.round(clk, 9), PROFILE_COUNT_BOUNDS).alias("u_clk_cnt_d90"),
            bucket_text(ctr, PROFILE_CTR_BOUNDS).alias("u_ctr_d90")]


def _totals() -> tuple[Column, Column]:
    return (F.coalesce(F.col("imp.cnt"), F.lit(0.0)),
            F.coalesce(F.col("clk.cnt"), F.lit(0.0)))


def profile_buckets(docs: DataFrame) -> DataFrame:
    """Bucketed impression count, click count and click rate per document."""
    imp, clk = _totals()
    out = docs.select("snapshot_day", "uid", imp.alias("_imp"), clk.alias("_clk"),
                      *_bucket_columns(imp, clk))
    return out.select("snapshot_day", "uid", F.col("_imp").alias("imp"),
                      F.col("_clk").alias("clk"), "u_imp_cnt_d90", "u_clk_cnt_d90",
                      "u_ctr_d90")


def token_column(dim: str, event: str) -> str:
    return f"u_{dim}_{event}_cnt_d90"


def sequence_column(dim: str, event: str) -> str:
    return f"u_v_{dim}_{event}_d90"


def profile_features(docs: DataFrame, k: int = TOP_K,
                     dims: Sequence[str] = FEATURE_DIMS,
                     seq_dims: Sequence[str] = SEQUENCE_DIMS) -> DataFrame:
    """Model features of each document: three buckets plus top-k arrays.

    One row per parsed line: ``u_imp_cnt_d90``, ``u_clk_cnt_d90``,
    ``u_ctr_d90``, ``u_<dim>_<event>_cnt_d90`` (value_bucket tokens) for
    every feature dim and event, and ``u_v_<dim>_<event>_d90`` (bare
    values) for the sequence dims.
    """
    imp, clk = _totals()
    cols = [F.col("snapshot_day"), F.col("uid"), *_bucket_columns(imp, clk)]
    for dim in dims:
        for ev in EVENTS:
            cols.append(top_value_tokens_sql(f"{ev}.dims['{dim}']", k)
                        .alias(token_column(dim, ev)))
    for dim in seq_dims:
        for ev in EVENTS:
            cols.append(top_values_sql(f"{ev}.dims['{dim}']", k)
                        .alias(sequence_column(dim, ev)))
    return docs.select(*cols)


def dim_top_tokens(docs: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row per (document, event, dim present): its top-k tokens."""
    per_event = docs.select(
        "snapshot_day", "uid",
        F.explode(F.array(*[F.struct(F.lit(ev).alias("event"),
                                     F.col(f"{ev}.dims").alias("dims"))
                            for ev in EVENTS])).alias("e"))
    return (per_event.where(F.col("e.dims").isNotNull())
            .select("snapshot_day", "uid", F.col("e.event").alias("event"),
                    F.explode(F.col("e.dims")).alias("dim", "vals"))
            .select("snapshot_day", "uid", "event", "dim",
                    top_value_tokens(F.col("vals"), k).alias("tokens")))


def dim_top_sequences(docs: DataFrame, k: int = TOP_K,
                      seq_dims: Sequence[str] = SEQUENCE_DIMS) -> DataFrame:
    """One row per (document, event, sequence dim): its bare top values."""
    items = [F.struct(F.lit(ev).alias("event"), F.lit(d).alias("dim"),
                      top_values_sql(f"{ev}.dims['{d}']", k).alias("top_values"))
             for ev in EVENTS for d in seq_dims]
    return docs.select("snapshot_day", "uid", F.inline(F.array(*items)))


def padding_mask(arr: Column, pad: str = PAD) -> Column:
    """0.0 where an array element is padding, else 1.0."""
    return F.transform(arr, lambda x: F.when(x == pad, F.lit(0.0)).otherwise(F.lit(1.0))
                       .cast("float"))


def join_lagged_profile(samples: DataFrame, features: DataFrame, lag: int = 2,
                        day_col: str = "p_day", device_col: str = "deviceid") -> DataFrame:
    """Attach the profile stored ``lag`` days before each sample's day.

    ``features`` carries ``snapshot_day`` (yyyyMMdd) and ``uid``.  The lag
    is applied on the profile side, so the join is a plain equi-join on
    (device, day); NULL or '' device ids use the shared '_' profile.  Hot
    devices are split by adaptive skew-join handling.
    """
    prof = (features
            .withColumn("_pday", F.date_add(day_from_yyyymmdd(F.col("snapshot_day")), lag))
            .withColumnRenamed("snapshot_day", "profile_snapshot_day"))
    keyed = samples.withColumn("_dev", fill_text(F.col(device_col)))
    # The features travel as one value, which is copied as a whole.
    names = [c for c in prof.columns if c != "_pday"]
    prof = prof.select(F.col("uid").alias("_uid"), "_pday", F.struct(*names).alias("_profile"))
    out = keyed.join(prof, (keyed["_dev"] == prof["_uid"]) & (keyed[day_col] == prof["_pday"]),
                     "left")
    return out.select(*samples.columns, *[F.col("_profile")[c].alias(c) for c in names])


def fill_profile_defaults(df: DataFrame, k: int = TOP_K,
                          bucket_default: str = "1") -> DataFrame:
    """Samples without a profile get '1' buckets and all-padding arrays."""
    buckets = {c: F.coalesce(F.col(c), F.lit(bucket_default)) for c in df.columns
               if c in ("u_imp_cnt_d90", "u_clk_cnt_d90", "u_ctr_d90")}
    arrays = [f.name for f in df.schema.fields
              if f.name.startswith("u_") and f.dataType.simpleString() == "array<string>"]
    if arrays:
        # A stored row of padding is copied as a whole; an expression would build it item by item for each sample.
        padding = df.sparkSession.createDataFrame([([PAD] * k,)], "_padding array<string>")
        df = df.join(F.broadcast(padding))
    return df.withColumns(buckets | {c: F.coalesce(c, "_padding") for c in arrays}).drop("_padding")
