"""Profiles: worked cases, stepping equals the closed form, stored lines round trip."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from compare import assert_same_rows, check_against_sql, spark_rows
from ctrkit.operators import profiles as PR
from ctrkit.plans import profiles as P

D0 = dt.date(2025, 1, 1)
COUNT_SCHEMA = "day date, deviceid string, event string, dim string, value string, cnt bigint"
FLAT_SCHEMA = ("as_of date, deviceid string, event string, dim string, value string, "
               "weight double, last_active date")


def _flat_rows(df):
    return sorted(((r.deviceid, r.event, r.dim, r.value, round(r.weight, 9), r.last_active)
                   for r in df.collect()), key=repr)


def test_daily_step_worked_case(spark):
    prev = spark.createDataFrame([(D0, "d", "imp", None, None, 10.0, D0),
                                  (D0, "d", "imp", "osv", "a", 10.0, D0)], FLAT_SCHEMA)
    d1 = D0 + dt.timedelta(days=1)
    counts = spark.createDataFrame([(d1, "d", "imp", None, None, 2),
                                    (d1, "d", "imp", "osv", "a", 1),
                                    (d1, "d", "imp", "osv", "b", 1)], COUNT_SCHEMA)
    got = _flat_rows(PR.advance_profile(prev, counts, d1))
    assert got == sorted([("d", "imp", None, None, 11.8, d1), ("d", "imp", "osv", "a", 10.8, d1),
                          ("d", "imp", "osv", "b", 1.0, d1)], key=repr)


def test_zero_values_drop_only_where_both_sides_have_the_dim(spark):
    prev = spark.createDataFrame([(D0, "d", "imp", None, None, 1.0, D0),
                                  (D0, "d", "imp", "osv", "z", 0.0, D0),
                                  (D0, "d", "imp", "cid", "z", 0.0, D0)], FLAT_SCHEMA)
    d1 = D0 + dt.timedelta(days=1)
    counts = spark.createDataFrame([(d1, "d", "imp", None, None, 1),
                                    (d1, "d", "imp", "osv", "a", 1)], COUNT_SCHEMA)
    got = {(r.dim, r.value) for r in PR.advance_profile(prev, counts, d1).collect()}
    assert ("osv", "z") not in got and ("cid", "z") in got and ("osv", "a") in got


def test_expiry_boundaries(spark):
    day = dt.date(2025, 6, 1)
    lines = []
    for ident, idle in (("kept90", 90), ("gone91", 91)):
        t = int(dt.datetime.combine(day - dt.timedelta(days=idle), dt.time(),
                                    dt.timezone.utc).timestamp())
        lines.append(("20250601", f"{ident}\t\t" + json.dumps({"time": t, "imp": {"cnt": 1}})))
    lines.append(("20250601", "unknown\t\t" + json.dumps({"time": -1, "imp": {"cnt": 1}})))
    docs = PR.read_profile_documents(spark.createDataFrame(lines, "snapshot_day string, line string"))
    kept = {r.deviceid for r in PR.expire_documents(docs, F.lit(day)).collect()}
    assert kept == {"kept90", "unknown"}


def _step_reference(counts, days, rate=0.98, ttl=90):
    """Day-by-day stepping in plain Python: the definition of the profile."""
    state, last, out = {}, {}, {}
    by_day = {}
    for day, dev, ev, dim, val, cnt in counts:
        by_day.setdefault(day, []).append((dev, ev, dim, val, cnt))
    d = min(days)
    while d <= max(days):
        state = {k: v * rate for k, v in state.items()}
        for dev, ev, dim, val, cnt in by_day.get(d, []):
            state[(dev, ev, dim, val)] = state.get((dev, ev, dim, val), 0.0) + cnt
            last[dev] = d
        keep = {dev for dev, la in last.items() if (d - la).days <= ttl}
        state = {k: v for k, v in state.items() if k[0] in keep}
        last = {k: v for k, v in last.items() if k in keep}
        out[d] = {(k[0], k[1], k[2], k[3], round(v, 9), last[k[0]]) for k, v in state.items()}
        d += dt.timedelta(days=1)
    return out


def test_closed_form_equals_stepping_across_gaps(spark):
    rng = random.Random(3)
    counts = []
    gaps = {"a": [0, 91], "b": [0, 92], "c": [0, 1, 2, 95, 96], "d": [5, 50, 141, 200]}
    for dev, offsets in gaps.items():
        for off in offsets:
            day = D0 + dt.timedelta(days=off)
            n = rng.randint(1, 3)
            counts.append((day, dev, "imp", None, None, n))
            counts.append((day, dev, "imp", "osv", rng.choice("xy"), n))
    days = [D0 + dt.timedelta(days=i) for i in range(0, 215)]
    want = _step_reference(counts, days)
    df = spark.createDataFrame(counts, COUNT_SCHEMA)
    got = {}
    for r in PR.profiles_as_of(df, days).collect():
        got.setdefault(r.as_of, set()).add(
            (r.deviceid, r.event, r.dim, r.value, round(r.weight, 9), r.last_active))
    for d in days:
        assert got.get(d, set()) == want[d], d
    # A return after 91 idle days keeps the history; after 92 it restarts.
    d91, d92 = D0 + dt.timedelta(days=91), D0 + dt.timedelta(days=92)
    a_total = [w for dev, ev, dim, val, w, la in got[d91] if dev == "a" and dim is None][0]
    n0, n91 = [c[5] for c in counts if c[1] == "a" and c[3] is None]
    assert a_total == round(n0 * 0.98 ** 91 + n91, 9)
    b_total = [w for dev, ev, dim, val, w, la in got[d92] if dev == "b" and dim is None][0]
    assert b_total == [c[5] for c in counts if c[1] == "b" and c[3] is None][1]


def test_top_k_worked_case(spark):
    line = "u\t\t" + json.dumps({"time": 1, "imp": {"cnt": 7, "cid": {"a": 1, "b": 6}}})
    docs = PR.read_profile_documents(spark.createDataFrame([("20250101", line)],
                                                           "snapshot_day string, line string"))
    tok = PR.dim_top_tokens(docs, k=3).collect()[0]
    assert tok.tokens == ["b_5", "a_2", "_"]
    seq = [r for r in PR.dim_top_sequences(docs, k=3).collect()
           if r.event == "imp" and r.dim == "cid"][0]
    assert seq.top_values == ["b", "a", "_"]


def test_ctr_bucket_cases(spark):
    lines = [("20250101", f"u{i}\t\t" + json.dumps({"time": 1, "imp": {"cnt": imp},
                                                     "clk": {"cnt": clk}}))
             for i, (imp, clk) in enumerate([(0, 0), (10, 1), (0, 1)])]
    docs = PR.read_profile_documents(spark.createDataFrame(lines, "snapshot_day string, line string"))
    got = {r.uid: r.u_ctr_d90 for r in PR.profile_buckets(docs).collect()}
    assert got == {"u0": "1", "u1": "2", "u2": "15"}


def test_malformed_lines_are_set_aside(spark):
    # Made-up lines for the test: cut short, single tab, not an object.
    lines = [("20250101", "a\t\t{\"time\": 1, \"imp\": {\"cnt\": 1"),
             ("20250101", "b\t{\"time\": 1}"), ("20250101", "c\t\t[1, 2]"),
             ("20250101", "d\t\t{\"time\": 1}"), ("20250101", "d\t\t{\"time\": 1}")]
    good, bad = PR.split_profile_lines(spark.createDataFrame(lines, "snapshot_day string, line string"))
    assert [r.uid for r in good.collect()] == ["d"]
    assert bad.count() == 3


def test_reference_sql(spark, sf001):
    for name in ("load_profile_snapshot", "profile_buckets", "join_lagged_profile",
                 "daily_profile"):
        check_against_sql(getattr(P, name)(spark, sf001), sf001,
                          getattr(P, f"{name.upper()}_SQL"))


def test_feature_arrays_equal_per_dim_rows(spark, sf001):
    docs = PR.read_profile_documents(P._snapshot(spark, sf001))
    feats = {(r.snapshot_day, r.uid): r for r in
             PR.profile_features(docs, 5, dims=("osv", "cid"), seq_dims=("cid",)).collect()}
    for r in PR.dim_top_tokens(docs, 5).where(F.col("dim").isin("osv", "cid")).collect():
        assert feats[(r.snapshot_day, r.uid)][PR.token_column(r.dim, r.event)] == r.tokens
    for r in PR.dim_top_sequences(docs, 5, seq_dims=("cid",)).collect():
        assert feats[(r.snapshot_day, r.uid)][PR.sequence_column("cid", r.event)] == r.top_values


def test_many_days_from_a_stored_state_equal_daily_steps(spark):
    first = dt.date(2025, 3, 1)

    def ago(n):
        return first - dt.timedelta(days=n)

    state = [(first, who, "imp", dim, value, weight, seen)
             for who, seen in (("recent", ago(1)), ("idle", ago(4)), ("expiring", ago(3)), ("unknown", None),
                               ("back", ago(9)), ("late", ago(9)))
             for dim, value, weight in ((None, None, 5.0), ("cid", "a", 2.0), ("cid", "none", 0.0), ("os", "x", 0.0))]
    start = spark.createDataFrame(state, "as_of date, deviceid string, event string, dim string, value string, "
                                         "weight double, last_active date")
    events = [("recent", 2), ("back", 1), ("late", 2), ("unknown", 3), ("new", 1)]
    counts = spark.createDataFrame(
        [(ago(-n), who, "imp", dim, value, 1) for who, n in events for dim, value in ((None, None), ("cid", "b"))],
        "day date, deviceid string, event string, dim string, value string, cnt long")
    days = [ago(-n) for n in (1, 2, 3)]
    got = PR.profiles_as_of(counts, days, 0.5, 3, start, first)
    want, stepped = [], start
    for day in days:
        rows = PR.advance_profile(stepped, counts, day, 0.5, 3).collect()
        want += rows
        stepped = spark.createDataFrame(rows, start.schema)
    assert_same_rows(spark_rows(got), [tuple(r) for r in want])


def _exchanges_after_days_are_spread(df):
    """The exchanges in the plan above the first row generator, to which each day adds rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[:plan.index("Generate explode")].count("Exchange")


def test_profiles_of_many_days_are_not_exchanged(spark):
    counts = spark.createDataFrame([(D0, "a", "imp", None, None, 3)], COUNT_SCHEMA)
    days = [D0 + dt.timedelta(days=i) for i in range(9)]
    assert _exchanges_after_days_are_spread(PR.profiles_as_of(counts, days)) == 0


def test_histories_of_devices_are_not_broadcast(spark, tmp_path):
    """Small tables too: how well they compress says little of their size in memory."""
    spark.createDataFrame([(D0, "a", "imp", None, None, 3)], COUNT_SCHEMA).write.parquet(str(tmp_path / "counts"))
    spark.createDataFrame([(D0, "a", "imp", None, None, 5.0, D0)], FLAT_SCHEMA).write.parquet(str(tmp_path / "state"))
    counts, state = spark.read.parquet(str(tmp_path / "counts")), spark.read.parquet(str(tmp_path / "state"))
    for start in ((), (0.5, 2, state, D0)):
        plan = PR.profile_spans(counts, [D0], *start)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_event_counts_combine_into_one_record(spark):
    counts = [(D0, "a", "imp", None, None, 3), (D0, "a", "imp", "osv", "x", 2), (D0, "a", "imp", "osv", "y", 1),
              (D0, "a", "clk", None, None, 1), (D0, "b", "clk", None, None, 2)]
    got = {r.deviceid: r.asDict(recursive=True) for r in PR.combine_event_profiles(
        spark.createDataFrame(counts, COUNT_SCHEMA)).collect()}
    assert got["a"]["imp"] == {"cnt": 3.0, "dims": {"osv": {"x": 2.0, "y": 1.0}}}
    assert got["a"]["clk"] == {"cnt": 1.0, "dims": {}}
    assert got["b"]["imp"] is None and got["b"]["clk"]["cnt"] == 2.0


def test_defaults_and_masks_of_missing_profiles(spark):
    rows = spark.createDataFrame([("3", ["a_1", "_"]), (None, None)], "u_imp_cnt_d90 string, u_cid_imp_cnt_d90 array<string>")
    filled = PR.fill_profile_defaults(rows, k=2)
    got = filled.select("u_imp_cnt_d90", "u_cid_imp_cnt_d90", PR.padding_mask(F.col("u_cid_imp_cnt_d90"))).collect()
    assert [tuple(r) for r in got] == [("3", ["a_1", "_"], [1.0, 0.0]), ("1", ["_", "_"], [0.0, 0.0])]


def test_padding_is_stored_and_not_built_for_each_sample(spark):
    """Arrays are copied as a whole from a stored row; built item by item, they took most of the time."""
    rows = spark.createDataFrame([(None,)], "u_cid_imp_cnt_d90 array<string>")
    filled = PR.fill_profile_defaults(rows, k=3)
    assert filled.first()[0] == ["_", "_", "_"]
    assert "[_,_,_]" not in filled._jdf.queryExecution().optimizedPlan().toString()
