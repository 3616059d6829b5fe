"""Sample jobs: worked cases on built rows, and the stored tables against SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import check_against_sql
from ctrkit.operators import samples as S
from ctrkit.plans import samples as P

D = dt.date(2025, 3, 10)


def test_filter_valid_traffic_cases(spark):
    df = spark.createDataFrame([(1, None), (0, "1"), (1, "2"), (2, "1"), (None, "1"), (0, " 2")],
                               "isclick int, btype string")
    got = [tuple(r) for r in S.filter_valid_traffic(df).select("isclick", "btype").collect()]
    assert got == [(1, None), (0, "1"), (0, " 2")]


def test_gate_is_strict(spark):
    rows = [(D,)] * 5 + [(D + dt.timedelta(days=1),)] * 6
    df = spark.createDataFrame(rows, "p_day date")
    got = {r["p_day"]: r["n_rows"] for r in S.gate_by_volume(df, "p_day", 5).collect()}
    assert got == {D + dt.timedelta(days=1): 6}


def _conversions(spark, days):
    return spark.createDataFrame(
        [(f"c{i}", "157", "u1", d.strftime("%Y%m%d")) for i, d in enumerate(days)]
        + [("x", "88", "u1", D.strftime("%Y%m%d")), ("y", "157", None, D.strftime("%Y%m%d"))],
        "conv_id string, aff_id string, affpub string, day string")


def test_attribution_window(spark):
    clicks = spark.createDataFrame([("r1", "u1", D), ("r2", None, D), ("r3", "u2", D)],
                                   "request_id string, uid string, p_day date")
    conv = _conversions(spark, [D - dt.timedelta(days=1), D, D + dt.timedelta(days=6),
                                D + dt.timedelta(days=7)])
    fan = S.attribute_conversions(clicks, conv).orderBy("request_id", "matched_day").collect()
    assert [(r.request_id, r.matched_day, r.label) for r in fan] == [
        ("r1", D, 1.0), ("r1", D + dt.timedelta(days=6), 1.0), ("r2", None, 0.0),
        ("r3", None, 0.0)]
    one = S.attribute_conversions(clicks, conv, dedupe=True).orderBy("request_id").collect()
    assert [(r.request_id, r.matched_day, r.label) for r in one] == [
        ("r1", D, 1.0), ("r2", None, 0.0), ("r3", None, 0.0)]


def test_repeated_conversions_repeat_the_click(spark):
    clicks = spark.createDataFrame([("r1", "u1", D), ("r1", "u1", D)],
                                   "request_id string, uid string, p_day date")
    conv = _conversions(spark, [D, D])
    assert S.attribute_conversions(clicks, conv).count() == 4
    assert S.attribute_conversions(clicks, conv, dedupe=True).count() == 2


@pytest.mark.parametrize("name", ["label_impressions", "select_clicks", "filter_valid_traffic",
                                  "coerce_floats", "fill_strings", "discretize", "label_stats",
                                  "attribute_conversions", "daily_label_report",
                                  "backfill_missing_days"])
def test_matches_reference_sql(spark, sf0001, name):
    check_against_sql(getattr(P, name)(spark, sf0001), sf0001, getattr(P, f"{name.upper()}_SQL"))


def test_ctr_samples_with_low_gate_and_rerun_skips(spark, sf001, tmp_path):
    out, book = str(tmp_path / "samples"), str(tmp_path / "book")
    first = P.run_ctr_sample_days(spark, sf001, out, book, min_rows=200)
    assert first and {m[2] for m in first} <= {"done", "rejected"}
    assert P.run_ctr_sample_days(spark, sf001, out, book, min_rows=200) == []
    written = spark.read.parquet(out).select(*P.SAMPLE_COLUMNS)
    check_against_sql(written, sf001, P._ctr_sample_sql(200))


def test_cvr_samples_with_low_gate(spark, sf001, tmp_path):
    out, book = str(tmp_path / "samples"), str(tmp_path / "book")
    marks = P.run_cvr_sample_days(spark, sf001, out, book, min_rows=5)
    emitted = sorted(m[1] for m in marks if m[2] == "done")
    assert emitted
    # Days still inside their seven-day conversion window are not built yet.
    sql = (f"SELECT * FROM ({P._cvr_sample_sql(5)}) "
           f"WHERE year || month || day IN ({', '.join(repr(d) for d in emitted)})")
    check_against_sql(spark.read.parquet(out).select(*P.SAMPLE_COLUMNS), sf001, sql)


def test_odd_rows_run(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert P.label_impressions(spark, odd).count() >= 0
    assert P.attribute_conversions(spark, odd, dedupe=True).count() == \
        P.select_clicks(spark, odd).count()
    assert P.gate_by_volume(spark, odd, min_rows=0).where(F.col("n_rows") <= 0).count() == 0
