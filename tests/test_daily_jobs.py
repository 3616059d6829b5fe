"""Day scans, catch-up and backfill of daily jobs, and the daily reports."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, check_against_sql, spark_rows
from ctrkit.plans import profiles, reports, samples
from ctrkit.sources.tables import scan_days


def test_scan_days_crosses_months_and_years(spark):
    days = ["20241231", "20250101", "20250131", "20250201", "20250315"]
    log = spark.createDataFrame([(d[:4], d[4:6], d[6:]) for d in days], "year string, month string, day string")

    def found(start, end):
        return sorted("".join(r) for r in scan_days(log, start, end).collect())

    assert found("20250101", "20250201") == days[1:4]
    assert found("20241231", dt.date(2024, 12, 31)) == days[:1]
    assert found(None, "20250131") == days[:3]
    assert found("20250201", "20250101") == []


@pytest.mark.parametrize("module, name", [(samples, "scan_days"), (reports, "conversion_delay_report"),
                                          (reports, "slot_drift_report")])
def test_matches_reference_sql(spark, odd, module, name):
    check_against_sql(getattr(module, name)(spark, odd), odd, getattr(module, f"{name.upper()}_SQL"))


def test_catching_up_equals_rebuilding_and_continues(spark, sf0001, tmp_path):
    out, empty = str(tmp_path / "profiles"), "20250226"  # no snapshot is stored for this day
    profiles.catch_up_profiles(spark, sf0001, empty, "20250302", out=out)
    got = profiles.catch_up_profiles(spark, sf0001, empty, "20250303", out=out)
    want = profiles.rebuild_profiles_as_of(spark, sf0001, [dt.date(2025, 3, 3)])
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_backfill_finds_nothing_after_a_full_build(spark, sf0001, tmp_path):
    asked = {"task": "ctr_samples", "start": "20250310", "end": "20250312", "out": str(tmp_path / "backfill")}
    first = samples.backfill_missing_days(spark, sf0001, **asked).collect()
    assert {r["task"] for r in first} <= {"ctr_samples"}
    assert {r["day"] for r in first} <= {"20250310", "20250311", "20250312"}
    assert samples.backfill_missing_days(spark, sf0001, **asked).count() == 0
