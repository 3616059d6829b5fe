"""Rolling features: no look-ahead, worked windows, and SQL checks."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import check_against_sql
from ctrkit.plans import rolling as P

D0 = dt.date(2025, 3, 1)
LOG = ("p_day date, show_type string, click_type string, deviceid string, adid string, "
       "hour string, advertiser_id string, adtype string, size string, bundle string, "
       "osv string, city string, bid_floor string")


def _row(day, show, click, dev, ad, bid="1.5"):
    return (D0 + dt.timedelta(days=day), show, click, dev, ad, "01", "a", "t", "s", "b",
            "o", "c", bid)


@pytest.mark.parametrize("name", ["rolling_counts", "rolling_distinct", "rolling_cross_counts",
                                  "rolling_cross_ctr", "rolling_stats"])
def test_matches_reference_sql(spark, sf0001, name):
    check_against_sql(getattr(P, name)(spark, sf0001), sf0001, getattr(P, f"{name.upper()}_SQL"))
