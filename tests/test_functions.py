"""Per-value rules: number parsing, text filling, buckets, signatures, hashes."""

from __future__ import annotations

import math
import struct

import pytest
from pyspark.sql import functions as F

from ctrkit.functions.buckets import (PROFILE_COUNT_BOUNDS, PROFILE_CTR_BOUNDS,
                                      bucket_text)
from ctrkit.functions.cleaning import coerce_float, fill_strings, parse_number
from ctrkit.functions.signatures import (SIGN_TABLE_1, SIGN_TABLE_2, sign_slot_value,
                                         sign_string)
from ctrkit.functions.siphash import feature_ids, siphash24
from ctrkit.sources.tfrecord import crc32c


def test_coerce_float_cases(spark):
    texts = ["1.5", " 2 ", "", "abc", None, "1.5f", "nan", "1e-3", "0x10", "1_000", "-INF"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(coerce_float(F.col("s"))).collect()]
    want = [1.5, 2.0, -1.0, -1.0, -1.0, -1.0, float("nan"), 0.001, -1.0, 1000.0, float("-inf")]
    for g, w in zip(got, want):
        if math.isnan(w):
            assert math.isnan(g)
        else:
            assert g == pytest.approx(w, rel=1e-6)


def test_parse_number_agrees_with_python_float(spark):
    texts = ["1", "+2.5", "-.5", "5.", "1e3", "1E-2", "1_0.5", " 7 ", "\t8\n", "1__0", "_1",
             "1_", "e5", ".", "+", "1.2.3", "١٢", "0x1p3", "1d", "inf", "Infinity", "-nan"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_number(F.col("s"))).collect()]
    for text, g in zip(texts, got):
        try:
            want = float(text)
        except ValueError:
            want = None
        if text == "١٢":  # non-ASCII digits: made up for the test, read as text
            want = None
        if want is None:
            assert g is None, text
        elif math.isnan(want):
            assert math.isnan(g), text
        else:
            assert g == want, text


def test_fill_strings_keeps_blanks_and_non_strings(spark):
    df = spark.createDataFrame([(None, "", " ", 1.0), ("a", None, "_", None)],
                               "a string, b string, c string, d double")
    out = fill_strings(df).collect()
    assert [tuple(r) for r in out] == [("_", "_", " ", 1.0), ("a", "_", "_", None)]
    assert [tuple(r) for r in fill_strings(fill_strings(df)).collect()] == \
        [tuple(r) for r in out]


def test_profile_count_buckets(spark):
    df = spark.createDataFrame([(v,) for v in (-1.0, 0.0, 0.98, 1.0, 4.0, 150.0,
                                                float("nan"))], "v double")
    got = [r[0] for r in df.select(bucket_text(F.col("v"), PROFILE_COUNT_BOUNDS)).collect()]
    assert got == ["0", "1", "1", "2", "4", "12", "0"]


def test_ctr_bounds_are_rounded_products():
    assert PROFILE_CTR_BOUNDS[5] == round(5 * (1 / 14), 9)
    assert len(PROFILE_CTR_BOUNDS) == 15 and PROFILE_CTR_BOUNDS[-1] == 1.0


def _sig_reference(s):
    """Plain-Python signature for comparison."""
    c = [ord(x) for x in (s or "")]
    if not c:
        hi = lo = 0
    elif len(c) <= 4:
        hi, lo = sum(v * 256 ** i for i, v in enumerate(c)), 0
    elif len(c) <= 8:
        hi = sum(v * 256 ** i for i, v in enumerate(c[:4]))
        lo = sum(v * 256 ** i for i, v in enumerate(c[4:]))
    else:
        hi = sum(v * SIGN_TABLE_1[i % 256] for i, v in enumerate(c)) % 2 ** 32
        lo = sum(v * SIGN_TABLE_2[i % 256] for i, v in enumerate(c)) % 2 ** 32
    return hi, lo


def _signed(x):
    x %= 2 ** 64
    return x - 2 ** 64 if x >= 2 ** 63 else x


def test_signatures_match_worked_cases_and_brute_force(spark):
    texts = ["", "a", "abcde", "abcdefgh", None, "aé😀b", "x" * 20, "日本語のテキスト",
             "cr_8ff6a6ad45_goqugota_loprielvo" * 4]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(sign_string(F.col("s")).alias("sig"),
                     sign_slot_value(F.col("s"), F.lit(1)).alias("slot")).collect()
    assert rows[0]["sig"] == 0
    assert rows[1]["sig"] == 0x0000006100000000
    assert rows[2]["sig"] == 0x6463626100000065
    assert rows[0]["slot"] == 0x0001000000000000
    assert rows[1]["slot"] == 0x0001000000000061
    assert rows[3]["slot"] == 0x00010E6A6B6C6D06
    for text, r in zip(texts, rows):
        hi, lo = _sig_reference(text)
        s = hi * 2 ** 32 + lo
        assert r["sig"] == _signed(s), text
        h, low = s // 2 ** 32, s % 2 ** 32
        v = low * 2 ** 32 + h
        t = (v // 2 ** 48) % 2 ** 16
        x = (v % 2 ** 48) ^ t ^ (t << 8) ^ (t << 16) ^ (t << 24) ^ (t << 32)
        assert r["slot"] == _signed(2 ** 48 + x), text


def test_sign_tables_follow_their_rule():
    assert SIGN_TABLE_1[0] == 256 and SIGN_TABLE_1[1] == 65536
    assert SIGN_TABLE_2[0] == 15824477


def test_siphash_reference_vectors():
    k0, k1 = struct.unpack("<QQ", bytes(range(16)))
    got = siphash24([b"", bytes(range(8)), bytes(range(15))], k0, k1)
    assert [int(x) for x in got] == [0x726FDB47DD0E0E31, 0x93F5F5799A932462,
                                     0xA129CA6149BE45E5]


def test_feature_ids_in_range_and_stable():
    ids = feature_ids(["slot_id\x01\x01slo2", "", "slot_id\x01\x01slo2"])
    assert ids[0] == ids[2]
    assert all(0 <= int(i) <= 2 ** 63 - 2 for i in ids)


def test_crc32c_vector():
    assert crc32c(b"123456789") == 0xE3069283


def test_array_signatures_equal_scalar_ones(spark):
    from ctrkit.functions.signatures import sign_slot_array
    texts = ["", "a", "abcdefgh", None, "aé😀b", "x" * 20, "cr_8ff6a6ad45_goqugota"]
    df = spark.createDataFrame([(texts,)], "a array<string>")
    arr = df.select(sign_slot_array(F.col("a"), F.sequence(F.lit(1), F.size("a")))).first()[0]
    one = spark.createDataFrame([(t, i + 1) for i, t in enumerate(texts)], "s string, p int")
    scalar = [r[0] for r in one.orderBy("p").select(sign_slot_value(F.col("s"), F.col("p"))).collect()]
    assert arr == scalar
