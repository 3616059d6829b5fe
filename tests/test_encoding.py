"""Packed samples: worked buckets, tokens, ids and exports, plus SQL checks."""

from __future__ import annotations

import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import check_against_sql
from ctrkit.operators import encoding as E
from ctrkit.plans import encoding as P


@pytest.fixture(scope="module")
def spec(spark, sf001):
    return P.feature_spec(spark, sf001)


def test_count_and_ratio_buckets(spark, spec):
    df = spark.createDataFrame([("-1",), ("0",), ("7",), ("8",), ("",), ("x",), ("nan",)],
                               "v string")
    got = [r[0] for r in df.select(E.bucket_value(F.col("v"), spec.count_bounds)).collect()]
    assert got == ["0", "1", "7", "8", "0", "0", "0"]
    df = spark.createDataFrame([("0",), ("0.0061",), ("0.9",)], "v string")
    got = [r[0] for r in df.select(E.bucket_value(F.col("v"), spec.ratio_bounds)).collect()]
    # Buckets follow the stored ratio boundaries, compared in float32.
    mid = sum(np.float32(b) <= np.float32(0.0061) for b in spec.ratio_bounds)
    assert got == ["1", str(mid), str(len(spec.ratio_bounds))]


def test_slots_follow_positions(spec):
    assert spec.width == 551 and len(spec.slots) == 378
    positions = [f.pos for f in spec.slots]
    assert positions == sorted(positions)


def test_tokens_and_vocabulary_agree(spark, sf001, spec):
    good = P.good_samples(spark, sf001, spec)
    toks = good.select(E.slot_tokens(spec).alias("t")).collect()
    vocab = {r.token: r.occurrences for r in E.build_vocabulary(good, spec).collect()}
    counted = {}
    for r in toks:
        for t in r.t:
            counted[t] = counted.get(t, 0) + 1
    assert counted == vocab
    assert all("\x01\x01" in t for t in vocab)


def test_payload_routes_by_tag(spark, sf001, spec):
    row = P.build_request_payloads(spark, sf001).first()
    body = json.loads(row.payload)
    user, ctx = body["userInfo"]["userMap"], body["userInfo"]["contextMap"]
    item = body["map"]["recall"][0]["map"]
    tags = {f.name: f.tag for f in spec.slots}
    assert set(user) == {n for n, t in tags.items() if t == "user"}
    assert set(ctx) == {n for n, t in tags.items() if t == "ctx"}
    assert set(item) == {n for n, t in tags.items() if t == "item"}


def test_lookup_embeddings_concatenates(spark, sf001, spec):
    row = P.lookup_embeddings(spark, sf001).first()
    assert len(row.model_input) == 378 * 9
    assert 0 <= row.hits <= 378


def test_shard_and_batch_laws(spark, sf001):
    df = P.shard_and_batch(spark, sf001, workers=3, batch=7, epochs=2, seed=11)
    rows = df.collect()
    good = P.good_samples(spark, sf001, P.feature_spec(spark, sf001, False)).count()
    for e in (0, 1):
        per_epoch = [r for r in rows if r.epoch == e]
        assert len(per_epoch) == good
        for s in range(3):
            mine = sorted((r.batch, r.pos) for r in per_epoch if r.shard == s)
            assert len(set(mine)) == len(mine)
            assert mine == [(i // 7, i % 7) for i in range(len(mine))]
    again = P.shard_and_batch(spark, sf001, workers=3, batch=7, epochs=2, seed=11).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_export_round_trip(spark, sf001, tmp_path):
    from ctrkit.sources import exports, packed
    good = P.good_samples(spark, sf001, P.feature_spec(spark, sf001, False), check_label=True)
    exports.write_text_days(good.select("idx_date", "line"), str(tmp_path), "idx_date")
    back = packed.read_packed_lines(spark, str(tmp_path / "data" / "idx_date=*"))
    assert sorted((r.idx_date, r.line) for r in back.collect()) == \
        sorted((r.idx_date, r.line) for r in good.collect())
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    assert manifest.agg(F.sum("lines")).first()[0] == good.count()


def test_keep_most_recent_breaks_ties_by_id(spark):
    import datetime as dt
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    table = spark.createDataFrame([(5, "a", d1), (3, "b", d1), (9, "c", d2), (1, "d", d1)],
                                  "id long, token string, last_seen date")
    assert sorted(r.id for r in P.keep_most_recent(table, 3).collect()) == [1, 3, 9]


@pytest.mark.parametrize("name", ["split_malformed", "project_slots", "bucketize_features",
                                  "tokenize_features", "build_vocabulary", "encode_samples",
                                  "read_packed_samples", "export_packed_samples",
                                  "write_predictions", "export_embeddings",
                                  "compact_partitions"])
def test_matches_reference_sql(spark, sf0001, name):
    check_against_sql(getattr(P, name)(spark, sf0001), sf0001, getattr(P, f"{name.upper()}_SQL"))


def test_most_recent_rows_with_null_dates_and_any_id(spark):
    draw = random.Random(6)
    ids = [draw.randrange(-2**63, -20) for _ in range(30)] + [draw.randrange(20, 2**63) for _ in range(30)] + [*range(-20, 20)]
    dates = [None, dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    rows = [(i, draw.choice(dates)) for i in ids]
    table = spark.createDataFrame(rows, "id long, last_seen date")
    ranked = sorted(rows, key=lambda r: (-(r[1] or dt.date.min).toordinal(), r[0]))
    for keep in (0, 1, 40, 75, 99, 100, 500):
        assert {tuple(r) for r in P.keep_most_recent(table, keep).collect()} == set(ranked[:keep])
    for k in (0, 7, 50, 100):
        got = P.smallest_ids(table, k, sorted_rows=2)
        assert sorted(r.id for r in got.collect()) == sorted(ids)[:k]
