"""Record files round trip; the model's gradients and learning on a planted signal."""

from __future__ import annotations

import datetime as dt
import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from ctrkit.operators import encoding as E
from ctrkit.operators import model as ML
from ctrkit.plans import model as PM
from ctrkit.plans import tfrecords as T
from ctrkit.sources import tfrecord
from ctrkit.sources.tables import read_table


def test_tfrecord_round_trip_and_shards(spark, sf001, tmp_path):
    day = dt.date(2025, 3, 20)
    rows = T.day_samples(spark, sf001, day, min_rows=0)
    path = str(tmp_path / "day")
    T.export_day(rows.limit(3), path, shards=7)
    T.export_day(rows, path, shards=7)  # replaces the first export
    assert sorted(os.listdir(path)) == ["_SUCCESS", *(f"part-{i:05d}.tfrecord" for i in range(7))]
    back = (spark.read.format("tfrecord").schema(T.ctr_sample_schema(spark, sf001)).load(path))
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in rows.collect()])
    counts = T.shard_counts(spark, path, T.ctr_sample_schema(spark, sf001)).collect()
    assert sum(r.records for r in counts) == rows.count() and len(counts) == 7


def test_tfrecord_checksum_failure_is_loud(tmp_path):
    rec = tfrecord.frame(tfrecord.encode_example({"a": ("bytes", [b"x"])}))
    broken = rec[:-1] + bytes([rec[-1] ^ 1])
    with pytest.raises(ValueError):
        list(tfrecord.unframe(io.BytesIO(broken)))
    with pytest.raises(ValueError):
        list(tfrecord.unframe(io.BytesIO(rec[:-6])))
    assert list(tfrecord.unframe(io.BytesIO(rec * 3))) == [rec[12:-4]] * 3


def test_checksums_of_short_and_long_data():
    assert tfrecord.crc32c(b"123456789") == 0xE3069283  # the published check value
    assert tfrecord.crc32c(bytes(32)) == 0x8A9136AA

    def plain(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    data = random.Random(4).randbytes(9000)
    assert all(tfrecord.crc32c(data[:n]) == plain(data[:n]) for n in (0, 3, 63, 64, 4096, 4097, 4161, 9000))


def test_backward_matches_finite_differences():
    rng = np.random.default_rng(0)
    cfg = ML.ModelConfig(layers=(5, 4))
    state = ML.DenseState.init(6, cfg)
    w = [x.astype(np.float64) for x in state.weights]
    x = rng.normal(size=(4, 6))
    y = np.array([0.0, 1.0, 1.0, 0.0])

    def loss(ws):
        _, _, _, zc = ML.forward(ws, x)
        p = ML.sigmoid(zc)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    grads, _ = ML.backward(w, x, y, float(len(y)))
    for i in (0, 2, 5):
        num = np.zeros_like(w[i])
        it = np.nditer(w[i], flags=["multi_index"])
        for _ in it:
            ix = it.multi_index
            old = w[i][ix]
            w[i][ix] = old + 1e-6
            up = loss(w)
            w[i][ix] = old - 1e-6
            down = loss(w)
            w[i][ix] = old
            num[ix] = (up - down) / 2e-6
        assert np.allclose(grads[i], num, atol=1e-6)


def test_a_day_writes_only_the_tokens_it_saw(spark, tmp_path):
    """Made-up samples with one slot."""
    spec = E.FeatureSpec((E.Feature(1, "f", "request", "categorical", "ctx", 1),))
    rows = spark.createDataFrame([("20250301", "a", 1.0, ["x"], 1), ("20250302", "b", 0.0, ["y"], 2)],
                                 "idx_date string, requestid string, label float, tokens array<string>, _rid long")
    table = spark.createDataFrame([("z", [0.1] * 9, None)], "token string, emb array<float>, last_seen date")
    trainer = PM.Trainer(spark, spec, table, str(tmp_path / "state"))
    PM.train_through(trainer, rows, ["20250301", "20250302"])
    assert [[r.token for r in layer.collect()] for layer in trainer.layers] == [["z"], ["x"], ["y"]]


def test_evaluation_keeps_one_row_per_day(spark, sf0001, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "history")
    for name in ("feature_spec", "bucket_bounds", "embedding_state"):
        read_table(spark, sf0001, name).write.parquet(f"{base}/{name}.parquet")
    packed = read_table(spark, sf0001, "packed_samples")
    days = sorted(r[0] for r in packed.select("idx_date").distinct().collect())[:4]
    histories = []
    for found in (days[:3], days[1:]):
        packed.where(F.col("idx_date").isin(found)).write.mode("overwrite").parquet(f"{base}/packed_samples.parquet")
        histories.append(PM.evaluate_next_day(spark, base, out=out).collect())
    assert [sorted(r.day for r in h) for h in histories] == [days[1:3], days[1:]]
    assert [r.cnt for r in histories[0] if r.day == days[1]] == [r.cnt for r in histories[1] if r.day == days[1]]
