"""The embedding-plus-MLP click model, trained and applied as Spark jobs.

Model: every slot maps its token to a ``dim``-float vector; the
concatenated vectors feed ReLU layers (256, 128, 64, 32) and one linear
output, clipped to +-15, then a sigmoid.  The loss is the mean log loss
plus ``l2 * sum(w**2) / 2`` over the dense kernels.

A day's samples are dealt into shards.  Each task takes one shard through
many small gradient steps, from the same starting weights; afterwards the
weights are averaged over the shards by their numbers of samples, and each
token's vector by how often the shards saw it.  Dense weights take Adam steps
and travel to the tasks as a broadcast, bounded by the architecture.  Vectors
take Adagrad steps, and only those of tokens seen that day are written.
New tokens get vectors derived from a hash of (seed, token), so retries
and reruns agree.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.operators import encoding as E
from ctrkit.operators.embeddings import SHARD_ROWS, as_lists, matrix, with_vectors, zero_vector

LAYERS = (256, 128, 64, 32)
CLIP = 15.0
# Weights that travel together when shards are averaged.
CHUNK = 65_536


@dataclass
class ModelConfig:
    dim: int = E.EMB_DIM
    layers: tuple[int, ...] = LAYERS
    l2: float = 1e-6
    lr: float = 0.001
    vector_lr: float = 0.05
    batch: int = 32
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    passes_per_day: int = 1
    shard_rows: int = SHARD_ROWS
    seed: int = 7
    init_mean: float = 0.0
    init_std: float = 0.05


@dataclass
class DenseState:
    """Dense weights with the moments and step count of a run of Adam steps."""
    weights: list[np.ndarray]
    m: list[np.ndarray] = field(default_factory=list)
    v: list[np.ndarray] = field(default_factory=list)
    step: int = 0

    def __post_init__(self):
        self.m = self.m or [np.zeros_like(w) for w in self.weights]
        self.v = self.v or [np.zeros_like(w) for w in self.weights]

    @classmethod
    def init(cls, n_inputs: int, cfg: ModelConfig) -> DenseState:
        rng = np.random.default_rng(cfg.seed)
        sizes = (n_inputs, *cfg.layers, 1)
        weights = []
        for a, b in zip(sizes[:-1], sizes[1:]):
            lim = np.sqrt(6.0 / (a + b))
            weights.append(rng.uniform(-lim, lim, size=(a, b)).astype(np.float32))
            weights.append(np.zeros(b, dtype=np.float32))
        return cls(weights)

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def adam(self, grads: list[np.ndarray], cfg: ModelConfig) -> None:
        self.step += 1
        t = self.step
        for i, g in enumerate(grads):
            if i % 2 == 0:
                g = g + cfg.l2 * self.weights[i]
            self.m[i] = cfg.beta1 * self.m[i] + (1 - cfg.beta1) * g
            self.v[i] = cfg.beta2 * self.v[i] + (1 - cfg.beta2) * g * g
            mh = self.m[i] / (1 - cfg.beta1 ** t)
            vh = self.v[i] / (1 - cfg.beta2 ** t)
            self.weights[i] = (self.weights[i] - cfg.lr * mh / (np.sqrt(vh) + cfg.eps)
                               ).astype(np.float32)


# ------------------------------------------------------------ numpy core

def forward(weights: list[np.ndarray], x: np.ndarray):
    """Activations of every layer and the clipped logit."""
    acts = [x]
    h = x
    n_layers = len(weights) // 2
    pre = []
    for k in range(n_layers):
        a = h @ weights[2 * k] + weights[2 * k + 1]
        pre.append(a)
        h = np.maximum(a, 0.0) if k < n_layers - 1 else a
        acts.append(h)
    z = h[:, 0]
    return acts, pre, z, np.clip(z, -CLIP, CLIP)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def backward(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, total: float):
    """Gradients of the summed log loss / ``total`` wrt weights and inputs."""
    acts, pre, z, zc = forward(weights, x)
    p = sigmoid(zc)
    dz = ((p - y) / total) * (np.abs(z) < CLIP)
    grads = [None] * len(weights)
    d = dz[:, None].astype(np.float32)
    n_layers = len(weights) // 2
    for k in reversed(range(n_layers)):
        grads[2 * k] = acts[k].T @ d
        grads[2 * k + 1] = d.sum(axis=0)
        d = d @ weights[2 * k].T
        if k > 0:
            d = d * (pre[k - 1] > 0)
    return grads, d


def unflatten(flat: np.ndarray, shapes: list[tuple]) -> list[np.ndarray]:
    out, pos = [], 0
    for s in shapes:
        n = int(np.prod(s))
        out.append(flat[pos:pos + n].reshape(s).astype(np.float32))
        pos += n
    return out


# ------------------------------------------------------------ Spark pieces

def new_vectors(token: Column | None, cfg: ModelConfig) -> Column:
    """Seeded normal vectors from a hash of (seed, token, component)."""
    token = F.col("token") if token is None else token
    two52 = float(2 ** 52)

    def unit(j: int, salt: int) -> Column:
        h = F.xxhash64(F.lit(cfg.seed), token, F.lit(j), F.lit(salt))
        return (F.pmod(h, F.lit(2 ** 52)).cast("double") + 0.5) / two52
    comps = []
    for j in range(cfg.dim):
        z = F.sqrt(-2.0 * F.log(unit(j, 0))) * F.cos(2.0 * np.pi * unit(j, 1))
        comps.append((F.lit(cfg.init_mean) + F.lit(cfg.init_std) * z).cast("float"))
    return F.array(*comps)


TRAINED_SCHEMA = ("chunk int, blob binary, token string, emb array<float>, squares array<float>, "
                  "last_seen date, uses long")


def train_shards(rows: DataFrame, count: int, layers: Sequence[DataFrame], weights_bc, cfg: ModelConfig) -> DataFrame:
    """Take every shard of ``rows`` through its own gradient steps.

    Returns chunks of each shard's dense weights, scaled by its part of all
    samples so that they add up to the average, and the vectors of its tokens.
    """
    def train(samples: pa.Table, places: np.ndarray, words: pa.Table) -> pa.Table:
        state = DenseState(list(weights_bc.value))
        emb, squares = matrix(words["emb"]), matrix(words["squares"])
        labels = samples["label"].to_numpy().astype(np.float32)
        in_order = np.argsort(samples["_rid"].to_numpy())
        draw = np.random.default_rng(cfg.seed)
        for _ in range(cfg.passes_per_day):
            order = in_order[draw.permutation(len(labels))]
            for start in range(0, len(order), cfg.batch):
                _step(state, emb, squares, places[order[start:start + cfg.batch]],
                      labels[order[start:start + cfg.batch]], cfg)
        flat = state.flat() * np.float32(len(labels) / count)
        blobs = [flat[i:i + CHUNK].tobytes() for i in range(0, len(flat), CHUNK)]
        dense = pa.table({"chunk": pa.array(range(len(blobs)), pa.int32()), "blob": pa.array(blobs, pa.binary())})
        vectors = pa.table({"token": words["token"], "emb": as_lists(emb), "squares": as_lists(squares),
                            "last_seen": words["last_seen"], "uses": np.bincount(places.ravel(), minlength=len(emb))})
        return pa.concat_tables([dense, vectors], promote_options="default")

    missing = new_vectors(None, cfg)
    return with_vectors(rows.select("_rid", "label", "tokens"), count, layers, missing, train, TRAINED_SCHEMA,
                        shard_rows=cfg.shard_rows)


def _step(state: DenseState, emb: np.ndarray, squares: np.ndarray, places: np.ndarray, labels: np.ndarray,
          cfg: ModelConfig) -> None:
    """One gradient step on a few samples; changes the weights and vectors in place."""
    inputs = emb[places].reshape(len(labels), -1)
    grads, from_inputs = backward(state.weights, inputs, labels, float(len(labels)))
    state.adam(grads, cfg)
    touched, at = np.unique(places, return_inverse=True)
    total = np.zeros((len(touched), cfg.dim), np.float32)
    np.add.at(total, at.ravel(), from_inputs.reshape(-1, cfg.dim))
    squares[touched] += total ** 2
    emb[touched] -= cfg.vector_lr * total / (np.sqrt(squares[touched]) + cfg.eps)


def averaged_vectors(trained: DataFrame, cfg: ModelConfig, day: dt.date) -> DataFrame:
    """The tokens of all shards as a layer of changes, seen on ``day``."""
    def mean(name: str) -> Column:
        return F.array(*[(F.sum(F.col(name)[j] * F.col("uses")) / F.sum("uses")).cast("float") for j in range(cfg.dim)])
    return trained.where(F.col("token").isNotNull()).groupBy("token").agg(
        mean("emb").alias("emb"), mean("squares").alias("squares"),
        F.greatest(F.max("last_seen"), F.lit(day)).alias("last_seen"))


# Partial sums per chunk of the dense weights, so that no group holds every task's copy.
PARTIAL_SUMS = 64


def sum_chunks(chunks: DataFrame) -> DataFrame:
    """Element-wise sum of the dense weight chunks, per chunk id.

    Chunks travel as float32 bytes, one per task and chunk id.  They are
    summed in two steps: within ``PARTIAL_SUMS`` parts of the tasks first,
    then across the parts.
    """
    def add(pdf):
        import pandas as pd
        total = np.zeros(len(pdf["blob"].iloc[0]) // 4, np.float32)
        for blob in pdf["blob"]:
            total += np.frombuffer(blob, dtype=np.float32)
        return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "blob": [total.tobytes()]})
    part = F.pmod(F.xxhash64("blob"), F.lit(PARTIAL_SUMS))
    partial = chunks.select("chunk", "blob", part.alias("part")).groupBy("chunk", "part").applyInPandas(
        add, "chunk int, blob binary")
    return partial.groupBy("chunk").applyInPandas(add, "chunk int, blob binary")


def _probabilities(weights: list[np.ndarray], places: np.ndarray, words: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Clipped logits and probabilities of samples given by the places of their tokens."""
    *_, logit = forward(weights, matrix(words["emb"])[places].reshape(len(places), -1))
    return logit.astype(np.float64), sigmoid(logit).astype(np.float64)


def score_rows(rows: DataFrame, layers: Sequence[DataFrame], weights_bc, keys: list[str], cfg: ModelConfig) -> DataFrame:
    """Clipped logit and probability of each row; unknown tokens count as zeros."""
    kept = [*keys, "label"]
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept) + ", logit double, prob double"

    def score(samples: pa.Table, places: np.ndarray, words: pa.Table) -> pa.Table:
        logit, prob = _probabilities(weights_bc.value, places, words)
        return samples.select(kept).append_column("logit", pa.array(logit)).append_column("prob", pa.array(prob))

    return with_vectors(rows.select(*kept, "tokens"), rows.count(), layers, zero_vector(cfg.dim), score, schema,
                        shard_rows=cfg.shard_rows)


def forward_from_first(weights: list[np.ndarray], a1: np.ndarray) -> np.ndarray:
    """Clipped logit from the first layer's pre-activation."""
    h = np.maximum(a1, 0.0)
    n_layers = len(weights) // 2
    for k in range(1, n_layers):
        a = h @ weights[2 * k] + weights[2 * k + 1]
        h = np.maximum(a, 0.0) if k < n_layers - 1 else a
    return np.clip(h[:, 0], -CLIP, CLIP)


ABLATION_SCHEMA = ("slot int, label int, bin int, n long, p_sum double, abs_sum double, "
                   "y_sum double, rows long")


def masked_scores(rows: DataFrame, layers: Sequence[DataFrame], weights_bc, n_slots: int, cfg: ModelConfig) -> DataFrame:
    """Per-slot score histograms with each slot's vector zeroed; slot 0 = none.

    One pass: inside each task the first layer is computed once and each
    slot's contribution is subtracted in turn, so every row is scored
    ``n_slots + 1`` times cheaply.  The output is per (slot, label, bin)
    counts plus per-slot sums: it grows with slots x bins, not with rows.
    """
    from ctrkit.operators.metrics import EVAL_THRESHOLDS as T

    def mask(samples: pa.Table, places: np.ndarray, words: pa.Table) -> pa.Table:
        weights = weights_bc.value
        w1, b1 = weights[0], weights[1]
        hist = np.zeros((n_slots + 1, 2, T), dtype=np.int64)
        x = matrix(words["emb"])[places].reshape(len(places), -1)
        y = samples["label"].to_numpy().astype(np.int64)
        full = x @ w1 + b1
        sums = np.zeros((n_slots + 1, 3))
        for s in range(n_slots + 1):
            lo, hi = (s - 1) * cfg.dim, s * cfg.dim
            p = sigmoid(forward_from_first(weights, full - x[:, lo:hi] @ w1[lo:hi] if s else full))
            b = np.maximum(np.ceil(p * (T - 1)) - 1, 0).astype(np.int64)
            np.add.at(hist[s], (y, b), 1)
            sums[s] = y.sum(), p.sum(), np.abs(y - p).sum()
        slot, label, bins = np.nonzero(hist)
        counts = pa.table({"slot": slot.astype(np.int32), "label": label.astype(np.int32), "bin": bins.astype(np.int32),
                           "n": hist[slot, label, bins]})
        totals = pa.table({"slot": np.arange(n_slots + 1, dtype=np.int32), "label": np.full(n_slots + 1, -1, np.int32),
                           "y_sum": sums[:, 0], "p_sum": sums[:, 1], "abs_sum": sums[:, 2],
                           "rows": np.full(n_slots + 1, len(y))})
        both = pa.concat_tables([counts, totals], promote_options="default")
        return both.select(["slot", "label", "bin", "n", "p_sum", "abs_sum", "y_sum", "rows"])

    return with_vectors(rows.select("_rid", "label", "tokens"), rows.count(), layers, zero_vector(cfg.dim), mask,
                        ABLATION_SCHEMA, shard_rows=cfg.shard_rows)
