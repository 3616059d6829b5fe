"""A small causal self-attention language model in NumPy, and text scores from it.

The model reads and predicts subword ids, numbered by falling frequency but for
``END``.  Every id has its own vector as context.  An id is predicted in two
steps: the first tells apart the ``END`` most frequent ids, the end of a text
and groups of all other ids, the second the ids of a group.  Both depend on the
ids before.  A state attends to the ``CONTEXT`` ids before it; windows overlap,
so that each id is scored once with at least ``OVERLAP`` ids of context (fewer
only at a text's start).
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

CLASSES = 128
GROUPS = 17
END = CLASSES - 1 - GROUPS
# Groups of frequent ids are small, as they are needed most; the last one takes all ids that are left.
FIRST_GROUP, LARGEST_GROUP = 128, 4096
WIDTH = 16
CONTEXT, OVERLAP = 32, 8
STRIDE = CONTEXT - OVERLAP
TRAINING_STEPS, BATCH_WINDOWS, RATE = 400, 256, 0.01
# The steps by which trained weights learn from more texts are smaller.
LATER_WINDOWS, LATER_RATE = 128, 0.002
# Windows that are scored at once, and numbers that scoring within a group holds at once.
SCORED_WINDOWS, GROUP_CELLS = 64, 2**19

SEEN = np.tri(CONTEXT, dtype=np.float32)


class Weights(NamedTuple):
    """What the model has learned; ``vector``, ``member`` and ``usual`` have a row for each id."""

    mix: np.ndarray  # from an id's vector to its state, query, key and value
    place_query: np.ndarray
    place_key: np.ndarray
    output: np.ndarray  # from a state to the classes of the first step
    follows: np.ndarray  # how often a class follows another
    vector: np.ndarray
    member: np.ndarray  # from a state to the ids of a group
    usual: np.ndarray  # natural log of an id's frequency


@cache
def groups(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each of ``size`` ids in the first step, and where each group begins and the last ends."""
    sizes = np.minimum(FIRST_GROUP * 2 ** np.arange(GROUPS - 1), LARGEST_GROUP)
    edges = np.minimum(np.cumsum([END + 1, *sizes]), size)
    ids = np.arange(size)
    return (np.where(ids <= END, ids, END + np.searchsorted(edges, ids, "right")).astype(np.int32),
            np.append(edges, size))


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(x, out=x)
    x *= (1 / (x @ np.ones(x.shape[-1], x.dtype)))[..., None]
    return x


def _pairs(stream: np.ndarray, size: int) -> np.ndarray:
    """How often each class follows each other one in a stream of ids."""
    at = groups(size)[0][stream]
    return np.bincount(at[:-1] * CLASSES + at[1:], minlength=CLASSES**2).reshape(CLASSES, CLASSES).astype(np.float32)


class Learner:
    """Weights that learn by Adam, its running means, and how often each id was read."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = Weights(*(x.copy() for x in weights)), 0
        self.mean, self.square = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
        self.read_ids = np.zeros(len(weights.usual), np.float32)

    def step(self, windows: np.ndarray, follows: np.ndarray, rate: float) -> None:
        """Learn from some windows, each with one more id than the context; ``follows`` has logs."""
        self.steps += 1
        fix = np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for i, at, g in _gradients(self.weights, follows, windows[:, :-1], windows[:, 1:]):
            # Rows that some windows lack keep their means; these need no correction for a late start.
            x, m, s = self.weights[i], self.mean[i], self.square[i]
            mean, square = m[at] + 0.1 * (g - m[at]), s[at] + 0.01 * (g * g - s[at])
            m[at], s[at] = mean, square
            x[at] -= (rate if i >= 5 else rate * fix) * mean / (np.sqrt(square) + 1e-7)

    def read(self, texts: list[np.ndarray]) -> int:
        """Learn once from every id of some texts that end with ``END``; returns their number."""
        stream = np.concatenate([[END], *texts]).astype(np.intp)
        n, size = len(stream) - 1, len(self.read_ids)
        self.read_ids += np.bincount(stream[1:], minlength=size)
        self.weights.follows[:] += _pairs(stream, size)
        follows = np.log(self.weights.follows)
        starts = np.random.default_rng(n).permutation(np.arange(0, n, CONTEXT))
        stream = np.append(stream, np.full(CONTEXT, END))
        for at in np.array_split(starts, -(-len(starts) // LATER_WINDOWS)):
            self.step(stream[at[:, None] + np.arange(CONTEXT + 1)], follows, LATER_RATE)
        return n

    def shares(self) -> np.ndarray:
        """All weights times how much was read for them, after these amounts: by id, and in all."""
        n, w = self.read_ids.sum(), self.weights
        return np.concatenate([self.read_ids, [n], *(x.ravel() * n for x in w[:5]),
                               *((x * self.read_ids[:, None]).ravel() for x in w[5:7])]).astype(np.float32)


def average(old: Weights, shares: np.ndarray) -> Weights:
    """The weights of several learners from the sum of their shares; ids that none has read keep the old ones."""
    size = len(old.usual)
    amounts, n = shares[:size, None], shares[size]
    parts = np.split(shares[size + 1:], np.cumsum([x.size for x in old[:6]]))
    parts = [p.reshape(x.shape) for p, x in zip(parts, old[:7], strict=True)]
    return Weights(*(p / n for p in parts[:5]),
                   *(np.where(amounts > 0, p / np.maximum(amounts, 1), x) for p, x in zip(parts[5:], old[5:7], strict=True)),
                   old.usual)


def train(texts: list[np.ndarray], counts: np.ndarray | None = None, seed: int = 1) -> Weights:
    """Fit the model to texts, each an array of ids, by Adam on random windows of all of them.

    ``counts`` tells how often each id occurs in all texts there are, more than 0.
    """
    rng = np.random.default_rng(seed)
    usual = np.log(np.ones(CLASSES) if counts is None else counts).astype(np.float32)
    stream = np.concatenate([np.full(CONTEXT, END), *[np.append(t, END) for t in texts]]).astype(np.intp)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    pairs = _pairs(stream, len(usual))
    w = Weights(rng.normal(0, WIDTH**-0.5, (WIDTH, 4 * WIDTH)).astype(np.float32), small(CONTEXT, WIDTH),
                small(CONTEXT, WIDTH), small(WIDTH, CLASSES), pairs + (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES),
                small(len(usual), WIDTH), np.zeros((len(usual), WIDTH), np.float32), usual)
    learner, follows = Learner(w), np.log(w.follows)
    for step in range(1, TRAINING_STEPS + 1):
        at = rng.integers(0, max(len(stream) - CONTEXT, 1), BATCH_WINDOWS)[:, None] + np.arange(CONTEXT + 1)
        ids = stream[np.minimum(at, len(stream) - 1)]
        learner.step(ids, follows, RATE * min(1, 2 * (1 - step / (TRAINING_STEPS + 1))))
    return learner.weights


def _gradients(w: Weights, follows: np.ndarray, given: np.ndarray, wanted: np.ndarray) -> list[tuple]:
    """Gradients of the mean log loss of ``wanted`` after ``given``: number of the table, its rows, gradient."""
    scale, n, shape = np.float32(WIDTH**-0.5), given.size, (*given.shape, WIDTH)
    (classes, edges), given, wanted = groups(len(w.usual)), given.ravel(), wanted.ravel()
    x = w.vector.take(given, 0)
    own, q, k, v = ((x @ m).reshape(shape) for m in np.split(w.mix, 4, axis=1))
    q += w.place_query
    k += w.place_key
    q *= scale
    weights = np.exp(q @ k.transpose(0, 2, 1))
    weights *= SEEN
    weights *= (1 / (weights @ np.ones(CONTEXT, np.float32)))[..., None]
    state = (own + weights @ v).reshape(n, WIDTH)
    error, right = state @ w.output, classes.take(wanted)
    error += follows.take(classes.take(given), 0)
    _softmax(error)
    error[np.arange(n), right] -= 1
    found = [(3, ..., state.T @ error / n)]
    d_state = error @ w.output.T
    rare = np.flatnonzero(right > END)
    for c in np.unique(right[rare]).tolist():
        rows, low, high = rare[right[rare] == c], edges[c - END - 1], edges[c - END]
        inner = _softmax(state[rows] @ w.member[low:high].T + (w.usual[low:high] - w.usual[low]))
        inner[np.arange(len(rows)), wanted[rows] - low] -= 1
        d_state[rows] += inner @ w.member[low:high]
        found.append((6, slice(low, high), inner.T @ state[rows] / n))
    d_state = d_state.reshape(shape) / n
    d_value = weights.transpose(0, 2, 1) @ d_state
    d_weights = d_state @ v.transpose(0, 2, 1)
    d_weights *= weights
    d_weights -= weights * (d_weights @ np.ones(CONTEXT, np.float32))[..., None]
    d_query, d_key = d_weights @ k * scale, d_weights.transpose(0, 2, 1) @ q
    back = np.concatenate([d_state, d_query, d_key, d_value], axis=2).reshape(n, 4 * WIDTH)
    order = np.argsort(given.astype(np.uint16) if len(w.usual) <= 2**16 else given, kind="stable")
    ids = given[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return [*found, (0, ..., x.T @ back), (1, ..., d_query.sum(axis=0)), (2, ..., d_key.sum(axis=0)),
            (5, ids[first], np.add.reduceat((back @ w.mix.T)[order], first, axis=0))]


def log_chances(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """The natural log probability of each id of some texts, given those before it.

    Each text is an array of ids that ends with ``END``; the results of all
    texts follow one another.
    """
    lengths = np.array([len(t) for t in texts])
    gap = np.full(OVERLAP, END, np.int32)
    stream = np.concatenate([x for t in texts for x in (gap, t)] + [np.full(CONTEXT, END, np.int32)]).astype(np.intp)
    begins = np.cumsum(lengths + OVERLAP) - lengths  # of each text in the stream
    windows = -(-lengths // STRIDE)
    part = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.repeat(begins, windows) + part * STRIDE  # first id that a window scores
    left = np.minimum(np.repeat(lengths, windows) - part * STRIDE, STRIDE)
    first = part == 0
    result, scale = np.empty((len(starts), STRIDE), np.float32), np.float32(WIDTH**-0.5)
    classes, edges = groups(len(w.usual))
    own, query, key, value = (w.vector @ m for m in np.split(w.mix, 4, axis=1))
    query, place_query = query * scale, w.place_query[OVERLAP:] * scale
    values = np.column_stack([value, np.ones(len(value), np.float32)])
    follows, seen, ones = np.log(w.follows), SEEN[OVERLAP:], np.ones(CLASSES, np.float32)
    rare: list[tuple] = []  # place in the result, id and state of ids that a second step tells apart
    for at in range(0, len(starts), SCORED_WINDOWS):
        rows = slice(at, at + SCORED_WINDOWS)
        given = stream[starts[rows, None] + np.arange(-OVERLAP - 1, STRIDE - 1)]
        given[first[rows], :OVERLAP + 1] = END
        now, wanted = given[:, OVERLAP:], stream[starts[rows, None] + np.arange(STRIDE)].ravel()
        keys = (key.take(given, 0) + w.place_key).transpose(0, 2, 1)
        scores = (query.take(now, 0) + place_query) @ keys
        np.exp(scores, out=scores)
        scores *= seen
        seen_values = scores @ values.take(given, 0)  # the last column sums the weights
        state = (own.take(now, 0) + seen_values[..., :-1] / seen_values[..., -1:]).reshape(-1, WIDTH)
        logits, right = state @ w.output, classes.take(wanted)
        logits += follows.take(classes.take(now.ravel()), 0)
        chosen = logits.take(np.arange(0, logits.size, CLASSES) + right)
        np.exp(logits, out=logits)
        result[rows] = (chosen - np.log(logits @ ones)).reshape(-1, STRIDE)
        more = np.flatnonzero(right > END)
        rare.append((more + at * STRIDE, wanted[more], state[more]))
    places, ids, states = map(np.concatenate, zip(*rare, strict=True))
    order = np.argsort(classes[ids], kind="stable")
    cuts = np.searchsorted(classes[ids[order]], np.arange(END + 1, CLASSES + 1))
    for low, high, a, b in zip(edges[:-1], edges[1:], cuts[:-1], cuts[1:], strict=True):
        step = max(GROUP_CELLS // max(high - low, 1), 1)
        for start in range(a, b, step):
            mine = order[start:min(start + step, b)]
            logits = states[mine] @ w.member[low:high].T + (w.usual[low:high] - w.usual[low])
            chosen = logits[np.arange(len(mine)), ids[mine] - low]
            np.exp(logits, out=logits)
            result.ravel()[places[mine]] += chosen - np.log(logits @ np.ones(high - low, np.float32))
    return result[np.arange(STRIDE) < left[:, None]]
