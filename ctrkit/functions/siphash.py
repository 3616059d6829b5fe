"""Vectorised SipHash-2-4 (Aumasson and Bernstein, 2012) over byte strings.

Feature ids are a keyed hash of the token text.  The hash runs over a whole
Arrow batch at once: messages are cut into 8-byte little-endian words,
padded per the specification, and every row's state advances in lock-step,
with rows that have no more words left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _rotl(x: np.ndarray, b: int) -> np.ndarray:
    return (x << np.uint64(b)) | (x >> np.uint64(64 - b))


def _round(v0, v1, v2, v3):
    v0 = v0 + v1
    v1 = _rotl(v1, 13) ^ v0
    v0 = _rotl(v0, 32)
    v2 = v2 + v3
    v3 = _rotl(v3, 16) ^ v2
    v0 = v0 + v3
    v3 = _rotl(v3, 21) ^ v0
    v2 = v2 + v1
    v1 = _rotl(v1, 17) ^ v2
    v2 = _rotl(v2, 32)
    return v0, v1, v2, v3


def _words(messages: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Padded 64-bit words per message and the number of words of each."""
    n = len(messages)
    counts = np.array([len(m) // 8 + 1 for m in messages], dtype=np.int64)
    width = int(counts.max()) if n else 1
    buf = np.zeros((n, width * 8), dtype=np.uint8)
    for i, m in enumerate(messages):
        size = len(m)
        if size:
            buf[i, :size] = np.frombuffer(m, dtype=np.uint8)
        last = (counts[i] - 1) * 8
        buf[i, last + 7] = size & 0xFF
    return buf.view("<u8").reshape(n, width).astype(np.uint64), counts


def siphash24(messages: Sequence[bytes], k0: int, k1: int) -> np.ndarray:
    """SipHash-2-4 of each message as unsigned 64-bit integers."""
    with np.errstate(over="ignore"):
        words, counts = _words(messages)
        n = len(messages)
        key0, key1 = np.uint64(k0), np.uint64(k1)
        v0 = np.full(n, key0 ^ np.uint64(0x736F6D6570736575), dtype=np.uint64)
        v1 = np.full(n, key1 ^ np.uint64(0x646F72616E646F6D), dtype=np.uint64)
        v2 = np.full(n, key0 ^ np.uint64(0x6C7967656E657261), dtype=np.uint64)
        v3 = np.full(n, key1 ^ np.uint64(0x7465646279746573), dtype=np.uint64)
        for j in range(words.shape[1]):
            active = counts > j
            m = words[:, j]
            a0, a1, a2, a3 = v0, v1, v2, v3 ^ m
            for _ in range(2):
                a0, a1, a2, a3 = _round(a0, a1, a2, a3)
            a0 = a0 ^ m
            v0 = np.where(active, a0, v0)
            v1 = np.where(active, a1, v1)
            v2 = np.where(active, a2, v2)
            v3 = np.where(active, a3, v3)
        v2 = v2 ^ np.uint64(0xFF)
        for _ in range(4):
            v0, v1, v2, v3 = _round(v0, v1, v2, v3)
        return v0 ^ v1 ^ v2 ^ v3


def feature_ids(tokens: Sequence[str | None], k0: int = 1, k1: int = 2,
                buckets: int = 2 ** 63 - 1) -> np.ndarray:
    """Token ids: SipHash-2-4 of the UTF-8 text modulo ``buckets`` (int64)."""
    msgs = [(t or "").encode("utf-8") for t in tokens]
    h = siphash24(msgs, k0, k1)
    return (h % np.uint64(buckets)).astype(np.int64)
