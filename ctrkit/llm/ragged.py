"""Joining many short pieces of an array, in numpy."""

from __future__ import annotations

import numpy as np


def join_pieces(pieces: list[bytes], order: np.ndarray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of ``pieces`` in the given order, where each may occur many times, and where each occurrence ends."""
    data = np.frombuffer(b"".join(pieces), kind)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) // data.itemsize
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    ends = np.cumsum(sizes)
    places = np.repeat(starts - ends + sizes, sizes)
    places += np.arange(len(places))
    return data[places], ends
