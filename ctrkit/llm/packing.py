"""Best-fit packing of documents into fixed-size training sequences, with conflicts.

No two pieces of one sequence share a source or a cluster of duplicates.  The
pieces are dealt into lanes of bounded size by hash, and each lane is packed
on its own, so a lost task repeats one lane only.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that one lane holds on average; open sequences are wasted once per lane.
LANE_ROWS = 20_000
LANE_SHIFT = 2**32


def _bits(keys: pd.Series) -> tuple[np.ndarray, int]:
    """A bit number for each key that occurs more than once; -1 for all others."""
    codes, names = pd.factorize(keys)
    repeated = np.bincount(codes[codes >= 0], minlength=len(names)) > 1
    numbers = np.where(repeated, np.cumsum(repeated) - 1, -1)
    return np.where(codes >= 0, numbers[codes] if len(names) else -1, -1), int(repeated.sum())


class OpenBins:
    """Bins ordered by the room they have left, with bitmaps of what they hold."""

    def __init__(self, capacity: int, least: int, bits: tuple[int, ...], most_bins: int):
        self.capacity, self.least = capacity, least
        self.room = np.zeros(most_bins, np.int64)
        self.held = [np.zeros((n // 64 + 1, most_bins), np.uint64) for n in bits]
        self.order: list[tuple[int, int]] = []
        self.count = 0

    def tightest(self, size: int, marks: tuple[int, ...]) -> int | None:
        """Place in the order of the fullest bin that has room and no mark in common."""
        at, step = bisect_left(self.order, (size, -1)), 8
        while at < len(self.order):
            bins = np.array([b for _, b in self.order[at:at + step]])
            free = np.ones(len(bins), bool)
            for held, mark in zip(self.held, marks, strict=True):
                if mark >= 0:
                    free &= (held[mark // 64, bins] >> np.uint64(mark % 64)) & np.uint64(1) == 0
            if free.any():
                return at + int(free.argmax())
            at, step = at + step, step * 4
        return None

    def put(self, size: int, marks: tuple[int, ...]) -> tuple[int, int]:
        """Put a piece into its best bin, a new one if none fits; the bin and the place in it."""
        at = self.tightest(size, marks)
        if at is None:
            b, self.count = self.count, self.count + 1
            self.room[b] = self.capacity
        else:
            b = self.order.pop(at)[1]
        start = self.capacity - int(self.room[b])
        self.room[b] -= size
        for held, mark in zip(self.held, marks, strict=True):
            if mark >= 0:
                held[mark // 64, b] |= np.uint64(1 << (mark % 64))
        if self.room[b] >= self.least:
            insort(self.order, (int(self.room[b]), b))
        return b, start


def pack_lane(lane: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack the pieces of one lane, largest first."""
    lane = lane.sort_values(["length", "key", "piece"], ascending=[False, True, True], ignore_index=True)
    (sources, n), (clusters, m) = _bits(lane["source"]), _bits(lane["cluster"])
    bins = OpenBins(capacity, int(lane["length"].min()), (n, m), len(lane))
    placed = [bins.put(size, marks) for size, *marks in
              zip(lane["length"].tolist(), sources.tolist(), clusters.tolist(), strict=True)]
    lane["bin"] = lane["lane"] * LANE_SHIFT + [b for b, _ in placed]
    lane["place"] = [p for _, p in placed]
    return lane[["id", "piece", "start", "length", "bin", "place"]]


def pack_documents(docs: DataFrame, capacity: int, cluster: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source", lane_rows: int = LANE_ROWS) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` characters.

    A longer text is cut into pieces.  Returns one row per piece: the id, the
    ``piece`` number, its ``start`` and ``length`` in the text, the ``bin``
    (sequence) and its ``place`` there.  Pieces go largest first to the
    fullest bin that has room and holds neither their source nor their
    ``cluster``, by default the text itself, so copies and pieces of one text
    are kept apart.  A null source or cluster conflicts with nothing.  Empty
    and null texts are one piece of length 0.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.length(text).alias("size"),
        (F.when(text != "", F.xxhash64(text)) if cluster is None else F.xxhash64(cluster)).alias("cluster"),
        F.xxhash64(id_col, text).alias("key"))
    lanes = max(1, -(-docs.count() // lane_rows))
    last = F.greatest(F.ceil(F.col("size") / capacity).cast("int") - 1, F.lit(0))
    pieces = sizes.select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "id", "source", "cluster", "key", "piece", (F.col("piece") * capacity).alias("start"),
        F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity).alias("length"),
        F.pmod(F.xxhash64("key", "piece"), F.lit(lanes)).alias("lane"))
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    packed = pieces.groupBy("lane").applyInPandas(
        lambda lane: pack_lane(lane, capacity),
        f"id {id_type}, piece int, start int, length int, bin long, place int")
    return packed.withColumnRenamed("id", id_col)


def packed_texts(docs: DataFrame, packed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add its ``text`` to every packed piece; ids must be unique."""
    return (packed.join(docs.select(id_col, F.col(text_col).alias("whole")), id_col)
            .withColumn("text", F.coalesce(F.substring("whole", F.col("start") + 1, F.col("length")), F.lit("")))
            .drop("whole"))
