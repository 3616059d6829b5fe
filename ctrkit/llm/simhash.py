"""SimHash fingerprints and their links, found with pivot distance tables.

A text's fingerprint has 64 bits; a bit is set if it is set in more than half
of the text's shingle hashes.  Texts whose fingerprints differ in at most
``max_bits`` bits are linked, and linked texts form components.

**Finding links.**  Every fingerprint gets a table of Hamming distances to
``REFERENCES`` fixed reference fingerprints, kept separately for each of
``max_bits + 3`` blocks of bits.  In a linked pair at least three blocks are
equal, and so are all reference distances of those blocks: the distances of
each choice of three blocks form a bucket key, and no link is lost.  Within a
bucket, pairs whose distances to some whole reference differ by more than
``max_bits`` are discarded (the triangle inequality), and the survivors are
verified bit by bit.  A bucket yields a spanning forest of its links, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.components import connected_components
from ctrkit.session import materialize

REFERENCES = 8
EQUAL_BLOCKS = 3
HASH_SEED = 42
# Buckets with more fingerprints are compared in parts, pair of parts by pair of parts.
PART_ROWS = 20_000


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    Words are runs of characters other than ASCII white space; A-Z are
    lower-cased.  A text with fewer words than a shingle is one shingle;
    without words (or null) the fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans),
                         "<u8", last)
    counts = np.zeros(64, np.int64)
    for at in range(0, last, 4096):
        part = hashes[at:at + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > last, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row ``(id_col, bits)`` per row of ``docs``, ``bits`` the fingerprint as a long."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("binary").alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())],
                                             names=["id", "bits"])

    return rows.mapInArrow(prints, "id long, bits long").withColumnRenamed("id", id_col)


def _references() -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(f"reference {i}") for i in range(REFERENCES)],
                    np.uint64)


def pivot_table(bits: np.ndarray, blocks: int) -> np.ndarray:
    """Distances to the references by fingerprint, block of bits and reference."""
    apart = bits.view(np.uint64)[:, None] ^ _references()
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1)
             for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return np.stack([np.bitwise_count(apart & np.uint64(m)) for m in masks], axis=1)


def bucket_keys(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Bucket keys by fingerprint and choice of equal blocks."""
    blocks = max_bits + EQUAL_BLOCKS
    table = pivot_table(bits, blocks).astype(np.uint64)
    base = np.uint64(65)
    codes = np.zeros(table.shape[:2], np.uint64)
    for r in range(REFERENCES):
        codes = codes * base + table[:, :, r]
    mix = np.uint64(0x9E3779B97F4A7C15)
    keys = []
    for n, choice in enumerate(combinations(range(blocks), EQUAL_BLOCKS)):
        key = np.full(len(bits), n, np.uint64)
        for block in choice:
            key = (key ^ codes[:, block]) * mix
            key ^= key >> np.uint64(29)
        keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def link_bucket(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among distinct fingerprints.

    Grows one component after another and compares each member only with the
    fingerprints that have no component yet.
    """
    prints = bits.view(np.uint64)
    table = pivot_table(bits, 1)[:, 0, :].astype(np.int8)
    rest, found = np.arange(len(bits)), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        grown = [root]
        while grown and len(rest):
            at = grown.pop()
            near = np.flatnonzero((np.abs(table[rest] - table[at]) <= max_bits).all(axis=1))
            near = near[np.bitwise_count(prints[rest[near]] ^ prints[at]) <= max_bits]
            found += [(int(bits[i]), int(bits[root])) for i in rest[near]]
            grown += rest[near].tolist()
            rest = np.delete(rest, near)
    return found


def fingerprint_links(prints: DataFrame, max_bits: int = 4, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``(src, dst)`` that join all fingerprints within ``max_bits`` of each other.

    ``prints`` has distinct fingerprints in the column ``bits``.  The links are
    a subset with the same connected components as the full set.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(bits), 4096):
                part = bits[at:at + 4096]
                keys = bucket_keys(part, max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(part, keys.shape[1]))],
                    names=["bucket", "bits"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)
        for batch in batches:
            now = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            held = np.concatenate([held, now])
            last = np.flatnonzero((held[:, :3] != held[-1, :3]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            yield from _bucket_links(held[:cut], max_bits)
            held = held[cut:]
        yield from _bucket_links(held, max_bits)

    rows = prints.select("bits").mapInArrow(keyed, "bucket long, bits long")
    shared = (rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"))
    parts = F.ceil(F.col("size") / F.lit(part_rows)).cast("long")
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    cells = (rows.join(shared.hint("merge"), "bucket").withColumn("parts", parts).withColumn("own", own)
             .select("bucket", "own", F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.col("parts") - 1)).alias("other"), "bits")
             .select("bucket", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "bits"))
    return (cells.repartition("bucket", "low", "high")
            .sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(linked, "src long, dst long"))


def _bucket_links(rows: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that are equal but for the last column."""
    if len(rows) < 2:
        return
    new = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
    starts, ends = np.concatenate(([0], new)), np.concatenate((new, [len(rows)]))
    bits = np.ascontiguousarray(rows[:, 3])
    pair = starts[ends - starts == 2]
    near = pair[np.bitwise_count((bits[pair] ^ bits[pair + 1]).view(np.uint64)) <= max_bits]
    found = list(zip(bits[near].tolist(), bits[near + 1].tolist(), strict=True))
    for a, b in zip(starts, ends, strict=True):
        if b - a > 2:
            found += link_bucket(bits[a:b], max_bits)
    if found:
        src, dst = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                         names=["src", "dst"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row ``(id_col, fingerprint, component_id)`` per row of
    ``docs``: the fingerprint as 16 hex digits and the smallest id of all
    documents reachable over links.  Exact copies share a fingerprint and are
    compared once.  Texts without words, empty or null, have fingerprint 0 and
    are linked like any other.  Rows with a null id take part and are ignored
    in the smallest id, which is null where a component has no id at all.
    Other columns of ``docs`` are not read.
    """
    prints = materialize(
        fingerprints(docs, shingle_words, id_col, text_col).toDF("id", "bits"), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("id").alias("first")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    # All tables here grow with the different texts: none is broadcast.
    rooted = (distinct.join(roots.withColumnRenamed("node", "bits").hint("merge"), "bits", "left")
              .select("bits", "first", F.coalesce("root", "bits").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = rooted.join(named.hint("merge"), "root").select("bits", "component_id")
    return (prints.join(placed.hint("merge"), "bits")
            .select(F.col("id").alias(id_col),
                    F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))
