"""Find benchmark passages in documents with q-gram counting and banded alignment.

A passage may start anywhere in a benchmark item.  By the q-gram lemma, a text
region within ``k`` edits of ``n`` characters of an item shares at least
``n + 1 - q - k * q`` q-grams with them, on diagonals at most ``k`` apart.  Shared
q-grams are counted in overlapping bands of diagonals, in a range that slides
along the item; only stretches that reach the bound are aligned with the text,
within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8
WINDOW = 60
MAX_EDITS = 4
# Benchmarks are searched in blocks of about so many characters; each block is sent to all tasks.
BLOCK_CHARS = 4_000_000
# Characters of documents that are searched at once.
CHUNK_CHARS = 1_000_000
# Stretches of items that are aligned at once.
ALIGNED = 20_000
FILTER_BITS = 24
BETWEEN = 0xFFFFFFFF


class Index(NamedTuple):
    """The characters of a block of items, one after the other, and the places of their q-grams."""

    items: np.ndarray
    begins: np.ndarray  # first place of each item
    lengths: np.ndarray
    chars: np.ndarray  # of all items, padded by WINDOW
    owners: np.ndarray  # row of the item at each place
    grams: np.ndarray  # distinct q-gram hashes, sorted
    first: np.ndarray  # of each q-gram, its first row in places
    places: np.ndarray
    seen: np.ndarray  # quick filter by the leading bits of a hash


def characters(text: str | None) -> np.ndarray:
    """Code points with A-Z in lower case and white space as blanks; as many as in the text."""
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    chars[(chars >= 65) & (chars <= 90)] += 32
    chars[(chars >= 9) & (chars <= 13)] = 32
    return chars


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each position."""
    n = max(len(chars) - GRAM + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for i in range(GRAM):
        hashes *= np.uint64(0x100000001B3)
        hashes += chars[i:i + n]
    return hashes * np.uint64(0x9E3779B97F4A7C15)


def edit_budget(length: np.ndarray | int) -> np.ndarray | int:
    """Edits allowed in a stretch: ``MAX_EDITS`` in a full one, fewer in a shorter one."""
    return length * MAX_EDITS // WINDOW


def build_index(items: list[tuple[int, str]]) -> Index:
    """Index the q-grams of benchmark items; items shorter than a q-gram are left out."""
    parts = [(item, chars) for item, text in items if len(chars := characters(text)) >= GRAM]
    lengths = np.array([len(c) for _, c in parts], np.int64)
    begins = np.cumsum(lengths) - lengths
    chars = np.concatenate([*(c for _, c in parts), np.full(WINDOW, BETWEEN, np.uint32)])
    owners = np.repeat(np.arange(len(parts)), lengths)
    places = np.flatnonzero(np.arange(len(owners)) + GRAM <= (begins + lengths)[owners])
    hashes = gram_hashes(chars)[places]
    order = np.argsort(hashes, kind="stable")
    grams, first = np.unique(hashes[order], return_index=True)
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[grams >> np.uint64(64 - FILTER_BITS)] = True
    return Index(np.array([i for i, _ in parts], np.int64), begins, lengths, chars, owners, grams,
                 np.append(first, len(places)), places[order], seen)


def candidate_stretches(chars: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Places of items whose stretch shares enough q-grams with the text, and where in the text it may start.

    A stretch that starts at text position ``s`` in the result has its lowest
    shared diagonal from ``s`` to ``s + MAX_EDITS``.
    """
    hashes = gram_hashes(chars)
    at = np.flatnonzero(index.seen[hashes >> np.uint64(64 - FILTER_BITS)])
    row = np.minimum(np.searchsorted(index.grams, hashes[at]), len(index.grams) - 1)
    same = index.grams[row] == hashes[at]
    at, row = at[same], row[same]
    counts = index.first[row + 1] - index.first[row]
    skipped = np.repeat(np.cumsum(counts) - counts, counts)
    place = index.places[np.repeat(index.first[row], counts) + np.arange(counts.sum()) - skipped]

    # Keys order the shared q-grams by band, then by place; bands are too far apart for a range to span two.
    step, far = MAX_EDITS + 1, len(index.owners) + WINDOW
    longest = -(-int(index.lengths.max()) // step) * step + step
    band = (np.repeat(at, counts) - place + index.begins[index.owners[place]] + longest) // step
    low = np.sort(band * far + place)
    keys = np.sort(np.concatenate([low, low - far]))  # each band reaches over the next one
    owner = index.owners[keys % far]
    length = np.minimum(index.lengths, WINDOW)
    needed = np.maximum(length + 1 - GRAM - edit_budget(length) * GRAM, 1)[owner]
    reach = (length - GRAM)[owner]
    last = np.minimum(np.arange(len(keys)) + needed - 1, len(keys) - 1)
    enough = (np.arange(len(keys)) + needed <= len(keys)) & (keys[last] - keys <= reach) & (owner[last] == owner)
    keys, last, owner, reach = keys[enough], keys[last[enough]], owner[enough], reach[enough]

    # All starts of stretches that hold such a run of shared q-grams, each once.
    base = keys - keys % far + index.begins[owner]
    end = np.minimum(keys, base + np.maximum(index.lengths[owner] - WINDOW, 0))
    begin = np.maximum(last - reach, base)
    begin[1:] = np.maximum(begin[1:], np.maximum.accumulate(end)[:-1] + 1)
    counts = np.maximum(end - begin + 1, 0)
    starts = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    # Those whose shared q-grams all lie in the upper half of the band belong to the next band.
    reach = np.repeat(reach, counts)
    starts = starts[np.searchsorted(low, starts) < np.searchsorted(low, starts + reach, side="right")]
    place = starts % far
    return place, starts // far * step - longest + place - index.begins[index.owners[place]]


def banded_edits(chars: np.ndarray, starts: np.ndarray, index: Index, places: np.ndarray,
                 lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits between each stretch and a part of the text in its band, and where that part ends."""
    width = 3 * MAX_EDITS + 1
    margin = 2 * WINDOW + width
    padded = np.concatenate([np.full(margin, BETWEEN, np.uint32), chars, np.full(margin, BETWEEN, np.uint32)])
    origin = starts - MAX_EDITS + margin
    steps = np.arange(width)
    cost = np.zeros((len(starts), width), np.int64)
    best, ends = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for i in range(WINDOW):
        changed = cost + (padded[origin[:, None] + steps + i] != index.chars[places + i][:, None])
        changed[:, :-1] = np.minimum(changed[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(changed - steps, axis=1) + steps
        done = np.flatnonzero(lengths == i + 1)
        if len(done):
            best[done] = cost[done].min(axis=1)
            ends[done] = starts[done] - MAX_EDITS + cost[done].argmin(axis=1) + i + 1
    return best, ends


def find_passages(texts: list[str | None], index: Index) -> list[tuple[int, int, int, int, int]]:
    """Rows ``(text number, item, start, end, edits)`` of the benchmark passages in some texts."""
    parts = [characters(t) for t in texts]
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    chars = np.concatenate([x for p in parts for x in (p, np.array([BETWEEN], np.uint32))])
    if len(chars) < GRAM or not len(index.grams):
        return []
    places, starts = candidate_stretches(chars, index)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for i in range(0, len(places), ALIGNED):
        place, start = places[i:i + ALIGNED], starts[i:i + ALIGNED]
        owner = index.owners[place]
        length = np.minimum(index.lengths[owner], WINDOW)
        edits, end = banded_edits(chars, start, index, place, length)
        good = edits <= edit_budget(length)
        edits, end, length, owner = edits[good], end[good], length[good], owner[good]
        text = np.searchsorted(begins, end - length // 2, side="right") - 1
        low = np.maximum(end - length - edits, begins[text]) - begins[text]
        high = np.minimum(end, begins[text + 1] - 1) - begins[text]
        pairs, row = np.unique(text * len(index.items) + owner, return_inverse=True)
        spans = np.full((len(pairs), 3), np.iinfo(np.int64).max)
        np.minimum.at(spans, row, np.column_stack([low, -high, edits]))
        for pair, (a, b, e) in zip(pairs.tolist(), spans.tolist(), strict=True):
            key = (pair // len(index.items), int(index.items[pair % len(index.items)]))
            first, final, least = found.get(key, (a, -b, e))
            found[key] = (min(first, a), max(final, -b), min(least, e))
    return [(*key, *span) for key, span in found.items()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every benchmark passage in the documents, whole texts searched.

    A passage is any stretch of ``WINDOW`` characters of an item, or a whole
    shorter item, that the text holds with at most ``MAX_EDITS`` edits (in
    proportion for shorter items).  Case of A-Z and kind of white space do not
    matter.  Returns one row ``(id_col, item_id, start, end, edits)`` for each
    document and item: the region that covers the passages found, and the
    edits of the best one.  Null texts and null items match nothing, items
    under ``GRAM`` characters are not searched.  An item listed twice counts
    once.  Documents without a passage have no row; their other columns are
    not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    schema, found = "id long, item_id long, start int, end int, edits int", None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(build_index([tuple(r) for r in part.collect()]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts, chars = [], [], 0
                for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids.append(i)
                    texts.append(text.as_py())
                    chars += len(texts[-1] or "")
                    if chars > CHUNK_CHARS:
                        yield from _batch(ids, find_passages(texts, index.value))
                        ids, texts, chars = [], [], 0
                yield from _batch(ids, find_passages(texts, index.value) if texts else [])

        now = rows.mapInArrow(search, schema)
        found = now if found is None else found.union(now)
    return found.withColumnRenamed("id", id_col)


def _batch(ids: list, found: list[tuple]) -> Iterator[pa.RecordBatch]:
    if found:
        text, item, *span = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[t] for t in text], pa.int64()), pa.array(item, pa.int64()),
             *(pa.array(x, pa.int32()) for x in span)], names=["id", "item_id", "start", "end", "edits"])
