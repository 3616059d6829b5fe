"""Re-Pair grammars over token ids, in numpy.

A pair of neighbours that occurs often is replaced everywhere by a new symbol,
a nonterminal, whose rule is that pair; the shorter sequence is searched again
for frequent pairs, nonterminals included.  One pass replaces all frequent
pairs at once; where two overlap, the more frequent one wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A rule takes three numbers, so fewer uses than this would not pay for it.
LEAST_USES = 4
# Passes end when one shortens the sequence by less than this share.
LEAST_GAIN = 0.05
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """Symbols below ``first`` are ids; symbol ``first + i`` stands for the pair ``rules[i]``."""

    first: int
    rules: np.ndarray    # (n, 2) symbols
    lengths: np.ndarray  # how many ids each rule expands to
    body: np.ndarray     # the sequence in symbols

    def body_ends(self) -> np.ndarray:
        """How many ids the body holds up to and including each symbol."""
        sizes = np.ones(len(self.body), np.int64)
        large = self.body >= self.first
        sizes[large] = self.lengths[self.body[large] - self.first]
        return np.cumsum(sizes)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that a sequence of symbols stands for."""
        while (large := symbols >= self.first).any():
            at = np.arange(len(symbols)) + np.cumsum(large) - large
            pairs = self.rules[symbols[large] - self.first]
            longer = np.empty(len(symbols) + len(pairs), symbols.dtype)
            longer[at] = symbols
            longer[at[large]], longer[at[large] + 1] = pairs[:, 0], pairs[:, 1]
            symbols = longer
        return symbols

    def whole(self) -> np.ndarray:
        """All ids; every rule is expanded once and then copied."""
        ends = self.body_ends()
        sizes = np.diff(ends, prepend=0)
        rules = self.expand(np.arange(self.first, self.first + len(self.rules), dtype=self.body.dtype))
        starts, large = np.arange(len(self.body)), self.body >= self.first
        lengths = self.lengths.astype(np.int64)
        starts[large] = (np.cumsum(lengths) - lengths)[self.body[large] - self.first] + len(self.body)
        places = np.repeat(starts - ends + sizes, sizes)
        places += np.arange(len(places))
        return np.concatenate([self.body, rules])[places]

    def span(self, start: int, stop: int, ends: np.ndarray) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        if start >= stop:
            return self.body[:0]
        low, high = np.searchsorted(ends, [start, stop - 1], "right")
        before = int(ends[low - 1]) if low else 0
        return self.expand(self.body[low:high + 1])[start - before:stop - before]


def compress(ids: np.ndarray, first: int, most_symbols: int) -> Grammar:
    """The grammar of a sequence of ids below ``first``, with fewer than ``most_symbols`` symbols."""
    body = ids.astype(np.uint32)
    rules, lengths = [np.empty((0, 2), np.uint32)], np.ones(first, np.uint32)
    bits = int(np.clip(len(ids), 2, 2**20) - 1).bit_length()
    while len(body) > 1 and len(lengths) < most_symbols:
        found = _frequent_pairs(body, bits, most_symbols - len(lengths))
        if found is None:
            break
        places, numbers, pairs = found
        lengths = np.concatenate([lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]])
        body[places] = numbers + np.uint32(len(lengths) - len(pairs))
        rules.append(pairs)
        before, body = len(body), np.delete(body, places + 1)
        if len(body) > before * (1 - LEAST_GAIN):
            break
    return Grammar(first, np.concatenate(rules), lengths[first:], body)


def _frequent_pairs(body: np.ndarray, bits: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Where to replace pairs, which pair stands at each place, and the pairs; None if none is frequent.

    Pairs are counted in a hash table that has room for one pair a slot.  A
    pair that finds its slot taken is left for a later pass.
    """
    pair = body[:-1].astype(np.uint64)
    pair <<= np.uint64(32)
    pair |= body[1:]
    slot = ((pair * MIX) >> np.uint64(64 - bits)).view(np.int64)
    owner = np.zeros(1 << bits, np.uint64)
    owner[slot] = pair
    counted = owner.take(slot) == pair
    uses = np.bincount(slot[counted], minlength=1 << bits).astype(np.int32).take(slot)
    uses *= counted
    places = np.flatnonzero(_without_overlaps(uses))

    slots = slot[places]
    replaced = np.bincount(slots, minlength=1 << bits)
    chosen = np.flatnonzero(replaced >= LEAST_USES)
    if len(chosen) > most:
        chosen = np.sort(chosen[np.argsort(-replaced[chosen], kind="stable")[:most]])
    if not len(chosen):
        return None
    number = np.full(1 << bits, -1, np.int32)
    number[chosen] = np.arange(len(chosen))
    numbers = number.take(slots)
    kept = numbers >= 0
    pairs = np.stack([owner[chosen] >> np.uint64(32), owner[chosen] & np.uint64(2**32 - 1)], axis=1).astype(np.uint32)
    return places[kept], numbers[kept].astype(np.uint32), pairs


def _without_overlaps(uses: np.ndarray) -> np.ndarray:
    """Choose frequent pairs of which no two share a symbol.

    In a run of equally frequent neighbours, such as one repeated symbol,
    every other pair is taken; where two runs meet, the more frequent pair.
    """
    places = np.arange(len(uses), dtype=np.int32)
    same = np.concatenate([[False], uses[1:] == uses[:-1]])
    run_start = places.copy()
    run_start[same] = 0
    offset = places - np.maximum.accumulate(run_start)
    taken = (uses >= LEAST_USES) & (offset & 1 == 0)
    clash = taken[:-1] & taken[1:]
    first_wins = uses[:-1] >= uses[1:]
    taken[1:] &= ~(clash & first_wins)
    taken[:-1] &= ~(clash & ~first_wins)
    return taken
