"""Deduplication, cleaning, decontamination, packing and sharding, against plain Python versions."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ctrkit.llm import cleaning, components, decontamination, packing, sharding, simhash

DOCS = "doc_id long, text string, source string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("an", "el", "ir", "os", "um", "a")]


def prose(seed: int, words: int) -> str:
    """Made-up sentences of the given number of words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_tables_of_fingerprints_are_not_broadcast(table):
    docs = table([(1, "one text", "x"), (2, "another", "x")], DOCS)
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_of_links_are_not_broadcast(spark):
    links = spark.createDataFrame([(2, 1), (3, 1)], "node long, root long")
    for step in (components._large_star, components._small_star):
        plan = step(links)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_rejected_ids_are_not_broadcast(spark, table, rows):
    docs = table([(1, "one text", "x"), (2, "another", "x"), (3, "one text", "y"), (None, "one text", "z")], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert rows(kept) == [(1, "one text", "x"), (2, "another", "x"), (None, "one text", "z")]


def test_near_duplicates_match_all_pairs(table):
    base = prose(1, 400)
    texts = [None, "", " \t\n", "One", "ONE", "É one two", base, base, base.upper(), prose(2, 60), *(
        " ".join(w if i != at else "changed" for i, w in enumerate(base.split())) for at in range(0, 400, 23))]
    docs = table([(i, t, "x") for i, t in enumerate(texts)], DOCS).withColumnRenamed("source", "bits")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints)


@pytest.mark.parametrize("part_rows", [7, 1000])
def test_fingerprint_links_join_everything_within_reach(table, part_rows):
    pick = random.Random(3)
    seeds = [pick.getrandbits(64) for _ in range(12)]
    prints = {s ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(5))) for s in seeds for _ in range(12)}
    numbered = dict(enumerate(sorted(prints)))
    signed = {i: int(np.uint64(p).astype(np.int64)) for i, p in numbered.items()}
    links = simhash.fingerprint_links(table([(p,) for p in signed.values()], "bits long"), part_rows=part_rows)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    expected, found = defaultdict(set), defaultdict(set)
    for i, root in plain_components(numbered).items():
        expected[root].add(i)
        found[roots.get(signed[i], signed[i])].add(i)
    assert sorted(map(sorted, expected.values())) == sorted(map(sorted, found.values()))


def test_components_of_a_long_chain(table):
    edges = table([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "src long, dst long")
    roots = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert roots == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def test_counts_and_verdicts_of_cleaning(table):
    clean = "\n".join(prose(i, 45) + "." for i in range(4))
    texts = {1: None, 2: "", 3: clean, 4: "home | news | about | login\n" + clean, 5: "a b c " * 40,
             6: "\n".join(["#$% *** " * 20] * 9 + [prose(9, 60)]), 7: prose(5, 49), 8: " x y\x0bz\n\n\nx y\nx y",
             9: prose(8, 3000)}
    docs = table([(i, t, "x") for i, t in texts.items()], DOCS).withColumnRenamed("source", "words")
    found = {r.doc_id: r for r in cleaning.clean_documents(docs).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        seen = Counter(windows)
        repeated = {at + k for at, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated)), i
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert {i for i, r in found.items() if r.kept} == {3, 4, 9}
    assert found[3].clean_text == found[4].clean_text == clean


def test_benchmark_passages_are_found_with_edits(table):
    items = [(1, prose(21, 40)), (2, prose(22, 30)), (3, None), (4, "tiny"), (2, prose(22, 30))]
    one, two = items[0][1], items[1][1]
    edited = one[:50] + "zz" + one[51:120] + one[121:]
    texts = {1: prose(31, 300), 2: prose(32, 200) + "\n" + one + " " + prose(33, 100), 3: edited.upper(), 4: None,
             5: "", 6: two.replace(" ", "\n") + " " + one, 7: "tiny", 8: one[:40] + prose(34, 50)}
    docs = table([(i, t, "x") for i, t in texts.items()], DOCS).withColumnRenamed("source", "item_id")
    for block in (10**6, 150):  # one block of items, and several
        found = decontamination.benchmark_passages(docs, table(items, "item_id long, text string"), block_chars=block)
        assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2, 1), (3, 1), (6, 1), (6, 2)}
    place = next(r for r in found.collect() if r.doc_id == 2)
    start = texts[2].index(one)
    assert place.edits == 0 and abs(place.start - start) <= 10 and abs(place.end - start - len(one)) <= 10


def test_passages_are_found_wherever_they_start_in_an_item():
    item = prose(23, 60)
    index = decontamination.build_index([(7, prose(24, 50)), (1, item), (8, prose(25, 9)[:40])])
    before, after = prose(35, 30) + "#", "#" + prose(36, 30)
    copies = [item[at:at + 60] for at in range(len(item) - 59)]
    # Damaged copies, made up for this test: four edits each, then five.
    edited = [c[:11] + "%" + c[12:25] + c[26:38] + "%" + c[38:50] + "%" + c[51:] for c in copies]
    cut = [c[:12] + "%" + c[13:24] + "%" + c[25:36] + "%" + c[37:48] + "%" + c[49:54] + "%" + c[55:] for c in copies]
    found = {t: (i, a, b, e) for t, i, a, b, e in
             decontamination.find_passages([before + c + after for c in copies + edited + cut], index)}
    n = len(copies)
    assert all(found[t][0] == 1 and found[t][3] == 0 for t in range(n))
    assert all(found[t][0] == 1 and found[t][3] <= 4 for t in range(n, 2 * n))
    assert all(a <= len(before) and b >= len(before) + 60 for _, a, b, _ in found.values())
    assert not any(t in found for t in range(2 * n, 3 * n))


def test_nothing_to_compare_with(table):
    docs, none = table([(1, prose(1, 99), "x")], DOCS), table([], "item_id long, text string")
    assert decontamination.benchmark_passages(docs, none).count() == 0


def test_packing_keeps_every_character_and_no_conflict(table):
    texts = {i: prose(i, 5 + 13 * (i % 37)) for i in range(300)} | {300: None, 301: "", 302: prose(1, 900)}
    texts |= {i: texts[5] for i in range(303, 320)}
    source = {i: None if i % 50 == 9 else "big" if i % 3 else f"s{i % 7}" for i in texts}
    docs = table([(i, t, source[i]) for i, t in texts.items()], DOCS)
    packed = packing.packed_texts(docs, packing.pack_documents(docs, 2000, lane_rows=120)).collect()
    whole, bins = defaultdict(str), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) and r.length == len(r.text)
        whole[r.doc_id] += r.text
        bins[r.bin].append(r)
    assert whole == {i: t or "" for i, t in texts.items()}
    for held in bins.values():
        held.sort(key=lambda r: (r.place, r.length))
        assert all(a.place + a.length == b.place for a, b in zip(held, held[1:], strict=False))
        assert held[-1].place + held[-1].length <= 2000
        sources = [source[r.doc_id] for r in held if source[r.doc_id]]
        assert len(sources) == len(set(sources))
        assert len({whole[r.doc_id] for r in held if r.length}) == sum(r.length > 0 for r in held)


def test_best_fit_takes_the_tightest_compatible_bin():
    bins = packing.OpenBins(100, 1, (2, 0), 10)
    for size, mark in ((60, 0), (70, 1), (50, -1)):
        assert bins.put(size, (mark, -1)) == (bins.count - 1, 0)
        bins.order = [o for o in bins.order if o[1] < bins.count]
    assert bins.put(25, (1, -1)) == (0, 60)  # bin 1 is tighter but holds mark 1


@pytest.mark.parametrize("limit", [10**9, 5000, 300])
def test_shards_fit_and_split_only_when_needed(table, limit):
    texts = [(i, prose(i, 3 + i % 40), "x") for i in range(400)] + [(None, prose(999, 200), "x"), (7, None, "x")]
    shards = sharding.assign_shards(table(texts, DOCS).withColumnRenamed("source", "hash"), limit).collect()
    assert len(shards) == len(texts)
    size, count = Counter(), Counter()
    for r in shards:
        size[r.shard] += r.bytes
        count[r.shard] += 1
    assert all(r.shard_bytes == size[r.shard] and r.shard_rows == count[r.shard] and r.depth == len(r.shard)
               for r in shards)
    assert all(n <= limit or count[s] == 1 for s, n in size.items())
    for shard in size:  # the bucket that a shard was split from was too large
        assert not shard or sum(n for s, n in size.items() if s.startswith(shard[:-1])) > limit


def test_empty_tables(table):
    docs = table([], DOCS)
    assert simhash.near_duplicates(docs).count() == cleaning.clean_documents(docs).count() == 0
    assert packing.pack_documents(docs, 100).count() == sharding.assign_shards(docs, 100).count() == 0


def test_a_very_long_word_is_judged_quickly(table):
    """Made-up lines: one unbroken word of a million characters, alone and before a full stop."""
    word = "x" * 1_000_000
    lines = table([(word,), (word + ".",), ("one two three",), (" one  two three four",)], "line string")
    judged = lines.select(cleaning.good_line(F.col("line")))
    judged.collect()
    start = time.perf_counter()
    assert [r[0] for r in judged.collect()] == [False, True, False, True]
    assert time.perf_counter() - start < 1
