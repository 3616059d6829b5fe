"""Conversation repair: the cheapest edits against plain search over all of them, and whole repairs."""

from __future__ import annotations

import hashlib
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ctrkit.llm.conversations import cheapest_edits, describe_repairs, repair_report, repair_turns

FAULTS = ("", "", "", "blank", "duplicate", "truncated")
SCHEMA = "conv_id long, turn long, role string, text string"


def plain_search(turns):
    """The least (cost, letters) over all edits, by trying all that can follow each form of a conversation's end."""
    plans = {"": (0, "")}

    def put(into, end, plan):
        if end not in into or plan < into[end]:
            into[end] = plan

    def with_insertions(plans):
        for _ in range(3):
            for end, (cost, letters) in list(plans.items()):
                put(plans, "a" if end == "u" else "u", (cost + 2, letters + "I"))
        return plans

    plans = with_insertions(plans)
    for initial, fault in turns:
        after = {}
        for end, (cost, letters) in plans.items():
            put(after, end, (cost + 3, letters + "D"))
            if fault in ("blank", "duplicate"):
                continue
            extra = fault == "truncated"
            due = "a" if end == "u" else "u"
            put(after, due, (cost + 2 + extra, letters + "R"))
            if initial == due or (initial == "s" and end == ""):
                put(after, initial, (cost + extra, letters + "K"))
        plans = with_insertions(after)
    return min(plans[end] for end in ("", "a") if end in plans)


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.tuples(st.sampled_from("suax "), st.sampled_from(FAULTS)), max_size=9))
def test_cheapest_edits_are_those_of_a_plain_search(turns):
    assert cheapest_edits(turns) == plain_search(turns)


def test_long_conversations_take_linear_time():
    turns = [("s", ""), *[("u", ""), ("a", ""), ("a", "truncated"), ("s", ""), ("x", "blank")] * 10_000]
    start = time.perf_counter()
    cost, letters = cheapest_edits(turns)
    assert time.perf_counter() - start < 20
    assert len(letters) >= len(turns) and cost > 0


def lines(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


@pytest.mark.parametrize("turns, want", [
    ([(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")],
     (0, 0, 0, 0, 0, 0, "KKK", lines("system:Be kind.", "user:Hi.", "assistant:Hello."))),
    ([(0, "user", "Hi."), (3, "user", "And?"), (3, "user", "And?")],
     (2, 0, 1, 0, 2, 5, "KRD", lines("user:Hi.", "assistant:And?"))),
    ([(None, "user", " \t"), (1, None, "Who?"), (2, "assistant", "It's cut ")],
     (0, 1, 0, 1, 2, 6, "DRK", lines("user:Who?", "assistant:It's cut "))),
    ([(None, None, None)], (0, 1, 0, 0, 0, 3, "D", lines(""))),
    ([(4, "assistant", "Yes.")], (0, 0, 0, 0, 0, 2, "IK", lines("user:", "assistant:Yes."))),
])
def test_repairs_worked_by_hand(table, turns, want):
    """Made-up turns, each conversation with its own faults."""
    found = describe_repairs(repair_turns(table([(7, *t) for t in turns], SCHEMA))).collect()
    assert [tuple(r) for r in found] == [(7, *want)]


def test_lost_conversations_nulls_and_other_columns(table, rows):
    """Made-up turns; conversation 2 has lost all of them, conversation null only one."""
    turns = table([(1, 0, "user", "Hi.", 5), (1, 1, "assistant", "Ho.", 5), (None, 0, "user", "Alone.", 5)],
                  SCHEMA + ", place int")
    known = table([(1,), (1,), (2,), (None,)], "conv_id long")
    got = {r[0]: (r.cost, r.audit, r.repaired_sha256) for r in repair_report(turns, known).collect()}
    assert got == {1: (0, "KK", lines("user:Hi.", "assistant:Ho.")), 2: (0, "", lines()),
                   None: (2, "KI", lines("user:Alone.", "assistant:"))}
    assert rows(repair_report(turns.limit(0), known.limit(0))) == []


def test_edits_carry_old_and_new_turns(table):
    """Made-up turns."""
    found = repair_turns(table([(1, 0, "assistant", "Go on."), (1, 1, "user", "")], SCHEMA)).orderBy("place").collect()
    assert [(r.edit, r.turn, r.role, r.text, r.new_role, r.new_text) for r in found] == [
        ("I", None, None, None, "user", ""), ("K", 0, "assistant", "Go on.", "assistant", "Go on."),
        ("D", 1, "user", "", None, None)]
