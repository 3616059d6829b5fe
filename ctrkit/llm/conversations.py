"""Repair of chat conversations with lost, empty, repeated or cut turns.

A sound conversation is an optional system turn, then user and assistant turns
in pairs.  Each damaged one is brought back to that form by the cheapest edits,
found by depth-first branch and bound.  A conversation may be of any length:
its flags are searched first, and its texts then pass one batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which ties are resolved
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
WHITE_SPACE = " \t\n\x0b\f\r"
# What the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
ROWS_OUT, CHARS_OUT = 5_000, 8_000_000


def _next(state: int) -> int:
    """Where a turn of the role that is due leads."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, initial: str) -> int | None:
    """Where keeping a turn leads, None if its role does not fit."""
    if initial == "s":
        return SYSTEM if state == START else None
    if initial in ("u", "a") and (initial == "a") == (state == USER):
        return _next(state)
    return None


def _edits(state: int, turn: tuple[str, str] | None) -> list[tuple[str, int, int]]:
    """All edits at a turn (role initial, fault) as (letter, cost, state after it), by letter."""
    found = []
    if turn is not None:
        initial, fault = turn
        found.append((DELETE, DELETE_COST, state))
    found.append((INSERT, INSERT_COST, _next(state)))
    if turn is not None and fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (after := _kept(state, initial)) is not None:
            found.append((KEEP, extra, after))
        found.append((REROLE, REROLE_COST + extra, _next(state)))
    return found


def _suffix_bounds(turns: list[tuple[str, str]]) -> list[tuple[int, int, int, int]]:
    """For each turn and state, a cost that repairing the rest cannot go below.

    They come from an easier task: the conversation may end anywhere, and a
    system turn at its start saves at most a deletion.
    """
    due_user = due_assistant = 0
    bounds = [(0, 0, 0, 0)]
    for initial, fault in reversed(turns):
        drop_user, drop_assistant = due_user + DELETE_COST, due_assistant + DELETE_COST
        if fault in (BLANK, DUPLICATE):
            due_user, due_assistant = drop_user, drop_assistant
        else:
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            due_user, due_assistant = (
                min(drop_user, due_assistant + extra + (0 if initial == "u" else REROLE_COST)),
                min(drop_assistant, due_user + extra + (0 if initial == "a" else REROLE_COST)))
        due_user, due_assistant = (min(due_user, due_assistant + INSERT_COST),
                                   min(due_assistant, due_user + INSERT_COST))
        bounds.append((max(0, due_user - DELETE_COST), due_user, due_assistant, due_user))
    return bounds[::-1]


def _first_plan_cost(turns: list[tuple[str, str]], bounds: list[tuple[int, int, int, int]]) -> int:
    """The cost of a plan that takes the most promising edit each time."""
    state = at = cost = 0
    while at < len(turns) or state not in (START, ASSISTANT):
        turn = turns[at] if at < len(turns) else None
        letter, price, state = min(_edits(state, turn), key=lambda e: (
            e[1] + bounds[at + (e[0] != INSERT)][e[2]], e[0] == INSERT))
        cost, at = cost + price, at + (letter != INSERT)
    return cost


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost of repairing turns given as (role initial, fault), and the edits' letters.

    Of equally cheap plans the first in alphabetical order is returned.  Plans
    are searched depth first in that order with a stack of open edits.  One is
    given up when its cost and the bound of the rest reach the best plan so
    far, or when the same turn and state were reached before at no higher cost.
    """
    bounds = _suffix_bounds(turns)
    best, audit = _first_plan_cost(turns, bounds) + 1, ""
    reached = [[best] * 4 for _ in bounds]
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        if cost >= reached[at][state] or cost + bounds[at][state] >= best:
            continue
        reached[at][state] = cost
        path[max(depth - 1, 0):] = letter
        if at == len(turns) and state in (START, ASSISTANT):
            best, audit = cost, "".join(path)
            continue
        turn = turns[at] if at < len(turns) else None
        stack.extend((at + (edit != INSERT), after, cost + price, depth + 1, edit)
                     for edit, price, after in reversed(_edits(state, turn)))
    return best, audit


def _judged(flags: Iterable[tuple[str, bool, bool, str]]) -> list[tuple[str, str]]:
    """Role initial and first fault of each turn from (role, blank, truncated, digest of role and text)."""
    seen: set[str] = set()
    turns = []
    for role, blank, truncated, digest in flags:
        fault = BLANK if blank else DUPLICATE if digest in seen else TRUNCATED if truncated else SOUND
        seen.add(digest)
        turns.append(((role or "")[:1], fault))
    return turns


def _repaired(texts: Iterable[tuple], turns: list[tuple[str, str]], audit: str) -> Iterator[dict]:
    """The edits one by one, each with the turn that it concerns."""
    state, at, rows = START, 0, iter(texts)
    for place, letter in enumerate(audit):
        row = {"place": place, "edit": letter, "fault": None, "turn": None, "role": None, "text": None}
        if letter != INSERT:
            turn, role, text = next(rows)
            row |= {"fault": turns[at][1], "turn": turn, "role": role, "text": text}
            state = _kept(state, turns[at][0]) if letter == KEEP else state
            at += 1
        if letter in (INSERT, REROLE):
            state = _next(state)
        new_role = None if letter == DELETE else row["role"] if letter == KEEP else NAMES[state]
        yield row | {"new_role": new_role, "new_text": None if letter == DELETE else row["text"] or ""}


def repair_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Repair every conversation by the cheapest edits; one row per edit.

    Turns are taken in order of ``turn``, nulls first, then role and text.
    Each has at most one fault, the first that applies: ``blank`` (only white
    space, or null), ``duplicate`` (role and text seen earlier) or
    ``truncated`` (does not end with ``.``, ``!`` or ``?``).  Edits are keep
    (K, free), give it the role user or assistant (R, 2), delete (D, 3, the
    only one for blank and duplicate turns) and insert an empty turn (I, 2); a
    truncated turn that stays costs 1.  Of equally cheap plans that whose
    letters come first in the alphabet is taken.

    Returns ``id``, ``place`` (order of the edits), ``edit``, ``fault``, the
    original ``turn``, ``role`` and ``text`` (null for insertions), and
    ``new_role`` and ``new_text`` (null for deletions).  Turns with a null id
    form one conversation; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    order = F.row_number().over(Window.partitionBy("id").orderBy("turn", "role", "text"))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        text.alias("text"), (trimmed == "").alias("blank"),
                        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
                        F.md5(F.to_json(F.struct(F.col(role_col).alias("role"), text.alias("text")))).alias("digest"))
    # The flags of a conversation come first and its texts after them, so that no task holds all its texts.
    flags = F.struct(F.lit(False).alias("whole"), F.lit(None).cast("string").alias("text"), "blank", "truncated", "digest")
    whole = F.struct(F.lit(True).alias("whole"), "text", F.lit(None).cast("boolean").alias("blank"),
                     F.lit(None).cast("boolean").alias("truncated"), F.lit(None).cast("string").alias("digest"))
    parts = (rows.withColumn("order", order).select("id", "turn", "role", "order", F.inline(F.array(flags, whole)))
             .sortWithinPartitions("id", "whole", "order"))
    id_type, turn_type = (turns.select(c).schema[0].dataType.simpleString() for c in (id_col, turn_col))
    schema = StructType.fromDDL(f"id {id_type}, place int, edit string, fault string, turn {turn_type}, role string, "
                                "text string, new_role string, new_text string")

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        judged, audit = [], ""
        for (conv, whole), found in groupby(_rows(batches), itemgetter("id", "whole")):
            if whole:
                texts = ((r["turn"], r["role"], r["text"]) for r in found)
                yield from ({"id": conv} | row for row in _repaired(texts, judged, audit))
            else:
                judged = _judged((r["role"], r["blank"], r["truncated"], r["digest"]) for r in found)
                audit = cheapest_edits(judged)[1]

    return parts.mapInArrow(lambda batches: _batches(repair(batches), schema), schema)


def describe_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its edits, and a digest of the result.

    ``gaps`` counts the numbers missing between the first and last ``turn``;
    ``illegal`` the neighbours whose roles may not follow each other.  The
    digest is the SHA-256 of all ``role:text`` lines of the repaired
    conversation, joined by line breaks.
    """
    id_type = edits.schema["id"].dataType.simpleString()
    schema = StructType.fromDDL(f"id {id_type}, gaps long, {BLANK} long, {DUPLICATE} long, {TRUNCATED} long, "
                                "illegal long, cost long, audit string, repaired_sha256 string")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv, rows in groupby(_rows(batches), itemgetter("id")):
            yield {"id": conv} | _description(rows)

    ordered = edits.repartition("id").sortWithinPartitions("id", "place")
    return ordered.mapInArrow(lambda batches: _batches(describe(batches), schema), schema)


def _description(edits: Iterable[dict]) -> dict:
    """The figures of one conversation from its edits in order."""
    digest, letters, separator = hashlib.sha256(), [], ""
    found = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND, "illegal", "cost"), 0)
    first = last = before = None
    distinct = 0
    for row in edits:
        letter, fault = row["edit"], row["fault"]
        letters.append(letter)
        found["cost"] += {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}[letter]
        if letter != INSERT:
            found[fault] += 1
            found["cost"] += TRUNCATED_COST if fault == TRUNCATED and letter != DELETE else 0
            initial = (row["role"] or "")[:1]
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if row["turn"] is not None and row["turn"] != last:
                first, last, distinct = row["turn"] if first is None else first, row["turn"], distinct + 1
        if letter != DELETE:
            digest.update(f"{separator}{row['new_role']}:{row['new_text']}".encode())
            separator = "\n"
    del found[SOUND]
    return found | {"gaps": last - first + 1 - distinct if distinct else 0, "audit": "".join(letters),
                    "repaired_sha256": digest.hexdigest()}


def repair_report(turns: DataFrame, known_ids: DataFrame) -> DataFrame:
    """``describe_repairs`` of every conversation in ``known_ids`` (``conv_id``), all turns lost or not."""
    found = describe_repairs(repair_turns(turns)).withColumnRenamed("id", "conv_id")
    nothing = {c: F.lit(0) for c in found.columns} | {
        "audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    ids = known_ids.select(F.col("conv_id").alias("known")).distinct()
    return ids.join(found, F.col("known").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("known").alias("conv_id"), *[F.coalesce(c, nothing[c]).alias(c) for c in found.columns[1:]])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterable[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size from single rows."""
    held, size, kind = [], 0, to_arrow_schema(schema)
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "")
        if len(held) >= ROWS_OUT or size >= CHARS_OUT:
            yield pa.RecordBatch.from_pylist(held, kind)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, kind)
