"""Repairs the turn structure of conversations at the least cost.

A conversation is sound if its roles read as an optional system turn and then pairs of user and
assistant turns, or if it is empty. Turns are aligned to that pattern as in Wagner and Fischer's edit
distance: to every length that can still win, in a band that Ukkonen's bound draws from the cost of a
quick repair. Alignments that cost the same are compared by their edits.

Edits: K keeps a turn, R gives it the role user or assistant, D deletes it, I inserts an empty turn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
#: Turns aligned at a time, so that a long conversation costs in proportion to its length.
BLOCK = 128

# What a repair has so far: nothing, a system turn, whole pairs, or a user turn without an answer.
_NOTHING, _SYSTEM, _PAIRS, _USER = range(4)
_ROLE_INTO = {_SYSTEM: "s", _USER: "u", _PAIRS: "a"}
_AT_END = (0, math.inf, 0, math.inf)

_PLAN = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
_TYPES = {"conv_id": "long", "audit": "string", "repaired_sha256": "string", "edit": "string", "role": "string", "text": "string"}
#: Puts turns in order. Null turns come first; turns with the same number follow their role and text.
_ORDER = ("conv_id", "turn", "role", "start", "digest")


def _take(turn: str, state: int) -> float:
    """Cost of using a turn as the one that leads into ``state``."""
    if turn == "x":
        return math.inf
    cost = CUT_OFF if turn.isupper() else 0
    if turn.lower() == _ROLE_INTO[state]:
        return cost + KEEP
    return math.inf if state == _SYSTEM else cost + REROLE


_COST = {(turn, state): _take(turn, state) for turn in "xsuaoSUAO" for state in _ROLE_INTO}


def _quick(turns: str, state: int, after: tuple) -> float:
    """Cost of a simple repair: it deletes what has no place and inserts what is missing."""
    cost = 0
    for turn in turns:
        role = turn.lower()
        if role == "s" and state == _NOTHING:
            state = _SYSTEM
        elif role in "ua":
            if (role == "a") != (state == _USER):
                cost += INSERT
            state = _PAIRS if role == "a" else _USER
        else:
            cost += DELETE
            continue
        cost += CUT_OFF if turn.isupper() else 0
    return cost + min(after[state], INSERT + after[_PAIRS if state == _USER else _USER], 2 * INSERT + after[_PAIRS])


def _patterns(state: int, length: int) -> list[list[int]]:
    """The ways on from a state, each as the states after 0, 1, 2 ... turns."""
    starts = {_NOTHING: [[_SYSTEM, _USER], [_USER]], _USER: [[]]}.get(state, [[_USER]])
    ways = []
    for start in starts:
        way = [state, *start]
        while len(way) <= length:
            way.append(_PAIRS if way[-1] == _USER else _USER)
        ways.append(way)
    return ways


def _align(turns: str, way: list[int], after: tuple, last: bool, most: float) -> list[list[float]]:
    """Cost of the rest from each turn and each length of the pattern, up to ``most`` in all.

    ``after`` has the cost of what follows the block by state. Inserts stand before the turn that
    they precede; only the last block has some at its end.
    """
    room = most - min(after) - DELETE * turns.count("x")
    fewer, more = int(room // DELETE), int((room - CUT_OFF * sum(t.isupper() for t in turns)) // INSERT)
    used = len(turns) - turns.count("x")
    end = [after[state] for state in way]
    if last:
        for at in range(len(way) - 2, -1, -1):
            if way[at + 1] != _SYSTEM:
                end[at] = min(end[at], INSERT + end[at + 1])
    rows = [end]
    for turn in reversed(turns):
        below, row = rows[-1], [math.inf] * len(way)
        used -= turn != "x"
        for at in range(min(used + more, len(way) - 2), max(used - fewer, 0) - 1, -1):
            state = way[at + 1]
            row[at] = min(DELETE + below[at], _COST[turn, state] + below[at + 1], math.inf if state == _SYSTEM else INSERT + row[at + 1])
        rows.append(row)
    return rows[::-1]


def _trace(turns: str, way: list[int], rows: list[list[float]], after: tuple) -> tuple[str, int]:
    """The first of the cheapest edits in ASCII order, and the state that they lead to."""
    edits, i, at = [], 0, 0
    while i < len(turns) or rows[i][at] != after[way[at]]:
        rest = rows[i][at]
        if i < len(turns) and rest == DELETE + rows[i + 1][at]:
            edits.append("D")
            i += 1
        elif way[at + 1] != _SYSTEM and rest == INSERT + rows[i][at + 1]:
            edits.append("I")
            at += 1
        else:
            edits.append("K" if turns[i].lower() == _ROLE_INTO[way[at + 1]] else "R")
            i += 1
            at += 1
    return "".join(edits), way[at]


def _repair_block(turns: str, state: int, after: tuple, last: bool) -> tuple[float, str, int]:
    most = _quick(turns, state, after)
    best = None
    for way in _patterns(state, 2 * len(turns) + 4):
        rows = _align(turns, way, after, last, most)
        if rows[0][0] < math.inf and (best is None or rows[0][0] <= best[0]):
            found = (rows[0][0], *_trace(turns, way, rows, after))
            best = min(best, found) if best else found
    return best


@lru_cache(maxsize=100_000)
def repair(turns: str) -> tuple[int, str]:
    """Least cost and edits for turns given as letters.

    ``s``, ``u``, ``a`` and ``o`` (other) stand for roles, capitals for turns that end in mid-sentence and ``x`` for turns that must go.
    """
    blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)] or [""]
    after = [_AT_END]
    for k in range(len(blocks) - 1, 0, -1):
        after.append(tuple(_repair_block(blocks[k], s, after[-1], k == len(blocks) - 1)[0] for s in range(4)))
    state, audit, total = _NOTHING, [], None
    for k, block in enumerate(blocks):
        cost, edits, state = _repair_block(block, state, after[-1 - k], k == len(blocks) - 1)
        total = cost if total is None else total
        audit.append(edits)
    return int(total), "".join(audit)


def _in_order(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.substring(text, 1, 64).alias("start"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))


def _in_short(turns: DataFrame) -> DataFrame:
    """Sorted turns without their texts: role initial, first fault, and the letter that :func:`repair` reads."""
    text, initial = F.col("text"), F.substring("role", 1, 1)
    fault = F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("none")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return (turns.select(*_ORDER, initial.alias("initial"), fault.alias("fault")).repartition("conv_id")
            .withColumn("fault", F.when((F.col("fault") != "blank") & earlier, "duplicate").otherwise(F.col("fault")))
            .withColumn("letter", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter))
            .sortWithinPartitions(*_ORDER).select("conv_id", "turn", "initial", "fault", "letter"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """The sorted rows of each conversation, read as they are used."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def _mapped(rows: DataFrame, function, columns: tuple[str, ...]) -> DataFrame:
    """Applies ``function`` to sorted rows; it yields tuples of ``columns``."""
    types = [_TYPES.get(c, "long") for c in columns]
    schema = pa.schema([(c, pa.string() if t == "string" else pa.int64()) for c, t in zip(columns, types)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(function(_by_conversation(batches)), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
    return rows.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in zip(columns, types)))


def _plans(conversations: Iterator[tuple[int | None, Iterator[dict]]]) -> Iterator[tuple]:
    for conversation, turns in conversations:
        faults, letters, illegal, before = dict.fromkeys(("blank", "duplicate", "truncated", "none"), 0), [], 0, None
        first = last = None
        numbers = 0
        for turn in turns:
            faults[turn["fault"]] += 1
            letters.append(turn["letter"])
            illegal += before is not None and before + turn["initial"] not in ("su", "ua", "au")
            before, number = turn["initial"], turn["turn"]
            if number is not None and number != last:
                first, last, numbers = number if first is None else first, number, numbers + 1
        gaps = last - first + 1 - numbers if numbers else 0
        yield conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *repair("".join(letters))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns for each conversation ``gaps`` (missing turn numbers),
    turns whose first fault is to be ``blank``, ``duplicate`` or ``truncated``, ``illegal`` (neighbours whose roles can't follow each other),
    ``cost`` and ``audit``, a letter for each edit.

    Null turn numbers come first, and null roles and texts count as one space. A null ``conv_id`` is a conversation. An empty table gives no rows.
    A task reads a conversation's turns in order and holds one letter for each, never their texts.
    """
    return _mapped(_in_short(_in_order(turns)), _plans, ("conv_id", *_PLAN))


def _edited(turns: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn after the repair. The first row has the edits, the others the turns."""
    user = True
    for edit in next(turns)["audit"]:
        turn = {"role": "", "text": ""} if edit == "I" else next(turns)
        if edit != "D":
            role = turn["role"] if edit == "K" else "user" if user else "assistant"
            user = not role.startswith("u")
            yield edit, role, turn["text"]


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan and then its turns, in order."""
    texts = _in_order(turns)
    both = texts.withColumn("is_turn", F.lit(True)).unionByName(plans.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_ORDER[1:]).drop("is_turn", "start", "digest", "turn")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and the ``edit`` that made each.

    Odd rows are treated as in :func:`plan_repairs`. Conversations that lose all turns have no rows.
    """
    def repaired(conversations: Iterator[tuple[int | None, Iterator[dict]]]) -> Iterator[tuple]:
        for conversation, rows in conversations:
            for place, (edit, role, text) in enumerate(_edited(rows)):
                yield conversation, place, role, text, edit
    return _mapped(_with_plans(turns, plan_repairs(turns)), repaired, ("conv_id", "place", "role", "text", "edit"))


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """:func:`plan_repairs` with ``repaired_sha256``, a digest of the repaired turns as lines of ``role:text``."""
    def digests(conversations: Iterator[tuple[int | None, Iterator[dict]]]) -> Iterator[tuple]:
        for conversation, rows in conversations:
            plan = next(rows)
            digest = hashlib.sha256()
            for place, (_, role, text) in enumerate(_edited(chain([plan], rows))):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conversation, *(plan[c] for c in _PLAN), digest.hexdigest()
    return _mapped(_with_plans(turns, plan_repairs(turns)), digests, ("conv_id", *_PLAN, "repaired_sha256"))
