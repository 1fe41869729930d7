"""Finds the cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Edits are named by their initials: Keep a turn, Delete it, Rerole it to the
role due at this place, or Insert an empty turn of the role that is due.

The search is iterative-deepening A*: a depth-first search tries edits in alphabetical order and
turns back where the cost so far and the least cost of the remaining turns exceed a bound. The
bound then rises to the next cost that was met. A table remembers which states failed with how
much left to spend. So the first accepted path is the cheapest, and the first in the alphabet
among the cheapest.

Turns stream through in order. Longer conversations are searched in blocks, from every state a
block can start in to every state it can end in, and the results are chained. Memory holds a block
of texts and one letter per edit, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States of a conversation: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
INSERT, REROLE, DELETE, CUT_SHORT = 3, 3, 4, 3
#: Turns of a block.
BLOCK = 12

WHITE_SPACE = " \t\n\x0b\f\r"
_FAULTS = ("", "blank", "duplicate", "truncated")
_RESULT = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("roles", pa.string()), ("repaired_sha256", pa.string())]
)


def due(state: int) -> tuple[str, int]:
    """The role that an inserted or changed turn takes, and the state after it."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def symbol(role: str, fault: str) -> str:
    """What the search needs to know of a turn: x must go, capitals are cut short, o is no known role."""
    if fault in ("blank", "duplicate"):
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if fault == "truncated" else initial


def _edits(turn: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits in alphabetical order: initial, turns used up, next state and cost."""
    if turn:
        yield "D", 1, state, DELETE
    yield "I", 0, due(state)[1], INSERT
    if turn and turn != "x":
        cut_short = CUT_SHORT if turn.isupper() else 0
        kept = NEXT.get((state, turn.lower()))
        if kept is not None:
            yield "K", 1, kept, cut_short
        yield "R", 1, due(state)[1], REROLE + cut_short


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, state: int, goals: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and initials of the best edits from a state to one of the goals, None if there are none."""
    if not any(g >= USER or g == state or (g == SYSTEM and state == START and "s" in turns.lower()) for g in goals):
        return None
    least = [0]
    for turn in reversed(turns):
        alone = DELETE if turn == "x" else CUT_SHORT if turn.isupper() else 0
        least.append(least[-1] + alone + (REROLE if turn == "o" else 0))
    least.reverse()
    bound, beyond = least[0], []

    def search(at: int, state: int, left: int) -> str | None:
        if at == len(turns) and state in goals:
            return ""
        if failed.get((at, state), -1) >= left:
            return None
        for edit, used, after, cost in _edits(turns[at : at + 1], state):
            over = cost + least[at + used] - left
            if over > 0:
                beyond.append(bound + over)
            elif (rest := search(at + used, after, left - cost)) is not None:
                return edit + rest
        failed[at, state] = left
        return None

    while True:
        failed: dict[tuple[int, int], int] = {}
        if (found := search(0, state, bound)) is not None:
            return bound, found
        bound, beyond = min(beyond), []


def replay(audit: str, roles: list[str], state: int) -> Iterator[tuple[str, int | None]]:
    """The turns that edits leave: role, and which turn the text comes from (None: inserted)."""
    at = 0
    for edit in audit:
        if edit in "IR":
            role, state = due(state)
            yield role, None if edit == "I" else at
        elif edit == "K":
            state = NEXT[state, roles[at][:1]]
            yield roles[at], at
        at += edit != "I"


class _Conversation:
    """Counts of one conversation, and its cheapest repair up to each state."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(_FAULTS, 0)
        self.illegal = self.turns = 0
        self.first = self.last = self.role = None
        self.block: list[tuple[str, str, str]] = []
        # state -> cost, edits, roles of the remaining turns, digest of their texts
        self.paths = {START: (0, "", "", sha256())}

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        self.faults[fault] += 1
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if len(self.block) == BLOCK:
            self.advance([(s,) for s in range(4)])
        self.block.append((role, text, fault))

    def advance(self, ends: list[tuple[int, ...]]) -> None:
        turns, paths = "".join(symbol(role, fault) for role, _, fault in self.block), {}
        for goals in ends:
            options = []
            for state, (cost, audit, *_) in self.paths.items():
                if found := cheapest_edits(turns, state, goals):
                    options.append((cost + found[0], audit + found[1], state, found[1]))
            if options:
                cost, audit, state, edits = min(options)
                paths[goals[0]] = (cost, audit, *self._texts(edits, state))
        self.paths, self.block = paths, []

    def _texts(self, edits: str, state: int):
        _, _, initials, digest = self.paths[state]
        digest = digest.copy()
        for role, at in replay(edits, [b[0] for b in self.block], state):
            line = f"{role}:{'' if at is None else self.block[at][1]}"
            digest.update(("\n" * bool(initials) + line).encode("utf-8", "surrogatepass"))
            initials += role[:1]
        return initials, digest

    def result(self) -> tuple:
        self.advance([COMPLETE])
        cost, audit, initials, digest = self.paths[START]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, *(self.faults[f] for f in _FAULTS[1:]), self.illegal, cost, audit, initials, digest.hexdigest()


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state, rows = None, None, []
    for batch in batches:
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))):
            if state is None or conv_id != current:
                if state:
                    rows.append((current, *state.result()))
                current, state = conv_id, _Conversation()
            state.add(*turn)
        if len(rows) > 1_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT)], schema=_RESULT)
            rows = []
    if state:
        rows.append((current, *state.result()))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT)], schema=_RESULT)


def _judged(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, if any; NULL roles and texts read as one space."""
    known = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    ).repartition("conv_id")
    # Rows are already together by conversation, so this window only sorts within the tasks.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    return known.withColumn("copy", F.row_number().over(same)).select(
        "conv_id", "turn", "role", "text",
        F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("").alias("fault"),
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order, NULL first; equal
    numbers are ordered by role and text. Each turn counts for its first fault: ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (no final mark). ``gaps`` are
    missing turn numbers, ``illegal`` neighbours whose roles don't follow each other. ``audit``
    holds the edits' initials, ``roles`` those of the roles that remain, and ``repaired_sha256``
    the digest of the repaired turns as lines of ``role:text``. NULL conv_ids form one conversation.
    """
    ordered = _judged(turns).sortWithinPartitions("conv_id", "turn", "role", "text")
    types = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in _RESULT)
    return ordered.mapInArrow(_audit, types)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position from 1, role, text and the edit that made each turn.

    Edits are matched to turns by number, so texts of long conversations stay spread over rows.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = _judged(turns).select("conv_id", "role", "text", F.row_number().over(by_turn).alias("number"))
    edits = audits.select(F.col("conv_id").alias("conv"), "roles", F.posexplode(F.split("audit", "")).alias("at", "edit")).filter("edit <> ''")
    so_far = Window.partitionBy("conv").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    edits = edits.select(
        "conv", "edit", "roles",
        F.count_if(F.col("edit") != "I").over(so_far).alias("source"), F.count_if(F.col("edit") != "D").over(so_far).cast("int").alias("position"),
    ).filter("edit <> 'D'")
    from_turn = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("source") == F.col("number")) & (F.col("edit") != "I")
    due_role = F.when(F.substring("roles", F.col("position"), F.lit(1)) == "u", "user").otherwise("assistant")
    return edits.join(numbered, from_turn, "left").select(
        F.col("conv").alias("conv_id"), "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(due_role).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "edit",
    )
