"""Conversation repair against a search of all edits; all turns are made up."""

import random
import re
from hashlib import sha256
from heapq import heappop, heappush

from feedloom.llm import conversation_repair as repair


def cheapest(turns):
    """Uniform-cost search over whole edit strings; ``turns`` are (role, fault)."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        # What is left to do depends only on the place and on how the roles end.
        if (at, roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:]))
        for role in "ua":
            heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                late = 3 * (fault == "truncated")
                heappush(queue, (cost + late, audit + "K", at + 1, roles + (role[:1] or "?")))
                for new in "ua":
                    heappush(queue, (cost + late + 3, audit + "R", at + 1, roles + new))


def conversations(seed=3):
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 8, 12, 90 if conv < 3 else 4])):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Hello.", "Yes", "", None, " \n", "Why?  ", f"t{turn}!", f"line\n{turn}."] + [f"{turn} ok."] * 8)
            rows.append((conv or None, turn * rng.choice([1, 1, 1, 2]) if rng.random() < 0.95 else None, role, text, 7))
    return rows


SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def test_repairs_match_a_search_of_all_edits(spark):
    frame = spark.createDataFrame(conversations(), SCHEMA).repartition(3)
    audits = repair.audit_conversations(frame)
    found = {r.conv_id: r for r in audits.collect()}
    kept = {}
    for r in repair.repaired_turns(frame, audits).orderBy("position").collect():
        kept.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv in {r[0] for r in conversations()}:
        rows = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in conversations() if c == conv]
        rows.sort(key=lambda r: (r[0] is not None, r))
        seen, turns = set(), []
        for _, role, text in rows:
            end = text.strip(" \t\n\x0b\f\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
            seen.add((role, text))
            turns.append((role, fault))
        numbers = {t for t, _, _ in rows if t is not None}
        got = found[conv]
        assert (got.cost, got.audit) == cheapest(turns)
        assert [got.blank, got.duplicate, got.truncated] == [sum(f == x for _, f in turns) for x in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.repaired_sha256 == sha256("\n".join(kept.get(conv, [])).encode()).hexdigest()
    assert repair.audit_conversations(frame.limit(0)).count() == 0


def test_known_repairs():
    edits = lambda turns: repair.cheapest_edits(turns, repair.START, repair.COMPLETE)
    assert edits("") == (0, "") and edits("suaua") == (0, "KKKKK")
    assert edits("u") == (3, "KI") and edits("uua") == (3, "KIKK")
    assert edits("x") == (4, "D") and edits("uA") == (3, "KK") and edits("usa") == (4, "KDK")
