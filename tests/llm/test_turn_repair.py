"""Repairs equal the cheapest of all edit lists, tried one by one.  All turns are made up for the test."""

import hashlib
import random
import re
from itertools import pairwise, product

from keyshelf.llm import turn_repair
from keyshelf.llm.turn_repair import cheapest_repair, repair_plans, repair_report, repaired_turns

SPACES = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        end = text.rstrip(SPACES)[-1:]
        found.append("b" if not end else "d" if (role, text) in seen else " " if end in ".!?" else "t")
        seen.add((role, text))
    return found


def _applied(audit, rows, faults):
    """Cost and turns of an edit list, or nothing where it isn't allowed."""
    cost, out, rest = 0, [], list(zip(rows, faults))
    for edit in audit:
        following = FOLLOWS.get(out[-1][0][:1] if out else "", "-")
        if edit == "I":
            cost += 2
            out.append((following, ""))
            continue
        (role, text), fault = rest.pop(0)
        if edit == "D":
            cost += 3
            continue
        if fault in "bd":
            return None
        cost += (fault == "t") + 2 * (edit == "R")
        out.append((following if edit == "R" else role, text))
    return (cost, out) if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)) else None


def _brute(rows):
    faults, best = _faults(rows), None
    for edits in product("KRD", repeat=len(rows)):
        for inserts in product(range(3), repeat=len(rows) + 1):
            audit = "I" * inserts[0] + "".join(e + "I" * n for e, n in zip(edits, inserts[1:]))
            if (done := _applied(audit, rows, faults)) and (best is None or (done[0], audit) < best[:2]):
                best = done[0], audit, done[1]
    return best


def test_cheapest_of_all_edit_lists(spark):
    rng = random.Random(3)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? \t", "Yes."]
    rows = []
    for conv in range(60):
        for turn in sorted(rng.sample(range(9), rng.randrange(1, 5))):
            rows.append((conv, turn if turn else None, rng.choice(["user", "assistant", "system", None, "tool"][:5 if conv % 3 else 3]), rng.choice(texts + [None]), "x"))
    rows += [(None, 1, "user", "Hi.", "x"), (70, 2, "assistant", "Yes.", "x"), (70, 1, "user", "Yes?", "x"), (70, 1, "user", "Yes?", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string").repartition(3)
    report = {r.conv_id: r for r in repair_report(turns).collect()}
    repaired = {}
    for r in repaired_turns(turns, repair_plans(turns)).orderBy("turn").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert len(report) == 62
    for conv, got in report.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        turns_now = [(r[2] or " ", " " if r[3] is None else r[3]) for r in own]
        cost, audit, out = _brute(turns_now)
        faults, initials = _faults(turns_now), [r[0] for r, _ in turns_now]
        numbers = {r[1] for r in own} - {None}
        assert (got.cost, got.audit) == (cost, audit), (turns_now, got)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, "bdt"))
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert repaired.get(conv, []) == out
        assert got.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    assert repair_report(turns.limit(0)).count() == 0


def test_long_conversations_go_stretch_by_stretch(monkeypatch):
    rng = random.Random(4)
    long = ["".join(rng.choice("sua-") + rng.choice("  tbd") for _ in range(60)) for _ in range(40)]
    whole = [cheapest_repair(x) for x in long]
    monkeypatch.setattr(turn_repair, "STRETCH", 7)
    cheapest_repair.cache_clear()
    assert [cheapest_repair(x) for x in long] == whole


def test_a_conversation_over_many_partitions(spark):
    turns = spark.range(20_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    (plan,) = repair_plans(turns).collect()
    assert (plan.gaps, plan.cost, plan.audit) == (0, 0, "K" * 20_000)
