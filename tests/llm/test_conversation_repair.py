"""The cheapest repair of a conversation against trying every sequence of edits."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from cadence.llm.conversation_repair import repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACE = " \t\n\x0b\f\r"


def _faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        fault = ("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else "")
        seen.add((role, text))
        found.append(fault)
    return found


def _brute_force(rows):
    """(cost, audit, repaired lines) of the best of all edits, found by exhaustive search."""
    faults, best = _faults(rows), None

    def search(at, cost, audit, out, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", "".join(o[:1] for o in out)):
            if best is None or (cost, audit) < best[:2]:
                best = (cost, audit, out)
        if inserted < 2:
            for role in ("user", "assistant"):
                search(at, cost + 3, audit + "I", [*out, f"{role}:"], inserted + 1) if _open(out, role) else None
            if at == len(rows):
                return
        elif at == len(rows):
            return
        _, role, text = rows[at]
        search(at + 1, cost + 4, audit + "D", out, 0)
        if faults[at] not in ("blank", "duplicate"):
            extra = 3 * (faults[at] == "truncated")
            for new, price, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                if _open(out, new):
                    search(at + 1, cost + price + extra, audit + edit, [*out, f"{new}:{text}"], 0)

    def _open(out, role):
        return bool(re.fullmatch(r"s?(ua)*u?", "".join(o[:1] for o in [*out, role])))

    search(0, 0, "", [], 0)
    return best


def test_repairs_match_exhaustive_search(spark):
    # Made-up turns: every kind of fault, in short conversations.
    rng = random.Random(5)
    data = []
    for conv in range(160):
        for turn in range(rng.randrange(1, 7)):
            data.append((conv, rng.choice([turn, turn, turn + 1, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                         rng.choice(["Yes.", "No!", "and then", "", " \n", "A?", f"Number {turn}.", f"Open {turn}"]), "x"))
    turns = spark.createDataFrame(data, SCHEMA)
    repairs = repair_conversations(turns)
    lines = {}
    for r in repaired_turns(turns, repairs).orderBy("conv_id", "position").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in repairs.collect():
        rows = sorted([d[1:4] for d in data if d[0] == r.conv_id], key=lambda d: (d[0] is not None, d[0] or 0, d[1], d[2]))
        cost, audit, repaired = _brute_force(rows)
        assert (r.cost, r.audit) == (cost, audit), rows
        assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()
        assert lines.get(r.conv_id, []) == repaired
        assert [r.blank, r.duplicate, r.truncated] == [_faults(rows).count(f) for f in ("blank", "duplicate", "truncated")]
        known = [d[0] for d in rows if d[0] is not None]
        assert r.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_odd_conversations(spark):
    rows = [(1, None, None, None, "a"), (None, 0, "user", "Hello.", "b"), (None, 1, "assistant", "Hi.", "c")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].audit, got[1].blank, got[1].gaps) == ("D", 1, 0)
    assert (got[None].audit, got[None].cost) == ("KK", 0)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_conversation(spark):
    rows = spark.range(60_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"),
                                      F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.lit("Line "), F.col("id"), F.lit(".")).alias("text"))
    found = repair_conversations(rows.where("turn != 30000")).first()
    assert (found.gaps, found.illegal, found.cost, len(found.audit)) == (1, 1, 3, 60_000)
