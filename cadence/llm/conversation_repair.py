"""Repair the turn structure of conversations by generalised LR parsing with edits.

A well-formed conversation may start with a system turn and then alternates user
and assistant turns, ending with the assistant. A damaged one is parsed turn by
turn with a graph-structured stack: each top of the stack stands for a state of
that grammar and holds its cheapest way there. A turn can be kept, deleted or
given the other role, and missing turns can be inserted, each at a price; tops
that reach the same state are merged, keeping the least (cost, audit).

Turns stream through in order. Of a conversation only its edits, one small node
each, and a digest of each turn are held, never its texts, so a very long one costs
little memory; its text is hashed in one task, as a digest of the whole has to be.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: States of the role grammar: before any turn, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ACCEPTING = (START, ASSISTANT)
#: state -> {role initial: next state}
GRAMMAR = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
FULL_ROLE = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

REPAIR_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")


class Top:
    """One top of the stack: cost, place in the audit order, last edits and what lies below, and the digest so far.

    ``order`` ranks the audits up to the last turn read; ``inserted`` counts insertions after
    it. Of two audits that have read the same turns at the same cost, neither starts with the
    other, so comparing (order, edits since) compares the whole audits.
    """

    __slots__ = ("cost", "order", "inserted", "below", "digest", "first")

    def __init__(self, cost: int, order: int, inserted: int, below: tuple | None, digest, first: bool):
        self.cost, self.order, self.inserted = cost, order, inserted
        self.below, self.digest, self.first = below, digest, first


def _with_turn(top: Top, role: str, text: str):
    digest = top.digest.copy()
    digest.update((f"{role}:{text}" if top.first else f"\n{role}:{text}").encode("utf-8", "replace"))
    return digest


def _insertions(tops: dict[int, Top]) -> dict[int, Top]:
    """The tops reachable by inserting empty turns; more than two in a row only lead back."""
    reached = dict(tops)
    for _ in range(2):
        for state, top in list(reached.items()):
            for initial, following in GRAMMAR[state].items():
                if initial not in FULL_ROLE:
                    continue
                rival = reached.get(following)
                key = (top.cost + INSERT_COST, top.order, INSERT * (top.inserted + 1))
                if rival is None or key < (rival.cost, rival.order, INSERT * rival.inserted):
                    reached[following] = Top(key[0], top.order, top.inserted + 1, top.below,
                                             _with_turn(top, FULL_ROLE[initial], ""), False)
    return reached


class Repair:
    """Parses one conversation, fed turn by turn."""

    def __init__(self):
        self.tops = {START: Top(0, 0, 0, None, hashlib.sha256(), True)}
        self.seen: set[bytes] = set()
        self.turns, self.n_turns, self.least, self.most = None, 0, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: str | None = None

    def add(self, turn: int | None, role: str, text: str, is_blank: bool, is_cut: bool) -> None:
        if turn is not None:
            self.n_turns += turn != self.turns
            self.turns = turn
            self.least = turn if self.least is None else self.least
            self.most = turn
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in LEGAL_PAIRS
        self.before = initial
        own = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        repeated = own in self.seen
        self.seen.add(own)
        self.blank += is_blank
        self.duplicate += repeated and not is_blank
        cut = is_cut and not (is_blank or repeated)
        self.truncated += cut
        self._shift(role, text, is_blank or repeated, TRUNCATED_COST if cut else 0)

    def _shift(self, role: str, text: str, must_go: bool, extra: int) -> None:
        best: dict[int, tuple] = {}

        def offer(state: int, cost: int, top: Top, edit: str, new_role: str | None) -> None:
            key = (cost, top.order, INSERT * top.inserted + edit)
            if state not in best or key < best[state][0]:
                best[state] = (key, top, new_role)

        for state, top in _insertions(self.tops).items():
            offer(state, top.cost + DELETE_COST, top, DELETE, None)
            if must_go:
                continue
            for initial, following in GRAMMAR[state].items():
                if role[:1] == initial:
                    offer(following, top.cost + extra, top, KEEP, role)
                elif initial in FULL_ROLE:
                    offer(following, top.cost + extra + REROLE_COST, top, REROLE, FULL_ROLE[initial])
        ranks = {key: r for r, key in enumerate(sorted({found[0][1:] for found in best.values()}))}
        self.tops = {state: Top(key[0], ranks[key[1:]], 0, (top.below, key[2]),
                                top.digest if new_role is None else _with_turn(top, new_role, text),
                                top.first and new_role is None)
                     for state, (key, top, new_role) in best.items()}

    def result(self) -> tuple:
        """gaps, blank, duplicate, truncated, illegal, cost, audit and digest of the cheapest repair."""
        ends = {s: t for s, t in _insertions(self.tops).items() if s in ACCEPTING}
        best = min(ends.values(), key=lambda t: (t.cost, t.order, INSERT * t.inserted))
        edits, below = [INSERT * best.inserted], best.below
        while below is not None:
            below, edit = below
            edits.append(edit)
        gaps = 0 if self.least is None else self.most - self.least + 1 - self.n_turns
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, best.cost,
                "".join(reversed(edits)), best.digest.hexdigest())


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    blank, duplicate and truncated count rows by their first fault; ``gaps`` counts
    missing turn numbers and ``illegal`` neighbouring roles that may not follow each
    other. ``audit`` has one letter per edit (keep, rerole, delete, insert), in order;
    of equally cheap repairs the one whose audit comes first by ASCII is taken.
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    Rows are taken by turn, null turns first, then by role and text. Null roles and
    texts count as one space. Rows without conv_id form a conversation of their own.
    Blank and repeated rows are always deleted. Other columns are ignored.
    """
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    rows = (_filled(turns).withColumn("_last", last)
            .select("conv_id", "turn", "role", "text", (F.col("_last") == "").alias("blank"),
                    (~F.col("_last").isin(".", "!", "?")).alias("cut")))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) if i in (7, 8) else pa.array(c, pa.int64())
                                               for i, c in enumerate(zip(*found))],
                                              ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                               "audit", "repaired_sha256"])

        for batch in batches:
            for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, *state.result()))
                    current, state = conv, Repair()
                state.add(*turn)
            if done:
                yield batch_of(done)
                done = []
        if state is not None:
            yield batch_of([(current, *state.result())])

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *_in_order()).mapInArrow(repair, REPAIR_SCHEMA)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations as rows: conv_id, position (from 1), turn, role, text and edit.

    ``repairs`` is what repair_conversations found for the same ``turns``. Inserted
    turns have an empty text and no turn number.
    """
    order = Window.partitionBy("conv_id").orderBy(*_in_order())
    numbered = _filled(turns).withColumn("_row", F.row_number().over(order))
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("_at", "edit")).where("edit != ''")
    so_far = Window.partitionBy("conv_id").orderBy("_at")
    edits = (edits.withColumn("_row", F.sum((F.col("edit") != INSERT).cast("int")).over(so_far))
             .withColumn("position", F.sum((F.col("edit") != DELETE).cast("int")).over(so_far))
             .where(F.col("edit") != DELETE))
    kept = edits.join(numbered.withColumnRenamed("conv_id", "_conv").withColumnRenamed("_row", "_own"),
                      F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_row") == F.col("_own")) & (F.col("edit") != INSERT), "left")
    # Users and assistants take turns, so a system turn in front shifts who speaks at a position.
    starts = F.max(((F.col("position") == 1) & (F.col("edit") == KEEP) & F.col("role").startswith("s")).cast("int")).over(
        Window.partitionBy("conv_id"))
    turn_of = F.when((F.col("position") - starts) % 2 == 1, "user").otherwise("assistant")
    return kept.select("conv_id", "position", "turn", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(turn_of).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"), "edit")
