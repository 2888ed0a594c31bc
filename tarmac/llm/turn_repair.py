"""Repairing the structure of conversations.

A sound conversation is empty, or one optional system turn and then user and
assistant turns in alternation, the last one the assistant's. Turns are kept,
given another role, deleted or inserted so that the edits cost least.

Each conversation goes to one partition and is read there in order, however
many Arrow batches it spans. The first pass runs backwards and carries the cost
of the best way to the end from each of four states. It leaves a byte with each
turn: the best edit in each state. The second pass runs forwards and follows
them. In between Spark sorts the partition, and spills it to disk if it must, so
a task holds one batch, never a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

#: What stands so far: nothing, a system turn, or a user's or assistant's turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted turn, or one with a changed role, has in each state.
NEXT_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The cost of ending in each state: an open question still needs its answer.
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
#: Edits by initial, in the order that decides between equally cheap ones.
EDITS = "DIKR"


def follower(state: int) -> int:
    return STATE_AFTER[NEXT_ROLE[state][0]]


@cache
def best_edits(ahead: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """One step backwards over a turn. ``ahead`` has the cost from each state
    after the turn; the result has those before it, less the smallest (so few
    different ones occur), and the best edit in each state, two bits each."""
    options = []
    for state in range(4):
        ways = {"D": DELETE_COST + ahead[state]}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            ways["R"] = REROLE_COST + extra + ahead[follower(state)]
            if initial == NEXT_ROLE[state][0] or initial == "s" and state == NOTHING:
                ways["K"] = extra + ahead[STATE_AFTER[initial]]
        options.append(ways)
    for _ in range(3):  # an insertion leads to another state before the same turn
        costs = [min(ways.values()) for ways in options]
        for state, ways in enumerate(options):
            ways["I"] = INSERT_COST + costs[follower(state)]
    costs = [min(ways.values()) for ways in options]
    edits = 0
    for state, ways in enumerate(options):
        edits |= EDITS.index(min(e for e in ways if ways[e] == costs[state])) << 2 * state
    return tuple(c - min(costs) for c in costs), edits


def plan_edits(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The backward pass: adds the best edits and a running number."""
    conversation, ahead, seen = object(), AT_END, 0
    for part in parts:
        edits = np.zeros(len(part), np.int16)
        for i, (own, role, fault) in enumerate(zip(part.conv_id, part.role, part.fault)):
            if own != conversation:
                conversation, ahead = own, AT_END
            ahead, edits[i] = best_edits(ahead, role[:1] if role[:1] in STATE_AFTER else "", fault)
        yield part.assign(edits=edits, number=np.arange(seen, seen + len(part)))
        seen += len(part)


COLUMNS = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]


def follow_edits(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forward pass: every turn with its edit, and the inserted ones."""
    conversation, state, rows = object(), NOTHING, []

    def insert() -> None:
        nonlocal state
        rows.append((conversation, None, None, "", "", "I", NEXT_ROLE[state]))
        state = follower(state)

    def finish() -> None:
        while AT_END[state]:
            insert()

    for part in parts:
        for own, turn, role, text, fault, edits in zip(part.conv_id, part.turn, part.role, part.text, part.fault, part.edits):
            if own != conversation:
                finish()
                conversation, state = own, NOTHING
            while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                insert()
            new_role = {"D": None, "K": role, "R": NEXT_ROLE[state]}[edit]
            rows.append((own, turn, role, text, fault, edit, new_role))
            state = STATE_AFTER[new_role[0]] if new_role else state
        yield pd.DataFrame(rows, columns=COLUMNS)
        rows.clear()
    finish()
    yield pd.DataFrame(rows, columns=COLUMNS)


class Report:
    """What is known of one conversation, gathered turn by turn."""

    def __init__(self, conversation: str | None):
        self.conversation = conversation
        self.first = self.last = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.before: str | None = None
        self.audit: list[str] = []
        self.digest, self.written = hashlib.sha256(), False

    def add(self, turn: str | None, role: str | None, text: str, fault: str, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": REROLE_COST}[edit]
        if edit != "I":
            self.faults[fault] += 1
            if fault == "truncated" and edit != "D":
                self.cost += TRUNCATED_COST
            if self.before is not None and self.before[:1] + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = role
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.distinct += 1
        if new_role is not None:
            line = f"{new_role}:{text}"
            self.digest.update(("\n" + line if self.written else line).encode())
            self.written = True

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.distinct if self.distinct else 0
        counts = (self.faults["blank"], self.faults["duplicate"], self.faults["truncated"])
        return (self.conversation, gaps, *counts, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def report_edits(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation of the forward pass."""
    names = ["conv_id", *(c.split()[0] for c in REPORT.split(", "))]
    report = None
    for part in follow_edits(parts):
        done = []
        for own, *turn in part.itertuples(index=False, name=None):
            if report is None or own != report.conversation:
                if report:
                    done.append(report.row())
                report = Report(own)
            report.add(*turn)
        yield pd.DataFrame(done, columns=names)
    if report:
        yield pd.DataFrame([report.row()], columns=names)


def _with_edits(turns: DataFrame) -> DataFrame:
    """The turns, each conversation in one partition and in order, with their
    faults and best edits. Ids and turn numbers travel as text, since pandas
    has no exact whole numbers beside nulls."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    dealt = turns.select("conv_id", "turn", role, text).repartition("conv_id")
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    body = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(body == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    )
    backwards = [F.col(c).desc_nulls_last() for c in ("conv_id", "turn", "role", "text", "copy")]
    ordered = dealt.withColumn("copy", copies).withColumn("fault", fault).sortWithinPartitions(*backwards)
    ordered = ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault")
    columns = "conv_id string, turn string, role string, text string, fault string, edits short, number long"
    return ordered.mapInPandas(plan_edits, columns).sortWithinPartitions(F.desc("number"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation with the edits that mend it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    returned. A turn's fault is ``blank`` (no text), ``duplicate`` (role and text
    stood earlier in the conversation) or ``truncated`` (no end mark); the first
    that holds counts. Blank and duplicate turns are deleted. ``edit`` is K
    (keep), R (``new_role``), D (delete; null ``new_role``) or I (inserted, with
    an empty text and no ``turn``). The repaired conversation is what has a
    ``new_role``, in the order of ``position``.

    A null role or text counts as empty. Null turn numbers come first; turns
    with equal numbers stand in the order of role and text. Turns without a
    ``conv_id`` form one conversation.
    """
    ids = {c: turns.schema[c].dataType for c in ("conv_id", "turn")}
    columns = "conv_id string, turn string, role string, text string, fault string, edit string, new_role string"
    edited = _with_edits(turns).mapInPandas(follow_edits, columns)
    return edited.withColumns({c: F.col(c).cast(kind) for c, kind in ids.items()}).withColumn("position", F.monotonically_increasing_id())


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what mending it takes.

    One row for each distinct ``conv_id`` of ``conversations``, even if no turn
    of it is left: missing turn numbers (``gaps``), turns by fault, neighbours
    whose roles may not follow each other (``illegal``), the ``cost`` of all
    edits, their initials in order (``audit``) and a hash of the repaired
    conversation. Nulls, ties and repeated rows count as in ``repair_turns``.
    """
    kind = conversations.schema["conv_id"].dataType
    found = _with_edits(turns).mapInPandas(report_edits, f"conv_id string, {REPORT}").withColumn("conv_id", F.col("conv_id").cast(kind))
    wanted, found = conversations.select("conv_id").distinct().alias("wanted"), found.alias("found")
    joined = wanted.join(found, F.col("wanted.conv_id").eqNullSafe(F.col("found.conv_id")), "left")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = [c.split()[0] for c in REPORT.split(", ")]
    return joined.select("wanted.conv_id", *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in columns])
