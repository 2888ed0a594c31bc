import hashlib
import random
import re
from functools import cache
from itertools import groupby

from tarmac.llm.turn_repair import repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(roles, faults):
    """Cost, audit and roles of the best repair, by trying every edit."""

    @cache
    def best(i, done, inserted):
        tail = done[-1:]
        ways = []
        if i == len(roles):
            if tail in ("", "a"):
                ways.append((0, "", ()))
        else:
            cost, audit, rest = best(i + 1, tail, 0)
            ways.append((4 + cost, "D" + audit, (None, *rest)))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] == "truncated" else 0
                for role, price in [(roles[i], 0), ("user", 3), ("assistant", 3)]:
                    if role and tail + role[0] in ("s", "u", "su", "ua", "au"):
                        cost, audit, rest = best(i + 1, role[:1], 0)
                        ways.append((price + extra + cost, ("R" if price else "K") + audit, (role, *rest)))
        if inserted < 2:
            for role in ("user", "assistant"):
                if tail + role[0] in ("u", "su", "ua", "au"):
                    cost, audit, rest = best(i, role[0], inserted + 1)
                    ways.append((3 + cost, "I" + audit, (role, *rest)))
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 0)


def expected(rows):
    """The report of one conversation, from its rows."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda row: (row[0] is not None, row))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit, new_roles = cheapest(tuple(r for _, r, _ in rows), tuple(faults))
    texts = iter(text for _, _, text in rows)
    lines = [f"{role}:{'' if edit == 'I' else text}" for edit, role in zip(audit, new_roles) for text in [None if edit == "I" else next(texts)] if role is not None]
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, conversations, most):
    """Made-up chats with every fault, null turns, ties and unknown roles."""
    draw = random.Random(seed)
    rows = []
    for c in range(conversations):
        for t in range(draw.randint(1, most)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = draw.choice(["Yes.", "No!", "Why?\n", "cut of", "", " \t", None, f"Word {t}.", f"Word {t}.", f"More {t}."])
            rows.append((c, draw.choice([t, t, t, t + 1, None]), role, text))
    return rows


def test_equals_trying_every_edit(spark):
    rows = made_up(1, 400, 7)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as edits", "'x' as fault")
    found = {r[0]: tuple(r)[1:] for r in repair_report(turns, turns).collect()}
    assert found == {c: expected(part) for c, part in groupby(rows, key=lambda row: row[0])}


def test_repaired_turns_are_sound_across_batches(spark):
    """One made-up conversation holds most rows and spans many batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        rows = made_up(2, 5, 8) + [(9, t, "user", f"Turn {t}.") for t in range(3000)]
        turns = spark.createDataFrame(rows, SCHEMA)
        found = repair_turns(turns).orderBy("position").collect()
        report = {r.conv_id: r for r in repair_report(turns, turns).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sum(r.edit != "I" for r in found) == len(rows)
    for c in {r[0] for r in rows}:
        own = [r for r in found if r.conv_id == c]
        assert re.fullmatch("(s?(ua)+)?", "".join(r.new_role[0] for r in own if r.new_role))
        assert "".join(r.edit for r in own) == report[c].audit
        lines = "\n".join(f"{r.new_role}:{r.text}" for r in own if r.new_role is not None)
        assert hashlib.sha256(lines.encode()).hexdigest() == report[c].repaired_sha256
    assert report[9].cost == 3 * 1500


def test_conversations_without_turns_or_id(spark):
    turns = spark.createDataFrame([(None, 0, "user", "Hi."), (None, 0, "user", "Hi."), (2**60 + 1, 2**60 + 1, None, None)], SCHEMA)
    ids = turns.unionByName(spark.createDataFrame([(5, None, None, None)], SCHEMA))
    found = {r[0]: tuple(r)[1:-1] for r in repair_report(turns, ids).collect()}
    assert found == {None: (0, 0, 1, 0, 1, 7, "KDI"), 2**60 + 1: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 0, 0, 0, "")}
    assert repair_turns(turns.limit(0)).count() == repair_report(turns.limit(0), turns.limit(0)).count() == 0
