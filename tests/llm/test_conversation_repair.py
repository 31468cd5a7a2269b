"""Conversation repair against a search over all edits.

All chat turns here are made up for the tests.
"""

import hashlib
import heapq
import random
import re

import pytest

from salesdock.llm import conversation_repair
from salesdock.llm.conversation_repair import Repair

LEGAL = re.compile(r"(s?(ua)+)?")


def is_beginning(initials):
    return any(LEGAL.fullmatch(initials + rest) for rest in ("", "a", "ua"))


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        shown = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """The least (cost, letters) that end in a legal conversation, and its lines."""
    found = faults(rows)
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, letters, at, kept = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in kept)
        if at == len(rows) and LEGAL.fullmatch(initials):
            return cost, letters, "\n".join(f"{role}:{text}" for role, text in kept)
        if (letters, kept) in done:
            continue
        done.add((letters, kept))
        moves = [("I", 3, at, (name, "")) for name in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            moves.append(("D", 4, at + 1, None))
            if found[at] not in ("blank", "duplicate"):
                more = 3 * (found[at] == "truncated")
                moves += [("K", more, at + 1, (role, text)), *(("R", 3 + more, at + 1, (name, text)) for name in ("user", "assistant"))]
        for letter, more, then, row in moves:
            after = (*kept, row) if row else kept
            if all(role[:1] for role, _ in after) and is_beginning("".join(role[:1] for role, _ in after)):
                heapq.heappush(queue, (cost + more, letters + letter, then, after))
    raise AssertionError


def made_up(rng, length):
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "Why?", "and then", "ok.", " ", "", "Fine. \n"]) + rng.choice(["", "", " Sure."])) for _ in range(length)]


def test_program_finds_the_cheapest_edits():
    rng = random.Random(5)
    for n in range(400):
        rows = made_up(rng, n % 6)
        program = Repair()
        for (role, text), fault in zip(rows, faults(rows), strict=True):
            program.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
        cost, letters, text = cheapest(rows)
        assert program.finish() == (cost, letters, hashlib.sha256(text.encode()).hexdigest()), rows


def test_way_back_leads_through_long_conversations(monkeypatch):
    monkeypatch.setattr(conversation_repair, "SPOOL_BYTES", 1000)
    program, rows = Repair(), 200_000
    for i in range(rows):
        program.add("user" if i % 2 == 0 else "assistant", f"Turn {i}.", i == 150_000, False)
    cost, letters, _ = program.finish()
    assert len(letters) == rows + letters.count("I") and letters.count("D") == 1 and letters[:1000] == "K" * 1000
    assert cost == 7  # the deleted turn is replaced by an empty one


@pytest.fixture(scope="module")
def chats(spark):
    rng = random.Random(9)
    rows = [(conv, turn, *row, "extra") for conv in range(40) for turn, row in enumerate(made_up(rng, conv % 7))]
    rows += [(None, 0, "user", "No id.", "x"), (None, None, None, None, None), (900, None, "user", "First.", "x"), (900, 7, "assistant", "Then.", "x"),
             (900, 3, "user", "First.", "x"), (900, 3, "user", "First.", "x"), (901, 2**60, "user", "Far.", "x"), (901, -1, "user", "A.", "x")]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, content string").repartition(5)


def expected(rows):
    rows = sorted((turn is not None, turn or 0, role or "", text or "") for _, turn, role, text, _ in rows)
    pairs = [row[2:] for row in rows]
    found, turns = faults(pairs), {turn for known, turn, *_ in rows if known}
    cost, letters, text = cheapest(pairs)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, letters,
            hashlib.sha256(text.encode()).hexdigest()), text


def test_audits_and_repairs_equal_the_search(chats):
    rows, table = chats
    audits = conversation_repair.audit(table)
    got = {row.conv_id: tuple(row)[1:] for row in audits.collect()}
    assert got.keys() == {row[0] for row in rows}
    lines = {}
    for row in conversation_repair.repair(table, audits).orderBy("conv_id", "place").collect():
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
        assert row.place == len(lines[row.conv_id])
    for conv, report in got.items():
        wanted, text = expected([row for row in rows if row[0] == conv])
        assert report == wanted, conv
        assert "\n".join(lines.get(conv, [])) == text


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    audits = conversation_repair.audit(table)
    assert audits.count() == 0 and conversation_repair.repair(table, audits).count() == 0
