"""Conversation repair: the cheapest edits that give every conversation the form
``system? (user assistant)+``, or leave nothing of it.

The rows of a conversation are dealt to one task and read in the order of their
turns.  A dynamic program over four states (nothing kept yet, or the last role
kept) is carried across Arrow batches, with a running hash of the transcript of
each state, so memory does not grow with a conversation.  What leads back from a
state takes a byte; beyond ``SPOOL_BYTES`` these go to a scratch file that only
this task reads and that vanishes with it.

A row has at most one fault: *blank* (no text beyond white space), *duplicate*
(its role and text occur earlier in the conversation) or *truncated* (its text
does not end in ``.``, ``!`` or ``?``).  Edits are written as letters, one for
each row and each insertion:

====== ============================================= ====
letter edit                                          cost
====== ============================================= ====
K      keep the row                                  0
R      give the row the role user or assistant       3
D      delete the row; blank and duplicate ones must 4
I      insert a user or assistant turn without text  3
====== ============================================= ====

A truncated row that stays costs 3 more.  Of equally cheap edits the first in
ASCII order counts.

Rows without a turn come first; rows of one turn are read by role and text.  A
null text is blank, and a null role is none of the three known ones.  Rows
without a ``conv_id`` form one conversation.  An empty table gives an empty
result, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdock.llm.words import use_small_batches
from salesdock.operators.keyed import join_parents

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
_MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # turns to insert at the end
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Any state can follow the edits of any other for less than this.
_HOPELESS = 20

SPOOL_BYTES = 1 << 20
_WIDTH = 4  # bytes of way back a row: one for each state

Ranked = tuple[tuple[int, int], ...]  # (state, cost), in the ASCII order of the edits so far


def _after(state: int, inserted: int) -> int:
    for _ in range(inserted):
        state = _NEXT[state]
    return state


@lru_cache(maxsize=100_000)
def _advance(ranked: Ranked, role: int | None, doomed: bool, truncated: bool) -> tuple[Ranked, int, tuple[tuple[int, int, str], ...]]:
    """The states after one more row, the cost that they share, and for each the
    place of the state before it, the turns inserted and the letter of the row."""
    best: dict[int, tuple] = {}
    for place, (state, cost) in enumerate(ranked):
        for inserted in range(3):
            here = _after(state, inserted)
            found = [(DELETE, here)]
            if not doomed:
                found.append((REROLE, _NEXT[here]))
                if role == (SYSTEM if here == START and role == SYSTEM else _NEXT[here]):
                    found.append((KEEP, role))
            for letter, new in found:
                total = cost + inserted * COST[INSERT] + COST[letter] + TRUNCATED_COST * (truncated and letter != DELETE)
                option = (total, place, INSERT * inserted + letter, inserted, letter)
                best[new] = min(best.get(new, option), option)
    least = min(option[0] for option in best.values())
    left = sorted((option[1:3], state, option) for state, option in best.items() if option[0] <= least + _HOPELESS)
    return (
        tuple((state, option[0] - least) for _, state, option in left), least,
        tuple((option[1], option[3], option[4]) for _, _, option in left))


_LETTERS = KEEP + REROLE + DELETE


@lru_cache(maxsize=100_000)
def _packed(moves: tuple[tuple[int, int, str], ...]) -> bytes:
    return bytes(place | inserted << 2 | _LETTERS.index(letter) << 4 for place, inserted, letter in moves).ljust(_WIDTH, b"\0")


class Repair:
    """The program over one conversation, fed row by row."""

    def __init__(self) -> None:
        self.ranked: Ranked = ((START, 0),)
        self.cost = 0
        self.transcripts = [hashlib.sha256()]
        self.way_back = SpooledTemporaryFile(max_size=SPOOL_BYTES)

    def add(self, role: str, text: str, doomed: bool, truncated: bool) -> None:
        before = self.ranked
        self.ranked, shared, moves = _advance(before, _INITIALS.get(role[:1]), doomed, truncated)
        self.cost += shared
        self.way_back.write(_packed(moves))
        own, transcripts = None, []
        for (place, inserted, letter) in moves:
            transcript, state = self.transcripts[place], before[place][0]
            if inserted or letter != DELETE:
                transcript = transcript.copy()
                state = self._insert(transcript, state, inserted)
            if letter != DELETE:
                own = text.encode("utf-8", "surrogatepass") if own is None else own
                name = role if letter == KEEP else _NAMES[_NEXT[state]]
                transcript.update(f"{chr(10) * (state != START)}{name}:".encode("utf-8", "surrogatepass"))
                transcript.update(own)
            transcripts.append(transcript)
        self.transcripts = transcripts

    @staticmethod
    def _insert(transcript, state: int, turns: int) -> int:
        for _ in range(turns):
            first, state = state == START, _NEXT[state]
            transcript.update(f"{'' if first else chr(10)}{_NAMES[state]}:".encode())
        return state

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters of the edits, and the hash of the repaired transcript."""
        cost, place = min((cost + _MISSING[state] * COST[INSERT], place) for place, (state, cost) in enumerate(self.ranked))
        state = self.ranked[place][0]
        self._insert(self.transcripts[place], state, _MISSING[state])
        digest, parts = self.transcripts[place].hexdigest(), [INSERT * _MISSING[state]]
        end = self.way_back.tell()
        while end:
            begin = max(0, end - (1 << 16) * _WIDTH)
            self.way_back.seek(begin)
            moves, letters = self.way_back.read(end - begin), []
            for at in range(len(moves) - _WIDTH, -1, -_WIDTH):
                move = moves[at + place]
                letters.append(_LETTERS[move >> 4] + INSERT * (move >> 2 & 3))
                place = move & 3
            parts.append("".join(letters))
            end = begin
        self.way_back.close()
        return self.cost + cost, "".join(parts)[::-1], digest


def _ends_open(text: Column) -> Column:
    return ~F.right(text, F.lit(1)).isin(".", "!", "?")


def _rows(conversations: DataFrame) -> DataFrame:
    """The rows as they are read: ``again`` marks those whose role and text occur at
    an earlier turn.  Such repeats are found by grouping, so that a conversation of
    any length is compared with itself; repeats within a turn lie side by side."""
    use_small_batches(conversations.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    shown = F.rtrim(text, F.lit(" \t\n\v\f\r"))
    conv = F.col("conv_id").cast("string")
    content = F.md5(F.concat(F.coalesce(F.concat(F.lit("="), conv), F.lit("")), F.lit("\n"), F.length(role).cast("string"), F.lit("\n"), role, text))
    rows = conversations.select(
        conv.alias("conv"), F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("at")).alias("turn"),
        role.alias("role"), text.alias("text"), content.alias("content"),
        (shown == "").alias("blank"), _ends_open(shown).alias("open"))
    met = rows.where(~F.col("blank")).groupBy("content").agg(F.min("turn").alias("first"), F.max("turn").alias("last"))
    found = join_parents(rows, met.where(F.col("first") < F.col("last")).select("content", "first"), "content", "left")
    return found.select("conv", "turn", "role", "text", "blank", "open", F.coalesce(F.col("first") < F.col("turn"), F.lit(False)).alias("again"))


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select(
        "conv", F.col("turn.known").alias("known"), F.coalesce("turn.at", F.lit(0)).alias("at"), *rows.columns[2:])


_NONE = object()


class _Report:
    """What is told of one conversation."""

    def __init__(self, conv: str | None):
        self.conv, self.repair, self.last = conv, Repair(), None
        self.first_turn = self.last_turn = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, known: bool, at: int, role: str, text: str, blank: bool, is_open: bool, again: bool) -> None:
        row = (known, at, role, text)
        if self.last:
            again |= row == self.last
            self.illegal += self.last[2][:1] + role[:1] not in ("su", "ua", "au")
        self.last = row
        if known and at != self.last_turn:
            self.first_turn = at if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = at, self.turns + 1
        again, is_open = again and not blank, is_open and not (blank or again)
        self.blank += blank
        self.duplicate += again
        self.truncated += is_open
        self.repair.add(role, text, blank or again, is_open)

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.finish())


_REPORT = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _report_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    report, conv = None, _NONE
    for batch in batches:
        done = []
        for own, *row in zip(*(batch[c].tolist() for c in batch.columns), strict=True):
            if own != conv:
                if report:
                    done.append(report.row())
                report, conv = _Report(own), own
            report.add(*row)
        yield pd.DataFrame(done, columns=_REPORT)
    if report:
        yield pd.DataFrame([report.row()], columns=_REPORT)


def audit(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text):
    turns missing between the first and the last, rows by fault, neighbouring roles
    that may not follow each other, the cost and letters of the edits, and the
    SHA-256 of the repaired ``role:text`` lines."""
    found = _in_order(_rows(conversations)).mapInPandas(
        _report_all, "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    return found.select(F.col("conv").cast(conversations.schema["conv_id"].dataType).alias("conv_id"), *_REPORT[1:])


def _apply_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, letters, at, place, state = _NONE, "", 0, 0, START
    columns = ["conv", "place", "role", "text", "edit"]
    for batch in batches:
        done = []

        def inserted() -> None:
            nonlocal at, place, state
            while letters[at : at + 1] == INSERT:
                at, place, state = at + 1, place + 1, _NEXT[state]
                done.append((conv, place, _NAMES[state], "", INSERT))

        for own, role, text, edits in zip(batch["conv"].tolist(), batch["role"], batch["text"], batch["edits"], strict=True):
            if edits is not None:  # it comes before the rows of its conversation
                inserted()
                conv, letters, at, place, state = own, edits, 0, 0, START
                continue
            inserted()
            letter, at = letters[at], at + 1
            if letter != DELETE:
                state = _INITIALS[role[:1]] if letter == KEEP else _NEXT[state]
                place += 1
                done.append((conv, place, role if letter == KEEP else _NAMES[state], text, letter))
        yield pd.DataFrame(done, columns=columns)
    done = []
    while letters[at : at + 1] == INSERT:
        at, place, state = at + 1, place + 1, _NEXT[state]
        done.append((conv, place, _NAMES[state], "", INSERT))
    yield pd.DataFrame(done, columns=columns)


def repair(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations, by the edits that ``audit`` found: one row per turn
    that stays, with its place from 1 and the letter of its edit."""
    none = F.lit(None).cast("string")
    rows = conversations.select(
        F.col("conv_id").cast("string").alias("conv"),
        F.struct(F.lit(1).alias("kind"), F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("at")).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), none.alias("edits"))
    scripts = audits.select(
        F.col("conv_id").cast("string").alias("conv"),
        F.struct(F.lit(0).alias("kind"), F.lit(False).alias("known"), F.lit(None).cast("long").alias("at")).alias("turn"),
        none.alias("role"), none.alias("text"), F.col("audit").alias("edits"))
    ordered = rows.unionByName(scripts).repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    found = ordered.select("conv", "role", "text", "edits").mapInPandas(_apply_all, "conv string, place long, role string, text string, edit string")
    return found.select(F.col("conv").cast(conversations.schema["conv_id"].dataType).alias("conv_id"), "place", "role", "text", "edit")
