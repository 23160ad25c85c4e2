"""Repair the turns of chats so that they alternate between user and assistant.

A sound chat is empty, or holds an optional system turn followed by pairs of user and assistant
turns. The cheapest way there is found by depth-first branch and bound over the turns in order: an
explicit stack holds partial repairs, the cheapest ways to finish bound them from below, and a
repair leaves the search once it can't beat the best one found or came to the same place at a higher
cost. Ties go to the repair whose edits, written as letters, sort first.

Chats are streamed turn by turn. A long one is searched in runs of RUN_TURNS turns, keeping the best
repair for each way a run can end, so no task holds more of a chat than one run and the turns on
which its repairs still differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RUN_TURNS = 256
INSERT, REROLE, DELETE, CUT_SHORT = 3, 3, 4, 3  # costs; the last is that of a truncated turn kept
UNREACHED = 1 << 60

START, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
TURNS_FROM = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}  # who may speak next
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FILLED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # whose turn an edit makes
COMPLETE = (START, ASSISTANT)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def moves(state: int, role: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """The edits (letter, cost, next state) that a turn allows after ``state``, sorted by letter."""
    yield "D", DELETE, state
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_SHORT if fault == TRUNCATED else 0
        if role[:1] and role[:1] in TURNS_FROM[state]:
            yield "K", extra, SPEAKERS[role[:1]]
        yield "R", REROLE + extra, FILLED[state]


def costs_to_finish(turns: list[tuple[str, str | None]], goal: int, closing: bool) -> list[list[int]]:
    """The least cost of reaching ``goal`` from each turn and state.

    Turns are (role, fault). Inserts after the last turn are allowed only when ``closing``.
    """
    rest = [UNREACHED] * 4
    rest[goal] = 0
    bounds = [rest]
    for turn in [None, *reversed(turns)] if closing else reversed(turns):
        if turn is not None:
            rest = [min(cost + bounds[-1][after] for _, cost, after in moves(state, *turn))
                    for state in range(4)]
            bounds.append(rest)
        for _ in range(2):  # two inserts lead through all speakers
            for state in range(4):
                rest[state] = min(rest[state], INSERT + rest[FILLED[state]])
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]], start: int, goal: int,
                   closing: bool = True) -> tuple[int, str] | None:
    """The cost and letters of the best repair that leads from one state to another, if any does."""
    bounds = costs_to_finish(turns, goal, closing)
    if bounds[0][start] >= UNREACHED:
        return None
    best = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, letters = stack.pop()
        bound = cost + bounds[at][state]
        if bound >= UNREACHED or best is not None and (
                bound > best[0] or bound == best[0] and letters >= best[1]):
            continue
        if reached.get((at, state), (UNREACHED, "")) <= (cost, letters):
            continue
        reached[at, state] = cost, letters
        if at == len(turns) and state == goal:
            best = cost, letters
            continue
        options = [(letter, at + 1, more, after) for letter, more, after in (
            moves(state, *turns[at]) if at < len(turns) else ())]
        if at < len(turns) or closing:
            options.append(("I", at, INSERT, FILLED[state]))
        for letter, there, more, after in sorted(options, reverse=True):  # the first letter on top
            stack.append((there, after, cost + more, letters + letter))
    return best


@dataclass
class Turn:
    turn: int | None
    role: str
    text: str
    fault: str | None
    missing: int  # turn numbers that are missing right before
    clash: bool  # whether its speaker can't follow the one before


@dataclass(frozen=True)
class Run:
    """One way through a run of turns."""

    turns: list[Turn]
    state: int
    letters: str

    def rows(self) -> Iterator[tuple]:
        """(edit, turn, role, text, fault, cost, missing, clash) for each edit."""
        state, turns = self.state, iter(self.turns)
        for letter in self.letters:
            if letter == "I":
                state = FILLED[state]
                yield "I", None, NAMES[state], "", None, INSERT, 0, False
                continue
            t = next(turns)
            cost, after = next(x[1:] for x in moves(state, t.role, t.fault) if x[0] == letter)
            state = after
            yield (letter, t.turn, NAMES[state] if letter == "R" else t.role, t.text, t.fault, cost,
                   t.missing, t.clash)


@dataclass
class Chat:
    """The best repairs of one chat so far, by the speaker that each ends with."""

    run_turns: int = RUN_TURNS
    ways: dict[int, tuple[int, list[Run]]] = field(default_factory=lambda: {START: (0, [])})
    turns: list[Turn] = field(default_factory=list)
    last: dict | None = None

    def add(self, row: dict) -> Iterator[tuple]:
        """Take the next turn; yields the edits that are certain by now."""
        before, turn = self.last, row["turn"]
        missing, clash, repeated = 0, False, row["repeated"]
        if before is not None:
            if turn is not None and before["turn"] is not None:
                missing = max(turn - before["turn"] - 1, 0)
            clash = before["role"][:1] + row["role"][:1] not in ("su", "ua", "au")
            # Equal rows of one turn follow one another, and all but the first are copies.
            repeated = repeated or all(before[x] == row[x] for x in ("turn", "role", "text"))
        fault = (BLANK if row["blank"] else DUPLICATE if repeated
                 else TRUNCATED if row["truncated"] else None)
        self.turns.append(Turn(turn, row["role"], row["text"], fault, missing, clash))
        self.last = row
        if len(self.turns) == self.run_turns:
            yield from self.search(range(4), closing=False)

    def search(self, goals: Iterable[int], closing: bool) -> Iterator[tuple]:
        """Extend the repairs by the collected turns; yields what all that remain agree on."""
        features = [(t.role, t.fault) for t in self.turns]
        ways = {}
        for goal in goals:
            for state, (cost, runs) in self.ways.items():
                found = cheapest_edits(features, state, goal, closing)
                if found is not None:
                    way = cost + found[0], [*runs, Run(self.turns, state, found[1])]
                    ways[goal] = min(ways.get(goal, way), way, key=self.rank)
        self.ways, self.turns = ways, []
        if closing:
            self.ways = {START: min(ways.values(), key=self.rank)}
        first, *others = (runs for _, runs in self.ways.values())
        while first and all(runs[0] is first[0] for runs in others):
            yield from first[0].rows()
            for runs in (first, *others):
                runs.pop(0)

    @staticmethod
    def rank(way: tuple[int, list[Run]]) -> tuple[int, str]:
        return way[0], "".join(run.letters for run in way[1])

    def finish(self) -> Iterator[tuple]:
        yield from self.search(COMPLETE, closing=True)


EDITS = ("edit string, turn long, role string, text string, fault string, cost long, "
         "missing long, clash boolean")
SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")
OUTPUT_ROWS = 4096


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, OUTPUT_ROWS):
            yield from batch.slice(at, OUTPUT_ROWS).to_pylist()


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == OUTPUT_ROWS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in held], schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def repaired_turns(turns: DataFrame, id_col: str = "conv_id",
                   run_turns: int = RUN_TURNS) -> DataFrame:
    """The edits that repair each chat at the least cost, one row each, in order of ``place``.

    ``edit`` is K (kept), R (given to the other speaker), D (deleted) or I (an empty turn put in).
    ``role`` and ``text`` are those after the edit; a deleted turn shows its own. ``fault`` is the
    first that holds: blank, duplicate (role and text came before in the chat) or truncated (doesn't
    end in ``.``, ``!`` or ``?``). ``missing`` counts the turn numbers missing right before a turn,
    and ``clash`` tells that its speaker can't follow the one before it.

    Turns are taken by number, those without one first, and equal numbers by role and text. A null
    role or text counts as empty. Rows without a chat's id are left out, other columns are ignored.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256)).withColumn(
        "since", F.coalesce("turn", F.lit(-(1 << 63)))).withColumn(
        "blank", ~F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "truncated", ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"))
    said = ["id", "role", "digest"]
    repeats = rows.groupBy(*said).agg(
        F.min("since").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    marked = rows.join(repeats, said, "left").select(
        "id", "turn", "role", "text", "blank", "truncated",
        F.coalesce(F.col("since") > F.col("first"), F.lit(False)).alias("repeated"))
    kind = turns.schema[id_col].dataType
    schema = f"{id_col} {kind.simpleString()}, place long, {EDITS}"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for chat_id, rows in groupby(rows_of(batches), key=lambda row: row["id"]):
                chat, place = Chat(run_turns), 0
                for row in rows:
                    for edit in chat.add(row):
                        yield chat_id, place, *edit
                        place += 1
                for edit in chat.finish():
                    yield chat_id, place, *edit
                    place += 1

        yield from batches_of(edits(), names)

    names = arrow_schema(schema)
    return marked.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInArrow(
        repair, schema)


def chat_summaries(edits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per chat of ``repaired_turns``: its faults, the repair's cost, letters and digest.

    ``repaired_sha256`` is that of the repaired turns as lines ``role:text``. The digest is taken
    turn by turn, so a long chat needs no memory.
    """
    kind = edits.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, {SUMMARY}"

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[tuple]:
            for chat_id, rows in groupby(rows_of(batches), key=lambda row: row[id_col]):
                digest, lines, letters = hashlib.sha256(), 0, []
                sums = dict.fromkeys(["missing", BLANK, DUPLICATE, TRUNCATED, "clash", "cost"], 0)
                for row in rows:
                    letters.append(row["edit"])
                    for name in ("missing", "clash", "cost"):
                        sums[name] += row[name]
                    if row["fault"]:
                        sums[row["fault"]] += 1
                    if row["edit"] != "D":
                        line = f"{row['role']}:{row['text']}"
                        digest.update(("\n" * (lines > 0) + line).encode())
                        lines += 1
                yield chat_id, *sums.values(), "".join(letters), digest.hexdigest()

        yield from batches_of(summaries(), names)

    names = arrow_schema(schema)
    return edits.repartition(id_col).sortWithinPartitions(id_col, "place").mapInArrow(
        summarize, schema)
