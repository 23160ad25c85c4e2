"""Repair of made-up chats, against a plain search over all repairs in order of their cost."""

import hashlib
import heapq
import random

import pytest

from strata.llm.conversations import chat_summaries, repaired_turns

CHATS = "conv_id long, turn long, role string, text string, edit string, place long"
SPACE = " \t\n\x0b\x0c\r"


def faults(turns):
    seen = set()
    for _, role, text in turns:
        yield ("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
               else "truncated" if text.rstrip(SPACE)[-1] not in ".!?" else None)
        seen.add((role, text))


def plain_repair(turns):
    """(cost, letters, repaired lines) by uniform-cost search."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    found, queue, done = list(faults(turns)), [(0, "", 0, "", ())], set()
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    while queue:
        cost, letters, at, last, lines = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, letters, "\n".join(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        for name in ("user", "assistant"):
            if name[0] in allowed[last]:
                heapq.heappush(queue, (cost + 3, letters + "I", at, name[0], (*lines, f"{name}:")))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(queue, (cost + 4, letters + "D", at + 1, last, lines))
        if found[at] in (None, "truncated"):
            extra = 3 if found[at] else 0
            for letter, name in (("K", role), ("R", "user"), ("R", "assistant")):
                if name[:1] and name[0] in allowed[last]:
                    heapq.heappush(queue, (cost + extra + 3 * (letter == "R"), letters + letter,
                                           at + 1, name[0], (*lines, f"{name}:{text}")))


@pytest.mark.parametrize("run_turns", [2, 5, 256])
def test_repairs_equal_a_plain_search(spark, run_turns):
    rng = random.Random(run_turns)
    chats = {i: [(rng.choice([None, *range(12)]), rng.choice(["system", "user", "assistant", "tool", ""]),
                  rng.choice(["Yes.", "No", " \t", "", "Why?\n", "é!"]))
                 for _ in range(rng.randint(1, 14))] for i in range(60)}
    rows = [(i, *turn, "clash", -1) for i, turns in chats.items() for turn in turns]
    edits = repaired_turns(spark.createDataFrame(rows, CHATS), run_turns=run_turns)
    found = {row["conv_id"]: row for row in chat_summaries(edits).collect()}
    assert found.keys() == chats.keys()
    for i, turns in chats.items():
        cost, letters, lines = plain_repair(turns)
        row, known = found[i], {t[0] for t in turns} - {None}
        assert (row["cost"], row["audit"]) == (cost, letters)
        assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["gaps"] == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_edits_show_the_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi.", None, 0), (1, 1, "user", "Hi.", None, 0), (1, 3, None, "Bye", None, 0),
            (None, 0, "user", "no chat", None, 0)]
    edits = repaired_turns(spark.createDataFrame(rows, CHATS)).orderBy("place").collect()
    assert [(e["edit"], e["role"], e["text"], e["fault"], e["missing"]) for e in edits] == [
        ("K", "user", "Hi.", None, 0), ("D", "user", "Hi.", "duplicate", 0),
        ("R", "assistant", "Bye", "truncated", 1)]


def test_no_chats_give_no_rows(spark):
    assert chat_summaries(repaired_turns(spark.createDataFrame([], CHATS))).count() == 0
