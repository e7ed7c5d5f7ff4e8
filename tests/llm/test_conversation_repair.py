"""Conversation repair against a search that tries all edits, on chat turns made up for these tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from courtside.llm import conversation_repair

FORM = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, place string"


def faults(rows: list[tuple]) -> list[str]:
    found, seen = [], set()
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def best_repair(rows: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """The first repair in order of cost and then of letters, by trying edits one after another."""
    wrong = faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, turns = heapq.heappop(queue)
        if at == len(rows) and FORM.fullmatch(roles):
            return cost, audit, list(turns)
        state = (at, roles[:1] == "s" and len(roles) == 1, roles[-1:])
        # A prefix that can still be completed; of those in one state, the first one out is the best.
        if state in done or not any(FORM.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role[0], (*turns, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles, turns))
            if wrong[at] in ("", "truncated"):
                more = 5 * (wrong[at] == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role[:1], (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + more, audit + "R", at + 1, roles + new[0], (*turns, (new, text))))


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers, wrong = {r[0] for r in rows} - {None}, faults(rows)
    cost, audit, turns = best_repair(rows)
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(wrong.count(name) for name in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest(),
    )


def made_up(count: int, longest: int) -> dict[int, list[tuple]]:
    choose = random.Random(7).choice
    roles, texts = ("user", "assistant", "user", "assistant", "system", "tool", " "), ("Yes.", "No!", "Why?", "and then", "", " \n", "So?", "Now.")
    return {
        i: [(choose([None, *range(12)]), choose(roles), choose(texts) + choose(["", "", str(j) + "."])) for j in range(choose(range(1, longest)))]
        for i in range(count)
    }


def test_repairs_match_a_full_search(spark):
    conversations = made_up(400, 14)
    table = spark.createDataFrame([(i, *row, "own") for i, rows in conversations.items() for row in rows], SCHEMA).repartition(4)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.report_repairs(table).collect()}
    assert got == {i: expected(rows) for i, rows in conversations.items()}


def test_ranking_a_conversation_in_parts_changes_nothing(monkeypatch):
    monkeypatch.setattr(conversation_repair, "SLICE", 3)
    kinds = {"": conversation_repair.SOUND, "truncated": conversation_repair.TRUNCATED, "blank": conversation_repair.BLANK, "duplicate": conversation_repair.DUPLICATE}
    for rows in made_up(400, 14).values():
        speakers = bytes(max(0, " sua".find(role[:1])) for _, role, _ in rows)
        edits = conversation_repair.least_repair(speakers, bytes(kinds[x] for x in faults(rows)))
        assert "".join("DIKR"[edit] for edit, _ in edits) == best_repair(rows)[1]


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 0, "user", "Hello.", ""), (1, 1, "user", "Are you there?", ""), (1, 2, "assistant", "Yes.", ""), (2, 5, None, None, ""), (None, 0, "user", "Odd.", "")]
    table = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {(r["conv_id"], r["place"]): (r["edit"], r["role"], r["text"]) for r in table.collect()}
    assert got == {
        (1, 0): ("D", "user", "Hello."), (1, 1): ("K", "user", "Are you there?"), (1, 2): ("K", "assistant", "Yes."),
        (2, 0): ("D", "", ""), (None, 0): ("D", "user", "Odd."),
    }


def test_a_long_conversation_and_none(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.", "") for i in range(20_001)]
    (got,) = conversation_repair.report_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (got["cost"], got["audit"]) == (2, "D" + "K" * 20_000)
    assert conversation_repair.report_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
