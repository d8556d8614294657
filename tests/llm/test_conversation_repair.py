"""Conversation repair against a plain search over all edits; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from quarrydex.llm.conversation_repair import FOLLOWS, NEXT_ROLE, cheapest_edits, repair, summarise

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def best_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Lowest cost and, of its edits, the first in ASCII order, by trying all edits at every place."""

    @lru_cache(None)
    def rest(row: int, state: int, inserts: int) -> tuple[float, str]:
        found = [(0.0, "")] if row == len(turns) and state in (0, 3) else []
        following = FOLLOWS[state, NEXT_ROLE[state][0]]
        if inserts:
            cost, edits = rest(row, following, inserts - 1)
            found.append((cost + 2, "I" + edits))
        if row < len(turns):
            initial, fault = turns[row]
            cost, edits = rest(row + 1, state, 3)
            found.append((cost + 3, "D" + edits))
            if fault in (None, "truncated"):
                cut = fault is not None
                cost, edits = rest(row + 1, following, 3)
                found.append((cost + 2 + cut, "R" + edits))
                if (state, initial) in FOLLOWS:
                    cost, edits = rest(row + 1, FOLLOWS[state, initial], 3)
                    found.append((cost + cut, "K" + edits))
        return min(found, default=(float("inf"), ""))

    return rest(0, 0, 3)


def text_of(number: int, fault: str | None) -> str:
    return {"blank": " \n", "truncated": f"cut off {number}", "duplicate": "Said before."}.get(fault, f"Turn {number}.")


def test_edits_of_streamed_turns_are_the_cheapest_and_first(spark):
    draw = random.Random(8)
    rows, expected = [], {}
    for conv in range(400):
        turns, faulty = [("s", None)] * draw.randrange(2), draw.choice([0.05, 0.3, 0.9])
        for i in range(draw.randrange(40)):
            turn = ("ua"[i % 2], None)
            if draw.random() < faulty:
                turn = (draw.choice("suax"), draw.choice([None, None, "blank", "truncated"]))
            turns += [turn] * (draw.random() > faulty / 4)
        expected[conv] = best_edits(turns)
        roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
        rows += [(conv, i, roles[r], text_of(i, fault)) for i, (r, fault) in enumerate(turns)]
        assert cheapest_edits(turns) == expected[conv][1]
    draw.shuffle(rows)
    found = {r.conv_id: (r.cost, r.audit) for r in summarise(repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found == {c: e for c, e in expected.items() if c in found}
    assert all(expected[c] == (0, "") for c in expected.keys() - found.keys())


def test_summary_of_a_conversation_written_by_hand(spark):
    rows = [
        (7, 5, "assistant", "It is noon."), (7, 1, "system", "Be kind."), (7, 2, "user", "What time is it?"),
        (7, 2, "user", "What time is it?"), (7, 8, "user", "Thanks, and"), (7, 9, "assistant", None),
        (None, None, None, "No role."),
    ]
    repaired = repair(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in summarise(repaired).collect()}
    lines = ["system:Be kind.", "user:What time is it?", "assistant:It is noon."]
    row = found[7]
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (4, 1, 1, 1, 1)
    # The cut-off turn: deleted for 3, or kept for 1 with an answer inserted for 2; "D" comes first.
    assert (row.cost, row.audit) == (9, "KKDKDD")
    assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    # Deleted, since giving it a role would also need an answer.
    assert (found[None].cost, found[None].audit, found[None].gaps) == (3, "D", 0)


def test_inserted_and_rerolled_turns_are_returned(spark):
    rows = [(1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello?"), (1, 3, "assistant", "Well.")]
    found = repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.edit, r.role, r.text, r.given_role) for r in found] == [
        ("I", "user", "", None), ("K", "assistant", "Hello.", "assistant"), ("R", "user", "Hello?", "assistant"),
        ("K", "assistant", "Well.", "assistant"),
    ]


def test_long_conversation_and_empty_table(spark):
    # One made-up conversation with a missing answer every 50 turns.
    length = 20_000
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(length) if i % 50 != 7]
    found = summarise(repair(spark.createDataFrame(rows, SCHEMA)))
    assert [(r.cost, r.gaps, r.audit.count("I")) for r in found.collect()] == [(2 * length // 50, length // 50, length // 50)]
    assert repair(spark.createDataFrame([], SCHEMA)).collect() == []
