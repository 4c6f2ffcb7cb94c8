"""Repairs of chat records against a search over all edits. All messages are made up for the tests."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest

from tripcraft.llm.conversations import RepairAutomaton, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"
TEXTS = ("Made-up question?", "Made-up answer.", "breaks off", " \t", "")


def plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and repaired text by trying all edits, with up to two insertions at each place."""
    found = []
    choices = [[("I" * n, 3 * n) for n in range(3)]]
    seen = set()
    for role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        must_go = not stripped or (role, text) in seen
        seen.add((role, text))
        cut = 0 if stripped[-1:] in (".", "!", "?") else 3
        edits = [("D", 4)] + ([] if must_go else [("K", cut), ("u", 3 + cut), ("a", 3 + cut)])
        choices += [edits, choices[0]]
    for edits in product(*choices):
        steps, shown = "".join(e for e, _ in edits), iter(rows)
        result = []
        for step in steps:
            if step == "I":
                # Which role to put in follows from the one before.
                result.append(("assistant" if result and result[-1][0][:1] == "u" else "user", ""))
                continue
            role, text = next(shown)
            if step != "D":
                result.append(({"K": role, "u": "user", "a": "assistant"}[step], text))
        if re.fullmatch(r"(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in result)):
            found.append((sum(c for _, c in edits), re.sub("[ua]", "R", steps), "\n".join(":".join(m) for m in result)))
    return min(found)


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = np.random.default_rng(5)
    conversations = [[(str(rng.choice(["system", "user", "assistant", "tool", ""])), TEXTS[rng.integers(5)]) for _ in range(n)] for n in (1, 2, 3, 3, 4, 4) * 6]
    rows = [(k, turn, role, text, "clashing") for k, conversation in enumerate(conversations) for turn, (role, text) in enumerate(conversation)]
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(conversations)
    for row in got:
        written = "\n".join(f"{m['role']}:{m['text']}" for m in row["repaired"])
        assert (row["cost"], row["audit"], written) == plain_repair(conversations[row["conv_id"]]), conversations[row["conv_id"]]


def test_faults_are_counted(spark):
    rows = [
        (1, 5, "user", "Same?", ""), (1, 2, "user", "Same?", ""), (1, 3, "assistant", "no end", ""), (1, None, "system", None, ""), (1, None, None, "Who?", ""),
        (None, None, "user", "Alone.", ""),
        (2, 1, "user", "Long. " * 500_000, ""), (2, 2, "assistant", "Fine.", ""), (2, 2, "assistant", "Fine.", ""),
    ]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    # In order: nobody asks who, an empty system message, then turns 2, 3 and 5.
    names = ("gaps", "blank", "duplicate", "truncated", "illegal")
    assert tuple(got[1][n] for n in names) == (1, 1, 1, 1, 1)
    assert tuple(got[None][n] for n in names) == (0, 0, 0, 0, 0) and got[None]["audit"] == "KI"
    assert (got[2]["audit"], got[2]["duplicate"], len(got[2]["repaired"][0]["text"])) == ("KKD", 1, 3_000_000)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_endings_share_their_nodes():
    automaton = RepairAutomaton()
    automaton.repair(["u", "a", "u!", "a"])
    before = len(automaton.steps)
    automaton.repair(["s", "a", "u!", "a"])
    assert len(automaton.steps) == before + 1


@pytest.mark.parametrize("n", [2, 4000])
def test_long_conversations_cost_nothing_if_they_are_fine(n):
    cost, edits = RepairAutomaton().repair(["u", "a"] * n)
    assert cost == 0 and len(edits) == 2 * n
