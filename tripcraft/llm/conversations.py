"""Broken chat records put back into turns that a model can be trained on.

A good conversation has an optional system message and then pairs of user and
assistant messages. For a repair only each message's role and fault matter, not its text.
Read from the end, conversations with the same last messages are the same path through one
automaton: a node stands for all conversations that go on alike. So the cheapest
way to the end is worked out once for each node and state of the grammar, and every
conversation that comes by follows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

#: Costs of the edits, and of leaving a message that breaks off.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3

#: Nodes that an automaton holds before it starts afresh.
LARGEST_AUTOMATON = 100_000

# States of the grammar: what the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

#: The message that goes on from each state, if one is put in or gets another role.
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Where a kept message leads, by state and first letter of its role.
KEEPS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

ROLES = {USER: "user", ASSISTANT: "assistant"}

LEGAL_PAIRS = {"su", "ua", "au"}

#: Cost to the end, next edit, and the node and state it leads to.
Step = tuple[float, str, int, int]


class RepairAutomaton:
    """Cheapest repairs of all endings seen so far; equal endings share a node.

    Of equally cheap edits the one with the first letter is taken. Different edits have different
    letters, and each leads to one state only, so the letters to the end are the
    first in order too, and no two endings need to be compared.
    """

    def __init__(self) -> None:
        never = (float("inf"), "", 0, 0)
        done = (0, "", 0, 0)
        self.nodes: dict[tuple[str, int], int] = {}
        self.steps: list[list[Step]] = [self._with_insertions([done, never, never, done], 0)]

    @staticmethod
    def _with_insertions(steps: list[Step], node: int) -> list[Step]:
        """Steps from one node's states, if messages may be put in first."""

        def insert(state: int) -> Step:
            return (INSERT + steps[FOLLOWS[state]][0], "I", node, FOLLOWS[state])

        # An insertion leads from either of these two to the other: only the dearer one can gain.
        dearer = max((USER, ASSISTANT), key=lambda state: steps[state][0])
        for state in (dearer, NOTHING, SYSTEM):
            steps[state] = min(steps[state], insert(state))
        return steps

    def node(self, message: str, rest: int) -> int:
        """The node of a message before the ending ``rest``.

        A message is its role's first letter, then "!" if it breaks off; empty if it must go.
        """
        known = self.nodes.get((message, rest))
        if known is not None:
            return known
        after, steps = self.steps[rest], []
        for state in range(4):
            choices = [(DELETE + after[state][0], "D", rest, state)]
            if message:
                cost = TRUNCATED if message[1:] else 0
                kept = KEEPS.get((state, message[0]))
                if kept is not None:
                    choices.append((cost + after[kept][0], "K", rest, kept))
                choices.append((REROLE + cost + after[FOLLOWS[state]][0], "R", rest, FOLLOWS[state]))
            steps.append(min(choices))
        new = len(self.steps)
        self.steps.append(self._with_insertions(steps, new))
        self.nodes[message, rest] = new
        return new

    def repair(self, messages: list[str]) -> tuple[int, list[tuple[str, int]]]:
        """Cost of the cheapest repair, and its edits with the state that each leads to."""
        node = 0
        for message in reversed(messages):
            node = self.node(message, node)
        cost, edit, node, state = self.steps[node][NOTHING]
        edits = []
        while edit:
            edits.append((edit, state))
            _, edit, node, state = self.steps[node][state]
        return int(cost), edits


def repair_one(automaton: RepairAutomaton, turns: list[int | None], roles: list[str], texts: list[str]) -> dict[str, Any]:
    """Faults, cost, edits and repaired messages of one conversation's rows, in order."""
    seen: set[tuple[str, str]] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    messages = []
    for role, text in zip(roles, texts, strict=True):
        shown = text.rstrip(BLANKS)
        if not shown:
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if shown.endswith(SENTENCE_ENDS) else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        # A message that must go is the same whatever its role.
        messages.append("" if fault in ("blank", "duplicate") else (role[:1] or "?") + ("!" if fault else ""))
    cost, edits = automaton.repair(messages)
    repaired, at = [], 0
    for edit, state in edits:
        if edit == "I":
            repaired.append({"role": ROLES[state], "text": ""})
            continue
        if edit != "D":
            repaired.append({"role": roles[at] if edit == "K" else ROLES[state], "text": texts[at]})
        at += 1
    numbers = {turn for turn in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[:1] + b[:1] not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
    return {"gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": "".join(edit for edit, _ in edits), "repaired": repaired}


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the messages
    without text, with an earlier message's role and text, and without an end;
    ``illegal`` the neighbours whose roles don't follow each other. ``audit`` lists the edits in order:
    (K)eep, (R)erole, (D)elete, (I)nsert an empty message. ``repaired`` holds the messages
    after them, all of them deleted if that is cheapest.

    Rows without a turn come first; rows with the same turn are ordered by role and text, so repeated
    rows lie side by side and count as duplicates. A null role or text is empty; null conv_ids
    are one conversation; an empty table gives no rows. Other columns are ignored. The rows of a
    conversation are sorted to one task, which holds the texts of one conversation at a time.
    """
    conv_id = T.StructField("conv_id", rows.schema["conv_id"].dataType)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    message = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    fields = [conv_id, *(T.StructField(name, T.LongType()) for name in counts), T.StructField("audit", T.StringType()), T.StructField("repaired", T.ArrayType(message))]
    arrow = pa.schema([(field.name, to_arrow_type(field.dataType)) for field in fields])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = RepairAutomaton()
        current, held = None, ([], [], [])
        for batch in batches:
            done = []
            for key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != current and held[0]:
                    done.append({"conv_id": current, **repair_one(automaton, *held)})
                    held = ([], [], [])
                    if len(automaton.steps) > LARGEST_AUTOMATON:
                        automaton = RepairAutomaton()
                current = key
                for values, value in zip(held, row, strict=True):
                    values.append(value)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if held[0]:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, **repair_one(automaton, *held)}], schema=arrow)

    texts = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    chosen = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *texts)
    return chosen.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").mapInArrow(repair, T.StructType(fields))
