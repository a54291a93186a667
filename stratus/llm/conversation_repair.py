"""Repair of conversations whose turns were lost, emptied, cut short, repeated or misattributed.

A repaired conversation has the roles system (at most once, at the start), then
user and assistant in turn. The cheapest edits follow from the costs of going
on from each of four states, computed from the last turn back to the first.
After subtracting their minimum, only a few dozen such cost vectors can occur.
So the step over every possible block of turns is worked out once, for each of
these vectors, and a conversation is then read block by block from a table.
Blocks are expanded turn by turn only to write down the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.tables import text_or_empty, written

#: Turns in a block of the table.
BLOCK = 4

#: Traced blocks after which the memo starts anew.
MEMO = 200_000

#: Costs of the edits. A truncated turn that is not deleted costs the last one more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: nothing written yet, and the last role written. A conversation may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)

#: Where writing the next user or assistant turn leads; from each state only one of the two is possible.
_NEXT = (USER, USER, ASSISTANT, USER)

#: Role initials of kept turns and, below, one number for each kind of turn: 2 * role (+ 1 if truncated), or gone.
_ROLES = "sua"
GONE = 8

_FAULTS = ("", "blank", "duplicate", "truncated")


def _kept(kind: int, state: int) -> int | None:
    """The state after keeping a turn of this kind as it is; None where its role may not follow."""
    role = kind >> 1
    if role == 0:
        return SYSTEM if state == START else None
    return _NEXT[state] if role < 3 and _NEXT[state] == role + 1 else None


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state on, given the costs after this turn."""
    costs = []
    for state in range(4):
        cost = DELETE + after[state]
        if kind != GONE:
            more = TRUNCATED * (kind & 1)
            cost = min(cost, REROLE + more + after[_NEXT[state]])
            if (to := _kept(kind, state)) is not None:
                cost = min(cost, more + after[to])
        costs.append(cost)
    return _with_insertions(costs)


def _with_insertions(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


class Blocks:
    """Steps between normalised cost vectors, for single turns and for whole blocks."""

    def __init__(self) -> None:
        never = 1 << 20
        end = _with_insertions([0, never, never, 0])
        self.vectors, steps = [end], []
        numbers = {end: 0}
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for kind in range(GONE + 1):
                costs = _before(kind, vector)
                least = min(costs)
                bare = tuple(c - least for c in costs)
                if bare not in numbers:
                    numbers[bare] = len(self.vectors)
                    self.vectors.append(bare)
                row.append((numbers[bare], least))
            steps.append(row)
        one = np.array(steps, np.int32).transpose(1, 0, 2)  # kind, vector after it -> vector before it, cost
        self.to, self.cost = one[..., 0], one[..., 1]
        for _ in range(BLOCK - 1):  # one more turn in front of each block
            self.to, self.cost = (np.concatenate([one[kind, self.to, 0] for kind in range(GONE + 1)]), np.concatenate([one[kind, self.to, 1] + self.cost for kind in range(GONE + 1)]))
        self.traced: dict[tuple, tuple[str, int]] = {}

    def trace(self, kinds: bytes, vector: int, state: int) -> tuple[str, int]:
        """The edits of one block from a state on, the first in ASCII order of the cheapest, and the state after it."""
        key = (kinds, vector, state)
        if key not in self.traced:
            if len(self.traced) >= MEMO:
                self.traced.clear()
            after = [self.vectors[vector]]
            for kind in reversed(kinds):
                after.append(_before(kind, after[-1]))
            edits = []
            for kind in kinds:
                here, then = after.pop(), after[-1]
                while True:
                    more = TRUNCATED * (kind & 1)
                    if here[state] == DELETE + then[state]:
                        edits.append("D")
                    elif here[state] == INSERT + here[_NEXT[state]]:
                        edits.append("I")
                        state = _NEXT[state]
                        continue
                    elif (to := _kept(kind, state)) is not None and here[state] == more + then[to]:
                        edits.append("K")
                        state = to
                    else:
                        edits.append("R")
                        state = _NEXT[state]
                    break
            self.traced[key] = "".join(edits), state
        return self.traced[key]

    def cheapest(self, kinds: bytes) -> tuple[int, str]:
        """The least cost of a conversation's repair, and its edits."""
        whole = len(kinds) // BLOCK * BLOCK
        cut = [kinds[i : i + BLOCK] for i in range(0, len(kinds), BLOCK)]
        vector, cost, ahead = 0, 0, []
        if len(kinds) > whole:  # the rest of the conversation, turn by turn
            ahead.append(vector)
            costs = self.vectors[0]
            for kind in reversed(cut[-1]):
                costs = _before(kind, costs)
            cost = min(costs)
            vector = self.vectors.index(tuple(c - cost for c in costs))
        numbers = np.frombuffer(kinds, np.uint8)[:whole].reshape(-1, BLOCK) @ (GONE + 1) ** np.arange(BLOCK - 1, -1, -1)
        for number in numbers[::-1]:
            ahead.append(vector)
            cost += int(self.cost[number, vector])
            vector = int(self.to[number, vector])
        cost += self.vectors[vector][START]
        state, edits = START, []
        for block, after in zip(cut, reversed(ahead)):
            done, state = self.trace(block, after, state)
            edits.append(done)
        while state not in (START, ASSISTANT):
            edits.append("I")
            state = _NEXT[state]
        return cost, "".join(edits)


@lru_cache(maxsize=1)
def blocks() -> Blocks:
    return Blocks()


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation; the turns come sorted, and a conversation may span batches."""
    columns = ["conv", "gaps", *_FAULTS[1:], "illegal", "cost", "audit"]
    at, kinds, faults, illegal, initial, numbers = None, bytearray(), [0] * 4, 0, "", []

    def done() -> tuple:
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return at, gaps, *faults[1:], illegal, *blocks().cheapest(bytes(kinds))

    for batch in batches:
        out = []
        for conv, numbered, turn, role, fault in zip(*(batch[c].tolist() for c in ("conv", "numbered", "turn", "initial", "fault"))):
            if conv != at:
                if kinds:
                    out.append(done())
                at, kinds, faults, illegal, numbers = conv, bytearray(), [0] * 4, 0, []
            elif initial + role not in ("su", "ua", "au"):
                illegal += 1
            initial = role
            kinds.append(GONE if fault in (1, 2) else 2 * (_ROLES.index(role) if role and role in _ROLES else 3) + (fault == 3))
            faults[fault] += 1
            if numbered:
                first, last, distinct = numbers or (turn, None, 0)
                numbers = [first, turn, distinct + (turn != last)]
        yield pd.DataFrame(out, columns=columns)
    if kinds:
        yield pd.DataFrame([done()], columns=columns)


def _rewritten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each repaired conversation; its edits come first, then its turns."""
    at, edits, place, last, digest = None, "", 0, "", None

    def write(role: str, text: str) -> None:
        nonlocal last
        digest.update((("\n" if last else "") + f"{role}:{text}").encode())
        last = role[:1]

    def insert() -> None:
        nonlocal place
        while place < len(edits) and edits[place] == "I":
            write("assistant" if last == "u" else "user", "")
            place += 1

    for batch in batches:
        out = []
        for conv, audit, role, text in zip(batch["conv"], batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                if digest is not None:
                    insert()
                    out.append((at, digest.hexdigest()))
                at, edits, place, last, digest = conv, audit, 0, "", hashlib.sha256()
                continue
            insert()
            if edits[place] == "K":
                write(role, text)
            elif edits[place] == "R":
                write("assistant" if last == "u" else "user", text)
            place += 1
        yield pd.DataFrame(out, columns=["conv", "repaired"])
    if digest is not None:
        insert()
        yield pd.DataFrame([(at, digest.hexdigest())], columns=["conv", "repaired"])


def repair(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    A turn is blank (no character but ASCII white space), else a duplicate (role
    and text seen earlier), else truncated (its last such character ends no
    sentence). Keeping a turn is free, another role (R) costs 1, deleting (D) 2 and inserting
    an empty turn (I) 5; blank and duplicate turns must go, and truncated ones that stay
    cost 5 more. `audit` holds the initials of the cheapest edits in order,
    of equally cheap ones the first in ASCII order, and `cost` their cost. `gaps` counts
    missing turn numbers, `illegal` neighbours whose roles may not follow each
    other, and `repaired_sha256` is the digest of the repaired `role:text` lines.

    Turns are ordered by number, null first; equal numbers by role and text.
    Null roles and texts are empty. Turns without a conversation id are left
    out. `conversations` names ids that are returned even without turns, then with
    zeros and an empty audit. Texts are read as a stream, never held together.
    """
    ids = turns.schema[conv_col].dataType.simpleString()
    text, role = text_or_empty(text_col), text_or_empty(role_col)
    rows = turns.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumns({"start": F.left("text", F.lit(100)), "sha": F.sha2("text", 256)})
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("sha")]

    blank, ended = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    marked = rows.select("conv", "turn", "role", "start", "sha", blank.alias("blank"), ended.alias("ended")).repartition("conv")
    again = F.row_number().over(Window.partitionBy("conv", "role", "sha").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), 1).when(again, 2).when(~F.col("ended"), 3).otherwise(0)
    sent = marked.withColumn("fault", fault).sortWithinPartitions("conv", *order)
    sent = sent.select("conv", F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), F.left("role", F.lit(1)).alias("initial"), "fault")
    counts = ["gaps", *_FAULTS[1:], "illegal", "cost"]
    audits = written(sent.mapInPandas(_audits, f"conv {ids}, {', '.join(f'{c} long' for c in counts)}, audit string"), "audits")

    texts = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(audits.select("conv", "audit"), allowMissingColumns=True)
    texts = texts.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *order).select("conv", "audit", "role", "text")
    out = audits.join(texts.mapInPandas(_rewritten, f"conv {ids}, repaired string"), "conv")
    if conversations is not None:
        every = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv")).distinct()
        out = every.join(out, "conv", "left")
    return out.select(F.col("conv").alias(conv_col), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
