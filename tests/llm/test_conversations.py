"""The conversation operators against brute force. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.llm import conversation_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, conv string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, rows):
    """Turns with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def made_up(seed, conversations=60, longest=9):
    draw = random.Random(seed)
    texts = [None, "", " \n", "Yes.", "No!", "Why", "Go on. ", "x" * 3000 + "."]
    rows = []
    for conv in range(conversations):
        for turn in range(draw.randrange(1, longest)):
            rows.append((conv, draw.choice([turn, turn, turn * 2, None]), draw.choice(["user", "assistant"] * 4 + ["system", None, "", "tool"]), draw.choice(texts)))
    return rows


def ordered(rows):
    """Each conversation's turns as the operators order them."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or "", turn))
    return {conv: sorted(turns, key=lambda t: t[:4]) for conv, turns in found.items()}


@pytest.mark.parametrize(("stretch", "bits"), [(1000, 27), (2, 15)])
def test_prefix_trie(spark, monkeypatch, stretch, bits):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "MOST_BITS", bits)
    monkeypatch.setattr(prefix_trie, "IDS", 4)
    rows = [r for r in made_up(1) if r[0] % 7]
    rows += [(c + 100, t, r, x) for c, t, r, x in rows if c % 3 == 0] + [(c + 200, t, r, x) for c, t, r, x in rows if (t or 0) < 3]
    rows += [(300 + n, t, "user", f"turn {t}") for n in range(12) for t in range(n)]
    turns = {c: tuple(t[2:4] for t in own) for c, own in ordered(rows).items()} | {900: (), -5: ()}
    members = defaultdict(list)
    for conv, own in sorted(turns.items()):
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv)
    want = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        want[convs[0], len(node)] = (
            members[node[:-1]][0] if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            sha(",".join(str(c) for c in convs if len(turns[c]) == len(node))),
        )
    ids = spark.createDataFrame([(c,) for c in [*turns, None]], "conv_id long")
    got = prefix_trie.build(table(spark, [*rows, (None, 1, "user", "no conversation")]), ids).collect()
    assert len(got) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def cheapest(kinds):
    """The least cost and, of its edit strings, the first in ASCII order, by search over whole edit strings."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(kinds) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        more = []
        if at < len(kinds):
            fault, role = kinds[at]
            more.append((2, "D", 1, last))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                more += [(extra, "K", 1, role)] * (role in after[last] and role != "") + [(1 + extra, "R", 1, r) for r in after[last] if r != "s"]
        more += [(5, "I", 0, r) for r in after[last] if r != "s"]
        for price, edit, step, role in more:
            heapq.heappush(heap, (cost + price, edits + edit, at + step, role))


def test_conversation_repair(spark):
    rows = made_up(2, conversations=400, longest=14)
    want = {999: (0, 0, 0, 0, 0, 0, "", sha(""))}
    for conv, own in ordered(rows).items():
        kinds, seen = [], set()
        for *_, role, text, _ in own:
            bare = re.sub(r"[\x20\x09-\x0d]", "", text)
            kinds.append(("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "", role[:1]))
            seen.add((role, text))
        cost, audit = cheapest(kinds)
        lines, left, last = [], iter(own), ""
        for edit in audit:
            _, _, role, text, _ = (None, None, None, "", None) if edit == "I" else next(left)
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "u" else "user"
                lines.append(f"{role}:{text}")
                last = role[0]
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
        numbers = [t[4] for t in own if t[4] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        faults = [k[0] for k in kinds]
        illegal = sum(a[1] + b[1] not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
        want[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha("\n".join(lines)))
    ids = spark.createDataFrame([(c,) for c in [*want, None]], "conv_id long")
    got = conversation_repair.repair(table(spark, [*rows, (None, 1, "user", "no conversation")]), ids)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want


def test_no_conversations(spark):
    none = table(spark, [(1, 1, "user", "x")]).where(F.lit(False))
    assert prefix_trie.build(none, none).count() == 0
    assert conversation_repair.repair(none, none).count() == 0
