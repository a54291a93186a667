"""Texts with very many secrets, tables of equal rows and rows without ids; and the secrets and targets against plain Python.

All texts and credentials are made up for the tests.
"""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from stratus.llm import mixing, repeated_spans, secrets

BASE = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
)


def base_spans(text):
    found = [(m.start(), kind, m.end()) for kind, (_, pattern, holds) in enumerate(BASE) for m in pattern.finditer(text) if holds(m)]
    return [(BASE[kind][0], start, end) for start, kind, end in sorted(found)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_base_secrets_equal_plain_matching(spark):
    draw = random.Random(5)
    parts = ["password", "Api_Key", "apikey", "TOKEN", "secret", "=", ": ", " = ", '"', "'", " ", "\n", "é", "🙂", "short", "longer-value", "AKIA", "AKIA" + "Z9" * 8, "AKIAQ", "0a" * 11, "f00", "0a" * 15, "user: me"]
    texts = ["".join(draw.choices(parts, k=draw.choice([5, 40, 900]))) for _ in range(300)]
    got = {r.doc_id: r for r in secrets.scan(documents(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        spans = base_spans(text)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s[0] == kind for s in spans) for kind, *_ in BASE)
        assert set(listed.split(",")) <= set(got[i].spans.split(","))


def test_many_secrets_take_time_in_proportion(spark):
    def seconds(matches):
        docs = documents(spark, [(0, "token=abcdef " * matches, None)])
        started = time.monotonic()
        assert secrets.scan(docs).first().n_assign == matches
        return time.monotonic() - started

    seconds(10)
    assert seconds(80_000) < 6 * seconds(20_000) + 5


def test_equal_rows_are_removed_in_proportion(spark):
    text = " ".join(f"w{i}" for i in range(600))
    rows = repeated_spans.remove_repeated(documents(spark, [(1, text, None)] * 2000)).collect()
    assert len(rows) == 2000 and all((r.n_words, r.n_removed) == (600, 600) for r in rows)


def test_rows_without_ids_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 100)
    texts = ["w " * (1 + i % 9) for i in range(2000)]
    docs = documents(spark, [(None, t, "ab"[i % 2]) for i, t in enumerate(texts)])
    rows = mixing.mix(docs).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(t.split()) for t in texts)
    for target in {r["target"] for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["target"] == target) - target) <= 9


def test_targets_follow_the_weights(spark):
    # 400 words in four sources, weighing 5, 2, 1 and 5; "a" may be taken three times at most
    words = {"a": 20, "b": 100, "c": 180, None: 100}
    docs = documents(spark, [(i, "w " * n, s) for i, (s, n) in enumerate(words.items())])
    level = (400 - 60) / (2 + 1 + 5)
    expected = {"a": 60.0, "b": 2 * level, "c": level, None: 5 * level}
    got = mixing.targets(docs.select("source", F.size(F.split(F.trim("text"), " ")).cast("long").alias("size")))
    assert {r.source: round(r.target, 6) for r in got.collect()} == expected
