"""Resharding against the least possible movement. All texts are made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from stratus.llm import resharding


def moved_at_least(sizes, home, level):
    """No plan keeps more in place than each shard holds of its own, up to its new size."""
    return sum(sizes.values()) - sum(min(size, level) for label, size in sizes.items() if label in home)


@pytest.mark.parametrize(("rows", "old", "shards"), [(4000, 7, 5), (4000, 3, 8), (60, 4, 6), (3000, 1, 4)])
def test_equal_sizes_and_few_moves(spark, rows, old, shards):
    draw = random.Random(rows + old)
    texts = [draw.choice([None, "", "é" * draw.randrange(50), "x" * draw.randrange(400)]) for _ in range(rows)]
    texts[5] = "long " * 2000
    data = [(i if i % 50 else None, t, f"part-{int(old * draw.random() ** 2)}" if i % 97 else None, "theirs", "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(data, "doc_id long, text string, file string, Shard string, key string")
    out = resharding.reshard(docs, "file", shards)
    assert out.columns == ["doc_id", "text", "key", "shard"]
    assert Counter((r[0], r[1]) for r in out.collect()) == Counter((r[0], r[1]) for r in data)

    size = lambda t: len((t or "").encode()) + 8
    places = resharding.listed(out).collect()
    load, slots = Counter(), defaultdict(list)
    for r in places:
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in places) == Counter((d[0], size(d[1]), zlib.crc32((d[1] or "").encode())) for d in data)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    level = sum(load.values()) / shards
    loads = sorted(load[n] for n in range(shards))
    if size(texts[5]) > level:  # the long text overfills its shard
        assert loads.pop() <= size(texts[5]) + 450
    assert loads[-1] - loads[0] <= max(level / 50, 450)

    sizes = Counter()
    for d in data:
        sizes[d[2] or ""] += size(d[1])
    home = resharding.homes(dict(sizes), shards)
    to = {r["doc_id"]: r["shard"] for r in places if r["doc_id"] is not None}
    moved = sum(size(d[1]) for d in data if d[0] is not None and to[d[0]] != home.get(d[2] or ""))
    assert moved <= moved_at_least(sizes, home, level) + max(level / 20, 450) * shards + size(texts[5])


def test_shards_that_fit_are_left_alone(spark):
    docs = spark.createDataFrame([(i, "x" * 92, i % 4) for i in range(400)], "doc_id long, text string, shard_now int")
    out = resharding.reshard(docs, "shard_now", 4)
    assert {r["doc_id"]: r["shard"] for r in out.collect()} == {i: i % 4 for i in range(400)}
    assert not [f for f in out.inputFiles() if "shard=" in f]


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "f")] * 9 + [(None, None, None)] * 3, "doc_id long, text string, file string")
    assert resharding.listed(resharding.reshard(docs, "file", 4)).count() == 12
    assert resharding.listed(resharding.reshard(docs.where("false"), "file", 4)).count() == 0
