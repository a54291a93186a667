"""Keyed merge: last write wins, notes survive, untouched rows stay, replays change nothing.

The rows are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import keyed

T = dt.datetime(2025, 3, 20, 2, 0)


def store_row(city, temp, ingest_min, note=None, t=T):
    return ("weatherapi", city, "VN", 1.0, 2.0, "current", t, temp, 80.0, 1000.0, 1.0, "Rain",
            T + dt.timedelta(minutes=ingest_min), "{}", note)


def update_row(city, temp, batch, seq, humidity=80.0, t=T):
    return ("weatherapi", city, "VN", 1.0, 2.0, "current", t, temp, humidity, 1000.0, 1.0, "Rain",
            T + dt.timedelta(minutes=100 + seq), "{}", batch, seq)


UPDATE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.OBSERVATION.fields) + ", batch_id bigint, seq bigint"


def test_merge_semantics(spark):
    store = spark.createDataFrame([
        store_row("A", 20.0, 1, "old note"),
        store_row("A", 21.0, 5, "latest note"),
        store_row(None, 19.0, 1, "null city"),
        store_row("B", 18.0, 1, "dup"),
        store_row("B", 18.5, 2, "dup"),
    ], schemas.OBSERVATION_STORE)
    updates = spark.createDataFrame([
        update_row("A", 30.0, 2, 7, humidity=None),
        update_row("A", 25.0, 1, 9),
        update_row(None, 11.0, 1, 3),
        update_row("C", 15.0, 1, 4),
    ], UPDATE_SCHEMA)
    merged = keyed.merge(store, updates)
    got = {(r["city"], r["temp_c"]): r for r in merged.collect()}
    assert set(got) == {("A", 30.0), (None, 11.0), ("B", 18.0), ("B", 18.5), ("C", 15.0)}
    assert got[("A", 30.0)]["humidity"] is None
    assert got[("A", 30.0)]["qc_note"] == "latest note"
    assert got[(None, 11.0)]["qc_note"] == "null city"
    assert got[("C", 15.0)]["qc_note"] is None
    again = keyed.merge(merged, updates)
    cols = list(schemas.STORE_COLUMNS)
    assert sorted(map(tuple, again.select(*cols).collect()), key=repr) == sorted(
        map(tuple, merged.select(*cols).collect()), key=repr
    )


def test_predecessors(spark):
    store = spark.createDataFrame([store_row("A", 20.0, 1, "n"), store_row("A", 21.0, 5, "m")], schemas.OBSERVATION_STORE)
    updates = spark.createDataFrame([
        update_row("A", 21.0, 1, 1),
        update_row("A", 22.0, 2, 2),
        update_row("D", 22.0, 2, 3),
    ], UPDATE_SCHEMA)
    applied = keyed.with_predecessor(store, updates).orderBy("seq").collect()
    assert [r["has_predecessor"] for r in applied] == [True, True, False]
    assert applied[0]["old_temp_c"] == 21.0
    assert applied[1]["old_temp_c"] == 21.0
    changed = keyed.with_predecessor(store, updates).select(
        "seq", keyed.changed_columns("old_", [c for c in keyed.VALUES if c != "ingest_ts"]).alias("c")
    ).orderBy("seq").collect()
    assert changed[0]["c"] == []
    assert changed[1]["c"] == ["temp_c"]


def test_duplicate_keys(spark):
    store = spark.createDataFrame([
        store_row(None, 20.0, 1), store_row(None, 20.0, 2), store_row("B", 1.0, 1), store_row("B", 2.0, 3),
        store_row("C", 1.0, 1),
    ], schemas.OBSERVATION_STORE)
    out = {r["city"]: r for r in keyed.store_duplicate_keys(store).collect()}
    assert set(out) == {None, "B"}
    assert out[None]["differs"] is False and out[None]["rows"] == 2
    assert out["B"]["differs"] is True


def test_merge_of_whole_tables_is_idempotent(spark, data_dir):
    from stratus import jobs

    root = f"{data_dir}/sf0.01"
    obs = jobs.valid_observations(spark, root, "batch_id")
    once = keyed.merge(jobs.read(spark, root, "observation_store"), obs).checkpoint()
    twice = keyed.merge(once, obs)
    assert once.count() == twice.count()
    assert twice.exceptAll(once).count() == 0
    keys = once.groupBy(*keyed.KEY).count().where(F.col("count") > 1)
    store_dups = jobs.store_duplicate_keys(spark, root).count()
    assert keys.count() <= store_dups


def test_a_merge_of_few_keys_does_not_shuffle_the_table(spark, monkeypatch):
    store = spark.createDataFrame([
        store_row("A", 20.0, 1, "old note"), store_row("A", 21.0, 5, "latest note"), store_row(None, 19.0, 1, "null city"),
        store_row("B", 18.0, 1, "dup"), store_row("B", 18.0, 1, "dup"),
    ], schemas.OBSERVATION_STORE)
    updates = spark.createDataFrame([update_row("A", 25.0, 1, 9), update_row(None, 11.0, 1, 3), update_row("C", 15.0, 1, 4)], UPDATE_SCHEMA)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    expected = rows(keyed.merge(store, updates))
    assert rows(keyed.merge_few(store, updates)) == expected
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        near, far = keyed.split(store, updates)
        assert "SortMergeJoin" not in far._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (near.count(), far.count()) == (3, 2)
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", 1)
    assert rows(keyed.merge_few(store, updates)) == expected
