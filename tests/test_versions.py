"""Merges and rebuilds replace the keyed table behind its path; backfills go to the given lake."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratus import jobs
from stratus.operators import lake
from stratus.operators.versions import Outdated, VersionedTable


def test_a_merge_replaces_the_table_only_once_complete(spark, data_dir, scratch):
    root, table = f"{data_dir}/sf0.001", f"{scratch}/observations"
    first = jobs.keyed_table_merge(spark, root, table)
    rows = first.count()
    os.makedirs(f"{table}/_new-1")  # a merge that was interrupted
    assert VersionedTable(table).read(spark).inputFiles() == first.inputFiles()
    second = jobs.keyed_table_merge(spark, root, table)
    assert second.inputFiles() != first.inputFiles()
    assert VersionedTable(table).read(spark).inputFiles() == second.inputFiles()
    assert first.count() == second.count() == rows  # the old version can still be read
    assert second.exceptAll(first).count() == 0  # and the same input changes nothing


def test_a_rebuild_keeps_the_notes_of_the_table_it_replaces(spark, data_dir, scratch):
    root, table = f"{data_dir}/sf0.001", VersionedTable(f"{scratch}/observations")
    noted = table.replace(jobs.read(spark, root, "observation_store").withColumn("qc_note", F.lit("seen")), None)
    rebuilt = jobs.store_rebuild_from_lake(spark, root, table.path)
    assert table.read(spark).inputFiles() == rebuilt.inputFiles()
    keys = ["source", "city", "obs_time_utc"]
    known = noted.select(*keys).where("city is not null").distinct()
    assert rebuilt.where("city is not null").join(known, keys).where("qc_note is distinct from 'seen'").count() == 0


def test_backfill_appends_to_a_lake_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    landed = jobs.read(spark, root, "lake_rows").drop("object_name")
    lake.write_partitions(landed, scratch)
    before = landed.count()
    added = jobs.store_lake_backfill(spark, root, scratch).count()
    assert added > 0 and lake.read(spark, scratch).count() == before + added
    assert jobs.store_lake_backfill(spark, root, scratch).count() == 0
    assert lake.read(spark, scratch).count() == before + added


def test_of_two_overlapping_writers_none_is_undone(spark, scratch):
    one, other = VersionedTable(f"{scratch}/shared"), VersionedTable(f"{scratch}/shared")
    first = one.replace(spark.range(3), None)
    base = one.newest(spark)
    one.replace(first.unionByName(spark.range(10, 12)), base)
    with pytest.raises(Outdated):
        other.replace(first.unionByName(spark.range(20, 22)), base)
    assert sorted(r["id"] for r in other.read(spark).collect()) == [0, 1, 2, 10, 11]
    other.update(spark, lambda rows: rows.unionByName(spark.range(20, 22)))
    assert sorted(r["id"] for r in one.read(spark).collect()) == [0, 1, 2, 10, 11, 20, 21]
    assert {f for f in os.listdir(f"{scratch}/shared") if f[0] != "."} == {"v=0", "v=1", "v=2"}


def test_pollers_at_once_equal_one_merge(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    shared = jobs.concurrent_poller_merge(spark, root, pollers=3, table=f"{scratch}/shared")
    plain = [tuple(r) for r in jobs.keyed_table_merge(spark, root).collect()]
    assert Counter(tuple(r)[:-1] for r in shared.collect()) == Counter(plain)
    writers = defaultdict(set)
    for r in jobs.valid_observations(spark, root, "batch_id").collect():
        writers[r["source"], r["city"], r["obs_time_utc"]].add(r["batch_id"] % 3)
    assert all(r["written_by"] == sorted(writers[r["source"], r["city"], r["obs_time_utc"]]) for r in shared.collect())
    again = jobs.concurrent_poller_merge(spark, root, pollers=3, table=f"{scratch}/shared")
    assert Counter(map(str, again.collect())) == Counter(map(str, shared.collect()))


def test_old_versions_are_retired(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    made = jobs.keyed_table_retention(spark, root, keep=2).orderBy("version").collect()
    assert [r["retained"] for r in made] == [False] * (len(made) - 2) + [True] * 2
    assert [r["rows"] is None for r in made] == [not r["retained"] for r in made]
    assert made[-1]["rows"] == jobs.keyed_table_merge(spark, root).count()
    held = {(r["source"], r["city"], r["obs_time_utc"]) for r in jobs.read(spark, root, "observation_store").collect()}
    days = defaultdict(set)
    for r in jobs.valid_observations(spark, root).collect():
        days[r["ingest_ts"].date()].add((r["source"], r["city"], r["obs_time_utc"]))
    for version, day in zip(made[1:], sorted(days)):
        assert (version["merged_day"], version["touched"], version["inserted"]) == (day, len(days[day]), len(days[day] - held))
        held |= days[day]
