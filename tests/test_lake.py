"""Lake writes: one object per round and partition, deterministic names, pruned reads."""

import os

from pyspark.sql import functions as F

from stratus import jobs
from stratus.operators import lake


def test_round_objects_and_replay(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    rows = lake.to_lake_rows(jobs.valid_observations(spark, root, "batch_id"), "batch_id", "seq")
    tags = jobs.round_tags(jobs.read(spark, root, "client_records").select("batch_id", "fetched_at"))
    tagged = rows.join(tags, "batch_id")
    written = lake.write_rounds(tagged, scratch)
    expected = tagged.select("batch_id", "source", "dt", "hour").distinct().count()
    assert written == expected
    back = lake.read(spark, scratch)
    assert back.count() == rows.count()
    names = [r["object_name"] for r in back.select("object_name").distinct().collect()]
    assert len(names) == expected
    assert all(F is not None and n.startswith("weather/source=") and "/batch_" in n and n.endswith(".parquet") for n in names)
    assert back.select("dt", "hour").where(F.length("hour") != 2).count() == 0
    lake.write_rounds(tagged, scratch)
    assert lake.read(spark, scratch).count() == rows.count()
    folders = [files for _, _, files in os.walk(scratch) if files]
    assert sum(map(len, folders)) == expected  # nothing half written or left over


def test_day_slice_prunes_folders(spark, data_dir, scratch):
    rows = jobs.read(spark, f"{data_dir}/sf0.001", "lake_rows")
    lake.write_partitions(rows, scratch)
    sliced = lake.read_days(spark, scratch, "2025-03-03", "2025-03-04")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "dt" in plan
    assert sliced.count() == rows.where(F.col("dt").between("2025-03-03", "2025-03-04")).count()


def test_compaction_keeps_every_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = jobs.read(spark, root, "lake_rows").drop("object_name")
    after = jobs.lake_compaction(spark, root)
    assert after.count() == before.count()
    assert after.exceptAll(before).count() == 0
    files = after.select(F.input_file_name().alias("f"), "source", "dt", "hour").distinct()
    assert files.groupBy("source", "dt", "hour").count().where("count > 1").count() == 0


def test_backfill_closes_store_only_keys(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    store_only = jobs.lake_store_reconcile(spark, root).where(F.col("status") == "store_only").count()
    backfill = jobs.store_lake_backfill(spark, root)
    assert backfill.select("source", "city", "obs_time_utc").distinct().count() == store_only
