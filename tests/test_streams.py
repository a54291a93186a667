"""Streams reach the same result as their batch forms, also across a restart."""

import shutil
from collections import Counter

from pyspark.sql import functions as F

from stratus import jobs, schemas
from stratus.streaming import jobs as streams


def landing_in_days(spark, source, folder):
    """Split a landed table into one file per landing day, as a poller would land it."""
    df = spark.read.parquet(source)
    days = sorted(r[0] for r in df.select(F.to_date("fetched_at").cast("string")).distinct().collect())
    for i, day in enumerate(days):
        df.where(F.to_date("fetched_at").cast("string") == day).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return len(days)


def test_ingest_stream_equals_batch_merge_across_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    landing = f"{scratch}/landing"
    landing_in_days(spark, f"{root}/client_records.parquet", landing)
    store = spark.read.schema(schemas.OBSERVATION_STORE).parquet(f"{root}/observation_store.parquet")
    out = f"{scratch}/ingest"
    q = streams.start_ingest(spark, f"{landing}/part=00[0-3]", store, out, None, max_files=1)
    q.awaitTermination()
    q = streams.start_ingest(spark, f"{landing}/part=*", store, out, None, max_files=2)
    q.awaitTermination()
    table = streams.Ingest(out).table(spark).drop("dt")
    batch = jobs.keyed_table_merge(spark, root)
    assert table.count() == batch.count()
    assert table.exceptAll(batch).count() == 0
    reports = spark.read.parquet(f"{out}/reports")
    assert reports.agg(F.sum("ops")).first()[0] == jobs.normalise_observations(spark, root).count()


def test_publish_stream_equals_batch_events(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    streamed = streams.event_publish_stream(spark, root)
    from stratus.operators import responses
    from stratus.sources.tables import once_per_seq

    batch = responses.compact_events(responses.classify(once_per_seq(jobs.read(spark, root, "owm_responses"))))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_snapshot_stream_equals_run_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cont = streams.snapshot_stream_continuous(spark, root)
    once = jobs.city_snapshot_run_once(spark, root)
    assert cont.exceptAll(once).count() == 0 and once.exceptAll(cont).count() == 0


def test_ingest_of_a_backlog_does_not_depend_on_its_files(spark, data_dir, scratch):
    landed = jobs.read(spark, f"{data_dir}/sf0.001", "client_records")
    # made up for the test: every record is polled again a round later, and these later polls are in the file that landed first
    again = {"seq": -F.col("seq"), "batch_id": F.col("batch_id") + 1, "fetched_at": F.col("fetched_at") + F.expr("interval 5 minutes")}
    for polls in (landed.withColumns(again), landed):
        polls.coalesce(1).write.mode("append").parquet(f"{scratch}/client_records.parquet")
    jobs.read(spark, f"{data_dir}/sf0.001", "observation_store").write.parquet(f"{scratch}/observation_store.parquet")
    table = streams.observation_ingest_stream(spark, scratch)
    assert Counter(map(str, table.collect())) == Counter(map(str, jobs.keyed_table_merge(spark, scratch).select(table.columns).collect()))
