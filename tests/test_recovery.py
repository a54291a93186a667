"""Late landings, split rounds, failed moves and unreadable folders lose nothing."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stratus import jobs, schemas
from stratus.functions import files
from stratus.functions import json as J
from stratus.operators import lake, normalize
from stratus.sources.tables import once_per_seq
from stratus.streaming import jobs as streams
from stratus.streaming import sinks


@pytest.fixture()
def out_of_order(spark, data_dir, scratch):
    """Client records in one file per day, the newest day first, with copies of a late day in another file."""
    df = spark.read.parquet(f"{data_dir}/sf0.001/client_records.parquet")
    days = sorted((r[0] for r in df.select(F.to_date("fetched_at").cast("string")).distinct().collect()), reverse=True)
    kept = [days[0], days[6], days[-1]]
    for i, day in enumerate([*kept, kept[1]]):
        part = df.where(F.to_date("fetched_at").cast("string") == day).coalesce(1)
        part.write.parquet(f"{scratch}/landing/part={i}")
        stamp = 1_700_000_000 + 60 * i  # the stream takes files in this order
        for name in os.listdir(f"{scratch}/landing/part={i}"):
            os.utime(f"{scratch}/landing/part={i}/{name}", (stamp, stamp))
    return df.where(F.to_date("fetched_at").cast("string").isin(kept))


def test_late_landings_reach_the_table(spark, data_dir, scratch, out_of_order):
    store = spark.read.schema(schemas.OBSERVATION_STORE).parquet(f"{data_dir}/sf0.001/observation_store.parquet")
    out = f"{scratch}/ingest"
    streams.start_ingest(spark, f"{scratch}/landing/part=[01]", store, out, None, max_files=1).awaitTermination()
    streams.start_ingest(spark, f"{scratch}/landing/part=*", store, out, None, max_files=1).awaitTermination()
    valid = once_per_seq(normalize.observations(normalize.classify(out_of_order)))
    assert lake.read(spark, f"{out}/lake").count() == valid.count()
    keys = valid.select("source", "city", "obs_time_utc").distinct()
    assert keys.exceptAll(streams.Ingest(out).table(spark).select(*keys.columns).distinct()).count() == 0
    assert not files.matching(spark, f"{out}/_staging/*")


def test_lake_keeps_a_round_that_arrives_in_two_pieces(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    rows = lake.to_lake_rows(jobs.valid_observations(spark, root, "batch_id"), "batch_id", "seq").withColumn("round_tag", F.lit("t"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        for half in (0, 1, 1):  # the second piece is replayed
            lake.write_rounds(rows.where(F.col("seq") % 2 == half).withColumn("batch_id", F.lit(1)), scratch)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert lake.read(spark, scratch).count() == rows.count()


def test_failed_move_keeps_the_old_file(spark, scratch):
    target = f"{scratch}/kept.txt"
    with open(target, "w") as f:
        f.write("old")
    with pytest.raises(OSError):
        files.replace(spark, f"{scratch}/missing.txt", target)
    with open(target) as f:
        assert f.read() == "old"


def test_result_table_survives_an_interrupted_version(spark, scratch):
    result = sinks.KeyedResult(f"{scratch}/result", ["k"])
    result.upsert(spark.createDataFrame([(1, "a"), (2, "a")], "k int, v string"), 0)
    os.makedirs(f"{scratch}/result/v=1")  # a version that was never completed
    result.upsert(spark.createDataFrame([(2, "b")], "k int, v string"), 1)
    result.upsert(spark.createDataFrame([(3, "c")], "k int, v string"), 2)
    result.upsert(spark.createDataFrame([(3, "c")], "k int, v string"), 2)
    assert sorted(map(tuple, result.read(spark).collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_snapshots_lie_at_their_key(spark, data_dir, scratch):
    landed = once_per_seq(jobs.read(spark, f"{data_dir}/sf0.001", "owm_responses"))
    from stratus.operators import responses

    sinks.write_snapshots(responses.snapshots(landed), scratch)
    rows = sinks.read_snapshots(spark, scratch).collect()
    assert rows
    for r in rows:
        with open(f"{scratch.removeprefix('file:')}/{r['object_key']}") as f:
            assert json.load(f) == json.loads(r["body"])


def test_only_a_whole_json_object_counts(spark):
    # texts made up for the test, partly broken on purpose
    texts = {'{"a": 1}': "1", ' \n\t{"a": 1}\n': "1", '{"a": 1, "a": 2}': "2", '{"a": 1} garbage': None, '{"a": 1} {"a": 2}': None, '{"a": 1}, {"a": 2}': None, "[1]": None, "7": None, "": None, '{"a": ': None}
    df = J.with_parsed(spark.createDataFrame([(t,) for t in [*texts, None]], "t string"), "t", "doc")
    got = {r[0]: r[1] for r in df.select("t", F.variant_get("doc", "$.a", "string")).collect()}
    assert got == {**texts, None: None}


def test_nested_keys_come_from_objects_only(spark):
    from stratus.plans import monitoring

    raw = '{"a": {"b": 1}, "c": "{\\"d\\": 1}", "e": null, "a": {"f": 2}}'  # made up for the test
    got = monitoring.raw_inventory(spark.createDataFrame([(1, "s", raw), (2, "s", "x")], "seq long, source string, raw string"))
    assert sorted((r["path"], r["rows"], r["share"]) for r in got.collect()) == [("a", 1, 1.0), ("a.f", 1, 1.0), ("c", 1, 1.0), ("e", 1, 1.0)]


def test_reports_do_not_shuffle_whole_responses(spark, data_dir):
    for job in (jobs.sentinel_value_report, jobs.city_name_variants, jobs.ingest_latency_stats, jobs.reading_revision_report):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange" in line and "raw#" in line]


def test_rolling_window_reaches_over_midnight_by_microseconds(spark):
    from stratus.plans import weather

    fields = {f.name: None for f in schemas.OBSERVATION_STORE.fields} | {"source": "s", "city": "c", "obs_type": "current", "ingest_ts": dt.datetime(2025, 3, 3)}
    times = [dt.datetime(2025, 3, 3, 21, 0, 0, 500_000), dt.datetime(2025, 3, 4)]
    rows = [tuple((fields | {"obs_time_utc": t, "temp_c": float(i)}).values()) for i, t in enumerate(times)]
    got = weather.rolling_temperature(spark.createDataFrame(rows, schemas.OBSERVATION_STORE)).orderBy("obs_time_utc").collect()
    assert [r["window_readings"] for r in got] == [1, 2]
