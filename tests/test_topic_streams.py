"""Streams over the topics, and copies that land weeks late. All messages and landings are made up for the tests."""

import datetime as dt
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from stratus import jobs, schemas
from stratus.operators import topics
from stratus.streaming import jobs as streams

T0 = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)


def payload(**over):
    return {"name": "Hanoi", "dt": 1742439900, "main": {"temp": 25.5, "humidity": 70, "pressure": 1010}, "weather": [{"description": "rain"}], "wind": {"speed": 3}, "sys": {"country": "VN"}, "coord": {"lat": 21, "lon": 105.8}} | over


def messages(spark, values, topic="weather-data"):
    """Messages a minute apart; values are JSON objects, bytes or None."""
    rows = [(topic, i % 2, i, T0 + dt.timedelta(minutes=i), json.dumps(v).encode() if isinstance(v, dict) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.EVENT_MESSAGES)


def test_payloads_reach_the_keyed_table_in_broker_order(spark, scratch):
    first = [payload(main={"temp": 1.0}), payload(name="Hue", dt=1742439900.5), b"{", None, payload(dt="1742439900"), payload(dt=1742439900000)]
    later = payload(main={"temp": "9"}, wind=None)
    everything = messages(spark, [*first, payload(main={"temp": 2.0}), later])
    everything.where("offset >= 6").coalesce(1).write.parquet(f"{scratch}/landing/part=0")  # the latest arrive first
    noted = [("openweathermap", "Hanoi", None, None, None, "current", T0 + dt.timedelta(hours=3, minutes=5), 0.0, None, None, None, None, T0, None, "checked")]
    store = spark.createDataFrame(noted + [("s", None, *[None] * 4, T0, 5.0, *[None] * 4, T0, None, "kept")] * 2, schemas.OBSERVATION_STORE)
    out = f"{scratch}/topic"
    streams.start_topic_ingest(spark, f"{scratch}/landing/part=*", store, out, None).awaitTermination()
    everything.where("offset < 6").coalesce(1).write.parquet(f"{scratch}/landing/part=1")
    streams.start_topic_ingest(spark, f"{scratch}/landing/part=*", store, out, None).awaitTermination()
    table = streams.TopicIngest(out).table(spark)
    rows = table.select("city", "temp_c", "humidity", "wind_speed_ms", "condition", "raw", "qc_note", F.unix_micros("obs_time_utc") % 60_000_000).collect()
    assert Counter(map(tuple, rows)) == Counter({
        ("Hanoi", None, None, None, "rain", json.dumps(later), "checked", 0): 1,
        ("Hue", 25.5, 70.0, 3.0, "rain", json.dumps(first[1]), None, 500_000): 1,
        (None, 5.0, None, None, None, None, "kept", 0): 2,
    })
    aside = spark.read.parquet(f"{out}/rejects")
    assert sorted(r["offset"] for r in aside.collect()) == [2, 3, 4, 5]


def test_reasons_of_messages_that_do_not_decode(spark):
    cases = {
        None: "no_value", b"": "no_value", b"\xff{}": "bad_utf8", b'{"a": 1': "bad_json", b"{} {}": "bad_json", b"{},{}": "bad_json", b"  ": "bad_json",
        b"] [": "bad_json", b"[1, 2]": "not_object", b"12": "not_object", b"null": "not_object", b' {"a": 1}\n': None, b"{}": None,
    }
    for topic in ("weather-data", "weather_data"):
        got = {r["value"] if r["value"] is None else bytes(r["value"]): r["reason"] for r in topics.rejects(messages(spark, list(cases), topic)).collect()}
        assert got == {value: reason for value, reason in cases.items() if reason}


def test_each_message_is_decoded_or_set_aside(spark, data_dir):
    root = f"{data_dir}/odd"
    aside = streams.topic_message_rejects(spark, root).select("topic", "partition", "offset")
    events = streams.event_topic_decode(spark, root).select(F.lit("weather_data").alias("topic"), "partition", "offset")
    payloads = jobs.raw_topic_decode(spark, root).select(F.lit("weather-data").alias("topic"), "partition", "offset")
    landed = jobs.read(spark, root, "event_messages").select("topic", "partition", "offset")
    both = aside.unionByName(events).unionByName(payloads)
    assert both.exceptAll(landed).count() == landed.exceptAll(both).count() == 0


def test_copies_that_land_weeks_late_count_once(spark, scratch):
    record = {"city": "Hanoi", "country": "VN", "lat": 21.0, "lon": 105.8, "dt": 1742439900, "temp_c": 25.5, "humidity": 70.0, "pressure_hpa": 1010.0, "wind_speed": 3.2, "condition": "rain", "raw": "{}"}
    landing = lambda seq, day: (seq, seq, "openweathermap", "Hanoi", T0 + dt.timedelta(days=day), json.dumps(record), None)
    parts = [[landing(1, 0), landing(1, 0), landing(2, 1)], [landing(3, 20)], [landing(1, 0), landing(4, 20), landing(3, 20)]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schemas.CLIENT_RECORDS).coalesce(1).write.parquet(f"{scratch}/landing/part={i}")
        streams.start_current_conditions(spark, f"{scratch}/landing/part=*", f"{scratch}/out", None, max_files=1).awaitTermination()
    conditions = spark.read.parquet(f"{scratch}/out/conditions/v=2").collect()
    assert [(r["city"], r["seq"], r["readings"]) for r in conditions] == [("Hanoi", 4, 4)]
    assert len([d for d in os.listdir(f"{scratch}/out/landings") if d.startswith("day=")]) == 3
    assert not os.path.exists(f"{scratch}/out/_checkpoint/state")
