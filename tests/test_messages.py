"""Views over the compact-event topic, compared with a plain reading of the messages."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest

from stratus import jobs
from stratus.streaming import jobs as streams


def _number(value):
    return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None


def _text(value):
    return value if isinstance(value, str) else None


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def messages(spark, root):
    """Compact events as (message, decoded object or None)."""
    out = []
    for m in jobs.read(spark, root, "event_messages").where("topic = 'weather_data'").collect():
        try:
            doc = json.loads(bytes(m["value"]).decode())
        except ValueError:
            doc = None
        out.append((m, doc if isinstance(doc, dict) else None))
    return out


def test_messages_that_do_not_decode_are_set_aside(spark, root, messages, scratch):
    streams.start_decode(spark, f"{root}/event_messages.parquet", scratch, None).awaitTermination()
    events = {(r["partition"], r["offset"]) for r in spark.read.parquet(f"{scratch}/events").collect()}
    aside = {(r["partition"], r["offset"], bytes(r["value"])) for r in spark.read.parquet(f"{scratch}/undecodable").collect()}
    assert events == {(m["partition"], m["offset"]) for m, doc in messages if doc is not None}
    assert aside == {(m["partition"], m["offset"], bytes(m["value"])) for m, doc in messages if doc is None}
    assert aside


def test_hourly_windows(spark, root, messages, scratch):
    landing = f"{root}/event_messages.parquet"
    streams.start_hourly_windows(spark, landing, scratch, None).awaitTermination()
    groups = defaultdict(list)
    for m, doc in messages:
        if doc is not None:
            groups[_text(doc.get("city")), m["timestamp"].replace(minute=0, second=0, microsecond=0)].append(doc)
    got = streams.hourly_windows(spark, landing, scratch).collect()
    assert len(got) == len(groups)
    for r in got:
        docs = groups[r["city"], r["window_start"]]
        warm, damp = ([x for d in docs if (x := _number(d.get(name))) is not None] for name in ("temperature", "humidity"))
        assert r["window_end"] - r["window_start"] == timedelta(hours=1)
        assert (r["events"], r["min_temperature"], r["max_temperature"]) == (len(docs), min(warm, default=None), max(warm, default=None))
        assert r["avg_temperature"] == (pytest.approx(sum(warm) / len(warm)) if warm else None)
        assert r["avg_humidity"] == (pytest.approx(sum(damp) / len(damp)) if damp else None)
    # the stream itself emits each closed window once, and only closed ones
    closed = [(r["city"], r["window_start"]) for r in spark.read.parquet(f"{scratch}/windows").collect()]
    assert len(closed) == len(set(closed)) and 0 < len(closed) < len(groups)
    newest = max(m["timestamp"] for m, doc in messages if doc is not None)
    assert all(start + timedelta(hours=3) <= newest for _, start in closed)


def test_latest_event_of_each_city(spark, root, messages):
    groups = defaultdict(list)
    for m, doc in messages:
        if doc is not None:
            groups[_text(doc.get("city"))].append((m["timestamp"], m["partition"], m["offset"], _number(doc.get("temperature")), _text(doc.get("weather"))))
    got = {r["city"]: (r["kafka_ts"], r["partition"], r["offset"], r["temperature"], r["weather"], r["events"]) for r in streams.event_stream_latest_per_city(spark, root).collect()}
    assert got == {city: (*max(rows, key=lambda r: r[:3]), len(rows)) for city, rows in groups.items()}


def test_republished_events_collapse(spark, root, messages):
    groups = defaultdict(list)
    for m, doc in messages:
        if doc is not None:
            groups[bytes(m["value"])].append((m["timestamp"], m["partition"], m["offset"], _text(doc.get("city"))))
    got = {(r["first_ts"], r["first_partition"], r["first_offset"], r["city"], r["copies"]) for r in jobs.event_topic_dedupe(spark, root).collect()}
    assert got == {(*min(rows, key=lambda r: r[:3]), len(rows)) for rows in groups.values()}
    assert any(len(rows) > 1 for rows in groups.values())
