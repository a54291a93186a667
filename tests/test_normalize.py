"""Client records to observations and rejects, over small hand-built rows.

All records below are made up for the test, including the broken ones.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import normalize
from stratus.sources.tables import once_per_seq

T0 = dt.datetime(2025, 3, 20, 3, 0, tzinfo=dt.timezone.utc)


def wapi(**over):
    rec = {"city": "Hanoi", "country": "VN", "lat": 21.0, "lon": 105.8, "obs_time_utc": "2025-03-20 9:05",
           "temp_c": 25.5, "humidity": 70.0, "pressure_hpa": 1010.0, "wind_kph": 36.0,
           "condition": "Light rain", "raw": "{\"a\": 1}"}
    rec.update(over)
    return rec


def owm(**over):
    rec = {"city": "Hanoi", "country": "VN", "lat": 21.0, "lon": 105.8, "dt": 1742439900,
           "temp_c": 25.5, "humidity": 70.0, "pressure_hpa": 1010.0, "wind_speed": 3.2,
           "condition": "rain", "raw": "{}"}
    rec.update(over)
    return rec


def without(rec, key):
    return {k: v for k, v in rec.items() if k != key}


def frame(spark, rows):
    data = []
    for i, (source, record) in enumerate(rows):
        text = record if (record is None or isinstance(record, str)) else json.dumps(record)
        data.append((i, 1, source, "Hanoi", T0, text, None if record is not None else "timeout"))
    return spark.createDataFrame(data, schemas.CLIENT_RECORDS)


def reasons(spark, rows):
    out = normalize.classify(frame(spark, rows)).select("seq", "reason").collect()
    return [r["reason"] for r in sorted(out, key=lambda r: r["seq"])]


def test_reason_order_and_kinds(spark):
    rows = [
        ("weatherapi", wapi()),
        ("weatherapi", None),
        ("weatherapi", '{"city": "Hanoi", "temp_c": 2'),
        ("weatherapi", "[1, 2]"),
        ("weatherapi", without(without(wapi(), "lat"), "condition")),
        ("openweathermap", without(owm(), "dt")),
        ("weatherapi", wapi(temp_c="28.4", humidity="--")),
        ("weatherapi", wapi(temp_c=True)),
        ("weatherapi", wapi(raw={"nested": 1})),
        ("weatherapi", wapi(obs_time_utc="2025-03-20 9:05:00")),
        ("weatherapi", wapi(obs_time_utc="2025-02-30 09:05")),
        ("weatherapi", wapi(obs_time_utc="2025-03-20T09:05+07:00")),
        ("weatherapi", wapi(obs_time_utc=None)),
        ("openweathermap", owm(dt="1742439900")),
        ("openweathermap", owm(dt=1742439900000)),
        ("openweathermap", owm(dt=1742439900.5)),
        ("openweathermap", owm(dt=1742439900.0)),
    ]
    assert reasons(spark, rows) == [
        None, "fetch_error", "bad_json", "bad_json", "missing_key:lat", "missing_key:dt",
        "bad_type:temp_c", "bad_type:temp_c", "bad_type:raw", "bad_time", "bad_time", "bad_time",
        "bad_time", "bad_time", "bad_time", None, None,
    ]


def test_values_nulls_and_time(spark):
    rows = [
        ("weatherapi", wapi(wind_kph=None, city=None, extra_key=[1, 2])),
        ("openweathermap", owm(wind_speed=None, temp_c=-999)),
        ("weatherapi", wapi(city="Hà Nội ", obs_time_utc="2025-3-2 0:07")),
    ]
    obs = {r["seq"]: r for r in normalize.observations(normalize.classify(frame(spark, rows))).collect()}
    assert obs[0]["city"] is None
    assert obs[0]["wind_speed_ms"] == 0.0
    assert obs[0]["obs_time_utc"] == dt.datetime(2025, 3, 20, 2, 5)
    assert obs[1]["wind_speed_ms"] is None
    assert obs[1]["temp_c"] == -999.0
    assert obs[1]["obs_time_utc"] == dt.datetime(2025, 3, 20, 3, 5)
    assert obs[2]["city"] == "Hà Nội "
    assert obs[2]["obs_time_utc"] == dt.datetime(2025, 3, 1, 17, 7)
    first = normalize.observations(normalize.classify(frame(spark, [("weatherapi", wapi())]))).first()
    assert first["wind_speed_ms"] == 36.0 / 3.6
    assert first["obs_type"] == "current"
    assert first["ingest_ts"] == dt.datetime(2025, 3, 20, 3, 0)


def test_copies_count_once_and_complement(spark, data_dir):
    from stratus import jobs

    root = f"{data_dir}/sf0.01"
    landed = spark.read.parquet(f"{root}/client_records.parquet")
    distinct_seq = landed.select("seq").distinct().count()
    assert once_per_seq(landed).count() == distinct_seq
    ok = jobs.normalise_observations(spark, root).select("seq")
    bad = jobs.record_rejects(spark, root).select("seq")
    assert ok.count() + bad.count() == distinct_seq
    assert ok.join(bad, "seq").count() == 0


def test_times_in_other_notations_are_recovered(spark):
    utc = lambda *parts: round(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    cases = [  # source, time as written, instant in UTC or None
        ("weatherapi", "2025-03-20 9:05:07", utc(2025, 3, 20, 2, 5, 7)),
        ("weatherapi", " 2025-3-2T09:05 ", utc(2025, 3, 2, 2, 5)),
        ("weatherapi", "2025-03-20T09:05:01.25+05:30", utc(2025, 3, 20, 3, 35, 1, 250000)),
        ("weatherapi", "2025-03-20T09:05Z", utc(2025, 3, 20, 9, 5)),
        ("weatherapi", "2025-02-30 9:05:00", None),
        ("weatherapi", "2025-03-20 24:05:00", None),
        ("weatherapi", "2025-03-20 9:05:60", None),
        ("weatherapi", "2025-03-20 9:05 PM", None),
        ("weatherapi", "1742439900", None),
        ("weatherapi", "0001-01-01 03:00:00", None),
        ("weatherapi", None, None),
        ("openweathermap", "2025-03-20 9:05", utc(2025, 3, 20, 9, 5)),
        ("openweathermap", " 1742439900 ", utc(2025, 3, 20, 3, 5)),
        ("openweathermap", "1742439900500", utc(2025, 3, 20, 3, 5, 0, 500000)),
        ("openweathermap", 1742439900500, utc(2025, 3, 20, 3, 5, 0, 500000)),
        ("openweathermap", "n/a", None),
        ("openweathermap", True, None),
    ]
    rows = [(s, wapi(obs_time_utc=t) if s == "weatherapi" else owm(dt=t)) for s, t, _ in cases] + [("weatherapi", None)]
    # the one valid record is left as it is, like the one that failed otherwise
    out = normalize.recover_times(normalize.classify(frame(spark, rows))).orderBy("seq")
    got = [tuple(r) for r in out.select(F.unix_micros("obs_time_utc"), "reason").collect()]
    assert got == [(t, None if t else "bad_time") for *_, t in cases] + [(None, "fetch_error")]
