"""Histories across spellings, and a lake whose schema grows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stratus import jobs, schemas
from stratus.operators import lake
from stratus.plans import weather


def at(hour):
    return dt.datetime(2025, 3, 3, hour)


def test_spellings_share_one_history(spark):
    # readings made up for the test
    values = [None, None, None, None]
    store = spark.createDataFrame(
        [
            ("a", "Hue", at(1), at(2), 20.0, *values),
            ("a", "HUE", at(1), at(3), 21.0, *values),
            ("a", "Hué", at(1), at(3), 22.0, *values),
            ("a", "Hue", at(4), at(5), 23.0, *values),
            ("a", "Unasked", at(1), at(2), 24.0, *values),
            ("a", None, at(1), at(2), 25.0, *values),
            ("b", "Hue", at(1), at(2), 26.0, *values),
        ],
        "source string, city string, obs_time_utc timestamp, ingest_ts timestamp, temp_c double, humidity double, pressure_hpa double, wind_speed_ms double, condition string",
    )
    asked = [("a", "Hue", "Hue"), ("a", "Hue", "Hue"), ("a", "Hue", "A wrong city"), ("a", "HUE", "Hue"), ("a", "Hué", "Z"), ("a", "Hué", "Hue"), ("a", None, "Z"), ("b", "Hue", "Elsewhere")]
    obs = spark.createDataFrame(asked, "source string, city string, request_city string")
    found = {(r.source, r.request_city, r.obs_time_utc.hour): (r.city, r.temp_c, r.spellings, r.merged) for r in weather.unified_history(store, obs).collect()}
    assert found == {
        ("a", "Hue", 1): ("Hué", 22.0, ["HUE", "Hue", "Hué"], 3),
        ("a", "Hue", 4): ("Hue", 23.0, ["Hue"], 1),
        ("a", "Unasked", 1): ("Unasked", 24.0, ["Unasked"], 1),
        ("b", "Elsewhere", 1): ("Hue", 26.0, ["Hue"], 1),
    }


def test_history_holds_every_row_with_a_city(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    merged = jobs.unified_city_history(spark, root).agg(F.sum("merged")).first()[0]
    assert merged == jobs.keyed_table_merge(spark, root).where("city is not null").count()


def fields_of(raw):
    """The expected new fields of one response."""
    try:
        whole = json.loads(raw or "")
    except ValueError:
        whole = None
    member = lambda x, name: x.get(name) if isinstance(x, dict) else None
    text = lambda x: x if isinstance(x, str) else None
    number = lambda x: float(x) if type(x) in (int, float) else None
    now, alerts = member(whole, "now"), member(whole, "alerts")
    listed = [(text(member(a, "level")), text(member(a, "note"))) for a in alerts] if isinstance(alerts, list) else None
    return (*(number(member(now, n)) for n in ("gust", "cloud_pct", "uv", "vis_km")), text(member(member(whole, "meta"), "station")), listed)


def new_fields(row):
    return (row.gust, row.cloud_pct, row.uv, row.vis_km, row.station, None if row.alerts is None else [tuple(a) for a in row.alerts])


def test_fields_of_odd_responses(spark, data_dir):
    # responses made up for the test
    responses = [
        None, "", "[]", "7", "null", "{", '{"now": {"gust": 1}} x', "{}", '{"now": 3, "meta": [], "alerts": {}}',
        '{"now": {"gust": 2, "cloud_pct": "88", "uv": true, "vis_km": null}, "meta": {"station": 5}, "alerts": []}',
        '{"now": {"Gust": 2, "gust": 2.5, "cloud_pct": 1e2, "uv": 0, "vis_km": -0.5}, "META": {"station": "x"}, "alerts": null}',
        '{"meta": {"station": ""}, "alerts": [{"level": "red", "note": "é"}, {"note": 1}, null, "amber", [], {"level": null, "note": "n"}]}',
    ]
    one = jobs.read(spark, f"{data_dir}/sf0.001", "lake_rows").limit(1).drop("raw")
    rows = one.crossJoin(spark.createDataFrame([(r,) for r in responses], "raw string"))
    found = lake.with_response_fields(rows).collect()
    assert len(found) == len(responses)
    assert {r.raw: new_fields(r) for r in found} == {r: fields_of(r) for r in responses}


def test_lake_is_replaced_as_a_whole(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    before = jobs.read(spark, root, "lake_rows").drop("object_name")
    old = lake.extended(scratch)
    old.replace(before, None)  # a lake from before the fields were known
    unfilled = old.read(spark)
    assert unfilled.where("gust is not null or alerts is not null").isEmpty()
    after = jobs.lake_field_backfill(spark, root, scratch)
    assert after.schema.names == schemas.EXTENDED_LAKE.names
    kept = after.select(before.columns)
    assert kept.exceptAll(before).isEmpty() and before.exceptAll(kept).isEmpty()
    assert all(new_fields(r) == fields_of(r.raw) for r in after.collect())
    assert unfilled.count() == before.count()  # who has opened the old lake can still read it
    again = jobs.lake_field_backfill(spark, root, scratch)
    assert again.exceptAll(after).isEmpty() and again.count() == after.count()
