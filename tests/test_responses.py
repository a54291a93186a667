"""Response reasons, compact events and summary lines over made-up responses."""

import datetime as dt

from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import text as X
from stratus.operators import responses

T0 = dt.datetime(2025, 3, 5, 4, 35, 10, 546144, tzinfo=dt.timezone.utc)
GOOD = '{"main": {"temp": 29, "humidity": 70.5}, "weather": [{"description": "mưa"}, {"description": "x"}], "extra": null}'


def frame(spark, rows):
    data = [(i, city, status, body, err, T0 + dt.timedelta(seconds=i)) for i, (city, status, body, err) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.OWM_RESPONSES)


def test_reasons_and_events(spark):
    df = frame(spark, [
        ("Hanoi", 200, GOOD, None),
        ("Hanoi", None, None, "timeout"),
        ("Hanoi", 204, "", None),
        ("Hanoi", 200, "<html>", None),
        ("Hanoi", 200, "{}", None),
        ("Hanoi", 200, '{"weather": [{"description": "a"}]}', None),
        ("Hanoi", 200, '{"main": {"temp": 1}, "weather": []}', None),
    ])
    c = responses.classify(df)
    got = [r["reason"] for r in c.orderBy("seq").collect()]
    assert got == [None, "no_response", "http_204", "bad_json", "empty_payload", "no_main", "no_weather"]
    ev = responses.compact_events(c).first()
    assert (ev["temperature"], ev["humidity"], ev["weather"]) == (29.0, 70.5, "mưa")
    assert ev["timestamp"] == "2025-03-05T04:35:10.546144"
    rej = {r["seq"]: r["detail"] for r in responses.rejects(c).collect()}
    assert rej[1] == "timeout" and rej[3] == "<html>"
    raw = responses.raw_payloads(df).collect()
    assert [r["seq"] for r in raw] == [0, 5, 6]


def test_summary_lines(spark):
    df = frame(spark, [("Ha Noi", 200, GOOD, None), ("Ha Noi", 200, "{}", None), ("Hue", 200, GOOD.replace("29", "30.0"), None)])
    lines = {r["request_city"]: r for r in responses.summary_lines(df).collect()}
    assert "Ha Noi" not in lines
    assert lines["Hue"]["temperature_line"] == "Temperature: 30.0°C"
    assert lines["Hue"]["humidity_line"] == "Humidity: 70.5%"
    assert lines["Hue"]["weather_line"] == "Weather: mưa"


def test_python_number_text(spark):
    vals = [0.1, 1e-05, 1.5e16, 25.0, -0.0, 123456.789, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(X.python_number(F.col("x"))).collect()]
    assert got == [repr(v) if v is not None else "None" for v in vals]
