"""Landed HTTP responses of the current-weather endpoint.

A response feeds a compact event only when its status is exactly 200 and
its body is a non-empty JSON object holding an object ``main`` and a
non-empty array ``weather``. Other responses are set aside with the first
reason that applies:

``no_response``   no HTTP response arrived (status null)
``http_<status>`` any status other than 200, 2xx included
``bad_json``      body null, empty or not a JSON object
``empty_payload`` the empty object
``no_main``       ``main`` missing or not an object
``no_weather``    ``weather`` missing, not an array or empty

Snapshots are laxer: any JSON object body with status 200 is usable, the
empty object included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import json as J
from stratus.functions import text as X
from stratus.functions import time as T

EVENT_TOPIC = "weather_data"
RAW_TOPIC = "weather-data"
EVENT_FIELDS = ("city", "temperature", "humidity", "weather", "timestamp")


def classify(responses: DataFrame) -> DataFrame:
    """Responses with ``reason`` (null when an event can be published) and the
    parsed body as ``_doc``."""
    body, status = F.col("body"), F.col("status")
    parsed = J.with_parsed(responses, "body", "_doc")
    d = F.col("_doc")
    empty = F.coalesce(F.size(J.object_keys(body)) == 0, F.lit(False))
    main_kind = J.field_kind(d, "$.main")
    weather_kind = J.field_kind(d, "$.weather")
    weather_len = F.coalesce(F.try_variant_get(d, "$.weather", "array<variant>"), F.array())
    reason = (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(d.isNull(), F.lit("bad_json"))
        .when(empty, F.lit("empty_payload"))
        .when(~F.coalesce(J.is_object(main_kind), F.lit(False)), F.lit("no_main"))
        .when(
            ~F.coalesce(J.is_array(weather_kind), F.lit(False)) | (F.size(weather_len) == 0),
            F.lit("no_weather"),
        )
    )
    return parsed.withColumn("reason", reason)


def rejects(classified: DataFrame) -> DataFrame:
    """Responses that cannot feed an event, with reason and detail."""
    detail = F.when(F.col("status").isNull(), F.col("error")).otherwise(F.col("body"))
    return classified.where(F.col("reason").isNotNull()).select(
        "seq", "request_city", "status", "fetched_at", "reason", detail.alias("detail")
    )


def compact_events(classified: DataFrame, *extra: str) -> DataFrame:
    """One compact event per publishable response, as columns.

    ``city`` is the requested name unchanged, ``weather`` the first element's
    description, ``timestamp`` the landing time as UTC ISO text with the
    fraction omitted when zero.
    """
    d = F.col("_doc")
    return classified.where(F.col("reason").isNull()).select(
        "seq",
        F.lit(EVENT_TOPIC).alias("topic"),
        F.col("request_city").alias("city"),
        J.number_or_null(d, "$.main.temp").alias("temperature"),
        J.number_or_null(d, "$.main.humidity").alias("humidity"),
        J.text_or_null(d, "$.weather[0].description").alias("weather"),
        T.iso_text(F.col("fetched_at")).alias("timestamp"),
        *extra,
    )


def event_value(events: DataFrame) -> Column:
    """The message value: one-line UTF-8 JSON with exactly the five event keys, nulls kept."""
    return F.encode(J.to_text(F.struct(*[F.col(c) for c in EVENT_FIELDS])), "UTF-8")


def raw_payloads(responses: DataFrame) -> DataFrame:
    """Whole payloads to publish: status 200 and a JSON object with at least one key.

    The value is the body text itself, so every field, null and undeclared
    ones included, reaches the topic unchanged.
    """
    found = J.with_parsed(responses.where("status = 200"), "body", "_doc")
    filled = F.coalesce(F.size(J.object_keys(F.col("body"))), F.lit(0)) > 0
    return found.where(F.col("_doc").isNotNull() & filled).select("seq", F.lit(RAW_TOPIC).alias("topic"), F.col("body").alias("value"))


def usable_for_snapshot(responses: DataFrame) -> DataFrame:
    """Status 200 with a JSON object body (the empty object counts)."""
    return J.with_parsed(responses.where("status = 200"), "body", "_doc").where("_doc is not null").drop("_doc")


def newest_per(usable: DataFrame, group: Column, name: str) -> DataFrame:
    """The usable row with the latest ``fetched_at`` (ties: highest ``seq``) per group.

    A partial aggregate runs before the shuffle, so a city landing many
    responses sends one candidate per input split, not every response.
    """
    keep = ["seq", "request_city", "fetched_at", "body"]
    agg = usable.groupBy(group.alias(name)).agg(
        F.max_by(F.struct(*keep), F.struct("fetched_at", "seq")).alias("_n")
    )
    return agg.select(name, "_n.*")


def snapshots(responses: DataFrame) -> DataFrame:
    """One row per city slug: its newest usable payload and object key."""
    newest = newest_per(usable_for_snapshot(responses), X.city_slug(F.col("request_city")), "slug")
    return newest.select(
        "slug", X.snapshot_key(F.col("slug")).alias("object_key"), "body", "request_city", "fetched_at", "seq"
    )


def _printed(doc: Column, path: str) -> Column:
    """A JSON value printed as the ``print`` of the decoded value would print it:
    integers as written, other numbers as the shortest round-trip float text."""
    kind = J.field_kind(doc, path)
    number = F.try_variant_get(doc, path, "double")
    integer = J.is_integer(kind) & J.written_as_integer(F.col("body"), path)
    return (
        F.when(kind.isNull() | J.is_null(kind), F.lit("None"))
        .when(integer, F.try_variant_get(doc, path, "decimal(38,0)").cast("string"))
        .when(J.is_number(kind), X.python_number(number))
        .when(J.is_string(kind), F.try_variant_get(doc, path, "string"))
        .otherwise(F.to_json(J.field(doc, path)))
    )


def summary_lines(responses: DataFrame) -> DataFrame:
    """Per requested city, the summary of its newest usable payload.

    Cities whose newest usable payload lacks an object ``main`` or a
    non-empty ``weather`` array get no row.
    """
    newest = newest_per(usable_for_snapshot(responses), F.col("request_city"), "_city").drop("_city")
    with_doc = J.with_parsed(newest, "body", "_doc")
    doc = F.col("_doc")
    weather = F.try_variant_get(doc, "$.weather", "array<variant>")
    ok = J.is_object(J.field_kind(doc, "$.main")) & (F.coalesce(F.size(weather), F.lit(0)) > 0)
    return with_doc.where(ok).select(
        "request_city",
        "fetched_at",
        F.concat(F.lit("Temperature: "), _printed(doc, "$.main.temp"), F.lit("°C")).alias("temperature_line"),
        F.concat(F.lit("Humidity: "), _printed(doc, "$.main.humidity"), F.lit("%")).alias("humidity_line"),
        F.concat(F.lit("Weather: "), _printed(doc, "$.weather[0].description")).alias("weather_line"),
    )


def status_summary(responses: DataFrame) -> DataFrame:
    """Responses per requested city and status; a null status is its own group.

    ``responses`` carries ``empty``, true when the body is null or empty.
    """
    empty = F.col("empty")
    return responses.groupBy("request_city", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(empty).alias("empty_body"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
