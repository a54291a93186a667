"""Messages read back from the two topics.

``weather_data`` carries compact events: ``city``, ``temperature``,
``humidity``, ``weather`` and ``timestamp``, the sender's local clock as ISO
text without an offset. ``weather-data`` carries whole provider payloads.
A message decodes when its bytes are valid UTF-8 holding one JSON object;
a missing, null or wrongly typed field decodes as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import json as J
from stratus.functions import time as T
from stratus.operators.responses import EVENT_TOPIC, RAW_TOPIC

DAY_SECONDS = 86400


def with_doc(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` with ``_doc``, the parsed object (null when the
    value is not valid UTF-8 holding one JSON object)."""
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    of_topic = messages.where(F.col("topic") == F.lit(topic)).withColumn("_text", text)
    return J.with_parsed(of_topic, "_text", "_doc").drop("_text")


def decode_events(messages: DataFrame, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    """Compact events that decode, with ``sent_at`` read as local time in ``zone``."""
    d = F.col("_doc")
    sent_text = J.text_or_null(d, "$.timestamp")
    return (
        with_doc(messages, EVENT_TOPIC)
        .where(d.isNotNull())
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("kafka_ts"),
            J.text_or_null(d, "$.city").alias("city"),
            J.number_or_null(d, "$.temperature").alias("temperature"),
            J.number_or_null(d, "$.humidity").alias("humidity"),
            J.text_or_null(d, "$.weather").alias("weather"),
            sent_text.alias("sent_text"),
            T.iso_local_to_utc(sent_text, zone).alias("sent_at"),
            "value",
        )
    )


def undecodable(messages: DataFrame, topic: str = EVENT_TOPIC) -> DataFrame:
    """Messages of ``topic`` that are not UTF-8 JSON objects, with their raw bytes."""
    return with_doc(messages, topic).where(F.col("_doc").isNull()).select("partition", "offset", "timestamp", "value")


def dedupe_events(decoded: DataFrame) -> DataFrame:
    """One row per distinct message value, with its first copy and the copy count.

    Grouping is on the value bytes, so copies collapse in a hash aggregate
    with a map-side partial step.
    """
    first = F.struct("kafka_ts", "partition", "offset")
    agg = decoded.groupBy("value").agg(
        F.min(first).alias("_first"),
        F.first("city").alias("city"),
        F.first("temperature").alias("temperature"),
        F.first("humidity").alias("humidity"),
        F.first("weather").alias("weather"),
        F.first("sent_text").alias("sent_text"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(
        "city", "temperature", "humidity", "weather", "sent_text",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_first.kafka_ts").alias("first_ts"),
        "copies",
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Whole-payload messages as typed current-weather rows."""
    d = F.col("_doc")
    dt_kind = J.field_kind(d, "$.dt")
    integer = J.is_integer(dt_kind) & J.written_as_integer(F.col("value").cast("string"), "$.dt")
    seconds = F.when(integer, F.try_variant_get(d, "$.dt", "bigint"))
    return (
        with_doc(messages, RAW_TOPIC)
        .where(d.isNotNull())
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("kafka_ts"),
            J.text_or_null(d, "$.name").alias("name"),
            J.number_or_null(d, "$.main.temp").alias("temp"),
            J.number_or_null(d, "$.main.humidity").alias("humidity"),
            J.text_or_null(d, "$.weather[0].description").alias("description"),
            T.epoch_seconds_to_utc(seconds).alias("obs_time"),
        )
    )


def payload_observations(messages: DataFrame) -> DataFrame:
    """Whole-payload messages as observations, each with its ``partition`` and ``offset``.

    ``obs_time_utc`` is null where a message cannot be one: its value is not a
    UTF-8 JSON object, or ``dt`` is no number of epoch seconds in years 1 to 9999.
    Other fields that are missing or wrongly typed are null.
    """
    d = F.col("_doc")
    seconds = F.when(J.is_number(J.field_kind(d, "$.dt")), F.try_variant_get(d, "$.dt", "decimal(26,6)"))
    return with_doc(messages, RAW_TOPIC).select(
        F.lit(schemas.OPENWEATHERMAP).alias("source"),
        J.text_or_null(d, "$.name").alias("city"),
        J.text_or_null(d, "$.sys.country").alias("country"),
        J.number_or_null(d, "$.coord.lat").alias("lat"),
        J.number_or_null(d, "$.coord.lon").alias("lon"),
        F.lit("current").alias("obs_type"),
        T.epoch_to_utc(seconds).alias("obs_time_utc"),
        J.number_or_null(d, "$.main.temp").alias("temp_c"),
        J.number_or_null(d, "$.main.humidity").alias("humidity"),
        J.number_or_null(d, "$.main.pressure").alias("pressure_hpa"),
        J.number_or_null(d, "$.wind.speed").alias("wind_speed_ms"),
        J.text_or_null(d, "$.weather[0].description").alias("condition"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("raw"),
        "partition", "offset", "timestamp", "value",
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Messages of both topics that do not decode, with the first reason that applies and their bytes.

    ``no_value``, ``bad_utf8``, ``bad_json`` (not one JSON value) or ``not_object``
    (a JSON value of another kind). The text is parsed inside brackets, where a
    single value is the only element.
    """
    text = F.col("value").cast("string")
    of_topics = messages.where(F.col("topic").isin(EVENT_TOPIC, RAW_TOPIC))
    empty = F.col("value").isNull() | (F.octet_length("value") == 0)
    valid = F.when(~empty & F.is_valid_utf8(text), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    parsed = of_topics.select("*", F.explode(F.array(valid)).alias("_array"))
    value = J.field(F.col("_array"), "$[0]")
    single = value.isNotNull() & J.field(F.col("_array"), "$[1]").isNull()
    reason = (
        F.when(empty, "no_value").when(~F.is_valid_utf8(text), "bad_utf8")
        .when(~F.coalesce(single, F.lit(False)), "bad_json").when(~J.is_object(J.kind(value)), "not_object")
    )
    found = parsed.withColumn("reason", reason).where("reason is not null")
    return found.select("topic", "partition", "offset", F.col("timestamp").alias("kafka_ts"), "reason", "value")


def clock_skew(decoded_utc: DataFrame) -> DataFrame:
    """Seconds from broker time to the sender's clock per partition and UTC day.

    ``decoded_utc`` must be decoded with the zone set to UTC, so the skew
    shows the sender's offset (about 25200 s for a UTC+7 clock).
    """
    skew = T.seconds_between(F.col("kafka_ts"), F.col("sent_at"))
    return (
        decoded_utc.where(F.col("sent_at").isNotNull())
        .groupBy("partition", F.to_date("kafka_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min(skew).alias("min_skew"),
            F.max(skew).alias("max_skew"),
            F.avg(skew).alias("avg_skew"),
        )
    )


def asof_match(events: DataFrame, observations: DataFrame, within_seconds: int = 3 * 3600) -> DataFrame:
    """Each event with the latest observation of its city at or before its broker time.

    Candidates lie in ``[kafka_ts - within, kafka_ts]``; among them the
    greatest ``obs_time_utc`` wins, then the greatest ``ingest_ts``.

    Written as an as-of merge, not a range join: events and observations are
    unioned and sorted by time inside ``(city, day)`` buckets, and each event
    takes the last observation before it. Observations from the final
    ``within`` seconds of a day are copied into the next day's bucket, so a
    bucket never needs its neighbour. No pairs are formed, and no bucket holds
    more than one day and ``within`` seconds of a city's rows, however many
    rows the city has.
    """
    obs = observations.select(
        "city",
        F.col("obs_time_utc").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct("obs_time_utc", "ingest_ts", "temp_c").alias("_obs"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("double").alias("temperature"),
    )
    day = F.floor(F.unix_seconds(F.col("_t")) / F.lit(DAY_SECONDS))
    tail = F.unix_seconds(F.col("_t")) - day * F.lit(DAY_SECONDS) >= F.lit(DAY_SECONDS - within_seconds)
    obs_own = obs.withColumn("_bucket", day)
    obs_carry = obs.where(tail).withColumn("_bucket", day + 1)
    ev = events.select(
        "city",
        F.col("kafka_ts").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<obs_time_utc:timestamp,ingest_ts:timestamp,temp_c:double>").alias("_obs"),
        "partition",
        "offset",
        "temperature",
    ).withColumn("_bucket", day)
    both = obs_own.unionByName(obs_carry).unionByName(ev)
    w = (
        Window.partitionBy("city", "_bucket")
        .orderBy("_t", "_kind", F.col("_obs.ingest_ts"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    best = F.last("_obs", ignorenulls=True).over(w)
    matched = both.withColumn("_best", best).where(F.col("_kind") == 1)
    in_range = F.col("_best.obs_time_utc") >= F.col("_t") - F.make_dt_interval(secs=F.lit(within_seconds))
    cand = F.when(in_range, F.col("_best"))
    return matched.select(
        "partition",
        "offset",
        "city",
        "temperature",
        cand.obs_time_utc.alias("obs_time_utc"),
        cand.temp_c.alias("temp_c"),
        (F.col("temperature") - cand.temp_c).alias("diff"),
    )
