"""Provider client records to observations, and the records set aside.

A landed client record is flat JSON from one provider. It becomes an
observation only when it is a JSON object that holds every required key of
its provider, its measurements are JSON numbers or null, its text fields are
JSON strings or null and its time parses. Anything else is set aside with
the first reason that applies, in this order:

``fetch_error``        the call failed and no record was landed
``bad_json``           the record is not a JSON object
``missing_key:<k>``    the first required key that is absent
``bad_type:<k>``       the first non-time field of the wrong JSON type
``bad_time``           the time is null, mistyped, unparseable or out of range

A key holding JSON null is present: nulls pass through, except that a null
``wind_kph`` counts as 0 and a null time is ``bad_time``. No range checks
are made; implausible values are reported elsewhere, never dropped.

Everything is a column expression over the parsed VARIANT, so the work is
narrow and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import json as J
from stratus.functions import time as T

_NUMBER_FIELDS = ("lat", "lon", "temp_c", "humidity", "pressure_hpa", "wind_kph", "wind_speed")
_TEXT_FIELDS = ("city", "country", "condition", "raw")


def _first(cases: list[Column]) -> Column:
    return F.coalesce(*cases) if len(cases) > 1 else cases[0]


def _reason(source: Column, record: Column, doc: Column, zone: str) -> Column:
    """The first reason a record of ``source`` cannot become an observation; null if valid."""

    def missing(keys: tuple[str, ...]) -> Column:
        return _first([F.when(J.field(doc, f"$.{k}").isNull(), F.lit(f"missing_key:{k}")) for k in keys])

    def mistyped(keys: tuple[str, ...]) -> Column:
        cases = []
        for k in keys:
            if k == schemas.TIME_KEYS[schemas.WEATHERAPI] or k == schemas.TIME_KEYS[schemas.OPENWEATHERMAP]:
                continue
            kind = J.field_kind(doc, f"$.{k}")
            ok = J.is_number(kind) if k in _NUMBER_FIELDS else J.is_string(kind)
            cases.append(F.when(~(ok | J.is_null(kind)), F.lit(f"bad_type:{k}")))
        return _first(cases)

    wapi = schemas.WEATHERAPI_KEYS
    owm = schemas.OPENWEATHERMAP_KEYS
    is_wapi = source == F.lit(schemas.WEATHERAPI)
    is_owm = source == F.lit(schemas.OPENWEATHERMAP)
    time_ok = (
        F.when(is_wapi, _weatherapi_time(doc, zone).isNotNull())
        .when(is_owm, _openweathermap_time(doc).isNotNull())
    )
    return (
        F.when(record.isNull(), F.lit("fetch_error"))
        .when(doc.isNull(), F.lit("bad_json"))
        .when(~(is_wapi | is_owm), F.lit("unknown_source"))
        .otherwise(
            F.coalesce(
                F.when(is_wapi, missing(wapi)).otherwise(missing(owm)),
                F.when(is_wapi, mistyped(wapi)).otherwise(mistyped(owm)),
                F.when(~F.coalesce(time_ok, F.lit(False)), F.lit("bad_time")),
            )
        )
    )


def _weatherapi_time(doc: Column, zone: str) -> Column:
    """``yyyy-M-d H:mm`` local text in ``zone``, as a UTC instant; null otherwise."""
    text = J.text_or_null(doc, "$.obs_time_utc")
    return T.local_text_to_utc(text, zone)


def _openweathermap_time(doc: Column) -> Column:
    """``dt``, any JSON number of epoch seconds, as a UTC instant; null otherwise."""
    seconds = F.when(J.is_number(J.field_kind(doc, "$.dt")), F.try_variant_get(doc, "$.dt", "decimal(26,6)"))
    return T.epoch_to_utc(seconds)


def _number(doc: Column, key: str) -> Column:
    return F.try_variant_get(doc, f"$.{key}", "double")


def _text(doc: Column, key: str) -> Column:
    return F.try_variant_get(doc, f"$.{key}", "string")


def classify(records: DataFrame, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    """Landed client records with ``reason`` (null when valid) and the
    observation columns filled for valid records.

    Input columns: ``seq, batch_id, source, request_city, fetched_at,
    record`` (others are carried along). The record text is parsed once.
    """
    doc = F.col("_doc")
    source = F.col("source")
    is_wapi = source == F.lit(schemas.WEATHERAPI)
    wind_ms = F.when(
        is_wapi, F.coalesce(_number(doc, "wind_kph"), F.lit(0.0)) / F.lit(3.6)
    ).otherwise(_number(doc, "wind_speed"))
    obs_time = F.when(is_wapi, _weatherapi_time(doc, zone)).otherwise(_openweathermap_time(doc))
    parsed = J.with_parsed(records, "record", "_doc")
    return parsed.select(
        *[c for c in records.columns],
        _reason(source, F.col("record"), doc, zone).alias("reason"),
        _text(doc, "city").alias("city"),
        _text(doc, "country").alias("country"),
        _number(doc, "lat").alias("lat"),
        _number(doc, "lon").alias("lon"),
        F.lit("current").alias("obs_type"),
        obs_time.alias("obs_time_utc"),
        _number(doc, "temp_c").alias("temp_c"),
        _number(doc, "humidity").alias("humidity"),
        _number(doc, "pressure_hpa").alias("pressure_hpa"),
        wind_ms.alias("wind_speed_ms"),
        _text(doc, "condition").alias("condition"),
        F.col("fetched_at").alias("ingest_ts"),
        _text(doc, "raw").alias("raw"),
    )


OBSERVATION_OUTPUT = ("seq",) + schemas.OBSERVATION_COLUMNS
REJECT_OUTPUT = ("seq", "batch_id", "source", "request_city", "fetched_at", "record", "reason")


def observations(classified: DataFrame, *extra: str) -> DataFrame:
    """Valid records as observations: ``seq``, the observation columns, then ``extra``."""
    return classified.where(F.col("reason").isNull()).select(*OBSERVATION_OUTPUT, *extra)


def rejects(classified: DataFrame) -> DataFrame:
    """Records that cannot become observations, each with one reason."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_OUTPUT)


def recover_times(rejected: DataFrame, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    """Classified rejects, with those that failed only by the notation of their time made valid.

    A ``bad_time`` record passed all other checks. Its time is read again in any
    of the notations that providers were seen to use. Where that gives an
    instant, ``obs_time_utc`` is set and ``reason`` becomes null; all other rows
    stay as they are.
    """
    is_owm = F.col("source") == F.lit(schemas.OPENWEATHERMAP)
    written = [F.when(is_owm, f(F.col("_again"), f"$.{schemas.TIME_KEYS[schemas.OPENWEATHERMAP]}")).otherwise(f(F.col("_again"), f"$.{schemas.TIME_KEYS[schemas.WEATHERAPI]}")) for f in (J.text_or_null, J.field_kind)]
    text, kind = written
    zone_col = F.when(is_owm, F.lit("UTC")).otherwise(F.lit(zone))
    number = F.when(J.is_number(kind), F.try_variant_get(F.col("_again"), "$.dt", "decimal(32,9)")).when(text.rlike(T.NUMBER_TEXT), F.trim(F.regexp_replace(text, r"\s", "")).try_cast("decimal(32,9)"))
    instant = F.coalesce(T.dated_text_to_utc(text, zone_col), F.when(is_owm, T.number_to_utc(number)))
    failed = F.when(F.col("reason") == "bad_time", F.col("record"))
    read = J.with_parsed(rejected.withColumn("_time_record", failed), "_time_record", "_again").withColumn("_instant", instant)
    found = F.col("_instant").isNotNull()
    out = read.withColumns({"obs_time_utc": F.coalesce("_instant", "obs_time_utc"), "reason": F.when(~found, F.col("reason"))})
    return out.select(*rejected.columns)
