"""Monitoring plans over landed records, responses and configurations.

All counts are over landings: a row landed twice shares its ``seq`` and
counts once (callers pass frames through ``once_per_seq``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import json as J
from stratus.functions import time as T
from stratus.plans.sequences import consecutive_pairs


def sentinel_values(obs: DataFrame) -> DataFrame:
    """Implausible or missing measurements per provider and requested city; nothing dropped."""
    c = F.col
    return obs.groupBy("source", "request_city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(c("temp_c").isNull()).alias("temp_null"),
        F.count_if((c("temp_c") < -90) | (c("temp_c") > 60)).alias("temp_out"),
        F.count_if((c("humidity") < 0) | (c("humidity") > 100)).alias("humidity_out"),
        F.count_if((c("pressure_hpa") < 850) | (c("pressure_hpa") > 1100)).alias("pressure_out"),
        F.count_if(c("wind_speed_ms").isNull()).alias("wind_null"),
    )


def name_variants(obs: DataFrame) -> DataFrame:
    """How each provider spells each requested city, with the share of readings."""
    counts = obs.groupBy("request_city", "source", "city").agg(F.count(F.lit(1)).alias("readings"))
    w = Window.partitionBy("request_city", "source")
    return counts.select(
        "request_city",
        "source",
        "city",
        "readings",
        F.coalesce(F.col("city") == F.col("request_city"), F.lit(False)).alias("exact_match"),
        (F.col("readings") / F.sum("readings").over(w)).cast("double").alias("share"),
    )


def _latency(obs: DataFrame) -> DataFrame:
    return obs.select(
        "source",
        F.to_date("ingest_ts").alias("day"),
        T.seconds_between(F.col("obs_time_utc"), F.col("ingest_ts")).alias("latency"),
    )


def latency_stats(obs: DataFrame, late_after: float = 3600.0) -> DataFrame:
    return _latency(obs).groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("latency").alias("min_latency"),
        F.max("latency").alias("max_latency"),
        F.avg("latency").alias("avg_latency"),
        F.count_if(F.col("latency") > late_after).alias("late_readings"),
    )


def latency_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per provider and day from mergeable sketches."""
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    agg = _latency(obs).groupBy("source", "day").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return agg.select(
        "source", "day", "readings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def distinct_keys_approx(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``(city, obs_time_utc)`` per provider and observation day.

    HyperLogLog++ sketches merge map-side; a struct with a null city is a
    value of its own, so a null city counts as one city.
    """
    return obs.groupBy("source", F.to_date("obs_time_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct(F.struct("city", "obs_time_utc"), rsd).alias("approx_keys"),
    )


def reading_revisions(obs: DataFrame) -> DataFrame:
    """Keys whose readings changed between polls of the same observation time."""
    reading = F.struct("temp_c", "humidity", "pressure_hpa", "wind_speed_ms", "condition")
    return (
        obs.groupBy("source", "city", "obs_time_utc")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count_distinct(reading).alias("versions"),
            F.min("temp_c").alias("temp_min"),
            F.max("temp_c").alias("temp_max"),
            F.min("ingest_ts").alias("first_fetch"),
            F.max("ingest_ts").alias("last_fetch"),
        )
        .where(F.col("versions") >= 2)
    )


def poll_success(classified: DataFrame) -> DataFrame:
    """Daily success of provider calls per requested city."""
    valid = F.col("reason").isNull()
    agg = classified.groupBy("source", "request_city", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if(valid).alias("valid"),
        F.count_if(F.col("fetch_error")).alias("fetch_errors"),
    )
    return agg.select(
        "source", "request_city", "day", "landings", "valid", "fetch_errors",
        (F.col("landings") - F.col("valid")).alias("rejected"),
        (F.col("valid") / F.col("landings")).cast("double").alias("success_ratio"),
    )


def key_drift(records: DataFrame) -> DataFrame:
    """Top-level keys of client records per provider: presence, nulls, absence.

    A key that repeats inside one record counts once, with its last value.
    Keys are counted per record on the map side, so the shuffle carries one
    row per key and task. Every required key of a provider is reported even
    when no record holds it.
    """
    objects = J.with_parsed(records, "record", "_doc").where(F.col("_doc").isNotNull())
    totals = objects.groupBy("source").agg(F.count(F.lit(1)).alias("_records"))
    pairs = objects.select("source", F.explode(J.members(F.col("_doc"))).alias("key", "_v"))
    per = pairs.groupBy("source", "key").agg(
        F.count(F.lit(1)).alias("present"), F.count_if(J.is_null(J.kind(F.col("_v")))).alias("null_values")
    )
    required_rows = [(s, k) for s, keys in schemas.REQUIRED_KEYS.items() for k in keys]
    spark = records.sparkSession
    required = spark.createDataFrame(required_rows, "source string, key string").withColumn("required", F.lit(True))
    seen_sources = totals.select("source")
    required = required.join(seen_sources, "source", "left_semi")
    keys = per.select("source", "key").unionByName(required.select("source", "key")).distinct()
    out = (
        keys.join(per, ["source", "key"], "left")
        .join(F.broadcast(required), ["source", "key"], "left")
        .join(F.broadcast(totals), "source", "left")
    )
    present = F.coalesce(F.col("present"), F.lit(0))
    return out.select(
        "source",
        "key",
        F.coalesce(F.col("required"), F.lit(False)).alias("required"),
        present.alias("present"),
        F.coalesce(F.col("null_values"), F.lit(0)).alias("null_values"),
        (F.col("_records") - present).alias("missing"),
    )


def raw_inventory(obs: DataFrame) -> DataFrame:
    """Top-level and one-level-down paths inside ``raw`` per provider, with share."""
    objects = J.with_parsed(obs.select("seq", "source", "raw"), "raw", "_doc").where(F.col("_doc").isNotNull())
    totals = objects.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    top = F.map_entries(J.members(F.col("_doc")))
    below = F.transform(
        top,
        lambda e: F.transform(
            F.coalesce(F.map_keys(J.members(e["value"])), F.array().cast("array<string>")),
            lambda k: F.concat_ws(".", e["key"], k),
        ),
    )
    paths = F.array_distinct(F.concat(F.transform(top, lambda e: e["key"]), F.flatten(below)))
    counted = objects.select("source", F.explode(paths).alias("path")).groupBy("source", "path").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.join(F.broadcast(totals), "source").select(
        "source", "path", "rows", (F.col("rows") / F.col("_n")).cast("double").alias("share")
    )


def feed_gaps(obs: DataFrame, threshold_seconds: int = 1800) -> DataFrame:
    """Stretches longer than ``threshold_seconds`` between consecutive valid
    landings of a provider for a requested city."""
    pairs = consecutive_pairs(obs, ["source", "request_city"], "ingest_ts")
    seconds = T.whole_seconds_between(F.col("prev"), F.col("next"))
    return pairs.select(
        "source",
        "request_city",
        F.col("prev").alias("gap_start"),
        F.col("next").alias("gap_end"),
        seconds.alias("gap_seconds"),
    ).where(T.seconds_between(F.col("gap_start"), F.col("gap_end")) > F.lit(float(threshold_seconds)))


def landing_duplicates(landed: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct ``seq`` and extra copies per UTC landing day of one table."""
    agg = landed.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_seq")
    )
    return agg.select(
        F.lit(table_name).alias("table_name"), "day", "rows", "distinct_seq",
        (F.col("rows") - F.col("distinct_seq")).alias("extra"),
    )


def coverage(requests: DataFrame, classified: DataFrame) -> DataFrame:
    """Configured cities against cities that landed records, compared exactly."""
    configured = requests.groupBy("request_city").agg(F.count_distinct("list_id").alias("lists"))
    landed = classified.groupBy("request_city").agg(
        F.count(F.lit(1)).alias("landings"), F.count_if(F.col("reason").isNull()).alias("valid_landings")
    )
    j = configured.withColumn("_cfg", F.lit(True)).join(landed, "request_city", "full_outer")
    return j.select(
        "request_city",
        F.coalesce(F.col("_cfg"), F.lit(False)).alias("configured"),
        F.coalesce(F.col("lists"), F.lit(0)).alias("lists"),
        F.coalesce(F.col("landings"), F.lit(0)).alias("landings"),
        F.coalesce(F.col("valid_landings"), F.lit(0)).alias("valid_landings"),
    )


def slug_collisions(names: DataFrame) -> DataFrame:
    """Slugs reached by two or more distinct names; ``names`` has one ``name`` column."""
    from stratus.functions import text as X

    distinct = names.where(F.col("name").isNotNull()).distinct()
    agg = distinct.groupBy(X.city_slug(F.col("name")).alias("slug")).agg(
        F.sort_array(F.collect_list("name")).alias("names"), F.count(F.lit(1)).alias("count")
    )
    return agg.where(F.col("count") >= 2)
