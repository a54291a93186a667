"""Poller configurations: the request table and configuration checks.

A configuration lists cities as comma-separated text typed by hand. Each
entry loses its leading and trailing white space, empty entries are
dropped, and order and repeats are kept. Every kept city is called once
per provider, first provider first.
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import text as X


def kept_entries(city_lists: DataFrame) -> DataFrame:
    """``list_id, city_pos, request_city``: one row per kept entry, 1-based position."""
    entries = city_lists.select(
        "list_id", F.posexplode(F.split(F.col("cities"), ",", -1)).alias("_pos", "_raw")
    )
    kept = entries.select("list_id", "_pos", X.strip_blank(F.col("_raw")).alias("request_city")).where(
        F.col("request_city") != ""
    )
    # Positions count kept entries only; a list has few entries, so the
    # window's partitions stay small.
    from pyspark.sql import Window

    w = Window.partitionBy("list_id").orderBy("_pos")
    return kept.select("list_id", F.row_number().over(w).cast("int").alias("city_pos"), "request_city")


def request_table(city_lists: DataFrame, base_url: str = X.DEFAULT_BASE_URL) -> DataFrame:
    """One call per kept city and provider, in calling order."""
    providers = F.array(*[F.lit(s) for s in schemas.SOURCES])
    calls = kept_entries(city_lists).select(
        "list_id", "city_pos", "request_city", F.posexplode(providers).alias("_p", "source")
    )
    return calls.select(
        "list_id",
        "city_pos",
        "request_city",
        "source",
        (F.lit(2) * (F.col("city_pos") - 1) + F.col("_p") + 1).cast("int").alias("call_order"),
        X.request_url(F.col("request_city"), base_url).alias("url"),
    )


def validate(city_lists: DataFrame, known_zones: DataFrame) -> DataFrame:
    """One check result per configuration: kept cities, zone and period checks.

    ``known_zones`` holds one ``zone`` column with the valid zone names; it
    is small and fixed-size, so it is broadcast.
    """
    entries = kept_entries(city_lists).groupBy("list_id").agg(
        F.count(F.lit(1)).cast("int").alias("cities_kept"),
        F.count_distinct("request_city").cast("int").alias("distinct_cities"),
    )
    zones = F.broadcast(known_zones.select(F.col("zone").alias("_zone"), F.lit(True).alias("_known")).distinct())
    base = city_lists.select("list_id", "zone", "interval_sec")
    checked = base.join(entries, "list_id", "left").join(zones, base["zone"] == zones["_zone"], "left")
    kept = F.coalesce(F.col("cities_kept"), F.lit(0)).cast("int")
    zone_ok = F.coalesce(F.col("_known"), F.lit(False))
    interval_ok = F.coalesce(F.col("interval_sec") >= 1, F.lit(False))
    return checked.select(
        "list_id",
        kept.alias("cities_kept"),
        F.coalesce(F.col("distinct_cities"), F.lit(0)).cast("int").alias("distinct_cities"),
        zone_ok.alias("zone_ok"),
        interval_ok.alias("interval_ok"),
        (zone_ok & interval_ok & (kept > 0)).alias("valid"),
    )


def zone_names(spark) -> DataFrame:
    """The zone names of the IANA database, exactly as written."""
    ids = sorted(available_timezones())
    return spark.createDataFrame([(z,) for z in ids], "zone string")
