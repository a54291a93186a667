"""Weather analytics over the keyed observation table.

Every plan first counts a repeated key once, using its latest write
(:func:`current`). Where the analysis groups by something the key
determines (an hour, a day, a quarter-hour slot), the dedupe window and the
grouping share one shuffle: rows are hash-partitioned by the coarse group,
and the dedupe window's partition key adds the full observation key, which
that partitioning already satisfies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import time as T
from stratus.operators.keyed import KEY, latest
from stratus.plans.sequences import DAY_SECONDS, consecutive_pairs

WEATHERAPI = schemas.WEATHERAPI
OPENWEATHERMAP = schemas.OPENWEATHERMAP
QUARTER = T.QUARTER_HOUR_SECONDS


def current(store: DataFrame, cluster: list[str] | None = None) -> DataFrame:
    """The store with a repeated key counted once (latest ``ingest_ts``).

    ``cluster`` names columns, already on the frame and determined by the
    key, by which the caller will group next; the rows are partitioned by
    them so that grouping needs no second shuffle.
    """
    if cluster:
        store = store.repartition(*cluster)
        key = list(dict.fromkeys(cluster + KEY))
    else:
        key = KEY
    return latest(store, [F.col("ingest_ts").desc()], key)


def hourly(store: DataFrame) -> DataFrame:
    hour_start = F.date_trunc("hour", F.col("obs_time_utc"))
    rows = current(store.withColumn("hour_start", hour_start), ["source", "city", "hour_start"])
    return rows.groupBy("source", "city", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temp_c").alias("avg_temp"),
        F.min("temp_c").alias("min_temp"),
        F.max("temp_c").alias("max_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("wind_speed_ms").alias("avg_wind"),
        F.max("wind_speed_ms").alias("max_wind"),
    )


def daily(store: DataFrame, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    rows = current(
        store.withColumn("local_day", T.local_day(F.col("obs_time_utc"), zone)), ["source", "city", "local_day"]
    )
    rain = F.coalesce(F.lower(F.col("condition")).contains("rain"), F.lit(False))
    return rows.groupBy("source", "city", "local_day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temp_c").alias("min_temp"),
        F.max("temp_c").alias("max_temp"),
        F.avg("temp_c").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("wind_speed_ms").alias("max_wind"),
        F.max(rain).alias("any_rain"),
    )


def rolling_temperature(store: DataFrame, hours: int = 3) -> DataFrame:
    """Per stored reading, the count and mean temperature of its provider and
    city's readings in ``(t - hours, t]``.

    The range window runs inside ``(source, city, day)`` buckets; readings
    from the last ``hours`` of a day are also copied into the next day's
    bucket as context, so every window is complete, and no bucket holds more
    than a day and ``hours`` of one city's readings.
    """
    span = hours * 3600
    cur = current(store).select("source", "city", "obs_time_utc", "temp_c")
    t = F.unix_seconds(F.col("obs_time_utc"))
    day = F.floor(t / F.lit(DAY_SECONDS))
    own = cur.withColumn("_b", day).withColumn("_own", F.lit(True))
    carry = (
        cur.where(t - day * F.lit(DAY_SECONDS) > F.lit(DAY_SECONDS - span - 1))
        .withColumn("_b", day + 1)
        .withColumn("_own", F.lit(False))
    )
    micros = F.unix_micros(F.col("obs_time_utc"))
    w = (
        Window.partitionBy("source", "city", "_b")
        .orderBy(micros)
        .rangeBetween(-(span * 1_000_000 - 1), 0)
    )
    return (
        own.unionByName(carry)
        .select(
            "source", "city", "obs_time_utc", "temp_c", "_own",
            F.count(F.lit(1)).over(w).alias("window_readings"),
            F.avg("temp_c").over(w).alias("avg_temp_3h"),
        )
        .where("_own")
        .drop("_own")
    )


def _slot_rows(store: DataFrame) -> DataFrame:
    """Current rows with a non-null city and their quarter-hour ``slot``,
    partitioned by ``(city, slot)``."""
    rows = store.where(F.col("city").isNotNull()).withColumn("slot", T.quarter_hour(F.col("obs_time_utc")))
    return current(rows, ["city", "slot"])


def provider_pairs(store: DataFrame) -> DataFrame:
    """Both providers' latest reading of the same city and quarter hour, side by side."""
    newest = F.struct("obs_time_utc", "ingest_ts")
    vals = F.struct("temp_c", "humidity", "condition")

    def of(source: str) -> Column:
        return F.max_by(vals, F.when(F.col("source") == source, newest))

    pairs = _slot_rows(store).groupBy("city", "slot").agg(
        of(WEATHERAPI).alias("w"), of(OPENWEATHERMAP).alias("o")
    )
    norm_w = F.lower(F.trim(F.col("w.condition")))
    norm_o = F.lower(F.trim(F.col("o.condition")))
    return pairs.where(F.col("w").isNotNull() & F.col("o").isNotNull()).select(
        "city",
        "slot",
        F.col("w.temp_c").alias("wapi_temp"),
        F.col("o.temp_c").alias("owm_temp"),
        (F.col("w.temp_c") - F.col("o.temp_c")).alias("temp_diff"),
        F.col("w.humidity").alias("wapi_humidity"),
        F.col("o.humidity").alias("owm_humidity"),
        (norm_w == norm_o).alias("same_condition"),
    )


def failover(store: DataFrame, preferred: str = WEATHERAPI) -> DataFrame:
    """One reading per city and quarter hour, from ``preferred`` when it has one."""
    rank = F.struct((F.col("source") == F.lit(preferred)).alias("p"), "obs_time_utc", "ingest_ts")
    chosen = F.struct("source", "obs_time_utc", "temp_c", "humidity", "wind_speed_ms", "condition")
    agg = _slot_rows(store).groupBy("city", "slot").agg(F.max_by(chosen, rank).alias("_c"))
    return agg.select("city", "slot", "_c.*")


def top_conditions(store: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent conditions per provider and city.

    Counting runs as a partial aggregate, so the ranking window only sees one
    row per distinct condition of a city.
    """
    counts = (
        current(store)
        .where(F.col("condition").isNotNull())
        .groupBy("source", "city", "condition")
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    w = Window.partitionBy("source", "city").orderBy(F.col("readings").desc(), F.col("condition").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("source", "city", "rank", "condition", "readings")
    )


def hottest(store: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` provider-city pairs with the highest maximum temperature per UTC day."""
    rows = current(store.withColumn("day", F.to_date("obs_time_utc")), ["day", "source", "city"])
    maxima = (
        rows.groupBy("day", "source", "city")
        .agg(F.max("temp_c").alias("max_temp"))
        .where(F.col("max_temp").isNotNull())
    )
    w = Window.partitionBy("day").orderBy(
        F.col("max_temp").desc(), F.col("source").asc(), F.col("city").asc_nulls_last()
    )
    return (
        maxima.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "source", "city", "max_temp")
    )


def trend(store: DataFrame, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    """Least-squares temperature slope per provider and city over daily means."""
    days = daily(store, zone).where(F.col("avg_temp").isNotNull())
    x = F.datediff(F.col("local_day"), F.lit("1970-01-01").cast("date")).cast("double")
    fit = days.groupBy("source", "city").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(F.col("avg_temp"), x).alias("slope"),
        F.avg(x).alias("_mx"),
        F.min(x).alias("_x0"),
        F.avg("avg_temp").alias("mean_temp"),
    )
    return fit.where(F.col("days") >= 2).select(
        "source",
        "city",
        "days",
        "slope",
        (F.col("mean_temp") + F.col("slope") * (F.col("_x0") - F.col("_mx"))).alias("intercept_day0"),
        "mean_temp",
    )


def slot_gaps(store: DataFrame, source: str = WEATHERAPI) -> DataFrame:
    """Coverage of the quarter-hour grid per city for one provider."""
    rows = current(store.where(F.col("source") == source))
    slots = rows.select("city", T.quarter_hour(F.col("obs_time_utc")).alias("slot")).distinct()
    cover = slots.groupBy("city").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        F.count(F.lit(1)).alias("present"),
    )
    pairs = consecutive_pairs(slots, ["city"], "slot")
    step = (F.unix_seconds("next") - F.unix_seconds("prev")) / F.lit(QUARTER)
    longest = pairs.groupBy("city").agg(F.max(step - 1).cast("bigint").alias("longest_gap"))
    expected = ((F.unix_seconds("last_slot") - F.unix_seconds("first_slot")) / F.lit(QUARTER) + 1).cast("bigint")
    joined = cover.join(longest, cover["city"].eqNullSafe(longest["city"]), "left").drop(longest["city"])
    return joined.select(
        "city",
        "first_slot",
        "last_slot",
        expected.alias("expected"),
        "present",
        (expected - F.col("present")).alias("missing"),
        F.coalesce(F.col("longest_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )


def temperature_quantiles(store: DataFrame, zone: str = T.DEFAULT_ZONE, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 90th percentile per provider and city.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most ``1/accuracy`` of the group's rows) and merges sketches map-side.
    """
    rows = current(
        store.withColumn("local_day", T.local_day(F.col("obs_time_utc"), zone)), ["source", "city", "local_day"]
    ).where(F.col("temp_c").isNotNull())
    q = F.percentile_approx("temp_c", [0.5, 0.9], accuracy)
    agg = rows.groupBy("source", "city", "local_day").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return agg.select(
        "source", "city", "local_day", "readings",
        F.col("_q")[0].alias("median_temp"), F.col("_q")[1].alias("p90_temp"),
    )


def requested_names(obs: DataFrame) -> DataFrame:
    """``source, city, request_city``: the request that most often brought each spelling, of equals the first name."""
    counts = obs.where(F.col("city").isNotNull()).groupBy("source", "city", "request_city").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(-F.col("n"), "request_city"))
    return counts.groupBy("source", "city").agg(first["request_city"].alias("request_city"))


def unified_history(store: DataFrame, obs: DataFrame) -> DataFrame:
    """One history per provider and requested city from the keys over which its spellings scatter the readings.

    ``obs`` are valid observations with the ``request_city`` they were asked
    for. A spelling that none of them has stands for itself. Of several rows of
    one observation time the latest written is kept; ``spellings`` and ``merged``
    tell what it stands for. Rows without a city belong to no history.
    """
    values = ("temp_c", "humidity", "pressure_hpa", "wind_speed_ms", "condition")
    rows = store.where(F.col("city").isNotNull()).select("source", "city", "obs_time_utc", "ingest_ts", *values)
    named = rows.join(requested_names(obs), ["source", "city"], "left").withColumn("request_city", F.coalesce("request_city", "city"))
    history = named.groupBy("source", "request_city", "obs_time_utc").agg(
        F.max(F.struct("ingest_ts", "city", *values)).alias("_last"),
        F.array_sort(F.collect_set("city")).alias("spellings"),
        F.count(F.lit(1)).alias("merged"),
    )
    kept = (F.col(f"_last.{c}") for c in ("city", *values, "ingest_ts"))
    return history.select("source", "request_city", "obs_time_utc", *kept, "spellings", "merged")
