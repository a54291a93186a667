"""Bucketed windows and the as-of merge agree with whole-group brute force."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratus import jobs
from stratus.operators import topics
from stratus.plans.sequences import consecutive_pairs


def test_consecutive_pairs_match_whole_group_lag(spark, data_dir):
    obs = jobs.valid_observations(spark, f"{data_dir}/sf0.01", "request_city")
    got = consecutive_pairs(obs, ["source", "request_city"], "ingest_ts")
    w = Window.partitionBy("source", "request_city").orderBy("ingest_ts")
    brute = obs.select(
        "source", "request_city", F.lag("ingest_ts").over(w).alias("prev"), F.col("ingest_ts").alias("next")
    ).where(F.col("prev").isNotNull())
    assert got.count() == brute.count()
    assert got.exceptAll(brute).count() == 0


def test_rolling_matches_whole_group_range(spark, data_dir):
    from stratus.operators.keyed import store_current

    root = f"{data_dir}/sf0.01"
    got = jobs.rolling_temperature_3h(spark, root)
    cur = store_current(jobs.read(spark, root, "observation_store"))
    w = Window.partitionBy("source", "city").orderBy(F.unix_micros("obs_time_utc")).rangeBetween(-(3 * 3600 * 10**6 - 1), 0)
    brute = cur.select("source", "city", "obs_time_utc", "temp_c",
                       F.count(F.lit(1)).over(w).alias("window_readings"), F.avg("temp_c").over(w).alias("avg_temp_3h"))
    assert got.count() == brute.count()
    rounded = [F.round("avg_temp_3h", 9).alias("avg_temp_3h")]
    cols = ["source", "city", "obs_time_utc", "temp_c", "window_readings"]
    assert got.select(*cols, *rounded).exceptAll(brute.select(*cols, *rounded)).count() == 0


def test_asof_match_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    events = topics.decode_events(jobs.read(spark, root, "event_messages")).where(F.col("city").isNotNull())
    obs = jobs.read(spark, root, "observation_store").where(F.col("source") == "openweathermap")
    got = topics.asof_match(events, obs)
    pairs = events.alias("e").join(
        obs.alias("o"),
        (F.col("e.city") == F.col("o.city"))
        & (F.col("o.obs_time_utc") <= F.col("e.kafka_ts"))
        & (F.col("o.obs_time_utc") >= F.col("e.kafka_ts") - F.expr("INTERVAL 3 HOURS")),
        "left",
    )
    w = Window.partitionBy("e.partition", "e.offset").orderBy(F.col("o.obs_time_utc").desc(), F.col("o.ingest_ts").desc())
    brute = pairs.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(
        F.col("e.partition").alias("partition"), F.col("e.offset").alias("offset"), F.col("e.city").alias("city"),
        F.col("e.temperature").alias("temperature"), F.col("o.obs_time_utc").alias("obs_time_utc"),
        F.col("o.temp_c").alias("temp_c"), (F.col("e.temperature") - F.col("o.temp_c")).alias("diff"),
    )
    assert got.count() == brute.count() == events.count()
    assert got.exceptAll(brute).count() == 0
