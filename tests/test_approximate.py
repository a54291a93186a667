"""Approximate queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from stratus import jobs
from stratus.functions import time as T
from stratus.operators.keyed import store_current


def within_rank(values, got, q):
    """True when ``got`` sits at a rank within 1% (at least one position) of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_latency_quantiles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r["source"], r["day"]): r for r in jobs.ingest_latency_quantiles(spark, root).collect()}
    obs = jobs.valid_observations(spark, root).select(
        "source", F.to_date("ingest_ts").alias("day"),
        T.seconds_between(F.col("obs_time_utc"), F.col("ingest_ts")).alias("latency"),
    )
    exact = obs.groupBy("source", "day").agg(F.collect_list("latency").alias("v")).collect()
    assert len(exact) == len(got)
    for row in exact:
        g = got[(row["source"], row["day"])]
        assert g["readings"] == len(row["v"])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert within_rank(row["v"], g[col], q)


def test_temperature_quantiles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r["source"], r["city"], r["local_day"]): r for r in jobs.temperature_quantiles_approx(spark, root).collect()}
    cur = store_current(jobs.read(spark, root, "observation_store")).where(F.col("temp_c").isNotNull())
    exact = cur.groupBy("source", "city", T.local_day(F.col("obs_time_utc")).alias("d")).agg(
        F.collect_list("temp_c").alias("v")
    ).collect()
    assert len(exact) == len(got)
    for row in exact:
        g = got[(row["source"], row["city"], row["d"])]
        assert g["readings"] == len(row["v"])
        assert within_rank(row["v"], g["median_temp"], 0.5)
        assert within_rank(row["v"], g["p90_temp"], 0.9)


def test_distinct_keys_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r["source"], r["day"]): r for r in jobs.distinct_keys_per_day_approx(spark, root).collect()}
    obs = jobs.valid_observations(spark, root)
    exact = obs.groupBy("source", F.to_date("obs_time_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("city", "obs_time_utc")).alias("k")
    ).collect()
    assert len(exact) == len(got)
    for row in exact:
        g = got[(row["source"], row["day"])]
        assert g["readings"] == row["n"]
        assert abs(g["approx_keys"] - row["k"]) <= 0.05 * row["k"]
