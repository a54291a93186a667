"""Round reports agree with the lake manifest, and topic decoding with plain Python."""

import json

from pyspark.sql import functions as F

from stratus import jobs
from stratus.streaming import jobs as streams


def test_cycle_report_matches_manifest(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    report = jobs.cycle_report(spark, root)
    manifest = jobs.lake_partition_manifest(spark, root).groupBy("batch_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("parts")
    )
    j = report.join(manifest, "batch_id", "left")
    bad = j.where(
        (F.coalesce("rows", F.lit(0)) != F.col("ops")) | (F.coalesce("parts", F.lit(0)) != F.col("parquet_files"))
    )
    assert bad.count() == 0
    assert report.count() == jobs.read(spark, root, "client_records").select("batch_id").distinct().count()
    assert report.where(F.col("upserted") + F.col("modified") > F.col("ops")).count() == 0


def test_event_decode_matches_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    msgs = jobs.read(spark, root, "event_messages").where(F.col("topic") == "weather_data").collect()
    expected = {}
    for m in msgs:
        try:
            doc = json.loads(bytes(m["value"]).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        city = doc.get("city") if isinstance(doc.get("city"), str) else None
        t = doc.get("temperature")
        temp = float(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else None
        expected[(m["partition"], m["offset"])] = (city, temp)
    got = {(r["partition"], r["offset"]): (r["city"], r["temperature"]) for r in streams.event_topic_decode(spark, root).collect()}
    assert got == expected
