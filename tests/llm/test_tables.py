"""Intermediate tables take no disk besides their own files."""

import time

from pyspark.sql import functions as F

from stratus.llm.tables import written


def test_a_written_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in (str(b) for b in disk.getAllFiles().mkString(" ").split()) if "shuffle_" in name}
    before = shuffled()
    table = written(spark.range(10_000).groupBy(F.col("id") % 1_000).agg(F.count("id").alias("rows")), "counts")
    end = time.time() + 20
    while shuffled() - before and time.time() < end:  # executors remove them in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.agg(F.sum("rows")).first()[0] == 10_000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
