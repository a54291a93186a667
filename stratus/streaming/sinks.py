"""Sinks shared by batch and streaming jobs: topic messages, snapshot
objects and small keyed result tables.

Topic messages go to a broker when ``kafka.bootstrap.servers`` is given,
else to a Parquet folder with the same ``topic, value`` columns, which lets
the same frame be checked without a broker.
"""

from __future__ import annotations

import base64
import json
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from stratus.functions import files
from stratus.operators.keyed import join_on_key
from stratus.operators.versions import VersionedTable
from stratus.sources.tables import once_per_seq

MESSAGE_SCHEMA = "seq bigint, topic string, value string"
SNAPSHOT_SCHEMA = "object_key string, body string, request_city string, fetched_at timestamp, seq bigint, slug string"


def write_messages(messages: DataFrame, path: str, kafka_servers: str | None = None) -> None:
    """Publish ``topic, value`` rows: to a broker when servers are given, else to ``path``.

    Messages carry no key. ``seq`` is kept in the folder form so a replay
    can be checked against the landings it came from.
    """
    if kafka_servers:
        (
            messages.select("topic", F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .save()
        )
        return
    messages.select("seq", "topic", F.col("value").cast("string").alias("value")).write.mode("append").parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


@pandas_udf(StringType())
def indented(body: pd.Series) -> pd.Series:
    """JSON text re-printed with two-space indentation, every field kept.

    Runs only on the one chosen payload per city slug, after the reduction.
    """
    return body.map(lambda text: None if text is None else json.dumps(json.loads(text), indent=2, ensure_ascii=False))


def write_snapshots(snapshots: DataFrame, path: str) -> None:
    """Overwrite the snapshot object of every slug present; other slugs keep theirs.

    The objects come first, each one indented JSON text at its
    ``object_key``. Then the manifest follows, a dynamic overwrite by ``slug``
    with the landing each object came from; later runs use it to never replace
    a newer object with an older payload. After a crash in between, the next
    run writes the same objects again.
    """
    spark = snapshots.sparkSession
    staging = f"{path}/_staging-{uuid.uuid4().hex}"
    chosen = snapshots.select("object_key", "body", "request_city", "fetched_at", "seq", "slug")
    chosen.repartition("slug").write.parquet(f"{staging}/chosen")
    chosen = spark.read.schema(chosen.schema).parquet(f"{staging}/chosen")
    texts = chosen.select(indented(F.col("body")).alias("value"), F.base64(F.encode("object_key", "UTF-8")).alias("_key"))
    texts = texts.withColumn("_key", F.translate("_key", "/+=\r\n", "_-"))
    texts.repartition("_key").write.option("maxRecordsPerFile", 0).partitionBy("_key").text(f"{staging}/objects")
    moves = []
    for file in files.matching(spark, f"{staging}/objects/_key=*/*.txt"):
        key = file.split("/")[-2].removeprefix("_key=")
        key = base64.urlsafe_b64decode(key + "=" * (-len(key) % 4)).decode()
        moves.append((file, f"{path}/{key}"))
    files.replace_all(spark, moves)
    (
        chosen.repartition("slug")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slug")
        .parquet(f"{path}/manifest")
    )
    files.remove(spark, staging)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot manifest: one row per slug with its object key and payload."""
    df = spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", f"{path}/manifest").parquet(f"{path}/manifest")
    return df.select("slug", "object_key", "body", "request_city", "fetched_at", "seq")


def newer_snapshots(batch: DataFrame, current: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose landing is newer than the slug's current object."""
    if current is None:
        return batch
    cur = current.select("slug", F.struct("fetched_at", "seq").alias("_cur"))
    j = batch.join(cur, "slug", "left")
    return j.where(F.col("_cur").isNull() | (F.struct("fetched_at", "seq") > F.col("_cur"))).drop("_cur")


class Landings:
    """The landing numbers that a stream has applied, in a table by landing day.

    A landing's copies are identical, its time included, so only the days of a
    micro-batch are looked up. What a look-up reads does not grow with the
    stream's age, and a copy is recognised however late it comes.
    """

    def __init__(self, path: str):
        self.path = path

    @staticmethod
    def _day() -> Column:
        return F.coalesce(F.date_format("fetched_at", "yyyy-MM-dd"), F.lit("none"))

    def fresh(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The landings of a micro-batch, once each, that no earlier one has applied."""
        spark, batch = batch.sparkSession, once_per_seq(batch)
        days = [r[0] for r in batch.select(self._day()).distinct().collect()]
        folders = [f for day in days for f in files.matching(spark, f"{self.path}/day={day}")]
        if not folders:
            return batch
        seen = spark.read.schema("seq bigint, day string, epoch bigint").option("basePath", self.path).parquet(*folders)
        return batch.join(seen.where(F.col("epoch") < epoch).select("seq"), "seq", "left_anti").select(batch.columns)

    def record(self, applied: DataFrame, epoch: int) -> None:
        """Add the landings of a micro-batch once its results are written; a replay writes the same again."""
        rows = applied.select("seq", self._day().alias("day"), F.lit(epoch).cast("bigint").alias("epoch"))
        writer = rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", "epoch").parquet(self.path)


class KeyedResult(VersionedTable):
    """A small result table kept current by a stream: rows replaced by key.

    Each micro-batch writes a complete new version folder, built from the
    newest complete version of an earlier micro-batch, and a replayed
    micro-batch rewrites its own. The versions that a run no longer needs are
    removed if it wrote them itself.
    Meant for tables bounded by the number of keys (cities, windows), not by
    the data.
    """

    def __init__(self, path: str, key: list[str]):
        super().__init__(path)
        self.key = key
        self.made: list[int] = []

    def upsert(self, updates: DataFrame, epoch: int) -> None:
        spark = updates.sparkSession
        base = self.newest(spark, below=epoch)
        merged = updates
        if base is not None:
            current = spark.read.parquet(base)
            kept = join_on_key(current, updates.select(*self.key), "left_anti", self.key)
            merged = kept.unionByName(updates.select(*current.columns))
        merged.write.mode("overwrite").parquet(f"{self.path}/v={epoch}")
        # the version before stays for readers that have just opened it
        for version in [v for v in self.made if f"{self.path}/v={v}" != base and v < epoch]:
            files.remove(spark, f"{self.path}/v={version}")
            self.made.remove(version)
        self.made.append(epoch)
