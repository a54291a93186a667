"""The hour-partitioned Parquet lake.

Layout: ``<root>/weather/source=S/dt=D/hour=H/batch_<tag>_<8 hex>.parquet``,
one object per polling round and partition. ``dt`` and ``hour`` are the UTC
day and two-digit hour of the observation time, and times are stored as
naive UTC. The lake keeps every write: the same reading polled in several
rounds appears once per round.

Spark names its own output files, so the tasks write a round's objects through
Arrow's file systems (local and shared folders, HDFS, S3, GCS, Azure), each
straight under its final name. Names are derived from the round, the partition
and the first landing in the object: a replay overwrites its own objects, and
a round that arrives in two pieces gets an object for each.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import json as J
from stratus.functions import text as X
from stratus.functions import time as T
from stratus.operators.keyed import KEY, join_on_key
from stratus.operators.versions import VersionedTable

PARTITIONS = list(schemas.LAKE_PARTITIONS)
FILE_COLUMNS = [f.name for f in schemas.LAKE_FILE.fields]
LAKE_COLUMNS = [f.name for f in schemas.LAKE.fields]
OBSERVATION = list(schemas.OBSERVATION_COLUMNS)


def to_lake_rows(observations: DataFrame, *extra: str) -> DataFrame:
    """Observation rows in lake form: naive UTC times plus ``dt`` and ``hour`` text."""
    obs_time = F.col("obs_time_utc")
    return observations.select(
        *[T.to_naive_utc(F.col(c)).alias(c) if c in ("obs_time_utc", "ingest_ts") else F.col(c) for c in OBSERVATION],
        T.partition_day(obs_time).alias("dt"),
        T.partition_hour(obs_time).alias("hour"),
        *extra,
    )


def from_lake_rows(lake: DataFrame) -> DataFrame:
    """Lake rows with their times as UTC instants, observation columns only."""
    return lake.select(
        *[T.from_naive_utc(F.col(c)).alias(c) if c in ("obs_time_utc", "ingest_ts") else F.col(c) for c in OBSERVATION]
    )


def object_name(batch_id: Column, round_tag: Column, first_seq: Column) -> Column:
    """``batch_<round tag>_<8 hex>.parquet`` for one round and partition, from its first landing on."""
    digest = X.short_hash(batch_id, F.col("source"), F.col("dt"), F.col("hour"), first_seq)
    return F.concat(F.lit("batch_"), round_tag, F.lit("_"), digest, F.lit(".parquet"))


def object_key(source: Column, dt: Column, hour: Column, name: Column) -> Column:
    return F.concat(X.lake_folder(source, dt, hour), F.lit("/"), name)


def file_tasks(spark: SparkSession) -> int:
    """Write tasks for a layout with many small objects.

    The shuffle before a partitioned write is given an explicit count, so
    adaptive execution does not coalesce it by bytes: with small objects the
    cost is per file, and one coalesced task would write every file alone.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _object_writer(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows sorted by ``_key`` as one Parquet object for each key below ``root``; yields the keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/*", "/", root)))
        renames = isinstance(store, (fs.LocalFileSystem, fs.HadoopFileSystem))  # other stores show an object once it is whole

        def write(key: str, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            folder, _, name = f"{base}/{key}".rpartition("/")
            store.create_dir(folder)
            target = f"{folder}/_{uuid.uuid4().hex}" if renames else f"{folder}/{name}"
            with store.open_output_stream(target) as out:
                pq.write_table(pa.Table.from_batches(rows).drop_columns(["_key"]), out)
            if renames:
                store.move(target, f"{folder}/{name}")
            return pa.RecordBatch.from_pydict({"object_name": [key]})

        held, at = [], None
        for batch in batches:
            start = 0
            for key, rows in groupby(batch.column("_key").to_pylist()):
                if at not in (None, key):
                    yield write(at, held)
                    held = []
                count = sum(1 for _ in rows)
                held.append(batch.slice(start, count))
                at, start = key, start + count
        if held:
            yield write(at, held)

    return run


def write_rounds(rows: DataFrame, root: str) -> int:
    """Append lake rows of one or more polling rounds; returns the objects written.

    ``rows`` are lake rows (see :func:`to_lake_rows`) carrying ``batch_id``,
    ``round_tag`` and ``seq``. All rows of one round and partition are hashed
    to the same task, so each becomes exactly one object. A repeated task
    writes the same objects again, and readers never see half of one.
    """
    piece = Window.partitionBy("batch_id", *PARTITIONS)
    name = object_name(F.col("batch_id"), F.col("round_tag"), F.min("seq").over(piece))
    placed = rows.repartition(file_tasks(rows.sparkSession), "batch_id", *PARTITIONS).select(*FILE_COLUMNS, *PARTITIONS, name.alias("_name"))
    keyed_rows = placed.select(*FILE_COLUMNS, object_key(*(F.col(c) for c in PARTITIONS), F.col("_name")).alias("_key"))
    written = keyed_rows.sortWithinPartitions("_key").mapInArrow(_object_writer(root), "object_name string")
    return written.agg(F.count("object_name")).first()[0]


def read(spark: SparkSession, root: str) -> DataFrame:
    """The lake below ``root`` with ``dt`` and ``hour`` kept as text and the
    object key of each row. Filters on ``source``, ``dt`` and ``hour`` prune
    folders before any file is opened."""
    df = spark.read.schema(schemas.LAKE).option("basePath", f"{root}/weather").parquet(f"{root}/weather")
    key = F.regexp_extract(F.col("_metadata.file_path"), r"(weather/source=.*)$", 1)
    return df.select(*LAKE_COLUMNS, key.alias("object_name"))


def read_days(spark: SparkSession, root: str, day_from: str, day_to: str) -> DataFrame:
    """Lake rows whose ``dt`` lies in ``[day_from, day_to]``, reading only those folders."""
    return read(spark, root).where(F.col("dt").between(F.lit(day_from), F.lit(day_to)))


def current_view(lake: DataFrame) -> DataFrame:
    """One row per key: the newest write (``ingest_ts``, then ``object_name``)
    with ``copies``, the number of lake rows of the key."""
    values = [c for c in OBSERVATION if c not in KEY]
    agg = lake.groupBy(*KEY).agg(
        F.max_by(F.struct(*values), F.struct("ingest_ts", "object_name")).alias("_w"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select(*KEY, "_w.*", "copies").select(*OBSERVATION, "copies")


def partition_stats(lake: DataFrame) -> DataFrame:
    """Objects, rows, distinct keys and ingest range per lake partition."""
    return lake.groupBy(*PARTITIONS).agg(
        F.count_distinct("object_name").alias("objects"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("city", "obs_time_utc")).alias("distinct_keys"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
    )


def reconcile(lake_current: DataFrame, store_current: DataFrame) -> DataFrame:
    """Keys where the lake's newest write and the keyed table disagree.

    Both inputs hold one row per key with observation columns as UTC
    instants. ``status`` is ``store_only``, ``lake_only`` or ``differs``; for
    ``differs``, ``diff_columns`` names the differing columns, sorted.
    """
    compared = sorted(c for c in OBSERVATION if c not in KEY)
    lk = lake_current.select(*KEY, *[F.col(c).alias(f"l_{c}") for c in compared], F.lit(True).alias("_in_lake"))
    st = store_current.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in compared], F.lit(True).alias("_in_store"))
    j = st.join(
        lk.select(*[F.col(k).alias(f"_k_{k}") for k in KEY], *[c for c in lk.columns if c not in KEY]),
        [st[k].eqNullSafe(F.col(f"_k_{k}")) for k in KEY],
        "full_outer",
    )
    keys = [F.coalesce(F.col(k), F.col(f"_k_{k}")).alias(k) if k != "city" else
            F.when(F.col("_in_store").isNotNull(), F.col(k)).otherwise(F.col(f"_k_{k}")).alias(k) for k in KEY]
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"l_{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_in_lake").isNull(), F.lit("store_only"))
        .when(F.col("_in_store").isNull(), F.lit("lake_only"))
        .when(F.size(diffs) > 0, F.lit("differs"))
    )
    out = j.select(*keys, status.alias("status"), diffs.alias("_diffs"))
    return out.where(F.col("status").isNotNull()).select(
        *KEY,
        "status",
        F.when(F.col("status") == "differs", F.col("_diffs")).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
    )


def missing_from_lake(store: DataFrame, lake: DataFrame) -> DataFrame:
    """Store rows whose key has no lake row, in lake form; repeated store keys kept."""
    lake_keys = lake.select(F.col("source"), F.col("city"), T.from_naive_utc(F.col("obs_time_utc")).alias("obs_time_utc"))
    return to_lake_rows(join_on_key(store, lake_keys, "left_anti"))


def write_partitions(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write lake rows with one file per ``(source, dt, hour)`` partition.

    All rows of a partition are hashed to one task, so each partition gets
    one file; an hour of one provider is bounded by the polling cadence, so
    no task holds an unbounded group.
    """
    (
        rows.repartition(file_tasks(rows.sparkSession), *PARTITIONS)
        .select(*FILE_COLUMNS, *PARTITIONS)
        .write.mode(mode)
        .partitionBy(*PARTITIONS)
        .parquet(f"{path}/weather")
    )


def extended(path: str) -> VersionedTable:
    """The lake at ``path`` whose rows also have the response's own fields, replaced as a whole version."""
    return VersionedTable(path, schemas.EXTENDED_LAKE, schemas.LAKE_PARTITIONS)


def with_response_fields(rows: DataFrame) -> DataFrame:
    """Lake rows with the fields of :data:`stratus.schemas.RESPONSE_FIELDS` read anew from ``raw``.

    Every row stays, and its other columns too. A field is null where the
    response lacks it or has another JSON type there, as are all of them where
    ``raw`` is no JSON object. ``alerts`` has one entry for each element of the
    response's list, whatever that element is. Rows are first brought to the
    task that writes their partition, so that only ``raw`` is shuffled and not
    its fields besides.
    """
    placed = rows.select(*LAKE_COLUMNS).repartition(file_tasks(rows.sparkSession), *PARTITIONS)
    response = F.col("_response")
    alert = lambda x: F.struct(J.text_or_null(x, "$.level").alias("level"), J.text_or_null(x, "$.note").alias("note"))
    alerts = F.when(J.is_array(J.field_kind(response, "$.alerts")), F.try_variant_get(response, "$.alerts", "array<variant>"))
    return J.with_parsed(placed, "raw", "_response").select(
        *LAKE_COLUMNS,
        *(J.number_or_null(response, f"$.now.{name}").alias(name) for name in ("gust", "cloud_pct", "uv", "vis_km")),
        J.text_or_null(response, "$.meta.station").alias("station"),
        F.transform(alerts, alert).alias("alerts"),
    )
