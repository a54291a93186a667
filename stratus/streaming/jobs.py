"""Structured Streaming jobs over the landed tables.

Each job reads its landing folder as a file stream with a declared schema,
keeps its progress in a checkpoint folder, and writes through sinks that
tolerate a replayed micro-batch. ``start_*`` functions return the running
query with a processing-time trigger; the ``(spark, root)`` functions run
the same query once over everything landed (``availableNow``) and return
what a reader sees in the sink afterwards.

Rows landed twice share ``seq``. Streams that must count them once look their
numbers up in a table by landing day (:class:`sinks.Landings`). There is no
watermark: a landing may arrive in any order and weeks late, and a watermark
would drop it without a trace. No state grows with a stream's age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from stratus import schemas
from stratus.functions import files
from stratus.functions import time as T
from stratus.operators import keyed, lake, normalize, responses, topics
from stratus.session import run_folder, use_utc
from stratus.sources.tables import table_path
from stratus.streaming import sinks

DEFAULT_TRIGGER_SECONDS = 300


def stream_source(path: str) -> str:
    """A path the file stream source accepts: a landing folder as it is, a
    single landed file as a glob that matches only that file."""
    if not path.rstrip("/").endswith(".parquet"):
        return path
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/[{name[0]}]{name[1:]}"


def landed_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A landing folder (or file) of ``table`` read as a stream."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source(path))


def _trigger(writer, trigger_seconds: int | None):
    if trigger_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


# Observation ingest: rejects, keyed table, lake, report --------------------------

class Ingest:
    """Applies micro-batches of landed client records to the keyed table.

    Folders below ``out``: ``table`` (the keyed table, partitioned by UTC
    day of observation), ``lake``, ``rejects``, ``reports``, ``landings`` (the
    numbers applied) and ``_commits``. Per micro-batch the steps are: set rejects aside, compute
    the round reports against the table as it stands, merge only the
    touched days through a staging folder, append the lake, and finally
    record the commit. A replayed micro-batch reuses any report it already
    wrote, and the merge and the lake objects are idempotent, so a restart
    neither loses nor repeats writes.
    """

    #: Columns that the table has besides the store's.
    extra: list[StructField] = []

    def __init__(self, out: str, zone: str = T.DEFAULT_ZONE):
        self.out = out.rstrip("/")
        self.zone = zone
        self.landings = sinks.Landings(f"{self.out}/landings")

    def initialise(self, store: DataFrame) -> None:
        spark = store.sparkSession
        if files.exists(spark, f"{self.out}/table/_SUCCESS"):
            return
        empty = {f.name: F.lit(None).cast(f.dataType) for f in self.extra}
        store.withColumns({**empty, "dt": T.partition_day(F.col("obs_time_utc"))}).hint("rebalance", "dt").write.mode(
            "overwrite"
        ).partitionBy("dt").parquet(f"{self.out}/table")

    def table(self, spark: SparkSession) -> DataFrame:
        schema = StructType(schemas.OBSERVATION_STORE.fields + self.extra + [StructField("dt", StringType(), True)])
        return spark.read.schema(schema).option("basePath", f"{self.out}/table").parquet(f"{self.out}/table")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        use_utc(spark)
        if files.exists(spark, f"{self.out}/_commits/{epoch}"):
            return
        classified = normalize.classify(self.landings.fresh(batch, epoch), self.zone).persist()
        try:
            staged = self._apply(spark, classified, epoch)
            self.landings.record(classified, epoch)
            self._commit(spark, epoch)
        finally:
            classified.unpersist()
        if staged:
            files.remove(spark, staged)

    def _apply(self, spark: SparkSession, classified: DataFrame, epoch: int) -> str | None:
        """Write all results of a micro-batch; return the staging folder, if this run made it."""
        normalize.rejects(classified).write.mode("overwrite").parquet(f"{self.out}/rejects/epoch={epoch}")
        valid = normalize.observations(classified, "batch_id")
        days = self._days(valid)
        report_path = f"{self.out}/reports/epoch={epoch}"
        if not files.exists(spark, f"{report_path}/_SUCCESS"):
            current = self.table(spark).where(F.col("dt").isin(days)) if days else None
            self._report(classified, valid, current).write.mode("overwrite").parquet(report_path)
        if not days:
            return None
        staged = self._merge_days(spark, days, epoch, lambda current: keyed.merge(current, valid))
        tags = classified.groupBy("batch_id").agg(F.date_format(F.max("fetched_at"), "yyyyMMdd'T'HHmmss").alias("round_tag"))
        rows = lake.to_lake_rows(valid, "batch_id", "seq").join(tags, "batch_id")
        lake.write_rounds(rows, f"{self.out}/lake")
        return staged

    @staticmethod
    def _days(valid: DataFrame) -> list[str]:
        return [r[0] for r in valid.select(T.partition_day(F.col("obs_time_utc"))).distinct().collect()]

    def _merge_days(self, spark: SparkSession, days: list[str], epoch: int, merge: Callable[[DataFrame], DataFrame]) -> str | None:
        """Replace the table's rows of the given days by their merge, through a staging folder.

        A replay finds the staged rows and writes them again. Returns the folder
        if this run made it; what an interrupted run has staged is left to its owner.
        """
        staged = f"{self.out}/_staging/epoch={epoch}"
        made = not files.exists(spark, f"{staged}/_SUCCESS")
        if made:
            merged = merge(self.table(spark).where(F.col("dt").isin(days)).drop("dt"))
            merged.withColumn("dt", T.partition_day(F.col("obs_time_utc"))).write.mode("overwrite").parquet(staged)
        (
            spark.read.parquet(staged)
            .hint("rebalance", "dt")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt")
            .parquet(f"{self.out}/table")
        )
        return staged if made else None

    def _commit(self, spark: SparkSession, epoch: int) -> None:
        spark.createDataFrame([(epoch,)], "epoch bigint").coalesce(1).write.mode("overwrite").json(
            f"{self.out}/_commits/{epoch}"
        )

    @staticmethod
    def _report(classified: DataFrame, valid: DataFrame, current: DataFrame | None) -> DataFrame:
        rounds = classified.groupBy("batch_id").agg(F.min("fetched_at").alias("started_at"))
        if current is None:
            zero = F.lit(0).cast("bigint")
            return rounds.select("batch_id", "started_at", *[zero.alias(c) for c in ("upserted", "modified", "ops", "parquet_files")])
        applied = keyed.with_predecessor(current.drop("dt"), valid)
        modified = F.size(keyed.changed_columns("old_", keyed.VALUES)) > 0
        counts = applied.groupBy("batch_id").agg(
            F.count_if(~F.col("has_predecessor")).alias("upserted"),
            F.count_if(F.col("has_predecessor") & modified).alias("modified"),
            F.count(F.lit(1)).alias("ops"),
            F.count_distinct(
                F.col("source"), T.partition_day(F.col("obs_time_utc")), T.partition_hour(F.col("obs_time_utc"))
            ).alias("parquet_files"),
        )
        zero = F.lit(0).cast("bigint")
        return rounds.join(counts, "batch_id", "left").select(
            "batch_id", "started_at",
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("upserted", "modified", "ops", "parquet_files")],
        )


def start_ingest(
    spark: SparkSession,
    landing: str,
    store: DataFrame,
    out: str,
    trigger_seconds: int | None = DEFAULT_TRIGGER_SECONDS,
    max_files: int | None = 1,
) -> StreamingQuery:
    """Start the ingest stream: landed client records into the keyed table,
    the lake, the reject table and per-round reports, every
    ``trigger_seconds`` (None runs once over everything landed)."""
    sink = Ingest(out)
    sink.initialise(store)
    writer = (
        landed_stream(spark, landing, "client_records", max_files)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return _trigger(writer, trigger_seconds).start()


def observation_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest stream over all landed records; return the final keyed table.

    What has landed is one micro-batch: the cost of one is mostly the same
    whatever its size, and a round that is spread over files stays whole.
    """
    out = run_folder(spark, "ingest")
    store = spark.read.schema(schemas.OBSERVATION_STORE).parquet(table_path(root, "observation_store"))
    start_ingest(spark, table_path(root, "client_records"), store, out, None, max_files=None).awaitTermination()
    return Ingest(out).table(spark).drop("dt")


class TopicIngest(Ingest):
    """Applies messages of the whole-payload topic to a keyed table like that of :class:`Ingest`.

    A key keeps its last message by broker time, partition and offset, whatever
    micro-batch brings it, so replays and late files change nothing. Messages
    that are no observation are set aside in ``rejects`` with their position and
    raw bytes.
    """

    ORDER = ["timestamp", "partition", "offset"]
    extra = [schemas.EVENT_MESSAGES[name] for name in ("timestamp", "partition", "offset")]

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        use_utc(spark)
        if files.exists(spark, f"{self.out}/_commits/{epoch}"):
            return
        read = topics.payload_observations(batch).persist()
        try:
            invalid = read.where("obs_time_utc is null").select(*self.ORDER, "value")
            invalid.write.mode("overwrite").parquet(f"{self.out}/rejects/epoch={epoch}")
            valid = read.where("obs_time_utc is not null")
            days = self._days(valid)
            staged = self._merge_days(spark, days, epoch, lambda current: keyed.merge_in_order(current, valid, self.ORDER)) if days else None
            self._commit(spark, epoch)
        finally:
            read.unpersist()
        if staged:
            files.remove(spark, staged)


def start_topic_ingest(
    spark: SparkSession,
    landing: str,
    store: DataFrame,
    out: str,
    trigger_seconds: int | None = 60,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream the whole-payload topic into the keyed table below ``out``, which starts from ``store``."""
    sink = TopicIngest(out)
    sink.initialise(store)
    messages = landed_stream(spark, landing, "event_messages", max_files)
    return _trigger(messages.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"), trigger_seconds).start()


def raw_topic_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the topic's ingest over all messages; return the final keyed table."""
    out = run_folder(spark, "topic-ingest")
    store = spark.read.schema(schemas.OBSERVATION_STORE).parquet(table_path(root, "observation_store"))
    start_topic_ingest(spark, table_path(root, "event_messages"), store, out, None).awaitTermination()
    return TopicIngest(out).table(spark).select(*schemas.STORE_COLUMNS)


# Compact events to topic weather_data ---------------------------------------

def start_publish(
    spark: SparkSession, landing: str, out: str, trigger_seconds: int | None = 10, kafka_servers: str | None = None
) -> StreamingQuery:
    """Publish one compact event per usable landed response.

    With ``kafka_servers`` the events go to the broker, keyless; otherwise
    they go to ``out/messages`` with their ``seq`` and columns, where a replayed
    micro-batch replaces its own. The broker gets each event at least once.
    """
    landings = sinks.Landings(f"{out}/landings")

    def publish(batch: DataFrame, epoch: int) -> None:
        fresh = landings.fresh(batch, epoch).persist()
        try:
            events = responses.compact_events(responses.classify(fresh))
            framed = events.withColumn("value", F.decode(responses.event_value(events), "UTF-8"))
            if kafka_servers:
                sinks.write_messages(framed, out, kafka_servers)
            else:
                framed.write.mode("overwrite").parquet(f"{out}/messages/epoch={epoch}")
            landings.record(fresh, epoch)
        finally:
            fresh.unpersist()

    writer = landed_stream(spark, landing, "owm_responses").writeStream.foreachBatch(publish)
    return _trigger(writer.option("checkpointLocation", f"{out}/_checkpoint"), trigger_seconds).start()


def event_publish_stream(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "publish")
    start_publish(spark, table_path(root, "owm_responses"), out, None).awaitTermination()
    return spark.read.parquet(f"{out}/messages").select(
        "seq", "topic", "city", "temperature", "humidity", "weather", "timestamp"
    )


# Snapshots kept current -------------------------------------------------------

class SnapshotSink:
    """Overwrites the objects of slugs in a micro-batch, only with newer payloads."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        chosen = responses.snapshots(batch)
        # only a missing folder means that there is no object yet; any other error stops the stream
        current = sinks.read_snapshots(spark, self.out) if files.exists(spark, f"{self.out}/manifest") else None
        fresh = sinks.newer_snapshots(chosen, current).persist()
        try:
            if not fresh.isEmpty():
                sinks.write_snapshots(fresh, self.out)
        finally:
            fresh.unpersist()


def start_snapshots(spark: SparkSession, landing: str, out: str, trigger_seconds: int | None = 60) -> StreamingQuery:
    writer = (
        landed_stream(spark, landing, "owm_responses")
        .writeStream.foreachBatch(SnapshotSink(out))
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    return _trigger(writer, trigger_seconds).start()


def snapshot_stream_continuous(spark: SparkSession, root: str) -> DataFrame:
    out = run_folder(spark, "snapshot-stream")
    start_snapshots(spark, table_path(root, "owm_responses"), out, None).awaitTermination()
    return sinks.read_snapshots(spark, out).drop("seq")


# Views over the compact-event topic -------------------------------------------

def _event_stream(spark: SparkSession, landing: str) -> DataFrame:
    use_utc(spark)
    messages = spark.readStream.schema(schemas.EVENT_MESSAGES).parquet(stream_source(landing))
    return topics.decode_events(messages)


def _keyed_result(out: str, key: list[str]):
    result = sinks.KeyedResult(out, key)

    def apply(batch: DataFrame, epoch: int) -> None:
        result.upsert(batch, epoch)

    return result, apply


def start_decode(
    spark: SparkSession, landing: str, out: str, trigger_seconds: int | None = 60, zone: str = T.DEFAULT_ZONE
) -> StreamingQuery:
    """Decode the compact-event topic from its first message on.

    Decoded events go to ``out/events``; messages that do not decode are set
    aside in ``out/undecodable`` with their position and raw bytes. A replayed
    micro-batch replaces its own folders.
    """
    use_utc(spark)

    def apply(batch: DataFrame, epoch: int) -> None:
        topics.decode_events(batch, zone).drop("value").write.mode("overwrite").parquet(f"{out}/events/epoch={epoch}")
        topics.undecodable(batch).write.mode("overwrite").parquet(f"{out}/undecodable/epoch={epoch}")

    messages = spark.readStream.schema(schemas.EVENT_MESSAGES).parquet(stream_source(landing))
    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint")
    return _trigger(writer, trigger_seconds).start()


def event_topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Run the decoding stream over all messages; return the decoded events."""
    out = run_folder(spark, "decoded-events")
    start_decode(spark, table_path(root, "event_messages"), out, None).awaitTermination()
    return spark.read.parquet(f"{out}/events").drop("epoch")


def _hourly(events: DataFrame) -> DataFrame:
    agg = events.groupBy("city", F.window("kafka_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )
    return agg.select(
        "city", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "events", "avg_temperature", "min_temperature", "max_temperature", "avg_humidity",
    )


def start_hourly_windows(
    spark: SparkSession, landing: str, out: str, trigger_seconds: int | None = 60, watermark: str = "2 hours"
) -> StreamingQuery:
    """Append each city's hourly weather to ``out/windows`` once, when the watermark on broker time passes the hour."""
    events = _event_stream(spark, landing).withWatermark("kafka_ts", watermark)
    writer = _hourly(events).writeStream.outputMode("append").format("parquet").option("path", f"{out}/windows")
    return _trigger(writer.option("checkpointLocation", f"{out}/_checkpoint"), trigger_seconds).start()


def hourly_windows(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """The windows that are closed, and those still open from the messages landed since.

    All windows up to the end of the last closed one are closed, so only
    later messages are read.
    """
    messages = spark.read.schema(schemas.EVENT_MESSAGES).parquet(landing)
    closed = spark.read.schema(_hourly(topics.decode_events(messages)).schema).parquet(f"{out}/windows")
    until = closed.agg(F.unix_micros(F.max("window_end"))).first()[0]
    if until is not None:
        messages = messages.where(F.col("timestamp") >= F.timestamp_micros(F.lit(until)))
    return closed.unionByName(_hourly(topics.decode_events(messages)))


def event_stream_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly windows over all messages; return closed and open windows."""
    out, landing = run_folder(spark, "event-windows"), table_path(root, "event_messages")
    start_hourly_windows(spark, landing, out, None).awaitTermination()
    return hourly_windows(spark, landing, out)


def event_stream_latest_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The latest compact event per city, kept as streaming state."""
    out = run_folder(spark, "event-latest")
    events = _event_stream(spark, table_path(root, "event_messages"))
    latest = F.struct("partition", "offset", "kafka_ts", "temperature", "humidity", "weather", "sent_at")
    agg = events.groupBy("city").agg(
        F.max_by(latest, F.struct("kafka_ts", "partition", "offset")).alias("_l"),
        F.count(F.lit(1)).alias("events"),
    )
    rows = agg.select("city", "_l.*", "events")
    result, apply = _keyed_result(f"{out}/latest", ["city"])
    q = (
        rows.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return result.read(spark)


def start_current_conditions(
    spark: SparkSession, landing: str, out: str, trigger_seconds: int | None = 60, max_files: int | None = None
) -> StreamingQuery:
    """Keep the newest valid reading per provider and city in the result table ``out/conditions``.

    A late reading never replaces a newer observation time: a pair's row is the
    one with the greatest ``(obs_time_utc, batch_id, seq)``, of the table and the
    micro-batch together.
    """
    use_utc(spark)
    pair = ["source", "city"]
    result, landings = sinks.KeyedResult(f"{out}/conditions", pair), sinks.Landings(f"{out}/landings")
    columns = ["seq", "batch_id", "obs_time_utc", "temp_c", "humidity", "pressure_hpa", "wind_speed_ms", "condition", "ingest_ts"]

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        fresh = landings.fresh(batch, epoch).persist()
        try:
            rows = normalize.observations(normalize.classify(fresh), "batch_id").select(*pair, *columns, F.lit(1).cast("bigint").alias("readings"))
            base = result.newest(spark, below=epoch)
            if base is not None:
                rows = rows.unionByName(spark.read.parquet(base))
            newest = F.max_by(F.struct(*columns), F.struct("obs_time_utc", "batch_id", "seq")).alias("_n")
            result.upsert(rows.groupBy(*pair).agg(newest, F.sum("readings").alias("readings")).select(*pair, "_n.*", "readings"), epoch)
            landings.record(fresh, epoch)
        finally:
            fresh.unpersist()

    writer = landed_stream(spark, landing, "client_records", max_files).writeStream.foreachBatch(apply)
    return _trigger(writer.option("checkpointLocation", f"{out}/_checkpoint"), trigger_seconds).start()


def current_conditions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over all landed records; return the newest valid reading per provider and city."""
    out = run_folder(spark, "current-conditions")
    start_current_conditions(spark, table_path(root, "client_records"), out, None).awaitTermination()
    columns = ["seq", "source", "city", "obs_time_utc", "temp_c", "humidity", "pressure_hpa", "wind_speed_ms", "condition", "ingest_ts", "readings"]
    return sinks.KeyedResult(f"{out}/conditions", ["source", "city"]).read(spark).select(*columns)


def topic_message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Stream both topics and set every message aside that does not decode, with the reason and its bytes."""
    out = run_folder(spark, "topic-rejects")
    use_utc(spark)

    def apply(batch: DataFrame, epoch: int) -> None:
        topics.rejects(batch).write.mode("overwrite").parquet(f"{out}/rejects/epoch={epoch}")

    messages = landed_stream(spark, table_path(root, "event_messages"), "event_messages")
    writer = messages.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint")
    _trigger(writer, None).start().awaitTermination()
    return spark.read.parquet(f"{out}/rejects").drop("epoch")
