"""Batch jobs: each takes a session and the folder holding the landed tables
and returns the job's result as a DataFrame.

Jobs that deliver data (the lake, the keyed table, snapshots, topic
messages, exports) write it below a fresh run folder inside the session's
checkpoint folder and return what a reader sees there afterwards.
Streaming jobs live in :mod:`stratus.streaming`.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import time as T
from stratus.operators import keyed, lake, normalize, responses, topics
from stratus.operators.versions import Outdated, VersionedTable
from stratus.plans import forecast, monitoring, weather
from stratus.session import run_folder, use_utc
from stratus.sources import requests
from stratus.sources.tables import once_per_seq, read

DEFAULT_EXPORT_FROM = "2025-03-03"
DEFAULT_EXPORT_TO = "2025-03-09"
DEFAULT_SLICE_FROM = "2025-03-03"
DEFAULT_SLICE_TO = "2025-03-04"
DEFAULT_CUT = dt.datetime(2025, 3, 23)
DEFAULT_AS_OF = "2025-03-24 00:00:00"


# Landed client records ------------------------------------------------------

def classified_records(spark: SparkSession, root: str, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    """Client records counted once per landing, each with its reject reason or observation."""
    return normalize.classify(once_per_seq(read(spark, root, "client_records")), zone)


def valid_observations(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Valid observations (with ``seq`` and ``extra`` columns), one per landing.

    Records are classified before copies are removed: classification is a
    narrow step, and removing copies afterwards shuffles only the projected
    observation, not the whole record text. Copies classify identically, so
    the result is the same.
    """
    classified = normalize.classify(read(spark, root, "client_records"))
    return once_per_seq(normalize.observations(classified, *extra))


def readings(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Valid observations without the provider's whole response, which no report over them needs.

    It is by far the largest column, and is left out before copies are removed.
    """
    classified = normalize.classify(read(spark, root, "client_records"))
    return once_per_seq(normalize.observations(classified, *extra).drop("raw"))


def landing_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One small row per landing: who, when, and why it was rejected (null if valid)."""
    classified = normalize.classify(read(spark, root, "client_records"))
    return once_per_seq(
        classified.select(
            "seq", "batch_id", "source", "request_city", "fetched_at", "reason",
            F.col("record").isNull().alias("fetch_error"),
        )
    )


def normalise_observations(spark: SparkSession, root: str) -> DataFrame:
    """Landed records of both providers as UTC, metric observations; valid records only."""
    return valid_observations(spark, root)


def record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed client record that cannot become an observation, with one reason.

    The reject table is written next to the accepted rows, and read back.
    """
    return normalise_with_rejects(spark, root)[1]


def normalise_with_rejects(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted observations and the reject table side by side; return both read back.

    The classified landings are checkpointed once, so both outputs come
    from one parse of the records.
    """
    out = run_folder(spark, "normalise")
    classified = classified_records(spark, root).checkpoint()
    normalize.observations(classified).write.parquet(f"{out}/observations")
    normalize.rejects(classified).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/observations"), spark.read.parquet(f"{out}/rejects")


def record_reject_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Observations from records that were rejected only for how their time is written.

    They are written next to the table of the records that stay rejected, and read back.
    """
    out = run_folder(spark, "recovery")
    classified = normalize.classify(read(spark, root, "client_records")).where(F.col("reason").isNotNull())
    read_again = normalize.recover_times(once_per_seq(classified)).checkpoint()
    normalize.observations(read_again).write.parquet(f"{out}/observations")
    normalize.rejects(read_again).write.parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/observations")


def unique_key_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One current row per observation key: the highest ``(batch_id, seq)`` wins."""
    obs = valid_observations(spark, root, "batch_id")
    top = keyed.winners(obs)
    return top.select("seq", "polls", *schemas.OBSERVATION_COLUMNS)


def sentinel_value_report(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.sentinel_values(readings(spark, root, "request_city"))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.name_variants(readings(spark, root, "request_city"))


def ingest_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.latency_stats(readings(spark, root))


def ingest_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.latency_quantiles(readings(spark, root))


def distinct_keys_per_day_approx(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.distinct_keys_approx(readings(spark, root))


def reading_revision_report(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.reading_revisions(readings(spark, root))


def poll_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.poll_success(landing_outcomes(spark, root))


def record_key_drift(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.key_drift(once_per_seq(read(spark, root, "client_records").select("seq", "source", "record")))


def raw_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.raw_inventory(valid_observations(spark, root))


def feed_gap_windows(spark: SparkSession, root: str, threshold: int = 1800) -> DataFrame:
    return monitoring.feed_gaps(readings(spark, root, "request_city"), threshold)


def duplicate_landing_report(spark: SparkSession, root: str) -> DataFrame:
    cols = ["seq", "fetched_at"]
    return monitoring.landing_duplicates(read(spark, root, "client_records").select(*cols), "client_records").unionByName(
        monitoring.landing_duplicates(read(spark, root, "owm_responses").select(*cols), "owm_responses")
    )


def lake_partition_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per round, the lake partitions its valid observations go to and their rows."""
    rows = lake.to_lake_rows(valid_observations(spark, root, "batch_id"), "batch_id")
    return rows.groupBy("batch_id", "source", "dt", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.lit(1).cast("bigint").alias("files")
    )


def uploaded_key_preview(spark: SparkSession, root: str, shown: int = 5) -> DataFrame:
    """Per round, the first ``shown`` lake folders written, ``; ``-joined, `` ...`` when more.

    Only the first ``shown`` folders of a round are gathered into a list; the
    total comes from a count, so no round's folders are collected whole.
    """
    from pyspark.sql import Window

    from stratus.functions import text as X

    manifest = lake_partition_manifest(spark, root)
    w = Window.partitionBy("batch_id").orderBy("source", "dt", "hour")
    ranked = manifest.select(
        "batch_id", "source", "dt", "hour",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("batch_id")).alias("partitions"),
        X.lake_folder(F.col("source"), F.col("dt"), F.col("hour")).alias("_folder"),
    )
    head = ranked.where(F.col("_rn") <= shown).groupBy("batch_id", "partitions").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_rn", "_folder"))), lambda s: s["_folder"]), "; ").alias("_head")
    )
    more = F.when(F.col("partitions") > shown, F.lit(" ...")).otherwise(F.lit(""))
    return head.select("batch_id", "partitions", F.concat(F.col("_head"), more).alias("preview"))


# Poller configurations ------------------------------------------------------

def poll_request_table(spark: SparkSession, root: str) -> DataFrame:
    return requests.request_table(read(spark, root, "city_lists"))


def poller_config_validation(spark: SparkSession, root: str) -> DataFrame:
    return requests.validate(read(spark, root, "city_lists"), requests.zone_names(spark))


def request_coverage(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.coverage(poll_request_table(spark, root), landing_outcomes(spark, root))


# The keyed observation table ------------------------------------------------

def _store(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "observation_store")


def hourly_city_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.hourly(_store(spark, root))


def daily_city_weather(spark: SparkSession, root: str, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    return weather.daily(_store(spark, root), zone)


def rolling_temperature_3h(spark: SparkSession, root: str) -> DataFrame:
    return weather.rolling_temperature(_store(spark, root))


def provider_pair_comparison(spark: SparkSession, root: str) -> DataFrame:
    return weather.provider_pairs(_store(spark, root))


def provider_failover_view(spark: SparkSession, root: str, preferred: str = schemas.WEATHERAPI) -> DataFrame:
    return weather.failover(_store(spark, root), preferred)


def condition_top_k_per_city(spark: SparkSession, root: str) -> DataFrame:
    return weather.top_conditions(_store(spark, root))


def hottest_cities_per_day(spark: SparkSession, root: str) -> DataFrame:
    return weather.hottest(_store(spark, root))


def temperature_trend_per_city(spark: SparkSession, root: str) -> DataFrame:
    return weather.trend(_store(spark, root))


def missing_slot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return weather.slot_gaps(_store(spark, root))


def temperature_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return weather.temperature_quantiles(_store(spark, root))


def store_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return keyed.store_duplicate_keys(_store(spark, root))


def _keyed_table(spark: SparkSession, table: str | None) -> VersionedTable:
    """The keyed table at path ``table``, or a table of this run."""
    return VersionedTable(table or f"{run_folder(spark, 'keyed-table')}/table")


def keyed_table_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge every valid landed observation into the keyed table at path ``table``.

    A table not there yet starts from the landed store. Readers see the old
    version until the merged one is complete, and if another writer replaces
    the table meanwhile, the merge is repeated on what that one wrote. Without a
    path, the result goes to a table of this run.
    """
    landed = valid_observations(spark, root, "batch_id")
    return _keyed_table(spark, table).update(spark, lambda rows: keyed.merge(_store(spark, root) if rows is None else rows, landed))


def concurrent_poller_merge(spark: SparkSession, root: str, pollers: int = 4, table: str | None = None) -> DataFrame:
    """Several pollers merge their landed observations into one keyed table at the same time.

    Each polling round belongs to one poller. Every poller is a writer of its
    own and repeats its merge when another one was faster, so no reading is
    lost. A key keeps the last observation in the order of landing, whoever
    finishes last; ``written_by`` lists the pollers that had one for it.
    """
    path = table or f"{run_folder(spark, 'shared-table')}/table"
    landed = run_folder(spark, "poller-landings")
    mine = F.pmod("batch_id", F.lit(pollers)).cast("int")
    valid_observations(spark, root, "batch_id").withColumn("writer", mine).write.partitionBy("writer").parquet(landed)
    landings = spark.read.parquet(landed)
    unwritten = {"batch_id": F.lit(None).cast("bigint"), "seq": F.lit(None).cast("bigint"), "written_by": F.array().cast("array<int>")}
    if VersionedTable(path).newest(spark) is None:
        try:
            VersionedTable(path).replace(_store(spark, root).withColumns(unwritten), None)
        except Outdated:
            pass  # someone else has started the table

    def poll(number: int) -> None:
        own = landings.where(F.col("writer") == number)
        VersionedTable(path).update(spark, lambda rows: keyed.merge_in_order(rows, own, keyed.APPLY_ORDER))

    with ThreadPoolExecutor(pollers) as pool:
        list(pool.map(poll, range(pollers)))
    return VersionedTable(path).read(spark).select(*schemas.STORE_COLUMNS, "written_by")


def keyed_table_retention(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """Merge landed observations day by day into new versions of the keyed table, keeping the newest ``keep``.

    Returns one row per version ever made: the day merged, the keys it wrote
    and those of them that were new, and the rows of the versions retained, as
    read back at the end.
    """
    table = _keyed_table(spark, None)
    landed = run_folder(spark, "landed-days")
    valid_observations(spark, root, "batch_id").withColumn("day", F.to_date("ingest_ts")).write.partitionBy("day").parquet(landed)
    landings = spark.read.parquet(landed)
    days = [r["day"] for r in landings.select("day").distinct().orderBy("day").collect()]
    table.update(spark, lambda _: _store(spark, root))
    made, retired = [(0, None, 0, 0)], set()
    for number, day in enumerate(days, 1):
        own, before = landings.where(F.col("day") == day), table.read(spark)
        keys = own.select(*keyed.KEY).distinct()
        new = keyed.join_on_key(keys, keyed.split(before, keys)[0], "left_anti").count()
        table.update(spark, lambda rows: keyed.merge_few(rows, own))
        made.append((number, day, keys.count(), new))
        retired |= set(table.retire(spark, keep))
    rows = {v: spark.read.parquet(f"{table.path}/v={v}").count() for v, *_ in made if v not in retired}
    schema = "version int, merged_day date, touched bigint, inserted bigint, retained boolean, rows bigint"
    return spark.createDataFrame([(*m, m[0] in rows, rows.get(m[0])) for m in made], schema)


def store_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The keyed table as it stood at landing time ``as_of`` (UTC)."""
    landed = valid_observations(spark, root, "batch_id").where(F.col("ingest_ts") < F.to_timestamp(F.lit(as_of)))
    return keyed.merge(_store(spark, root), landed)


def temperature_forecast_24h(spark: SparkSession, root: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """The hourly temperatures of the day from ``cut`` on (UTC), forecast from what was stored before.

    The mean absolute errors against what was then observed are written next to
    the forecast, in ``errors``.
    """
    out = run_folder(spark, "forecast")
    forecast.day_ahead(_store(spark, root), cut).write.parquet(f"{out}/hours")
    hours = spark.read.parquet(f"{out}/hours")
    forecast.errors(hours).write.parquet(f"{out}/errors")
    return hours


def unified_city_history(spark: SparkSession, root: str) -> DataFrame:
    """The merged keyed table as one history per provider and requested city, whatever the provider calls the city."""
    return weather.unified_history(keyed_table_merge(spark, root), readings(spark, root, "request_city"))


def _applied(spark: SparkSession, root: str) -> DataFrame:
    return keyed.with_predecessor(_store(spark, root), valid_observations(spark, root, "batch_id"))


def observation_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Applied readings that inserted a key or changed a stored value other than ``ingest_ts``."""
    tracked = [c for c in keyed.VALUES if c != "ingest_ts"]
    applied = _applied(spark, root).withColumn("changed", keyed.changed_columns("old_", tracked))
    change = F.when(~F.col("has_predecessor"), F.lit("insert")).when(F.size("changed") > 0, F.lit("update"))
    return applied.select(
        "seq", "batch_id", "source", "city", "obs_time_utc", change.alias("change"),
        F.when(F.col("has_predecessor"), F.col("changed")).otherwise(F.array().cast("array<string>")).alias("changed"),
        F.col("old_temp_c"), F.col("temp_c").alias("new_temp_c"),
    ).where(F.col("change").isNotNull())


def cycle_report(spark: SparkSession, root: str) -> DataFrame:
    """Per polling round: inserted, modified and attempted upserts and lake files."""
    # Round start times come from a two-column scan: copies of a landing do
    # not change a minimum, so no record needs to be parsed for them.
    landed = read(spark, root, "client_records").select("batch_id", "fetched_at")
    rounds = landed.groupBy("batch_id").agg(F.min("fetched_at").alias("started_at"))
    applied = keyed.with_predecessor(_store(spark, root), valid_observations(spark, root, "batch_id"))
    modified = F.size(keyed.changed_columns("old_", keyed.VALUES)) > 0
    counts = applied.groupBy("batch_id").agg(
        F.count_if(~F.col("has_predecessor")).alias("upserted"),
        F.count_if(F.col("has_predecessor") & modified).alias("modified"),
        F.count(F.lit(1)).alias("ops"),
        F.count_distinct(
            F.col("source"), T.partition_day(F.col("obs_time_utc")), T.partition_hour(F.col("obs_time_utc"))
        ).alias("parquet_files"),
    )
    j = rounds.join(counts, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "batch_id", "started_at",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("upserted", "modified", "ops", "parquet_files")],
    )


def late_reading_upsert(spark: SparkSession, root: str, late_after_seconds: int = 3600) -> DataFrame:
    """Readings landed more than an hour after their observation time, with
    their lake partition and whether they created their key."""
    applied = _applied(spark, root)
    lag = T.whole_seconds_between(F.col("obs_time_utc"), F.col("ingest_ts"))
    late = T.seconds_between(F.col("obs_time_utc"), F.col("ingest_ts")) > F.lit(float(late_after_seconds))
    return applied.where(late).select(
        "seq", "source", "city", "obs_time_utc", F.col("ingest_ts").alias("fetched_at"),
        lag.alias("lag_seconds"),
        T.partition_day(F.col("obs_time_utc")).alias("dt"),
        T.partition_hour(F.col("obs_time_utc")).alias("hour"),
        (~F.col("has_predecessor")).alias("was_new"),
    )


# The lake -------------------------------------------------------------------

def round_tags(landed: DataFrame) -> DataFrame:
    """``batch_id, round_tag``: each round's UTC tag from its latest landing time.

    Only ``batch_id`` and ``fetched_at`` are read, and copies of a landing
    do not change a maximum, so this is a two-column scan and a small
    aggregate that adaptive execution broadcasts into the join.
    """
    from stratus.functions import text as X

    return landed.groupBy("batch_id").agg(X.round_tag(F.max("fetched_at")).alias("round_tag"))


def lake_append(spark: SparkSession, root: str) -> DataFrame:
    """Append every valid observation to a lake, one object per round and partition."""
    out = run_folder(spark, "lake")
    rows = lake.to_lake_rows(valid_observations(spark, root, "batch_id"), "batch_id", "seq")
    tags = round_tags(read(spark, root, "client_records").select("batch_id", "fetched_at"))
    lake.write_rounds(rows.join(tags, "batch_id"), out)
    return lake.read(spark, out).drop("object_name")


def _lake_rows(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "lake_rows")


def lake_current_view(spark: SparkSession, root: str) -> DataFrame:
    return lake.current_view(_lake_rows(spark, root))


def lake_store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    current = lake.current_view(_lake_rows(spark, root))
    lake_current = lake.from_lake_rows(current)
    return lake.reconcile(lake_current, keyed.store_current(_store(spark, root)))


def lake_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the lake with one file per partition into a new folder.

    The new folder is complete before it is returned, so a reader switching
    to it never sees a half-rewritten partition; the old objects are left
    for the caller to retire afterwards.
    """
    out = run_folder(spark, "lake-compacted")
    lake.write_partitions(_lake_rows(spark, root), out, mode="overwrite")
    return lake.read(spark, out).drop("object_name")


def lake_slice_read(spark: SparkSession, root: str, day_from: str = DEFAULT_SLICE_FROM, day_to: str = DEFAULT_SLICE_TO) -> DataFrame:
    """Lake rows of ``[day_from, day_to]``; the day filter is pushed to the scan."""
    rows = _lake_rows(spark, root).where(F.col("dt").between(F.lit(day_from), F.lit(day_to)))
    return rows.drop("object_name")


def lake_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    return lake.partition_stats(_lake_rows(spark, root))


def store_rebuild_from_lake(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Rebuild the keyed table at path ``table`` from the lake's newest writes, keeping reviewers' notes.

    The rebuilt version takes the old one's place once it is complete.
    """
    current = lake.from_lake_rows(lake.current_view(_lake_rows(spark, root)))

    def rebuilt(rows: DataFrame | None) -> DataFrame:
        notes = keyed.store_current(_store(spark, root) if rows is None else rows).select(*keyed.KEY, "qc_note")
        return keyed.join_on_key(current, notes, "left").select(*schemas.STORE_COLUMNS)

    return _keyed_table(spark, table).update(spark, rebuilt)


def store_lake_backfill(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Append to the lake below ``lake_root`` the stored rows whose key it lacks; return the appended rows.

    Without a path, the landed copy of the lake says what is missing, and the
    rows go to a lake of this run. The rows are settled in a table of their own
    before the lake changes; a repeated run finds nothing more to append.
    """
    out = run_folder(spark, "lake-backfill")
    there = lake.read(spark, lake_root) if lake_root else _lake_rows(spark, root)
    lake.missing_from_lake(_store(spark, root), there).select(*lake.LAKE_COLUMNS).write.parquet(f"{out}/missing")
    rows = spark.read.schema(schemas.LAKE).parquet(f"{out}/missing")
    lake.write_partitions(rows, lake_root or f"{out}/lake")
    return rows


def lake_field_backfill(spark: SparkSession, root: str, lake_path: str | None = None) -> DataFrame:
    """Rewrite the lake at ``lake_path`` with the fields that its schema had dropped, read from the responses it keeps.

    A lake not there yet starts from the landed copy. The old lake is what
    readers see until the new one is complete; a repeated run changes nothing.
    """
    table = lake.extended(lake_path or f"{run_folder(spark, 'extended-lake')}/lake")
    return table.update(spark, lambda rows: lake.with_response_fields(_lake_rows(spark, root) if rows is None else rows))


# Landed responses -----------------------------------------------------------

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return once_per_seq(read(spark, root, "owm_responses"))


def http_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per requested city and status; bodies are reduced to an
    emptiness flag before copies are removed, so no body is shuffled."""
    landed = read(spark, root, "owm_responses").select(
        "seq", "request_city", "status", "fetched_at",
        (F.col("body").isNull() | (F.col("body") == "")).alias("empty"),
    )
    return responses.status_summary(once_per_seq(landed))


def response_rejects(spark: SparkSession, root: str) -> DataFrame:
    return responses.rejects(responses.classify(_responses(spark, root)))


def compact_event_batch_export(
    spark: SparkSession, root: str, day_from: str = DEFAULT_EXPORT_FROM, day_to: str = DEFAULT_EXPORT_TO
) -> DataFrame:
    """Compact events of responses landed in ``[day_from, day_to]``, written as
    JSON lines per UTC landing day; rerunning a day replaces its files."""
    out = f"{run_folder(spark, 'event-export')}/events"
    landed = _responses(spark, root).where(
        F.to_date("fetched_at").between(F.lit(day_from).cast("date"), F.lit(day_to).cast("date"))
    )
    landed = landed.withColumn("day", F.to_date("fetched_at").cast("string"))
    export(responses.compact_events(responses.classify(landed), "day"), out)
    schema = "seq bigint, topic string, city string, temperature double, humidity double, weather string, timestamp string, day string"
    return spark.read.schema(schema).json(out).drop("day")


def export(events: DataFrame, path: str) -> None:
    """Write compact events as JSON lines partitioned by ``day``, replacing only the days present."""
    (
        events.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("day")
        .json(path)
    )


def raw_payload_publish_once(spark: SparkSession, root: str) -> DataFrame:
    """Publish each whole usable payload once, to a folder standing in for the topic."""
    from stratus.streaming import sinks

    out = run_folder(spark, "raw-topic")
    payloads = responses.raw_payloads(_responses(spark, root))
    sinks.write_messages(payloads.select("seq", "topic", "value"), out)
    return sinks.read_messages(spark, out)


def city_snapshot_run_once(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite one JSON object per city slug with its newest usable payload."""
    from stratus.streaming import sinks

    out = run_folder(spark, "snapshots")
    snaps = responses.snapshots(_responses(spark, root))
    sinks.write_snapshots(snaps, out)
    return sinks.read_snapshots(spark, out).drop("seq")


def city_summary_lines(spark: SparkSession, root: str) -> DataFrame:
    return responses.summary_lines(_responses(spark, root))


def snapshot_slug_collisions(spark: SparkSession, root: str) -> DataFrame:
    names = read(spark, root, "owm_responses").select(F.col("request_city").alias("name")).unionByName(
        poll_request_table(spark, root).select(F.col("request_city").alias("name"))
    )
    return monitoring.slug_collisions(names)


# Topic messages -------------------------------------------------------------

def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "event_messages")


def event_topic_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return topics.dedupe_events(topics.decode_events(_messages(spark, root)))


def raw_topic_decode(spark: SparkSession, root: str) -> DataFrame:
    return topics.decode_payloads(_messages(spark, root))


def event_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    return topics.clock_skew(topics.decode_events(_messages(spark, root), "UTC"))


def event_store_asof_match(spark: SparkSession, root: str) -> DataFrame:
    events = topics.decode_events(_messages(spark, root)).where(F.col("city").isNotNull())
    obs = _store(spark, root).where(F.col("source") == schemas.OPENWEATHERMAP)
    return topics.asof_match(events, obs)
