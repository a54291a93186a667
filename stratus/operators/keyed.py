"""The keyed observation table: last-write-wins upserts and their audit trail.

The table's key is ``(source, city, obs_time_utc)``. ``city`` is the
provider's spelling, compared exactly, and a null city is a valid key
value, so every join on the key is null-safe. Grouping and window
partitioning already treat nulls as one value.

A merge applies landed observations in ``(batch_id, seq)`` order: the last
applied row of a key overwrites every observation column, nulls included.
A touched key keeps one row whose ``qc_note`` comes from its stored row with
the latest ``ingest_ts``; untouched rows, repeated keys included, stay as
they are.

The merge is written as joins against the per-key winners, not as one
window over table plus updates: when a round's updates are small, adaptive
execution turns the joins into broadcast joins after measuring them, and the
large table is only scanned, never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas

KEY = list(schemas.KEY_COLUMNS)
OBSERVATION = list(schemas.OBSERVATION_COLUMNS)
VALUES = [c for c in OBSERVATION if c not in KEY]
APPLY_ORDER = ["batch_id", "seq"]

#: Updated keys up to which their hashes are broadcast, at some 50 bytes each.
BROADCAST_KEYS = 3_000_000


def key_match(left: DataFrame, right: DataFrame, key: list[str] = KEY) -> Column:
    """Null-safe equality of ``key`` between two frames."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def join_on_key(left: DataFrame, right: DataFrame, how: str, key: list[str] = KEY) -> DataFrame:
    """Join on a null-safe key, keeping the left frame's key columns once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key], *[c for c in right.columns if c not in key])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in key])
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return out
    return out.drop(*[f"_r_{k}" for k in key])


def latest(df: DataFrame, order: list[Column], key: list[str] = KEY) -> DataFrame:
    """One row per key: the first under ``order`` (give descending columns)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def store_current(store: DataFrame) -> DataFrame:
    """The keyed table with a repeated key counted once, using its latest write."""
    return latest(store, [F.col("ingest_ts").desc()])


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating null as equal to null."""
    return ~a.eqNullSafe(b)


def changed_columns(prefix_old: str, columns: list[str]) -> Column:
    """Names of ``columns`` whose value differs from ``<prefix_old><name>``, sorted."""
    names = [F.when(differs(F.col(c), F.col(prefix_old + c)), F.lit(c)) for c in sorted(columns)]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def winners(updates: DataFrame, order: list[str] = APPLY_ORDER) -> DataFrame:
    """The last applied row per key, highest in ``order``, with ``polls``,
    the number of update rows of the key."""
    cols = [c for c in updates.columns if c not in KEY]
    agg = updates.groupBy(*KEY).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_w"),
        F.count(F.lit(1)).alias("polls"),
    )
    return agg.select(*KEY, "polls", "_w.*")


def merge(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The keyed table after applying ``updates`` in ``(batch_id, seq)`` order.

    ``store`` has the store columns (observation columns and ``qc_note``);
    ``updates`` has the observation columns plus ``batch_id`` and ``seq``.
    """
    top = winners(updates.select(*OBSERVATION, *APPLY_ORDER)).select(*OBSERVATION)
    keys = top.select(*KEY)
    untouched = join_on_key(store, keys, "left_anti")
    notes = (
        join_on_key(store, keys, "left_semi")
        .groupBy(*KEY)
        .agg(F.max_by("qc_note", "ingest_ts").alias("qc_note"))
    )
    touched = join_on_key(top, notes, "left")
    columns = list(schemas.STORE_COLUMNS)
    return untouched.select(*columns).unionByName(touched.select(*columns))


def split(store: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``store`` that may have a key of ``updates``, and those that surely have none.

    Hashes of the updated keys are broadcast, so a large table is scanned and not
    shuffled. With too many of them for that, all rows are in the first part.
    """
    hashed = F.xxhash64(*KEY)
    found = updates.select(hashed.alias("_hash")).distinct()
    if found.limit(BROADCAST_KEYS + 1).count() > BROADCAST_KEYS:
        return store, None
    rows = store.withColumn("_hash", hashed)
    return tuple(rows.join(F.broadcast(found), "_hash", how).select(store.columns) for how in ("left_semi", "left_anti"))


def merge_few(store: DataFrame, updates: DataFrame) -> DataFrame:
    """As :func:`merge`, for a table of which the updates touch a small part: the rest is copied without a shuffle."""
    near, far = split(store, updates)
    merged = merge(near, updates)
    return merged if far is None else far.select(merged.columns).unionByName(merged)


def merge_in_order(table: DataFrame, updates: DataFrame, order: list[str]) -> DataFrame:
    """The keyed table after merging ``updates``, where a key keeps the observation last in ``order``.

    Unlike with :func:`merge`, it does not matter in which turn updates come, and
    merging again changes nothing. For this, the table has the columns of
    ``order`` besides the store's: the place of the observation that a touched
    key holds, null for untouched ones. ``written_by``, if the table has it, lists
    the writers whose number stands in the updates' ``writer``.
    """
    named = "written_by" in table.columns
    top = winners(updates.select(*OBSERVATION, *order, *(["writer"] if named else [])), order).drop("polls")
    keys = top.select(*KEY)
    untouched = join_on_key(table, keys, "left_anti")
    held = join_on_key(table, keys, "left_semi").groupBy(*KEY).agg(
        F.max_by("qc_note", "ingest_ts").alias("qc_note"),
        F.max_by(F.struct(*VALUES, *order), F.struct(*order)).alias("_held"),
        *([F.flatten(F.collect_list("written_by")).alias("_writers")] if named else []),
    )
    later = F.col(f"_held.{order[-1]}").isNotNull() & (F.struct(*(F.col(f"_held.{c}") for c in order)) > F.struct(*order))
    both = join_on_key(top, held, "left").withColumn("_later", F.coalesce(later, F.lit(False)))
    out = [F.when(F.col("_later"), F.col(f"_held.{c}")).otherwise(F.col(c)).alias(c) for c in (*VALUES, *order)]
    if named:
        before = F.coalesce("_writers", F.array().cast("array<int>"))
        out.append(F.array_sort(F.array_union(before, F.array("writer"))).alias("written_by"))
    return untouched.unionByName(both.select(*KEY, *out, "qc_note"))


def with_predecessor(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Every update row with the row it replaced, as ``old_<column>`` columns.

    Rows of a key are taken in ``(batch_id, seq)`` order; a row's predecessor
    is the previous row of its key, else the key's stored row with the
    latest ``ingest_ts``. ``has_predecessor`` is false for a key the table
    did not hold. The window partitions by the full key, so no partition
    grows beyond the polls of one reading.
    """
    upd = updates.select(*OBSERVATION, *APPLY_ORDER, F.lit(1).alias("_tag"))
    prior = (
        join_on_key(store.select(*OBSERVATION), updates.select(*KEY).distinct(), "left_semi")
        .select(
            *OBSERVATION,
            F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("bigint").alias("seq"),
            F.lit(0).alias("_tag"),
        )
    )
    both = prior.unionByName(upd)
    stored_order = F.when(F.col("_tag") == 0, F.col("ingest_ts"))
    w = Window.partitionBy(*KEY).orderBy("_tag", stored_order, "batch_id", "seq")
    prev = [F.lag(c).over(w).alias(f"old_{c}") for c in VALUES]
    has_prev = (F.row_number().over(w) > 1).alias("has_predecessor")
    return both.select("*", has_prev, *prev).where(F.col("_tag") == 1).drop("_tag")


def store_duplicate_keys(store: DataFrame) -> DataFrame:
    """Keys held by two or more rows, and whether those rows disagree.

    Rows disagree when any column other than ``ingest_ts`` differs, nulls
    equal to nulls: a distinct count over a struct of those columns per key
    (a struct holding nulls is itself a value, so nulls compare equal).
    """
    others = [c for c in store.columns if c not in KEY and c != "ingest_ts"]
    return (
        store.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ingest_ts").alias("first_ingest"),
            F.max("ingest_ts").alias("last_ingest"),
            (F.count_distinct(F.struct(*others)) > 1).alias("differs"),
        )
        .where(F.col("rows") > 1)
    )
