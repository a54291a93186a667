"""Secret scan that links the parts of a credential, with DataFrame operations only.

Some spans are reported wherever they stand: assigned secrets, access key ids
and long hexadecimal strings. Others are weak alone: a user name, a link, a
long mixed string. They are reported only when the parts that make them a
credential stand close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import text_or_empty, written

#: Reported wherever they stand: kind, pattern, part of a credential. Kinds are in the order in which spans are listed.
STRONG = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret"),
    ("access", r"AKIA[A-Z0-9]{16,}", "identifier"),
    ("hex", r"[0-9a-f]{24,}", "secret"),
)
#: Reported only beside their complement: kind, pattern, part, and the parts that must stand in its scope.
WEAK = (
    ("user", r"""(?i)(?<![a-z])(username|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[a-z0-9._@-]{3,}""", "identifier", ("secret",)),
    ("blob", r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}", "secret", ("identifier",)),
    ("endpoint", r"""(?i)\bhttps?://[^\x00-\x20"'<>]+""", "endpoint", ("identifier", "secret")),
)
#: Least length of an assigned secret.
LEAST_ASSIGNED = 6
#: Code points between two parts of one credential at most.
SCOPE = 200

#: Matches whose spans are gathered in one list before lists are joined.
STRETCH = 256

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _found(text: Column, pattern: str, kind: int, value_group: int | None = None) -> Column:
    """Spans of a pattern's matches, in code points.

    A match begins after all that stands before it: the stretches between
    matches, which `split` gives, and the earlier matches.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else matches
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    none = F.array().cast(_SPANS)

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        fails = x["match"].isNull() | (F.length(x["value"]) < LEAST_ASSIGNED if value_group else F.lit(False))
        return F.struct(end.alias("at"), F.when(fails, done["spans"]).otherwise(F.concat(done["spans"], span)).alias("spans"))

    def stretch(steps: Column):
        """Adding to a list copies it, so spans are gathered in short lists."""

        def run(done: Column, i: Column) -> Column:
            start = F.struct(done["last"]["at"].alias("at"), none.alias("spans"))
            last = F.aggregate(F.slice(steps, i * STRETCH + 1, F.lit(STRETCH)), start, step)
            return F.struct(last.alias("last"), F.concat(done["lists"], F.array(done["last"]["spans"])).alias("lists"))

        return run

    def spans(steps: Column) -> Column:
        start = F.struct(F.struct(F.lit(0).alias("at"), none.alias("spans")).alias("last"), F.array().cast(f"array<{_SPANS}>").alias("lists"))
        numbers = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / STRETCH).cast("int"))
        return F.aggregate(numbers, start, stretch(steps), lambda done: F.flatten(F.concat(done["lists"], F.array(done["last"]["spans"]))))

    # as the only element of an array, the steps are found once and not anew for each use
    return F.when(text.rlike(pattern), F.get(F.transform(F.array(steps), spans), F.lit(0))).otherwise(none)


def _listed(spans: Column) -> Column:
    """kind:start:end by start, then kind, joined by commas."""
    names = F.array(*(F.lit(k[0]) for k in (*STRONG, *WEAK)))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every text.

    Per row: `id_col`; `n_assign`, `n_access` and `n_hex`; `base_sha256` of
    these spans' list; `spans`, the list of all spans, linked weak ones
    included; and `n_linked`. A list has kind:start:end by start, in code
    points with the end exclusive. A null text is an empty one. Rows that
    repeat an id are scanned each for itself.
    """
    text, count = F.col("text"), len(STRONG)
    read = df.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    strong = [_found(text, pattern, i, 2 if kind == "assign" else None) for i, (kind, pattern, _) in enumerate(STRONG)]
    weak = [_found(text, x[1], count + i) for i, x in enumerate(WEAK)]
    rows = written(read.select("id", F.monotonically_increasing_id().alias("row"), *(s.alias(k[0]) for s, k in zip(strong, STRONG)), F.concat(*weak).alias("weak")), "spans")
    rows = rows.withColumn("strong", F.concat(*(k[0] for k in STRONG)))

    # interval join: parts meet when they touch the same or neighbouring stretches of SCOPE code points
    parts = F.array(*(F.lit(k[2]) for k in (*STRONG, *WEAK)))
    part = rows.where("size(weak) > 0").select("row", F.explode(F.concat("strong", "weak")).alias("span")).withColumn("part", F.get(parts, F.col("span.kind")))
    stretch = F.explode(F.sequence(F.floor(F.col("span.start") / SCOPE), F.floor((F.col("span.end") + SCOPE) / SCOPE))).alias("stretch")
    left = part.where(F.col("span.kind") >= count).select("row", "span", "part", F.explode(F.sequence(F.floor(F.col("span.start") / SCOPE), F.floor((F.col("span.end") + SCOPE) / SCOPE))).alias("stretch"))
    right = part.select("row", F.col("span").alias("near"), F.col("part").alias("other"), stretch)
    close = (F.col("near.start") <= F.col("span.end") + SCOPE) & (F.col("span.start") <= F.col("near.end") + SCOPE)
    apart = (F.col("near.start") >= F.col("span.end")) | (F.col("span.start") >= F.col("near.end"))
    met = left.join(right, ["row", "stretch"]).where(close & apart & (F.col("part") != F.col("other")))
    met = met.groupBy("row", "span").agg(F.collect_set("other").alias("others"))
    needs = F.array(*(F.array(*map(F.lit, x[3])) for x in WEAK))
    linked = met.where(F.size(F.array_except(F.get(needs, F.col("span.kind") - count), "others")) == 0).groupBy("row").agg(F.collect_list("span").alias("linked"))

    out = rows.join(linked, "row", "left").withColumn("linked", F.coalesce("linked", F.array().cast(_SPANS)))
    return out.select(
        F.col("id").alias(id_col),
        *(F.size(k[0]).cast("long").alias(f"n_{k[0]}") for k in STRONG),
        F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
        _listed(F.concat("strong", "linked")).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )
