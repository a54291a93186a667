"""Exact duplicates by deterministic block naming, with DataFrame operations only.

Each text is cut into fixed-size blocks. The distinct blocks are sorted, and a
block's place in the order is its name, an integer. Then pairs of neighbouring
names are sorted and named in the same way, again and again, until each text
has a single name. Two texts have the same name exactly when they are equal:
unlike with fingerprints, nothing can collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.tables import BLANKS, small, text_or_empty, written

#: Code points in a block.
BLOCK = 16_384

#: Ranges that are sorted on their own; a name says its range and the place in it.
RANGES = 1 << 16


def _names(values: DataFrame, columns: list[str]) -> DataFrame:
    """One integer for each distinct row of `columns`: its place in the sorted order of its range."""
    order = Window.partitionBy("range").orderBy(*columns)
    ranged = values.select(*columns).distinct().withColumn("range", F.pmod(F.xxhash64(*columns), F.lit(RANGES)))
    return ranged.select(*columns, (F.row_number().over(order) * F.lit(RANGES).cast("long") + F.col("range")).alias("name"))


def name_texts(texts: DataFrame, text_col: str, keys: list[str], longest: int) -> DataFrame:
    """`keys`, `level` and `name` of each text: equal texts, and only they, have the same two numbers.

    `longest` is the greatest length among the texts, which bounds the rounds.
    """
    blocks = texts.select(*keys, F.posexplode(F.regexp_extract_all(text_col, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))).alias("at", "block"), F.ceil(F.length(text_col) / BLOCK).alias("left"))
    now = blocks.join(_names(blocks, ["block"]), "block").select(*keys, "at", "left", "name")
    level, done = 0, []
    while True:
        now = written(now, "block-names")
        done.append(now.where("left <= 1").select(*keys, F.lit(level).alias("level"), "name"))
        if longest <= BLOCK << level:
            break
        level += 1
        side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = now.where("left > 1").groupBy(*keys, F.floor(F.col("at") / 2).alias("at"), F.ceil(F.col("left") / 2).alias("left")).agg(side(0).alias("a"), F.coalesce(side(1), F.lit(0)).alias("b"))
        now = pairs.join(_names(pairs, ["a", "b"]), ["a", "b"]).select(*keys, "at", "left", "name")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def mark_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group of equal texts, and the row of it that stays.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. The row with the most code points in its original text
    stays, of those the one with the smallest id. Per row: `id_col`, `keep_id`,
    `group_size`, `kept` and `text_sha256` of the text without white space.
    Rows that repeat an id count as rows of their own; if the row that stays
    has copies under the same id, all of them are marked as kept.

    A text whose length and checksum no other text has is different from all
    others; it is a group of its own without being named.
    """
    bare = F.regexp_replace(text_or_empty(text_col), BLANKS, "")
    read = df.select(F.col(id_col).alias("id"), F.length(text_or_empty(text_col)).alias("chars"), bare.alias("bare"))
    read = read.withColumns({"length": F.length("bare"), "sum": F.xxhash64("bare")})
    rows = written(read.select("id", "chars", "length", "sum", F.sha2("bare", 256).alias("sha")), "texts")

    shared = rows.groupBy("length", "sum").count().where("count > 1").select("length", "sum")
    longest = shared.agg(F.max("length")).first()[0]
    own = F.struct((-F.col("chars")).alias("chars"), "id")
    if longest is None:
        grouped = rows.withColumns({"keep": own, "size": F.lit(1).cast("long")})
    else:
        keys = ["id", "length", "sum"]
        texts = read.join(small(shared), ["length", "sum"], "left_semi").select(*keys, "bare")
        empty = texts.where("length = 0").select(*keys, F.lit(-1).alias("level"), F.lit(0).cast("long").alias("name"))
        named = name_texts(texts, "bare", keys, longest).unionByName(empty).distinct()
        same = rows["id"].eqNullSafe(named["id"]) & (rows["length"] == named["length"]) & (rows["sum"] == named["sum"])
        rows = written(rows.join(named, same, "left").select(*(rows[c] for c in rows.columns), "level", "name"), "named-texts")
        groups = rows.where("name is not null").groupBy("level", "name").agg(F.min(own).alias("keep"), F.count(F.lit(1)).alias("size"))
        grouped = rows.join(small(groups), ["level", "name"], "left").withColumns({"keep": F.coalesce("keep", own), "size": F.coalesce("size", F.lit(1).cast("long"))})
    return grouped.select(F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"), F.col("id").eqNullSafe(F.col("keep.id")).alias("kept"), F.col("sha").alias("text_sha256"))
