"""Intermediate tables, words and block sizes shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.session import run_folder

#: A word, in Java's and Python's notation: anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"

#: Rows up to which a side of a join may be broadcast; rows of a few numbers, so at most some ten megabytes.
BROADCAST_ROWS = 300_000

#: The setting by which Spark removes a query's shuffle files as the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame as a table in the shared work folder.

    What reads it does not repeat the work, and a lost executor costs only a
    new read. The folder stays for as long as results may be read from it; the
    shuffle files behind it go at once, else those of all steps would add up.
    """
    path, conf = run_folder(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """The frame, marked for broadcast if counting shows that it has few rows; else it joins by shuffle."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def with_row_key(docs: DataFrame, id_col: str = "doc_id") -> tuple[DataFrame, str]:
    """The rows with a column that names each of them, and its name, which no other column has.

    Ids serve where each names one row. Where some are null or repeated, rows are
    known by their file and place in it, which a lost executor does not change.
    """
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name = f"_{name}"
    if docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        return docs.withColumn(name, F.col(id_col)), name
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        files = docs.select(file.alias(f"{name}_file")).distinct()
    except AnalysisException:  # the rows do not come straight from files
        docs = written(docs, "documents")
        files = docs.select(file.alias(f"{name}_file")).distinct()
    files = files.select(f"{name}_file", F.row_number().over(Window.orderBy(f"{name}_file")).cast("long").alias(name))
    keyed = docs.select("*", file.alias(f"{name}_file"), place.alias(f"{name}_place")).join(F.broadcast(files), f"{name}_file")
    return keyed.select(*docs.columns, (F.shiftleft(name, 38) + F.col(f"{name}_place")).alias(name)), name


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def bounded_batches(spark: SparkSession) -> SparkSession:
    """Bound what one batch sent to Python can hold, as texts may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return spark
