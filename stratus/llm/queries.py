"""The corpus operators applied to whole tables, with production parameters.

Each query takes the session and the folder that holds the tables. The
tokenizer folder is named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import encoding, exact_dedup, language_id, main_text, mixing, repeated_spans, resharding, secrets, similar_texts, similar_vectors
from stratus.llm.tables import bounded_batches
from stratus.session import use_utc


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return bounded_batches(use_utc(spark)).read.parquet(f"{root}/{name}.parquet")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return main_text.extract(_table(spark, root, "pages"), main_text.fit(spark))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its runs of 35 words that occur elsewhere."""
    return repeated_spans.remove_repeated(_table(spark, root, "documents"), window=35)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded for a multilingual vocabulary, and decoded again."""
    return encoding.round_trip(_table(spark, root, "documents"), encoding.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def credential_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, and the weaker parts of credentials around them."""
    return secrets.scan(_table(spark, root, "documents"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.93 or more, linked and grouped."""
    return similar_vectors.similar_vectors(_table(spark, root, "embeddings"), least=0.93)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose five-word shingles overlap by 75 % or more, grouped."""
    return similar_texts.similar_groups(_table(spark, root, "documents"), n=5, percent=75)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned without the quarter that is held out by checksum of its id."""
    docs = _table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all sources takes each document; sources weigh 5, 2 and 1 in turn."""
    return mixing.mix(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are equal but for white space, and the one of each group that stays."""
    return exact_dedup.mark_duplicates(_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact token counts of every document, against a budget of 1024 tokens."""
    return encoding.count_tokens(_table(spark, root, "documents"), encoding.tokenizer_file("byte_bpe_50k.json"), limit=1024)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The documents' files turned into 24 shards of equal bytes, moving the fewest; and each document's place in them."""
    docs = _table(spark, root, "documents").withColumn("_file", F.col("_metadata.file_path"))
    places = resharding.listed(resharding.reshard(docs, "_file", shards=24))
    return places.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
