"""Byte-level BPE encoding, decoding and token counts of whole texts."""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from stratus.llm import bpe
from stratus.llm.memos import droppable, make_room


@droppable
@lru_cache(maxsize=2)
def _transducer(ranks: bytes) -> bpe.Transducer:
    return bpe.Transducer(bpe.rank_file(ranks))


@droppable
@lru_cache(maxsize=2)
def _prefix_table(tokenizer: bytes) -> bpe.PrefixTable:
    return bpe.PrefixTable(bpe.merges_file(tokenizer))


#: White space from some place in a text on.
_BLANKS = re.compile(r"\s*")


def _file(df: DataFrame, path: str):
    """A vocabulary file's content (about a megabyte), sent once to each executor."""
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and `token_ids` array<int> of every row; a null text is an empty one.

    `ranks_path` is a file of lines ``base64(token) rank``. Rows keep their
    number, repeated ones too; other columns are left behind.
    """
    ranks = _file(df, ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make_room(_transducer, bpe.rank_file)
        transducer = _transducer(ranks.value)
        split = bpe.splitter(transducer.vocabulary)
        for b in (whole.iloc[i : i + 200] for whole in batches for i in range(0, len(whole), 200)):
            ids = [np.fromiter(chain.from_iterable(map(transducer.__getitem__, split(t or ""))), np.int32) for t in b["text"]]
            yield pd.DataFrame({id_col: b["id"], "token_ids": ids})

    schema = StructType([StructField(id_col, df.schema[id_col].dataType), StructField("token_ids", ArrayType(IntegerType()))])
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)


def decode(df: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """`id_col` and the `text` that an array of token ids stands for; null ids are an empty text."""
    ranks = _file(df, ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _transducer(ranks.value).vocabulary
        for b in batches:
            texts = ["".join(bpe.decode_stream(() if x is None else x.tolist(), vocabulary)) for x in b["ids"]]
            yield pd.DataFrame({id_col: b["id"], "text": texts})

    schema = StructType([StructField(id_col, df.schema[id_col].dataType), StructField("text", StringType())])
    return df.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")).mapInPandas(run, schema)


def round_trip(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode the ids again, in one pass that keeps neither.

    Per row: `id_col`, `n_tokens`, `ids_sha256` (of the decimal ids joined by
    commas) and `decoded_sha256` (of the decoded text in UTF-8).
    """
    ranks = _file(df, ranks_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(ranks.value)
        vocabulary, split = transducer.vocabulary, bpe.splitter(transducer.vocabulary)
        written = {i: str(i) for i in vocabulary.bytes_of}
        for b in batches:
            rows = []
            for key, text in zip(b["id"], b["text"]):
                ids = list(chain.from_iterable(map(transducer.__getitem__, split(text or ""))))
                decoded = hashlib.sha256()
                for part in bpe.decode_stream(ids, vocabulary):
                    decoded.update(part.encode())
                rows.append((key, len(ids), hashlib.sha256(",".join(map(written.__getitem__, ids)).encode()).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = StructType([StructField(id_col, df.schema[id_col].dataType), StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)


def _cut(pieces: list[str], counts: list[int], limit: int, table: bpe.PrefixTable) -> int:
    """Code points of the longest start of a text within `limit` tokens; `counts` are those up to each piece's end."""
    crossing = begin = bisect_right(counts, limit)
    if pieces[crossing] in table.vocabulary.special:
        return sum(map(len, pieces[:crossing]))
    while begin and pieces[begin - 1].isspace():  # a cut in white space joins it
        begin -= 1
    before = counts[begin - 1] if begin else 0
    inside = prefix_token_counts("".join(pieces[begin : crossing + 1]), table)
    return sum(map(len, pieces[:begin])) + max(n for n, count in enumerate(inside) if before + count <= limit)


def count_tokens(df: DataFrame, tokenizer_path: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exact token counts of every text, and where a budget of `limit` tokens would cut it.

    `tokenizer_path` is a JSON tokenizer file with a byte-level BPE model; its
    special tokens count as one where their strings stand in a text. Per row:
    `id_col`, `n_bytes`, `n_tokens`, `over_limit` and `cut_chars`, the code
    points of the longest start of the text within the budget.
    A null text is an empty one.
    """
    tokenizer = _file(df, tokenizer_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _prefix_table(tokenizer.value)
        split = bpe.splitter(table.vocabulary)
        for b in batches:
            rows = []
            for key, text in zip(b["id"], b["text"]):
                text = text or ""
                pieces = split(text)
                n, cut = sum(map(table.__getitem__, pieces)), len(text)
                if n > limit:
                    counts = list(accumulate(map(table.__getitem__, pieces)))
                    cut = _cut(pieces, counts, limit, table)
                rows.append((key, len(text.encode()), n, n > limit, cut))
            yield pd.DataFrame(rows, columns=[id_col, "n_bytes", "n_tokens", "over_limit", "cut_chars"])

    schema = StructType(
        [StructField(id_col, df.schema[id_col].dataType), StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType()), StructField("cut_chars", LongType())]
    )
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)


def prefix_token_counts(text: str, table: bpe.PrefixTable) -> list[int]:
    """counts[n] is the exact token count of the first n code points, without special tokens.

    Cutting a text changes how its end splits into pieces only inside a run of
    white space and inside a contraction such as 're. A run is counted once, from
    where it begins, so the work grows with the length of the text.
    """
    counts, before, blank = [0], 0, None
    for piece in bpe.splitter(table.vocabulary)(text):
        ends = list(accumulate(len(c.encode()) for c in piece))
        led = len(piece) - len(piece.lstrip())
        if led and blank is None:
            blank, blank_before, passed = table.prefixes(_BLANKS.match(text, len(counts) - 1)[0].encode()), before, 0
        by_byte = table.prefixes(piece.encode())
        counts += [blank_before + blank[passed + end] for end in ends[:led]]
        counts += [before + by_byte[end] for end in ends[led:]]
        if piece in ("'re", "'ve", "'ll"):
            counts[-2] = before + 2
        before += by_byte[-1]
        passed, blank = (passed + ends[-1], blank) if led == len(piece) else (0, None)
    return counts


def store_prefix_counts(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and `counts` of every text: counts[n] is the exact token count of its first n code points.

    Any budget can be answered from this table, see `within_budget`; the texts
    are not encoded again. Special tokens' strings count as ordinary text.
    """
    tokenizer = _file(df, tokenizer_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _prefix_table(tokenizer.value)
        for b in batches:
            for key, text in zip(b["id"], b["text"]):
                yield pd.DataFrame({id_col: [key], "counts": [prefix_token_counts(text or "", table)]})

    schema = StructType([StructField(id_col, df.schema[id_col].dataType), StructField("counts", ArrayType(IntegerType()))])
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)


def within_budget(counts: Column, limit: int) -> Column:
    """Code points of the longest start of a text within `limit` tokens, from its stored prefix counts."""
    return F.size(counts) - F.array_position(F.reverse(F.transform(counts, lambda n: n <= limit)), True)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
