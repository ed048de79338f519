"""Byte-level BPE for texts of any length.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel. A
chunk that starts inside a word splits its first characters wrongly, but a few words on
it agrees with the chunk before. At the first position in the overlap where both see a
boundary, the texts are stitched; the pieces between such positions are then encoded in
parallel and give the same ids as the whole text. Chunks without a common
boundary stay together.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(2)
def _coder(ranks: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    words = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        words[rank] = token
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), words


# White space of this length is encoded on its own: the library's pattern search fails on about a million characters.
_LONG_BLANK = regex.compile(r"\s{100000,}")


def encoded_text(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text that may hold white space of any length."""
    ids, done = [], 0
    for blank in _LONG_BLANK.finditer(text):
        # The last character before a word is left to the word, as the split pattern does.
        end = blank.end() - (blank.end() < len(text))
        ids += coder.encode_ordinary(text[done : blank.start()])
        ids += coder._encode_single_piece(text[blank.start() : end])
        done = end
    return ids + coder.encode_ordinary(text[done:])


@pandas_udf(StructType([StructField(end, ArrayType(IntegerType())) for end in ("head", "tail")]))
def _boundaries(chunks: pd.Series, size: pd.Series, overlap: pd.Series) -> pd.DataFrame:
    """Where pre-tokens end after a visible character, in a chunk's first and last ``overlap`` characters."""
    rows = []
    for text, n, more in zip(chunks, size, overlap):
        ends = [m.end() for m in regex.finditer(SPLIT_PATTERN, text) if not text[m.end() - 1].isspace()]
        ends = [e for e in ends if e < len(text)]
        rows.append(([0, *(e for e in ends if e < more)], [e - n for e in ends if e >= n]))
    return pd.DataFrame(rows, columns=["head", "tail"])


def stitched_pieces(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """``row, doc_id, piece, text``: pieces of ``texts`` (``row, doc_id, text``) that can be encoded apart."""
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = (
        texts.select("row", "doc_id", "text", F.posexplode(starts).alias("part", "at"))
        .select("row", "doc_id", "part", F.expr(f"substring(text, at + 1, {chunk_chars + overlap_chars})").alias("chunk"))
        .withColumn("ends", _boundaries("chunk", F.lit(chunk_chars), F.lit(overlap_chars)))
        .repartition("row")
    )
    by_row = Window.partitionBy("row").orderBy("part")
    common = F.array_min(F.array_intersect("ends.tail", F.lead("ends.head").over(by_row)))
    cut = chunks.withColumns({"cut": common, "final": F.lead("part").over(by_row).isNull()})
    placed = cut.select(
        "row",
        "doc_id",
        "part",
        F.coalesce(F.lag("cut").over(by_row), F.lit(0)).alias("begin"),
        F.when(F.col("final"), F.length("chunk")).otherwise(chunk_chars + F.coalesce("cut", F.lit(0))).alias("end"),
        F.count("cut").over(by_row.rowsBetween(Window.unboundedPreceding, -1)).alias("piece"),
        "chunk",
    )
    part = F.struct("part", F.expr("substring(chunk, begin + 1, end - begin)").alias("text"))
    return (
        placed.groupBy("row", "doc_id", "piece")
        .agg(F.array_sort(F.collect_list(part)).alias("parts"))
        .select("row", "doc_id", "piece", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"))
    )


def text_encoder(spark: SparkSession, ranks: bytes) -> Callable[[str | None], bytes]:
    """A function for use in tasks, from a text to its token ids as little-endian 32-bit integers."""
    shared = spark.sparkContext.broadcast(ranks)
    return lambda text: np.array(encoded_text(_coder(shared.value)[0], text or ""), "<u4").tobytes()


def _ids_column(spark: SparkSession, ranks: bytes) -> Callable[[str], Column]:
    encoded = text_encoder(spark, ranks)

    @pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encoded(t) for t in texts], dtype=object)

    return ids


def _short_and_long(
    docs: DataFrame, ids: Callable[[str], Column], chunk_chars: int, overlap_chars: int
) -> tuple[DataFrame, DataFrame]:
    """``doc_id, text`` of the texts up to ``chunk_chars``, and ``doc_id, ids`` of the others, encoded in pieces."""
    texts = docs.select("doc_id", "text")
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    pieces = stitched_pieces(
        texts.where(long).withColumn("row", F.monotonically_increasing_id()), chunk_chars, overlap_chars
    )
    joined = (
        pieces.select("row", "doc_id", "piece", ids("text").alias("ids"))
        .groupBy("row", "doc_id")
        .agg(F.expr("listagg(ids) within group (order by piece)").alias("ids"))
        .select("doc_id", "ids")
    )
    return texts.where(~long), joined


def long_texts_encoded(
    docs: DataFrame, ranks: bytes, chunk_chars: int = 50_000, overlap_chars: int = 1_000
) -> DataFrame:
    """``doc_id, text, ids`` for every row: the ids of texts over ``chunk_chars`` characters, encoded in pieces.

    Other rows keep their text and have null ``ids``, for a step that runs :func:`text_encoder`
    beside its own work. Read ``docs`` from a table, so that rows keep their place.
    """
    short, long = _short_and_long(docs, _ids_column(docs.sparkSession, ranks), chunk_chars, overlap_chars)
    return short.unionByName(long, allowMissingColumns=True)


def encode(docs: DataFrame, ranks: bytes, chunk_chars: int = 50_000, overlap_chars: int = 1_000) -> DataFrame:
    """``doc_id, ids`` for every row: its whole text's token ids as little-endian 32-bit integers.

    ``ranks`` is the content of a rank file. No special tokens are used: their strings are
    ordinary text. Null and empty texts have no ids. Texts of more than ``chunk_chars``
    characters are encoded in pieces. Read ``docs`` from a table, so that rows keep their place.
    """
    ids = _ids_column(docs.sparkSession, ranks)
    short, long = _short_and_long(docs, ids, chunk_chars, overlap_chars)
    return short.select("doc_id", ids("text").alias("ids")).unionByName(long)


def decoder(spark: SparkSession, ranks: bytes) -> Callable[[Column], Column]:
    """A function from a column of ids, as :func:`encode` returns them, to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(ranks)

    @pandas_udf("binary")
    def text_bytes(ids: pd.Series) -> pd.Series:
        _, words = _coder(shared.value)
        return ids.map(lambda x: b"".join(map(words.__getitem__, np.frombuffer(x, "<u4").tolist())))

    return text_bytes
