"""The training-data operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelweave.llm import (
    byte_bpe,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    substring_dedup,
    url_filter,
    vector_search,
)
from labelweave.sources.tables import read_table

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
# Host names of spam, gambling, advertising and adult sites, under each of their top-level domains.
UNWANTED_HOSTS = tuple(
    f"{name}.example.{top}"
    for name, top in product(
        ("spam-farm", "casino-win", "ads-track", "free-bets", "cheap-pills", "adult-x"), ("com", "net", "org")
    )
)
GOOD_QUALITY = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after later copies of runs of 50 words or more are cut, and what was cut."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, min_words=50)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: at least 90% of the three-word shingles in common."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"), n=3, percent=90)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS, UNWANTED_HOSTS)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences of 2048 tokens."""
    definition = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    pieces = packing.pack_texts(read_table(spark, data_dir, "documents"), definition, size=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality from a model of the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.with_quality(docs, model).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(spark, ranks)("ids"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth embedding."""
    vectors = vector_search.scaled_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def texts_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    cut = substring_dedup.remove_repeated_strings(read_table(spark, data_dir, "documents"), size=50)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("begins").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
