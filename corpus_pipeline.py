"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data folder)``. Its result is written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelweave.llm import jaccard_join, line_dedup, packing, quality
from labelweave.llm.queries import GOOD_QUALITY, tokenizer_file
from labelweave.llm.storage import written
from labelweave.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(model.column(quality.quality_features("text")) >= GOOD_QUALITY)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without line runs that earlier ones hold; those left without text go."""
    cut = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct("*").alias("row")), min_words=50)
    emptied = (F.size("deleted_runs") > 0) & (F.regexp_count("text", F.lit(r"\S")) == 0)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return cut.where(~emptied).select([changed.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` without further rows of the same id and text. Only rows that have some are compared."""
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("hash"))
    repeated = written(keyed.groupBy("hash").count().where("count > 1").select("hash"), "repeated-rows")
    first = keyed.join(repeated, "hash", "left_semi").dropDuplicates(["hash"])
    return keyed.join(repeated, "hash", "left_anti").unionByName(first).select("row.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles, and one row of each document."""
    return jaccard_join.one_per_group(one_row_each(docs), n=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the tokenised documents, with their ids, in sequences of 2048 tokens."""
    definition = tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.pack_texts(docs, definition, size=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline-stage")
    return docs
