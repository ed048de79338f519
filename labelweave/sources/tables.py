"""Parquet tables of a data folder, and text files read as numbered lines."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_text_lines(spark: SparkSession, path: str, name_prefix: str = "") -> DataFrame:
    """Read text files as ``(file_name, line_no, line)`` with 1-based line numbers per file.

    Files are split across tasks as usual. Each split's lines keep their order
    inside one partition, so a line's number is its position in the split plus
    the line count of the earlier splits of the same file. Those counts come from
    one small row per split, not from a window over all lines. Files whose names don't start
    with ``name_prefix`` are not opened.
    """
    chosen = re.sub(r"([*?\[\]{}\\])", r"\\\1", name_prefix) + "*"
    raw = spark.read.option("pathGlobFilter", chosen).text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name_raw"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("mid").alias("m0")
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_path", "block", "m0", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("off")
    )
    decoded = F.url_decode(F.regexp_replace(F.col("file_name_raw"), r"\+", "%2B"))
    return raw.join(F.broadcast(offsets), ["file_path", "block"]).select(
        decoded.alias("file_name"),
        (F.col("off") + F.col("mid") - F.col("m0") + 1).cast("bigint").alias("line_no"),
        "line",
    )
