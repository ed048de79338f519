"""The novel corpus: text lines tagged with the source named by their file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelweave.functions import source_name, split_tokens
from labelweave.sources.tables import read_text_lines


def with_source(lines: DataFrame) -> DataFrame:
    """Add ``source``: the file name cut before its first `.txt` or `.TXT`."""
    return lines.withColumn("source", source_name(F.col("file_name")))


def load_corpus(lines: DataFrame) -> DataFrame:
    """One row per distinct ``(file_name, line_no)``: ``source, file_name, line_no, text``.

    Rows delivered more than once are copies, so any one of them is kept.
    """
    return (
        with_source(lines)
        .dropDuplicates(["file_name", "line_no"])
        .select("source", "file_name", "line_no", "text", *(
            ["file_modified"] if "file_modified" in lines.columns else []
        ))
    )


def restrict_to_prefix(lines: DataFrame, prefix: str | None) -> DataFrame:
    """Keep lines whose source starts with ``prefix`` (case-sensitive); ``None`` keeps all.

    The file-name test is a necessary condition that the Parquet scan can apply;
    the source test is the exact rule.
    """
    if prefix is None:
        return lines
    cut = lines.where(F.startswith(F.col("file_name"), F.lit(prefix)))
    if "source" not in cut.columns:
        cut = with_source(cut)
    return cut.where(F.startswith(F.col("source"), F.lit(prefix)))


def token_occurrences(lines: DataFrame) -> DataFrame:
    """One row per token occurrence, ``pos`` 1-based among the line's non-empty tokens.

    Lines are not de-duplicated here; callers that need one copy per
    ``(file_name, line_no)`` drop repeats on the (much smaller) result.
    """
    if "source" not in lines.columns:
        lines = with_source(lines)
    extra = ["file_modified"] if "file_modified" in lines.columns else []
    return lines.select(
        "source",
        "file_name",
        "line_no",
        *extra,
        F.posexplode(split_tokens(F.col("text"))).alias("pos0", "token"),
    ).select(
        "source",
        "file_name",
        "line_no",
        *extra,
        (F.col("pos0") + 1).cast("int").alias("pos"),
        "token",
    )


def tokenize_corpus(lines: DataFrame) -> DataFrame:
    """Tokens of the de-duplicated corpus: ``source, file_name, line_no, pos, token``."""
    return token_occurrences(load_corpus(lines).drop("file_modified")).select(
        "source", "file_name", "line_no", "pos", "token"
    )


def read_corpus(spark: SparkSession, path: str, prefix: str | None = None) -> DataFrame:
    """Read the corpus text files under ``path``: ``source, file_name, line_no, text``.

    With a ``prefix``, only files of sources that start with it are opened.
    """
    lines = read_text_lines(spark, path, prefix or "").withColumnRenamed("line", "text")
    return restrict_to_prefix(with_source(lines), prefix).select("source", "file_name", "line_no", "text")
