"""Document lengths in flat files of token ids that have no index.

Documents end with a separator id. Each block of a file is searched on its own;
a document that runs across blocks gets its length from a prefix scan over the
blocks' totals, so no task reads more than one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_token_files(spark: SparkSession, path: str, block_bytes: int = 1 << 22) -> DataFrame:
    """``file, block, tokens`` of all files under ``path``; a file may have up to 2 GB.

    ``block_bytes`` must be a multiple of the size of an id.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts = F.sequence(F.lit(0), F.length("content") - 1, F.lit(block_bytes))
    return files.select("path", "content", F.posexplode(starts).alias("block", "at")).select(
        F.col("path").alias("file"),
        F.col("block").cast("long"),
        F.expr(f"substring(content, at + 1, {block_bytes})").alias("tokens"),
    )


def document_lengths(blocks: DataFrame, separator: int, id_type: str = "<u2") -> DataFrame:
    """``file, document, n_tokens``: tokens of each document, its separator not counted.

    ``blocks`` has ``file``, ``block`` (its place in the file) and ``tokens``, ids of the NumPy
    type ``id_type``. Documents are numbered from 0 in file order. Tokens after a file's last
    separator are a last document; an empty document between two separators counts too.
    Null or empty blocks hold no tokens. Other columns are ignored.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(b or b"", id_type) for b in batch["tokens"]]
            yield pd.DataFrame(
                {
                    "file": batch["file"],
                    "block": batch["block"],
                    "size": [len(x) for x in ids],
                    "ends": [np.flatnonzero(x == separator) for x in ids],
                }
            )

    found = blocks.select("file", "block", "tokens").mapInPandas(
        search, "file string, block long, size long, ends array<long>"
    )
    by_file = Window.partitionBy("file").orderBy("block")
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumn(
        "ends", F.transform("ends", lambda e: e + F.col("offset"))
    )
    scanned = placed.select(
        "file",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("previous"),
        (F.lead("block").over(by_file).isNull()).alias("final"),
        (F.col("offset") + F.col("size")).alias("reached"),
    )
    # The end of a file closes a document that has tokens but no separator.
    last = F.greatest(F.coalesce(F.array_max("ends"), F.lit(-1)), F.col("previous"))
    closed = F.when(
        F.col("final") & (F.col("reached") > last + 1), F.concat("ends", F.array("reached"))
    ).otherwise(F.col("ends"))
    starts = F.concat(F.array("previous"), closed)
    return (
        scanned.select("file", "earlier", starts.alias("starts"), F.posexplode(closed).alias("i", "end"))
        .select(
            "file",
            (F.col("earlier") + F.col("i")).alias("document"),
            (F.col("end") - F.get("starts", F.col("i")) - 1).alias("n_tokens"),
        )
    )
