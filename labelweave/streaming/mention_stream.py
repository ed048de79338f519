"""Mention counts and attribution kept current while corpus files stream in.

Corpus rows are de-duplicated on ``(file_name, line_no)`` by Structured
Streaming's own state (kept in the checkpoint, so a repeat is dropped even after
a restart), tokenised, joined to the static member table and counted per
``(label, source)``. After each micro-batch the complete counts and the current
dominant source per label are written as a new version; a version is visible
once its commit marker, which names the attempt that wrote it, exists; a re-run
batch writes a new attempt, so nothing is deleted. Nothing is dropped for
arriving late.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelweave.operators import mentions as mn
from labelweave.session import HadoopFiles, checkpoint, maybe_broadcast
from labelweave.sources.corpus import token_occurrences


class VersionedTables:
    """Per-batch versions of the counts and attribution tables under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.fs = HadoopFiles(spark)

    def _path(self, table: str, batch_id: int, attempt: str) -> str:
        return os.path.join(self.out_dir, table, f"v={batch_id}", f"attempt={attempt}")

    def _commits(self) -> dict[int, str]:
        out = {}
        for name in self.fs.list_names(os.path.join(self.out_dir, "_commits")):
            batch, _, attempt = name.partition("-")
            if batch.isdigit() and attempt:
                out[int(batch)] = attempt
        return out

    def committed(self) -> list[int]:
        return sorted(self._commits())

    def write(self, counts: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: ``counts`` is the complete count table."""
        attempt = uuid.uuid4().hex
        counts.write.mode("errorifexists").parquet(self._path("counts", batch_id, attempt))
        saved = self.spark.read.schema(counts.schema).parquet(self._path("counts", batch_id, attempt))
        mn.dominant_source(saved).write.mode("errorifexists").parquet(self._path("attribution", batch_id, attempt))
        self.fs.touch(os.path.join(self.out_dir, "_commits", f"{batch_id}-{attempt}"))

    def latest(self, table: str) -> DataFrame | None:
        commits = self._commits()
        if not commits:
            return None
        last = max(commits)
        return self.spark.read.parquet(self._path(table, last, commits[last]))


def streaming_mention_counts(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Streaming ``label, source, mentions`` from a stream of corpus rows.

    ``members`` is computed once, not again in every micro-batch.
    """
    unique = lines.dropDuplicates(["file_name", "line_no"])
    names = maybe_broadcast(checkpoint(members.select(F.col("node").alias("token"), "label")))
    hits = token_occurrences(unique).join(names, "token")
    return hits.groupBy("label", "source").agg(F.count(F.lit(1)).alias("mentions"))


def start_mention_stream(
    lines: DataFrame,
    members: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, VersionedTables]:
    """Start counting mentions of ``members`` in a stream of corpus rows."""
    tables = VersionedTables(lines.sparkSession, out_dir)
    writer = (
        streaming_mention_counts(lines, members)
        .writeStream.outputMode("complete")
        .foreachBatch(tables.write)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), tables
