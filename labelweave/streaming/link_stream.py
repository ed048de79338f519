"""The link change log as a stream: current links and hourly activity, kept exactly.

Updates arrive in ``ingest_time`` order. Each ``update_id`` counts once, at its
earliest arrival; an update is late when its ``event_time`` is more than one
hour before the largest ``event_time`` of the updates that arrived strictly
earlier, and late updates are ignored. This is a per-row watermark, finer than
Structured Streaming's per-batch one, so each micro-batch is applied with
``foreachBatch``:

* first arrivals not seen in earlier batches are kept (``seen/``);
* lateness is computed inside the batch, starting from the maximum event time
  carried from earlier batches (``meta/``);
* the valid, on-time updates are merged into the deciding update per link
  (``decisions/``) and recorded for the hourly windows (``accepted/``);
* hourly windows whose end the watermark has passed are emitted (``emitted/``).

Every table is written under the batch id in a fresh attempt folder, and a batch
is committed by a marker, written last, that names its attempt. A batch re-run
after a failure reads only committed batches and writes a new attempt, so
restarting neither loses nor double-applies updates, and nothing is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelweave.operators import changelog as cl
from labelweave.session import HadoopFiles

DECISION_COLUMNS = ["src", "dst", "op_n", "weight", "update_id", "event_time"]


class LinkStateStream:
    """Applies micro-batches of link updates to versioned state under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.fs = HadoopFiles(spark)

    def _path(self, table: str, batch_id: int, attempt: str) -> str:
        return os.path.join(self.state_dir, table, f"batch={batch_id}", f"attempt={attempt}")

    def _commits(self) -> dict[int, str]:
        """Committed batch id -> the attempt it committed."""
        out = {}
        for name in self.fs.list_names(os.path.join(self.state_dir, "_commits")):
            batch, _, attempt = name.partition("-")
            if batch.isdigit() and attempt:
                out[int(batch)] = attempt
        return out

    def committed(self) -> list[int]:
        """Ids of committed batches, ascending."""
        return sorted(self._commits())

    def _read(self, table: str, batch_ids: list[int]) -> DataFrame | None:
        commits = self._commits()
        paths = [self._path(table, b, commits[b]) for b in batch_ids if b in commits]
        paths = [p for p in paths if self.fs.exists(os.path.join(p, "_SUCCESS"))]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch (``foreachBatch`` callback)."""
        done = [b for b in self.committed() if b < batch_id]
        last = done[-1] if done else None
        firsts = cl.first_arrivals(batch)
        seen = self._read("seen", done)
        if seen is not None:
            firsts = firsts.join(seen, "update_id", "left_anti")
        prior = None
        meta = self._read("meta", [last]) if last is not None else None
        if meta is not None:
            prior = meta.first()["max_event_us"]
        prior_col = F.lit(prior).cast("bigint") if prior is not None else None
        marked = cl.with_watermark(firsts, prior_col)
        accepted = marked.where(F.col("reason").isNull() & ~F.col("late")).select(*DECISION_COLUMNS)
        previous = self._read("decisions", [last]) if last is not None else None
        pool = accepted if previous is None else previous.select(*DECISION_COLUMNS).unionByName(accepted)
        decisions = cl.deciding_updates(pool).select(*DECISION_COLUMNS)

        top = marked.agg(F.max(F.unix_micros("event_time")).alias("m")).first()["m"]
        known = [x for x in (prior, top) if x is not None]
        new_max = max(known) if known else None

        attempt = uuid.uuid4().hex
        marked.select("update_id").write.mode("errorifexists").parquet(self._path("seen", batch_id, attempt))
        accepted.write.mode("errorifexists").parquet(self._path("accepted", batch_id, attempt))
        decisions.write.mode("errorifexists").parquet(self._path("decisions", batch_id, attempt))
        self.spark.createDataFrame([(new_max,)], "max_event_us bigint").write.mode("errorifexists").parquet(
            self._path("meta", batch_id, attempt)
        )
        self._emit_closed_windows(done, batch_id, attempt, new_max)
        self.fs.touch(os.path.join(self.state_dir, "_commits", f"{batch_id}-{attempt}"))

    def _emit_closed_windows(self, done: list[int], batch_id: int, attempt: str, max_event_us: int | None) -> None:
        if max_event_us is None:
            return
        previous = self._read("accepted", done)
        current = self.spark.read.parquet(self._path("accepted", batch_id, attempt))
        accepted = current if previous is None else previous.unionByName(current)
        watermark_us = max_event_us - cl.HOUR_US
        emitted = self._read("emitted", done)
        windows = cl.hourly_activity(accepted).where(
            F.unix_micros("window_start") + F.lit(cl.HOUR_US) <= F.lit(watermark_us)
        )
        if emitted is not None:
            windows = windows.join(emitted.select("window_start"), "window_start", "left_anti")
        windows.write.mode("errorifexists").parquet(self._path("emitted", batch_id, attempt))

    def current_links(self) -> DataFrame:
        """Links whose deciding update is an upsert, after the last committed batch."""
        done = self.committed()
        if not done:
            return self.spark.createDataFrame(
                [], "src string, dst string, weight decimal(28,12), update_id bigint, event_time timestamp"
            )
        return cl.current_links(self._read("decisions", [done[-1]]))

    def window_activity(self) -> DataFrame:
        """Hourly activity of all accepted updates (emitted and still open windows)."""
        accepted = self._read("accepted", self.committed())
        if accepted is None:
            return self.spark.createDataFrame(
                [], "window_start timestamp, upserts bigint, deletes bigint, links bigint"
            )
        return cl.hourly_activity(accepted)

    def emitted_windows(self) -> DataFrame | None:
        """Windows emitted so far because the watermark passed their end."""
        return self._read("emitted", self.committed())


def start_link_stream(
    updates: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True
) -> tuple[StreamingQuery, LinkStateStream]:
    """Start applying a streaming DataFrame of link updates to ``state_dir``."""
    sink = LinkStateStream(updates.sparkSession, state_dir)
    writer = updates.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), sink
