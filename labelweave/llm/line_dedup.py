"""Deletes runs of lines that the collection already holds further up.

A run is worth deleting when it has at least ``min_words`` words. The window at a
line is the shortest run of lines from there on that reaches this length, and its
fingerprint is the line with the smallest hash in it. Two equal runs of that length
contain equal windows, so they are certain to share a fingerprint, while most lines
need no comparison at all.

Fingerprints found at several positions are joined back to their positions, and every
window that holds one is compared with the earliest equal window. These windows cover a
repeated run from its first line on, but may stop short of its end, where no further
window fits. So the shortest run of that length up to each line is compared too, under the
fingerprint of the window that it starts with. Together they cover exactly the lines that
belong to a later copy, whichever earlier text agrees with it furthest. All but the earliest
copy of each run are cut out of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["row_id", "row_hash"]


def _lines(docs: DataFrame) -> DataFrame:
    """Each document's lines that have words: position, hash, words, and words before it."""
    lines = (
        docs.select(F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"), "text")
        .select(*KEY, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select(*KEY, "pos", F.xxhash64("line").alias("hash"), F.regexp_count("line", F.lit(r"\S+")).alias("words"))
        .where("words > 0")
        .repartition(*KEY)
        .dropDuplicates([*KEY, "pos"])
    )
    above = Window.partitionBy(*KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("before", F.coalesce(F.sum("words").over(above), F.lit(0)))


def _windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Each line with the window at it (``ahead``) and the shortest long enough run up to it (``behind``).

    Either is null where the text has too few words or, for ``behind``, where it is itself a window.
    ``selected`` marks one window for each position of a fingerprint.
    """
    ahead = Window.partitionBy(*KEY).orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy(*KEY).orderBy("upto").rangeBetween(1 - min_words, 0)
    order = Window.partitionBy(*KEY).orderBy("before")
    window = F.struct(
        "pos",
        F.max("pos").over(ahead).alias("last"),
        "before",
        F.sum("words").over(ahead).alias("words"),
        F.min(F.struct("hash", "pos")).over(ahead).alias("least"),
        F.xxhash64(F.collect_list("hash").over(ahead)).alias("content"),
    )
    ending = F.struct(
        F.first("pos").over(behind).alias("pos"),
        F.col("pos").alias("last"),
        F.first("before").over(behind).alias("before"),
        F.sum("words").over(behind).alias("words"),
        F.first("ahead.least").over(behind).alias("least"),
        F.xxhash64(F.collect_list("hash").over(behind)).alias("content"),
    )
    return (
        _lines(docs)
        .withColumn("upto", F.col("before") + F.col("words"))
        .withColumn("ahead", window)
        .withColumn("behind", ending)
        .select(
            *KEY,
            F.when(F.col("ahead.words") >= min_words, F.col("ahead")).alias("ahead"),
            F.when(F.col("behind.words") - F.col("words") >= min_words, F.col("behind")).alias("behind"),
            F.coalesce(F.lag("ahead.least.pos").over(order) != F.col("ahead.least.pos"), F.lit(True)).alias("selected"),
        )
    )


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``row_id, row_hash, runs``: the line ranges ``(first, last)`` of each text that repeat earlier ones."""
    windows = _windows(docs, min_words)
    shared = (
        windows.where(F.col("selected") & F.col("ahead").isNotNull())
        .groupBy(F.col("ahead.least.hash").alias("fingerprint"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    both = F.filter(F.array("ahead", "behind"), lambda w: w.isNotNull())
    candidates = (
        windows.select(*KEY, F.explode(both).alias("w"))
        .select(*KEY, "w.pos", "w.last", "w.before", "w.words", F.col("w.least.hash").alias("fingerprint"), "w.content")
        .join(shared.select("fingerprint"), "fingerprint")
    )
    same = ["fingerprint", "content", "words"]
    earliest = (
        candidates.groupBy(*same)
        .agg(F.min(F.struct(*KEY, "pos", "last")).alias("source"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    own = F.col("source.row_id").eqNullSafe(F.col("row_id")) & (F.col("source.row_hash") == F.col("row_hash"))
    later = candidates.join(earliest, same).where(~own | (F.col("pos") > F.col("source.last")))

    above = Window.partitionBy(*KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*KEY).orderBy("pos")
    # Counted in words, so that a run goes on over blank lines.
    starts = F.coalesce(F.col("before") > F.max(F.col("before") + F.col("words")).over(above), F.lit(True))
    return (
        later.select(*KEY, "pos", "last", starts.cast("int").alias("starts"))
        .withColumn("run", F.sum("starts").over(upto))
        .groupBy(*KEY, "run")
        .agg(F.min("pos").alias("first"), F.max("last").alias("last"))
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of line runs of ``min_words`` words or more, plus ``deleted_runs``.

    ``deleted_runs`` lists what was cut, as zero-based line ranges ``(first, last)``;
    it is empty for an untouched text. The earliest copy, by ``doc_id`` (nulls first) and
    position, stays, as do all shorter repeats. A text that consists of repeats becomes
    empty; null and empty texts stay as they are. Rows that repeat an id and its text
    are one document and get the same result. Other columns are passed on, except one that is
    itself named ``deleted_runs``.
    """
    runs = repeated_runs(docs, min_words)
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
    found = keyed.join(
        runs, F.col("doc.doc_id").eqNullSafe(F.col("row_id")) & (F.col("text_hash") == F.col("row_hash")), "left"
    )
    lines = F.split("doc.text", "\n")
    begins = F.concat(F.array(F.lit(0)), F.transform("runs", lambda r: r["last"] + 1))
    ends = F.concat(F.transform("runs", lambda r: r["first"]), F.array(F.size(lines)))
    kept = F.filter(F.arrays_zip(begins.alias("begin"), ends.alias("end")), lambda r: r["begin"] < r["end"])
    text = F.array_join(F.flatten(F.transform(kept, lambda r: F.slice(lines, r["begin"] + 1, r["end"] - r["begin"]))), "\n")
    nothing = F.array().cast("array<struct<first:int,last:int>>")
    changed = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(text)
    return found.select(
        *[changed.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c != "deleted_runs"],
        F.coalesce("runs", nothing).alias("deleted_runs"),
    )
