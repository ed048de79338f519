"""Mentions of community members in the corpus, and attribution of communities to sources.

A token mentions a member when it equals the member's name exactly: case,
punctuation and Unicode are compared byte for byte, and every occurrence counts.

The member table (one row per character) is joined to the token stream with a
broadcast hash join when a count shows it is small, so tokens are matched where
they are read and only mentions reach a shuffle. Corpus rows delivered twice
are copies; their mentions are de-duplicated on ``(file_name, line_no, pos)``,
which moves far less data than de-duplicating the text lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelweave.session import maybe_broadcast
from labelweave.sources.corpus import restrict_to_prefix, token_occurrences


def match_mentions(
    lines: DataFrame, members: DataFrame, prefix: str | None = None, keep_copies: bool = False
) -> DataFrame:
    """``source, file_name, line_no, pos, node, label`` (+ ``file_modified`` when present).

    ``lines`` are raw corpus rows ``(file_name, line_no, text, ...)``, possibly
    with repeated copies; ``members`` is ``(label, node)`` with one row per node. ``keep_copies`` leaves the
    mentions of repeated rows in, for uses that absorb them anyway, and saves the shuffle.
    """
    tokens = token_occurrences(restrict_to_prefix(lines, prefix))
    names = maybe_broadcast(members.select(F.col("node").alias("token"), "label"))
    hits = tokens.join(names, "token").withColumnRenamed("token", "node")
    extra = ["file_modified"] if "file_modified" in lines.columns else []
    return (hits if keep_copies else hits.dropDuplicates(["file_name", "line_no", "pos"])).select(
        "source", "file_name", "line_no", "pos", "node", "label", *extra
    )


def mention_counts(mentions: DataFrame) -> DataFrame:
    """``label, source, mentions``: occurrences per community and source."""
    return mentions.groupBy("label", "source").agg(F.count(F.lit(1)).alias("mentions"))


def dominant_source(counts: DataFrame) -> DataFrame:
    """``label, source, mentions``: the most-mentioning source per label, smallest name on ties."""
    best = counts.groupBy("label").agg(
        F.min_by(
            F.struct("source", "mentions"),
            F.struct((-F.col("mentions")).alias("k1"), F.col("source").alias("k2")),
        ).alias("b")
    )
    return best.select("label", F.col("b.source").alias("source"), F.col("b.mentions").alias("mentions"))


def members_by_source(members: DataFrame, attribution: DataFrame) -> DataFrame:
    """``source, node, label``: each member under its community's source (NULL when none).

    ``members`` holds one row per node, as :func:`parse_membership` returns it. The
    attribution has one row per label; it is derived from the whole mention count,
    so its size is left to AQE's run-time broadcast decision rather than counted
    up front, which would compute it twice.
    """
    attr = attribution.select("label", "source")
    return members.select("label", "node").join(attr, "label", "left").select(
        "source", "node", "label"
    )


def member_mentions(mentions: DataFrame) -> DataFrame:
    """``node, source, label, mentions, lines`` per member and source."""
    return mentions.groupBy("node", "source").agg(
        F.first("label").alias("label"),
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("file_name", "line_no").alias("lines"),
    )


def unmentioned_members(members: DataFrame, mentions: DataFrame) -> DataFrame:
    """Members with no mention at all."""
    seen = mentions.select("node").distinct()
    return members.join(seen, "node", "left_anti").select("label", "node")


def top_per_group(df: DataFrame, group: str, item: str, value: str, k: int = 3) -> DataFrame:
    """The ``k`` rows per ``group`` with the largest ``value``, ``item`` ascending on ties."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(item).asc())
    return (
        df.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", item, value)
    )


def top_members_per_community(mentions: DataFrame, k: int = 3) -> DataFrame:
    """``label, rank, node, mentions``: the most mentioned members of each community."""
    per_node = mentions.groupBy("label", "node").agg(F.count(F.lit(1)).alias("mentions"))
    return top_per_group(per_node, "label", "node", "mentions", k)


def top_sources_per_community(counts: DataFrame, k: int = 3) -> DataFrame:
    """``label, rank, source, mentions``: the sources mentioning each community most."""
    return top_per_group(counts, "label", "source", "mentions", k)


def source_community_shares(counts: DataFrame) -> DataFrame:
    """``label, source, mentions, share`` of the label's mentions over all sources."""
    totals = counts.groupBy("label").agg(F.sum("mentions").alias("total"))
    return counts.join(totals, "label").select(
        "label",
        "source",
        "mentions",
        (F.col("mentions") / F.col("total")).cast("double").alias("share"),
    )
