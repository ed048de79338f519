"""Agreement between two partitions of the same nodes: the adjusted Rand index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(x):
    return x * (x - 1) / 2


def adjusted_rand_index(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row ``nodes, state_labels, membership_labels, ari`` over nodes in both partitions.

    ``a`` and ``b`` are ``(node, label)``. The contingency table is built with
    two grouped aggregations; only one-row totals are combined at the end.
    """
    joined = a.select("node", F.col("label").alias("la")).join(
        b.select("node", F.col("label").alias("lb")), "node"
    )
    cells = joined.groupBy("la", "lb").agg(F.count(F.lit(1)).cast("double").alias("nij"))
    per_a = cells.groupBy("la").agg(
        F.sum("nij").alias("ai"), F.sum(_pairs(F.col("nij"))).alias("s")
    )
    tot_a = per_a.agg(
        F.sum("ai").alias("n"),
        F.sum("s").alias("S"),
        F.sum(_pairs(F.col("ai"))).alias("SA"),
        F.count(F.lit(1)).alias("state_labels"),
    )
    per_b = cells.groupBy("lb").agg(F.sum("nij").alias("bj"))
    both = tot_a.select(
        "*",
        per_b.agg(F.sum(_pairs(F.col("bj")))).scalar().alias("SB"),
        per_b.agg(F.count(F.lit(1))).scalar().alias("membership_labels"),
    )
    n = F.coalesce(F.col("n"), F.lit(0.0))
    expected = F.col("SA") * F.col("SB") / _pairs(n)
    denom = (F.col("SA") + F.col("SB")) / 2 - expected
    return both.select(
        n.cast("bigint").alias("nodes"),
        "state_labels",
        "membership_labels",
        F.when((_pairs(n) != 0) & (denom != 0), (F.col("S") - expected) / denom)
        .cast("double")
        .alias("ari"),
    )
