"""PageRank of the weighted link graph, with a bound on the error of every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from labelweave.operators.propagation import initial_labels
from labelweave.session import bucketed_table, checkpoint, drop_bucketed_table


def pass_on(shares: DataFrame, ranks: DataFrame) -> DataFrame:
    """``id, dangling, before, inflow``: each node's rank and what it gets from others.

    ``shares(src, dst, share)`` and ``ranks(id, dangling, rank)`` are stored in the same buckets, by source and
    by node. They meet where they are read, so only the sums per target are shuffled, and none goes through the driver.
    """
    sent = shares.join(ranks.select(F.col("id").alias("src"), "rank").hint("shuffle_hash"), "src")
    sums = sent.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
    return ranks.join(sums.hint("shuffle_hash"), "id", "left").select(
        "id", "dangling", F.col("rank").alias("before"), F.coalesce("inflow", F.lit(0.0)).alias("inflow")
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """``node, pagerank`` for every endpoint of ``edges``; the values sum to 1.

    A node passes its rank on in proportion to the weights of its out-edges. Edges
    without a positive weight carry nothing; nodes that have no other edges spread their rank
    over all nodes. Every value lies within ``tolerance`` (relative) of the exact solution.

    The bound comes from the last change. Each node holds at least the base share
    ``(1 - damping) / nodes``. When no value changed by more than ``tolerance`` times the base
    share, all later changes together are at most ``tolerance`` times the exact value.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = checkpoint(initial_labels(edges).withColumnRenamed("label", "id"))
    carrying = edges.where("weight > 0").groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    totals = carrying.groupBy("src").agg(F.sum("weight").alias("total"))
    numbered = (
        carrying.join(totals, "src")
        .join(ids.select(F.col("node").alias("src"), F.col("id").alias("u")), "src")
        .join(ids.select(F.col("node").alias("dst"), F.col("id").alias("v")), "dst")
        .select(F.col("u").alias("src"), F.col("v").alias("dst"), (F.col("weight") / F.col("total")).alias("share"))
    )
    shares, *shares_table = bucketed_table(numbered.repartition(parts, "src"), "src", parts, "shares")
    senders = shares.select(F.col("src").alias("id")).distinct().withColumn("carries", F.lit(True))
    nodes = checkpoint(ids.join(senders, "id", "left").select("id", F.col("carries").isNull().alias("dangling")))
    counts = nodes.agg(F.count(F.lit(1)), F.count_if("dangling")).first()
    n = int(counts[0])
    if n == 0:
        return ids.select("node", F.lit(0.0).alias("pagerank"))
    base, lost = (1 - damping) / n, counts[1] / n
    start = nodes.withColumn("rank", F.lit(1.0 / n)).repartition(parts, "id")
    ranks, *table = bucketed_table(start, "id", parts, "ranks")
    while True:
        step = pass_on(shares, ranks).withColumn("rank", F.lit(base) + damping * (F.col("inflow") + F.lit(lost / n)))
        seen = Observation()
        observed = step.observe(
            seen,
            F.max(F.abs(F.col("rank") - F.col("before"))).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("lost"),
        )
        previous = table
        ranks, *table = bucketed_table(observed.select("id", "dangling", "rank"), "id", parts, "ranks")
        drop_bucketed_table(spark, *previous)
        lost = seen.get["lost"]
        if seen.get["change"] <= tolerance * base:
            drop_bucketed_table(spark, *shares_table)
            return ids.join(ranks, "id").select("node", F.col("rank").alias("pagerank"))
