"""Approximate answers from mergeable sketches, for inputs too large to count exactly.

Every sketch here is a built-in aggregate: each task builds a partial sketch
of bounded size and the partial sketches are merged, so memory does not grow
with the data.

* distinct members per source: HyperLogLog (``lgConfigK = 14``, relative
  standard error about 0.8%);
* mention counts per (label, source): a theta sketch of the mention
  occurrence keys ``(file_name, line_no, pos)``. Counting distinct occurrence
  keys counts every mention once and also absorbs repeated corpus rows, so no
  de-duplication shuffle is needed; ``lgNomEntries = 16`` keeps counts below
  65,536 exact and larger ones within about 0.4%;
* heavy names: a frequent-items sketch tracking up to 100,000 items, reporting
  names whose estimate reaches 0.1% of all mentions;
* degree quantiles: ``percentile_approx`` with accuracy 10,000 (rank error at
  most 0.0001).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_members(mentions: DataFrame) -> DataFrame:
    """``source, members_est``: estimated distinct mentioned nodes per source."""
    return mentions.groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("node", 14)).cast("double").alias("members_est")
    )


def approx_mention_counts(hits: DataFrame) -> DataFrame:
    """``label, source, mentions_est`` from theta sketches of occurrence keys.

    ``hits`` are token matches that may include repeated corpus rows.
    """
    key = F.concat_ws("\u0001", F.col("file_name"), F.col("line_no").cast("string"), F.col("pos").cast("string"))
    return hits.groupBy("label", "source").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(key, 16)).cast("double").alias("mentions_est")
    )


def approx_heavy_names(mentions: DataFrame, share: float = 0.001, k: int = 2000) -> DataFrame:
    """``node, mentions_est`` for names whose estimated count reaches ``share`` of all mentions."""
    summary = mentions.agg(
        F.expr("approx_top_k(node, {k}, 100000)".format(k=k)).alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = summary.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias("node"), F.col("t.count").cast("double").alias("mentions_est"), "n"
    )
    return items.where(F.col("mentions_est") >= F.lit(share) * F.col("n")).select("node", "mentions_est")


def approx_degree_quantiles(degrees: DataFrame) -> DataFrame:
    """``q, out_degree`` for q in 0.5, 0.9, 0.99 and 0.999 over nodes with out-edges."""
    qs = degrees.where(F.col("out_degree") > 0).agg(
        F.percentile_approx("out_degree", QUANTILES, 10000).alias("v")
    )
    return qs.select(
        F.posexplode("v").alias("i", "out_degree")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("out_degree").cast("bigint").alias("out_degree"),
    )
