"""Spellings of one name that differ only in case or surrounding white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelweave.functions import SUM_TYPE, simple_lower
from labelweave.operators.links import merge_repeated_links

# The six ASCII white-space characters and the ideographic space.
_SURROUNDING = " \t\n\x0b\f\r　"


def variant_key(name: Column) -> Column:
    """What all variants of a name have in common: the name trimmed and in simple lower case."""
    return simple_lower(F.btrim(name, F.lit(_SURROUNDING)))


def unified_names(edges: DataFrame) -> DataFrame:
    """``node, unified``: for each endpoint its most linked variant, the smallest name on ties.

    A self-loop counts as one edge of its node.
    """
    ends = merge_repeated_links(edges).select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node"), "n_rows")
    nodes = ends.groupBy("node").agg(F.sum("n_rows").alias("links")).withColumn("key", variant_key(F.col("node")))
    best = nodes.groupBy("key").agg(F.min_by("node", F.struct(-F.col("links"), "node")).alias("unified"))
    return nodes.join(best, "key").select("node", "unified")


def rewire(edges: DataFrame, names: DataFrame) -> DataFrame:
    """``src, dst, weight, n_rows``: edges between unified names, merged per ordered pair.

    Only the few names that change are joined. Links between variants become self-loops.
    """
    changed = names.where(F.col("node") != F.col("unified"))
    links = merge_repeated_links(edges)
    for end in ("src", "dst"):
        new = changed.select(F.col("node").alias(end), F.col("unified").alias(f"new_{end}"))
        links = links.join(new, end, "left").withColumn(end, F.coalesce(f"new_{end}", end)).drop(f"new_{end}")
    return links.groupBy("src", "dst").agg(
        F.sum("weight").cast(SUM_TYPE).alias("weight"), F.sum("n_rows").alias("n_rows")
    )
