"""One graph file per source, with the characters attributed to it, for viewing graphs too large as a whole."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelweave.operators.communities import unknown_endpoints
from labelweave.operators.ranking import number_rows
from labelweave.session import checkpoint, maybe_broadcast
from labelweave.sinks.gexf import write_gexf_documents


def _with_endpoints(edges: DataFrame, members: DataFrame) -> DataFrame:
    """``edges`` with the source of either endpoint, and whether it is a member at all."""
    known = maybe_broadcast(members.select("node", "source"))
    for end in ("src", "dst"):
        of = known.select(F.col("node").alias(end), F.col("source").alias(f"{end}_source"), F.lit(True).alias(f"{end}_member"))
        edges = edges.join(of, end, "left")
    return edges


def _link_counts(placed: DataFrame) -> DataFrame:
    """Per source: links inside its document, to members outside it, and to names that aren't members."""
    inside = F.col("src_source") == F.col("dst_source")
    ends = [
        F.struct(
            F.col(f"{end}_source").alias("source"),
            F.when(inside, "links").when(F.col(f"{other}_member"), "outside_links").otherwise("unknown_links").alias("kind"),
        )
        for end, other in (("src", "dst"), ("dst", "src"))
    ]
    told = placed.select(F.explode(F.array_distinct(F.when(inside, F.array(ends[0])).otherwise(F.array(*ends)))).alias("e"))
    kinds = ("links", "outside_links", "unknown_links")
    return (
        told.select("e.*")
        .where("source is not null")
        .groupBy("source")
        .agg(*(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    )


def export_source_graphs(edges: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Write a GEXF document per source under ``out_dir/graphs`` and return what each holds.

    ``edges(src, dst, weight)``; ``members(source, node, label)`` with one row per node. A document has its source's members,
    tagged with their label, and every edge between two of them. Members without a source are in none. Edges with an
    endpoint that isn't a member are errors, listed in ``out_dir/unknown_endpoints``.

    Returns ``source, nodes, communities, links, outside_links, unknown_links``.
    """
    members = checkpoint(members)
    unknown_endpoints(edges, members).write.mode("errorifexists").parquet(os.path.join(out_dir, "unknown_endpoints"))
    placed = checkpoint(_with_endpoints(edges, members))
    listed = members.where("source is not null")
    nodes = listed.select(
        F.col("source").alias("document"), F.col("node").alias("id"), F.col("node").alias("label"), F.col("label").alias("tag")
    )
    inside = placed.where(F.col("src_source") == F.col("dst_source")).select(
        F.col("src_source").alias("document"), "src", "dst", F.col("weight").cast("float").alias("weight")
    )
    numbered = number_rows(inside, ["document", "src", "dst", "weight"], name="number")
    first = numbered.groupBy("document").agg(F.min("number").alias("first"))
    links = numbered.join(first, "document").withColumn("link_id", F.col("number") - F.col("first"))
    write_gexf_documents(nodes, links, os.path.join(out_dir, "graphs"))

    contents = listed.groupBy("source").agg(F.count(F.lit(1)).alias("nodes"), F.count_distinct("label").alias("communities"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("links", "outside_links", "unknown_links")]
    return contents.join(_link_counts(placed), "source", "left").select("source", "nodes", "communities", *counts)
