"""Operators on the weighted directed link graph ``edges(src, dst, weight)``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelweave.functions import SUM_TYPE, is_writable_name, weight_from_double
from labelweave.operators.ranking import number_rows


def clean_links(links: DataFrame) -> DataFrame:
    """Valid edges of a raw link table: ``src, dst, weight decimal(28,12)``.

    Rows with a null ``dst`` or a null, NaN or infinite weight are dropped (see
    :func:`link_quarantine`); everything else is kept as is, including repeated
    rows, self-loops and zero or negative weights. Names are exact strings.
    """
    return links.select(
        "src", "dst", weight_from_double(F.col("weight")).alias("weight")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("weight").isNotNull())


def link_quarantine(links: DataFrame) -> DataFrame:
    """Raw link rows with a problem, and the first reason that applies.

    ``null_dst`` and ``bad_weight`` are the rows :func:`clean_links` drops;
    ``unwritable_name`` rows are valid edges that the text formats cannot carry.
    """
    reason = (
        F.when(F.col("dst").isNull(), F.lit("null_dst"))
        .when(weight_from_double(F.col("weight")).isNull(), F.lit("bad_weight"))
        .when(
            ~is_writable_name(F.col("src")) | ~is_writable_name(F.col("dst")),
            F.lit("unwritable_name"),
        )
    )
    return links.select("src", "dst", "weight", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def merge_repeated_links(edges: DataFrame) -> DataFrame:
    """One edge per ordered pair: summed weight and the number of rows merged."""
    return edges.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n_rows")
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct node names occurring as ``src`` or ``dst``."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    )


def inverse_adjacency(edges: DataFrame) -> DataFrame:
    """For each edge target: ``node, in_edges`` sorted by source then weight, repeats kept."""
    return edges.groupBy(F.col("dst").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("src", "weight"))).alias("in_edges")
    )


def out_adjacency(edges: DataFrame) -> DataFrame:
    """For each edge source: ``src, out_edges`` sorted by target then weight, repeats kept."""
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "weight"))).alias("out_edges")
    )


def node_degrees(edges: DataFrame) -> DataFrame:
    """Degree and weighted strength of every node in both directions.

    Each edge is emitted once for its source and once for its target and then
    summed per node, so one shuffle serves both directions and partial
    aggregation absorbs high-degree nodes.
    """
    zero = F.lit(0).cast(SUM_TYPE)
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("src").alias("node"),
                    F.lit(1).alias("o"),
                    F.lit(0).alias("i"),
                    F.col("weight").cast(SUM_TYPE).alias("ow"),
                    zero.alias("iw"),
                    (F.col("src") == F.col("dst")).cast("int").alias("s"),
                ),
                F.struct(
                    F.col("dst").alias("node"),
                    F.lit(0).alias("o"),
                    F.lit(1).alias("i"),
                    zero.alias("ow"),
                    F.col("weight").cast(SUM_TYPE).alias("iw"),
                    F.lit(0).alias("s"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("node").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("ow").cast(SUM_TYPE).alias("out_strength"),
        F.sum("iw").cast(SUM_TYPE).alias("in_strength"),
        F.sum("s").cast("bigint").alias("self_loops"),
    )


def top_hubs(degrees: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nodes with most outgoing links (name ascending on ties), ranked from 1."""
    top = degrees.orderBy(F.col("out_degree").desc(), F.col("node").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("out_degree").desc(), F.col("node").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "node", "out_degree", "out_strength", "in_degree"
    )


def dangling_nodes(degrees: DataFrame) -> DataFrame:
    """Nodes without an outgoing or without an incoming edge."""
    return degrees.where((F.col("out_degree") == 0) | (F.col("in_degree") == 0)).select(
        "node",
        (F.col("out_degree") > 0).alias("has_out"),
        (F.col("in_degree") > 0).alias("has_in"),
    )


def weight_sum_check(edges: DataFrame) -> DataFrame:
    """Sources whose out-weights miss 1 by more than six-place printing can explain."""
    sums = edges.groupBy("src").agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("weight").alias("weight_sum")
    )
    slack = F.lit(Decimal("0.0000005")) * F.col("out_degree") + F.lit(Decimal("0.000001"))
    return sums.where(F.abs(F.col("weight_sum") - F.lit(1)) > slack).select(
        "src", "out_degree", F.col("weight_sum").cast(SUM_TYPE).alias("weight_sum")
    )


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` linked both ways, with the summed weight each way."""
    merged = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("w"))
    )
    forward = merged.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("w_ab")
    )
    backward = merged.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("w").alias("w_ba")
    )
    return forward.join(backward, ["a", "b"]).select(
        "a", "b", F.col("w_ab").cast(SUM_TYPE).alias("w_ab"), F.col("w_ba").cast(SUM_TYPE).alias("w_ba")
    )


def numbered_links(edges: DataFrame) -> DataFrame:
    """Edges with ``link_id``: zero-based row number in ``(src, dst, weight)`` order."""
    return number_rows(edges, ["src", "dst", "weight"], name="link_id")
