"""Weakly connected components by contracting every component to a star.

Two steps alternate over the edge set. The first links each node's larger
neighbours to its smallest neighbour, the second links its smaller neighbours
there. Neither adds edges nor joins two components, and together they shorten
paths geometrically, so a chain of a thousand nodes takes about ten rounds. The
loop ends when the edges no longer change: each component is then a star around
its smallest node.

Before that, every node is merged into its smallest neighbour for as long as this
at least halves the edges. In a dense graph, few of them are left for the stars.
What is left after a merge is kept in as few partitions as it needs, and small tables
of merged nodes are broadcast, so the later merges take few tasks and shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelweave.operators.links import graph_nodes
from labelweave.session import checkpoint, maybe_broadcast

# Rows that a partition of the edges or nodes kept between two steps holds on average.
ROWS_PER_PARTITION = 200_000
# Largest table of merged nodes that is broadcast.
SMALL_ROWS, SMALL_BYTES = 200_000, 8 << 20


def _sized(table: DataFrame, rows: int) -> DataFrame:
    """``table``, which has at most ``rows`` rows, in as few partitions as they need."""
    return table.coalesce(max(1, -(-rows // ROWS_PER_PARTITION)))


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One round over edges ``(a, b)`` with ``a > b``; returns edges of the same form."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest(both).select("a", F.least("a", "low").alias("low"))
    larger = (
        both.join(low, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    ).distinct()
    low = _smallest(larger)
    smaller = larger.join(low, "a").where(F.col("b") != F.col("low"))
    return (
        smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(low.select("a", F.col("low").alias("b")))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    digest = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def _merged(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, low``: each node and the smallest of it and its neighbours; and the edges that are left between those."""
    parts = edges.rdd.getNumPartitions()
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _smallest(both).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    low = maybe_broadcast(checkpoint(low.coalesce(2 * parts)), SMALL_ROWS, SMALL_BYTES)
    moved = (
        edges.join(low.select(F.col("node").alias("a"), F.col("low").alias("low_a")), "a")
        .join(low.select(F.col("node").alias("b"), F.col("low").alias("low_b")), "b")
        .where(F.col("low_a") != F.col("low_b"))
        .select(F.greatest("low_a", "low_b").alias("a"), F.least("low_a", "low_b").alias("b"))
        .distinct()
    )
    return low, checkpoint(moved.coalesce(parts))


def component_roots(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every node that an undirected edge links to another node.

    ``pairs`` has two columns of one orderable type. ``component`` is the smallest
    node of the component, which gets a row too. Nulls and self-loops link nothing.
    """
    a, b = (F.col(c) for c in pairs.columns)
    edges = checkpoint(
        pairs.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    state, merges = _state(edges), []
    while state[0]:
        low, edges = _merged(_sized(edges, state[0]))
        before, state = state, _state(edges)
        merges.append((low, state[0]))
        if 2 * state[0] > before[0]:
            break
    while state[0]:
        edges = checkpoint(_sized(_towards_smallest(edges), state[0]))
        before, state = state, _state(edges)
        if state == before:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    found = members.unionByName(roots)
    for low, n_left in reversed(merges):
        if 2 * n_left <= SMALL_ROWS:
            found = maybe_broadcast(found, SMALL_ROWS, SMALL_BYTES)
        # A node without edges after a merge is the smallest of its component.
        found = low.join(found.withColumnRenamed("node", "low"), "low", "left").select(
            "node", F.coalesce("component", "low").alias("component")
        )
    return found


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component, size``: component = smallest node name in the component."""
    comp = graph_nodes(edges).join(component_roots(edges.select("src", "dst")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("node", "component", "size")
