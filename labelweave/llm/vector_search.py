"""Exact top-k search by inner product with cover trees over queries and data.

The vectors are dealt into blocks. Where a block of queries meets a block of data, both are
indexed by a cover tree, whose nodes know a centre and the radius around it that covers
their vectors. For a pair of nodes these bound every inner product between them. A pair
is dropped when the bound is below the worst k-th score that the node's queries already
have; only leaves that survive are multiplied out. The best of all blocks are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64
# Each level of a tree covers its nodes with balls of this fraction of the radius above.
SHRINK = 0.7


@dataclass
class Node:
    """A cover-tree node: its vectors' positions, a centre and the covering radius."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """Index ``vectors``; every child covers vectors within its radius of one of them."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    far = np.linalg.norm(vectors[rows] - vectors[centre], axis=1)
    radius = float(far.max())
    node = Node(rows, vectors[centre], radius, float(np.linalg.norm(vectors[centre])))
    if len(rows) <= LEAF or radius == 0:
        return node
    nearest, owner, centres = far, np.zeros(len(rows), int), [centre]
    # The vector farthest from all centres becomes the next one, until all are covered.
    while nearest.max() > SHRINK * radius and len(centres) < len(rows) // (LEAF // 4):
        centres.append(int(rows[nearest.argmax()]))
        distance = np.linalg.norm(vectors[rows] - vectors[centres[-1]], axis=1)
        owner[distance < nearest] = len(centres) - 1
        nearest = np.minimum(nearest, distance)
    if len(centres) > 1:
        node.children = [cover_tree(vectors, rows[owner == i], c) for i, c in enumerate(centres)]
    return node


class _Search:
    """One block of queries against one block of data."""

    def __init__(self, queries: pd.DataFrame, data: pd.DataFrame, k: int):
        self.k = k
        self.q, self.d = np.stack(queries["vector"].to_list()), np.stack(data["vector"].to_list())
        self.q_row, self.d_row = queries["row"].to_numpy(), data["row"].to_numpy()
        self.d_id = data["vec_id"].to_numpy()
        exact = float(np.abs(self.q).max()) * float(np.abs(self.d).max()) * self.q.shape[1] < 2**53
        self.kind = np.float64 if exact else np.int64
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.q)
        self.worst = np.full(len(self.q), -np.inf)

    def run(self) -> None:
        self.visit(cover_tree(self.q.astype(float)), [cover_tree(self.d.astype(float))])

    def visit(self, query: Node, nodes: list[Node]) -> None:
        while nodes:
            centres, radii, norms = (np.array([getattr(n, a) for n in nodes]) for a in ("centre", "radius", "norm"))
            bound = centres @ query.centre + query.radius * norms + radii * query.norm + radii * query.radius
            bound += 1e-9 * (np.abs(bound) + 1)
            order = np.argsort(-bound)
            if query.children and all(n.radius <= query.radius or not n.children for n in nodes):
                kept = [nodes[i] for i in order if bound[i] >= self.worst[query.rows].min()]
                for child in query.children:
                    self.visit(child, kept)
                return
            nodes, closer = [nodes[i] for i in order], []
            for node, most in zip(nodes, bound[order]):
                if most < self.worst[query.rows].min():
                    break
                if node.children:
                    closer += node.children
                elif query.children:
                    closer.append(node)
                else:
                    self.compare(query.rows, node.rows)
            nodes = closer

    def compare(self, queries: np.ndarray, data: np.ndarray) -> None:
        scores = (self.q[queries].astype(self.kind) @ self.d[data].astype(self.kind).T).astype(np.int64)
        for q, row in zip(queries, scores):
            good = np.flatnonzero((row >= self.worst[q]) & (self.d_row[data] != self.q_row[q]))
            if len(good):
                known, at = self.best[q]
                known, at = np.append(known, row[good]), np.append(at, data[good])
                top = np.lexsort((self.d_id[at], -known))[: self.k]
                self.best[q] = known[top], at[top]
                if len(top) == self.k:
                    self.worst[q] = known[top[-1]]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products, exactly.

    Both frames have ``row`` (unique; equal in both for the same row), ``vec_id`` and ``vector``,
    an array of longs. A query's own row is no candidate; a repeated row is. Ties go to the
    smaller ``vec_id``. Only vectors of equal length are compared. Null vectors and rows
    without an id take no part. With fewer than ``k`` candidates, all are returned.
    """
    usable = F.col("vector").isNotNull() & F.col("vec_id").isNotNull() & (F.size("vector") > 0)
    sides = [d.where(usable).select("row", "vec_id", "vector", F.size("vector").alias("dims")) for d in (vectors, queries)]
    blocks, groups = (max(1, math.ceil(side.count() / block_rows)) for side in sides)
    block, group = F.pmod(F.xxhash64("row"), F.lit(blocks)), F.pmod(F.xxhash64("row"), F.lit(groups))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "block", "group"]
    data = sides[0].withColumn("block", block.cast("int")).withColumn("group", every(groups)).groupBy(*keys)
    asked = sides[1].withColumn("group", group.cast("int")).withColumn("block", every(blocks)).groupBy(*keys)

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(asked):
            found = _Search(asked, data, k)
            found.run()
            for row, query, (scores, at) in zip(asked["row"], asked["vec_id"], found.best):
                out += [(row, query, found.d_id[i], s) for s, i in zip(scores, at)]
        return pd.DataFrame(out, columns=["row", "query_id", "vec_id", "score"])

    found = data.cogroup(asked).applyInPandas(search, "row long, query_id long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def scaled_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``row, vec_id, vector`` with every component as ``floor(scale * x)``.

    Vectors that are null or hold a null, infinite or NaN component become null.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    return embeddings.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.when(finite, whole).alias("vector")
    )
