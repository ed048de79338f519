"""Components of chains, stars and separate parts."""

from __future__ import annotations

import random

from labelweave.operators.components import _merged, component_roots, connected_components


def test_long_chain_is_one_component(spark):
    """The smallest name sits at the far end, so a label would have to travel the whole chain."""
    names = [f"n{i:04d}" for i in range(1000)]
    edges = spark.createDataFrame([(names[i + 1], names[i]) for i in range(999)], "src string, dst string")
    got = connected_components(edges).collect()
    assert {(r["component"], r["size"]) for r in got} == {("n0000", 1000)}
    assert len(got) == 1000


def test_shuffled_chain_and_separate_parts(spark):
    order = list(range(400))
    random.Random(3).shuffle(order)
    chain = [(order[i], order[i + 1]) for i in range(399)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    pairs = spark.createDataFrame(chain + star + [(2000, 2000), (5000, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in component_roots(pairs).collect()}
    assert got == {i: 0 for i in range(400)} | {i: 1000 for i in range(1000, 1050)}


def test_self_loop_alone_and_no_edges(spark):
    loop = spark.createDataFrame([("x", "x")], "src string, dst string")
    assert [tuple(r) for r in connected_components(loop).collect()] == [("x", "x", 1)]
    assert connected_components(loop.limit(0)).collect() == []


def test_dense_parts_are_merged_at_once(spark):
    """Where all nodes know each other, no edge is left for further rounds."""
    pairs = [(base + i, base + j) for base in (0, 100) for i in range(20) for j in range(i)]
    low, left = _merged(spark.createDataFrame(pairs, "a long, b long"))
    assert left.count() == 0
    assert {(r.node, r.low) for r in low.collect()} == {(base + i, base) for base in (0, 100) for i in range(20)}


def test_merges_keep_small_tables_in_few_partitions(spark):
    """However many partitions a shuffle has, what a merge leaves needs no more than the edges before it."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)], "a long, b long").coalesce(1)
    spark.conf.set(name, "false")
    try:
        low, left = _merged(edges)
        assert left.rdd.getNumPartitions() == 1
        assert low.rdd.getNumPartitions() <= 2
    finally:
        spark.conf.unset(name)
