"""Ranks, unified names and comparisons of communities on small graphs with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from labelweave.operators.components import connected_components
from labelweave.operators.importance import pagerank, pass_on
from labelweave.operators.name_variants import rewire, unified_names
from labelweave.session import bucketed_table

EDGES = "src string, dst string, weight decimal(28,12)"


def edges(spark, rows):
    from decimal import Decimal

    return spark.createDataFrame([(a, b, Decimal(str(w))) for a, b, w in rows], EDGES)


def exact_ranks(rows):
    """The linear system solved directly."""
    names = sorted({x for a, b, _ in rows for x in (a, b)})
    n, at = len(names), {x: i for i, x in enumerate(names)}
    flow = np.zeros((n, n))
    for a, b, w in rows:
        flow[at[b], at[a]] += max(w, 0)
    total = flow.sum(axis=0)
    flow = np.where(total > 0, flow / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


@pytest.mark.parametrize(
    "rows",
    [
        [("a", "b", 1), ("b", "c", 0.5), ("b", "a", 1.5), ("c", "c", 2), ("d", "a", 0), ("d", "b", -1), ("a", "b", 3)],
        [(f"n{i:02d}", f"n{i + 1:02d}", 1) for i in range(30)],
    ],
)
def test_pagerank_is_within_its_bound(spark, rows):
    got = {r.node: r.pagerank for r in pagerank(edges(spark, rows)).collect()}
    want = exact_ranks(rows)
    assert got.keys() == want.keys()
    assert all(abs(got[x] - want[x]) <= 0.001 * want[x] for x in want)
    assert sum(got.values()) == pytest.approx(1)


def test_pagerank_without_edges(spark):
    assert pagerank(edges(spark, []).limit(0)).collect() == []


def test_pagerank_rounds_shuffle_only_sums_and_broadcast_nothing(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = spark.createDataFrame([(0, 1, 1.0), (1, 0, 0.5), (1, 2, 0.5)], "src long, dst long, share double")
    nodes = spark.createDataFrame([(0, False, 0.4), (1, False, 0.4), (2, True, 0.2)], "id long, dangling boolean, rank double")
    step = pass_on(bucketed_table(links, "src", parts, "test")[0], bucketed_table(nodes, "id", parts, "test")[0])
    plan = step._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("Exchange") == 1
    assert {r.id: round(r.inflow, 9) for r in step.collect()} == {0: 0.2, 1: 0.4, 2: 0.2}


def test_variants_take_the_most_linked_spelling(spark):
    rows = [("Kavel", "Oma", 1), ("kavel ", "Oma", 2), ("Kavel", "kavel", 0.5), ("OMA　", "oma", 1), ("Kavel,jr", "Oma", 1)]
    graph = edges(spark, rows)
    names = unified_names(graph)
    assert {r.node: r.unified for r in names.collect()} == {
        "Kavel": "Kavel", "kavel ": "Kavel", "kavel": "Kavel",
        "Oma": "Oma", "OMA　": "Oma", "oma": "Oma", "Kavel,jr": "Kavel,jr",
    }
    got = {(r.src, r.dst): (float(r.weight), r.n_rows) for r in rewire(graph, names).collect()}
    assert got == {
        ("Kavel", "Oma"): (3, 2), ("Kavel", "Kavel"): (0.5, 1), ("Oma", "Oma"): (1, 1), ("Kavel,jr", "Oma"): (1, 1),
    }
