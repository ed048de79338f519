"""Label propagation: the voting rules on small graphs and agreement with a Python model."""

from __future__ import annotations

from decimal import Decimal

import pytest

from labelweave.jobs import graph as jg
from labelweave.operators import propagation as prop
from labelweave.operators.links import clean_links
from labelweave.sources.tables import read_table
from tests import model

SCHEMA = "src string, dst string, weight decimal(28,12)"

TWO_CLIQUES = [
    ("a", "b", "0.4"), ("a", "c", "0.35"), ("a", "d", "0.25"),
    ("b", "a", "0.4"), ("b", "c", "0.35"), ("b", "d", "0.25"),
    ("c", "a", "0.4"), ("c", "b", "0.35"), ("c", "d", "0.25"),
    ("d", "a", "0.4"), ("d", "b", "0.3"), ("d", "c", "0.2"), ("d", "h", "0.1"),
    ("e", "f", "0.4"), ("e", "g", "0.35"), ("e", "h", "0.25"),
    ("f", "e", "0.4"), ("f", "g", "0.35"), ("f", "h", "0.25"),
    ("g", "e", "0.4"), ("g", "f", "0.35"), ("g", "h", "0.25"),
    ("h", "e", "0.4"), ("h", "f", "0.3"), ("h", "g", "0.2"), ("h", "d", "0.1"),
]


def edges_of(spark, rows):
    return spark.createDataFrame([(s, d, Decimal(w)) for s, d, w in rows], SCHEMA)


def labels_of(run):
    return {r["node"]: r["label"] for r in run.labels.collect()}


def test_two_cliques_with_a_weak_bridge(spark):
    run = prop.propagate(edges_of(spark, TWO_CLIQUES))
    assert [h.n_changed for h in run.history] == [8, 2, 0]
    assert run.rounds == 3 and run.converged
    got = labels_of(run)
    assert [got[n] for n in "abcdefgh"] == [0, 0, 0, 0, 4, 4, 4, 4]


def test_stop_bound_is_inclusive(spark):
    run = prop.propagate(edges_of(spark, TWO_CLIQUES), tol=0.25)
    assert run.rounds == 2 and run.converged


def test_labels_travel_against_the_edges(spark):
    run = prop.propagate(edges_of(spark, [("a", "b", "1"), ("b", "c", "1"), ("c", "a", "1")]), max_iter=1)
    assert labels_of(run) == {"a": 1, "b": 2, "c": 0}


def _one_vote_round(spark, votes):
    """Node x points at one target per vote, each target holding the vote's label."""
    rows, labels = [], [("x", 100)]
    for i, (label, weight) in enumerate(votes):
        rows.append(("x", f"t{i}", weight))
        labels.append((f"t{i}", label))
    edges = edges_of(spark, rows)
    start = spark.createDataFrame(labels, "node string, label bigint")
    return labels_of(prop.propagate(edges, labels=start, max_iter=1))["x"]


@pytest.mark.parametrize(
    "votes, winner",
    [
        ([(1, "0.4"), (2, "0.3"), (2, "0.3")], 2),
        ([(10, "0.5"), (9, "0.5")], 9),
        ([(1, "0.3"), (2, "0.1"), (2, "0.2")], 1),
        ([(1, "-2"), (2, "-1")], 2),
    ],
)
def test_tallies_and_ties(spark, votes, winner):
    assert _one_vote_round(spark, votes) == winner


def test_seeded_ties_repeat_per_seed_and_vary_across_seeds(spark):
    edges = edges_of(spark, [("x", "p", "0.5"), ("x", "q", "0.5")])
    start = spark.createDataFrame([("x", 100), ("p", 10), ("q", 9)], "node string, label bigint")
    picks = set()
    for seed in range(12):
        a = labels_of(prop.propagate(edges, labels=start, max_iter=1, tie_break="seeded", seed=seed))["x"]
        b = labels_of(prop.propagate(edges, labels=start, max_iter=1, tie_break="seeded", seed=seed))["x"]
        assert a == b
        picks.add(a)
    assert picks == {9, 10}


def test_two_nodes_swapping_forever_stop_at_the_cap(spark):
    run = prop.propagate(edges_of(spark, [("a", "b", "1"), ("b", "a", "1")]), max_iter=6)
    assert run.rounds == 6 and not run.converged
    assert all(h.n_changed == 2 for h in run.history)


def test_node_without_out_edges_keeps_its_label(spark):
    run = prop.propagate(edges_of(spark, [("a", "b", "1")]))
    assert [h.n_changed for h in run.history] == [1, 0]
    assert labels_of(run) == {"a": 1, "b": 1}


def test_self_loop_votes_like_any_edge(spark):
    run = prop.propagate(edges_of(spark, [("a", "a", "1")]))
    assert run.rounds == 1 and labels_of(run) == {"a": 0}


def test_repeated_edges_add_up(spark):
    run = prop.propagate(edges_of(spark, [("a", "b", "0.4"), ("a", "c", "0.3"), ("a", "c", "0.3")]), max_iter=1)
    assert labels_of(run)["a"] == 2


def test_empty_graph_runs_no_round(spark):
    run = prop.propagate(spark.createDataFrame([], SCHEMA))
    assert run.rounds == 0 and run.labels.count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_the_python_model(spark, request, which):
    data = request.getfixturevalue(which)
    want_labels, want_history, _ = model.propagate(model.load_edges(data))
    edges = clean_links(read_table(spark, data, "name_links"))
    run = prop.propagate(edges)
    assert labels_of(run) == want_labels
    assert [(h.round, h.n_nodes, h.n_changed) for h in run.history] == [h[:3] for h in want_history]


def test_seeded_run_matches_the_python_model(spark, sf001):
    want, history, _ = model.propagate(model.load_edges(sf001), tie_break="seeded", seed=0)
    got = jg.detect_communities_seeded(spark, sf001).collect()
    assert {r["node"]: r["label"] for r in got} == want
    assert {r["rounds"] for r in got} == {len(history)}


def test_strict_threshold_runs_at_least_as_long(spark, sf001):
    loose = jg.detect_communities(spark, sf001).first()["rounds"]
    strict = jg.detect_communities_strict(spark, sf001).collect()
    want, history, _ = model.propagate(model.load_edges(sf001), tol=0.005)
    assert {r["node"]: r["label"] for r in strict} == want
    assert strict[0]["rounds"] == len(history) >= loose


def test_split_layout_gives_the_same_labels(spark, sf001):
    edges = clean_links(read_table(spark, sf001, "name_links"))
    broadcast = labels_of(prop.propagate(edges))
    split = labels_of(prop.propagate(edges, broadcast_max_rows=0))
    assert split == broadcast


def test_result_ignores_partition_count(spark, sf001):
    edges = clean_links(read_table(spark, sf001, "name_links"))
    before = labels_of(prop.propagate(edges))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = labels_of(prop.propagate(edges.repartition(5)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_resuming_equals_running_straight_through(spark, sf001):
    edges = clean_links(read_table(spark, sf001, "name_links"))
    full = prop.propagate(edges)
    first = prop.propagate(edges, max_iter=2)
    rest = prop.propagate(edges, labels=first.labels, start_round=3)
    assert labels_of(rest) == labels_of(full)
    assert [h.n_changed for h in first.history + rest.history] == [h.n_changed for h in full.history]


def test_round_history_and_first_round(spark, sf001):
    _, history, _ = model.propagate(model.load_edges(sf001))
    rows = jg.round_history(spark, sf001).orderBy("round").collect()
    assert [tuple(r) for r in rows] == [tuple(h) for h in history]
    first = jg.first_round_stats(spark, sf001).collect()
    assert [tuple(r) for r in first] == [tuple(history[0])]


def test_oscillating_nodes_match_the_model(spark, sf01):
    _, history, states = model.propagate(model.load_edges(sf01))
    now, prev, prev2 = states
    want = {(n, now[n], prev[n]) for n in now if now[n] != prev[n] and now[n] == prev2[n]}
    got = {tuple(r) for r in jg.oscillating_nodes(spark, sf01).collect()}
    assert got == want


def test_hot_source_side_path_gives_the_same_labels(spark, sf001):
    edges = clean_links(read_table(spark, sf001, "name_links"))
    want, history, _ = model.propagate(model.load_edges(sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        graph = prop.prepare_graph(edges, broadcast_labels=True)
        assert graph.hot is not None
        run = prop.propagate(edges, graph=graph)
        graph.release(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert labels_of(run) == want
    assert [h.n_changed for h in run.history] == [h[2] for h in history]


def test_late_rounds_recount_few_nodes(spark, sf001, monkeypatch):
    edges = clean_links(read_table(spark, sf001, "name_links"))
    recounted = []
    found = prop.frontier
    monkeypatch.setattr(prop, "frontier", lambda g, c: recounted.append(found(g, c).count()) or found(g, c))
    runs = {}
    for share in (0.0, 1.0):
        monkeypatch.setattr(prop, "FRONTIER_SHARE", share)
        for tie_break in ("min", "seeded"):
            run = prop.propagate(edges, tol=0.0, max_iter=12, tie_break=tie_break, seed=3)
            runs[share, tie_break] = labels_of(run), [h.n_changed for h in run.history]
    assert runs[0.0, "min"] == runs[1.0, "min"] and runs[0.0, "seeded"] == runs[1.0, "seeded"]
    assert len(recounted) >= 5 and recounted[-1] < recounted[0] / 2


def test_more_edges_get_more_buckets(spark, monkeypatch):
    monkeypatch.setattr(prop, "EDGES_PER_BUCKET", 2)
    run = prop.propagate(edges_of(spark, TWO_CLIQUES))
    assert [h.n_changed for h in run.history] == [8, 2, 0]
    graph = prop.prepare_graph(edges_of(spark, TWO_CLIQUES), broadcast_labels=True)
    assert graph.buckets == 13
    graph.release(spark)


def test_rounds_join_numbers_and_add_whole_numbers(spark):
    """Names and decimals come back only where a weight is too large for exact whole numbers."""
    edges = edges_of(spark, TWO_CLIQUES)
    graph = prop.numbered_graph(edges, prop.initial_labels(edges))
    assert graph.mode == "local" and dict(graph.cold.dtypes) == {"src": "bigint", "dst": "bigint", "weight": "bigint"}
    graph.release(spark)
    large = edges_of(spark, [("a", "b", "9000000.5"), ("a", "c", "9000000.4"), ("b", "c", "1"), ("c", "b", "1")])
    graph = prop.prepare_graph(large, broadcast_labels=True)
    assert dict(graph.cold.dtypes)["weight"].startswith("decimal")
    graph.release(spark)
    assert labels_of(prop.propagate(large, max_iter=1)) == {"a": 1, "b": 2, "c": 1}


def test_repeated_edges_are_merged_in_their_buckets(spark):
    """The edges are shuffled once, as numbers; their repeats add up where they meet."""
    edges = edges_of(spark, [("a", "b", "1"), ("a", "b", "2"), ("b", "c", "1"), ("c", "a", "0.5")])
    graph = prop.numbered_graph(edges, prop.initial_labels(edges))
    ids = {r["node"]: r["id"] for r in graph.names.collect()}
    assert sorted(ids.values()) == [0, 1, 2]
    rows = graph.cold if graph.hot is None else graph.cold.unionByName(graph.hot)
    unit = 10**12
    assert {tuple(r) for r in rows.select("src", "dst", "weight").collect()} == {
        (ids["a"], ids["b"], 3 * unit), (ids["b"], ids["c"], unit), (ids["c"], ids["a"], unit // 2)
    }
    graph.release(spark)
