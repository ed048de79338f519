"""Community reports, sketches, learned models and saved-state runs."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from labelweave.jobs import corpus as jc
from labelweave.jobs import graph as jg
from labelweave.sources.membership import parse_membership
from labelweave.sources.tables import read_table
from tests import model


@pytest.fixture(scope="module")
def detected(sf001):
    edges = model.load_edges(sf001)
    labels, _, _ = model.propagate(edges)
    return edges, labels


def test_community_sizes(spark, sf001, detected):
    _, labels = detected
    sizes = Counter(labels.values())
    got = {r["label"]: (r["members"], r["share"]) for r in jg.community_sizes(spark, sf001).collect()}
    assert got == {l: (n, pytest.approx(n / len(labels))) for l, n in sizes.items()}


def test_community_quality_and_links(spark, sf001, detected):
    edges, labels = detected
    inside, out, into = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
    links = defaultdict(lambda: [Decimal(0), 0])
    for s, d, w in edges:
        a, b = labels[s], labels[d]
        links[(a, b)][0] += w
        links[(a, b)][1] += 1
        if a == b:
            inside[a] += w
        else:
            out[a] += w
            into[b] += w
    for r in jg.community_quality(spark, sf001).collect():
        l = r["label"]
        assert (r["internal_weight"], r["out_weight"], r["in_weight"]) == (inside[l], out[l], into[l])
        denom = 2 * inside[l] + out[l] + into[l]
        want = None if denom == 0 else float((out[l] + into[l]) / denom)
        assert r["conductance"] == pytest.approx(want)
    got = {(r["src_label"], r["dst_label"]): [r["weight"], r["n_edges"]] for r in jg.community_links(spark, sf001).collect()}
    assert got == {k: v for k, v in links.items()}


def test_partition_modularity(spark, sf001, detected):
    edges, labels = detected
    m = sum(w for _, _, w in edges)
    w_in, o, i = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
    for s, d, w in edges:
        o[labels[s]] += w
        i[labels[d]] += w
        if labels[s] == labels[d]:
            w_in[labels[s]] += w
    want = sum(float(w_in[c]) / float(m) - float(o[c]) * float(i[c]) / float(m) ** 2 for c in set(labels.values()))
    row = jg.partition_modularity(spark, sf001).first()
    assert row["modularity"] == pytest.approx(want)
    assert (row["communities"], row["nodes"], row["total_weight"]) == (len(set(labels.values())), len(labels), m)


def test_connected_components(spark, sf001, detected):
    edges, labels = detected
    parent = {n: n for n in labels}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b, key=str.encode)] = min(a, b, key=str.encode)
    groups = defaultdict(list)
    for n in labels:
        groups[find(n)].append(n)
    want = {n: (min(g, key=str.encode), len(g)) for g in groups.values() for n in g}
    got = {r["node"]: (r["component"], r["size"]) for r in jg.connected_components(spark, sf001).collect()}
    assert got == want
    for n, l in labels.items():
        same = [m for m, k in labels.items() if k == l]
        assert {got[m][0] for m in same} == {got[n][0]}


def test_graph_export_tables(spark, sf001, detected):
    edges, labels = detected
    rows = jg.graph_export_tables(spark, sf001).orderBy("link_id").collect()
    assert [r["link_id"] for r in rows] == list(range(len(edges)))
    keys = [(r["src"], r["dst"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
    assert all(r["src_label"] == labels[r["src"]] and r["dst_label"] == labels[r["dst"]] for r in rows)


def _exact_mentions(spark, data):
    m = jc.match_mentions(spark, data)
    return m.collect()


def test_sketch_error_bounds(spark, sf01):
    mentions = _exact_mentions(spark, sf01)
    per_source = defaultdict(set)
    per_node = Counter()
    per_pair = Counter()
    for r in mentions:
        per_source[r["source"]].add(r["node"])
        per_node[r["node"]] += 1
        per_pair[(r["label"], r["source"])] += 1
    n = len(mentions)
    for r in jc.approx_distinct_members_per_source(spark, sf01).collect():
        exact = len(per_source[r["source"]])
        assert abs(r["members_est"] - exact) <= 0.05 * exact
    heavy = {r["node"]: r["mentions_est"] for r in jc.approx_heavy_names(spark, sf01).collect()}
    for node, c in per_node.items():
        if c >= 0.002 * n:
            assert node in heavy
        if c < 0.0005 * n:
            assert node not in heavy
    for node, est in heavy.items():
        assert abs(est - per_node[node]) <= 0.1 * per_node[node]
    counts = {(r["label"], r["source"]): r["mentions_est"] for r in jc.approx_mention_counts(spark, sf01).collect()}
    for pair, c in per_pair.items():
        if c >= 100:
            assert abs(counts[pair] - c) <= 0.02 * c
    assert all(per_pair[p] >= 1 for p in counts)


def test_degree_quantiles_rank_error(spark, sf01):
    degrees = [r["out_degree"] for r in jg.node_degrees(spark, sf01).collect() if r["out_degree"] > 0]
    m = len(degrees)
    for r in jg.approx_degree_quantiles(spark, sf01).collect():
        v, q = r["out_degree"], r["q"]
        assert v in degrees
        assert sum(d <= v for d in degrees) >= (q - 0.01) * m
        assert sum(d < v for d in degrees) <= (q + 0.01) * m


def test_classifier_quality_bar(spark, sf01):
    preds = {(r["file_name"], r["line_no"]): r["predicted_source"] for r in jc.line_source_classifier(spark, sf01).collect()}
    again = {(r["file_name"], r["line_no"]): r["predicted_source"] for r in jc.line_source_classifier(spark, sf01).collect()}
    assert preds == again
    names = {r["node"] for r in parse_membership(read_table(spark, sf01, "membership_lines")).members.collect()}
    corpus = {(r["file_name"], r["line_no"]): r for r in jc.load_corpus(spark, sf01).collect()}
    train_sources = {r["source"] for k, r in corpus.items() if k[1] % 10 != 0}
    held = {k for k, r in corpus.items() if k[1] % 10 == 0 and model_tokens(r["text"])}
    assert set(preds) == held
    assert set(preds.values()) <= train_sources
    named = [k for k in preds if any(t in names for t in model_tokens(corpus[k]["text"]))]
    right = sum(preds[k] == corpus[k]["source"] for k in named)
    assert named and right / len(named) >= 0.5


def model_tokens(text):
    import re

    return [t for t in re.split(r"[ \t\n\x0b\f\r]", text) if t]


def test_embeddings_and_link_prediction(spark, sf001):
    emb = jg.node_embeddings(spark, sf001).collect()
    assert len(emb) == len(model.rank_labels(model.load_edges(sf001)))
    assert all(r["out_vector"] is None or len(r["out_vector"]) == 16 for r in emb)
    linked = {(s, d) for s, d, _ in model.load_edges(sf001)}
    preds = jc.link_prediction(spark, sf001).collect()
    assert preds and not any((r["src"], r["dst"]) in linked for r in preds)
    assert all(math.isfinite(r["score"]) for r in preds)


def _ari(a: dict, b: dict) -> float:
    nodes = [n for n in a if n in b]
    cells = Counter((a[n], b[n]) for n in nodes)
    rows = Counter(a[n] for n in nodes)
    cols = Counter(b[n] for n in nodes)

    def c2(x):
        return x * (x - 1) / 2

    s, sa, sb, total = sum(map(c2, cells.values())), sum(map(c2, rows.values())), sum(map(c2, cols.values())), c2(len(nodes))
    expected = sa * sb / total
    return (s - expected) / ((sa + sb) / 2 - expected)


def test_seed_stability_matches_the_model(spark, sf001):
    edges = model.load_edges(sf001)
    base, _, _ = model.propagate(edges)
    rows = {r["seed"]: r for r in jg.community_stability_seeds(spark, sf001).collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    for seed, r in rows.items():
        labels, history, _ = model.propagate(edges, tie_break="seeded", seed=seed)
        assert (r["rounds"], r["communities"]) == (len(history), len(set(labels.values())))
        assert r["ari_vs_min"] == pytest.approx(_ari(base, labels))
