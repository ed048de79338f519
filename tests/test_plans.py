"""Physical plans: no Python UDFs, no Cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import pytest

from labelweave.jobs import corpus, graph
from labelweave.operators import propagation as prop
from labelweave.operators.links import clean_links
from labelweave.operators.mentions import match_mentions, mention_counts
from labelweave.sources.tables import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        graph.node_degrees,
        graph.reciprocal_pairs,
        graph.label_votes,
        corpus.parse_adjacency,
        corpus.match_mentions,
        corpus.mention_rollup,
        corpus.source_summary,
        corpus.cooccurrence_links,
        corpus.near_miss_mentions,
    ],
)
def test_no_python_or_cartesian_operators(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for word in FORBIDDEN:
        assert word not in text, word


def test_round_plan_broadcasts_labels_and_aggregates_partially(spark, sf001):
    edges = clean_links(read_table(spark, sf001, "name_links"))
    labels = prop.initial_labels(edges)
    graph_ = prop.prepare_graph(edges, broadcast_labels=True)
    text = plan_text(prop.propagate_step(graph_, labels))
    assert "BroadcastHashJoin" in text
    assert "partial_sum" in text and "partial_min_by" in text
    for word in FORBIDDEN:
        assert word not in text


def test_scan_reads_only_needed_columns_and_pushes_prefix(spark, sf001):
    members = spark.createDataFrame([(1, "a")], "label bigint, node string")
    mentions = match_mentions(read_table(spark, sf001, "novel_lines"), members, prefix="Lanmo")
    text = plan_text(mention_counts(mentions))
    scan = next(line for line in text.split("\n") if "FileScan" in line and "novel_lines" in line)
    assert "StringStartsWith(file_name,Lanmo)" in scan
    assert "file_modified" not in scan.split("]")[0]


def test_round_over_bucketed_tables_has_no_exchange(spark, sf001):
    from labelweave.session import bucketed_table, drop_bucketed_table

    edges = clean_links(read_table(spark, sf001, "name_links"))
    graph_ = prop.prepare_graph(edges, broadcast_labels=True)
    parts = graph_.buckets
    labels, name, path = bucketed_table(
        prop.initial_labels(edges).repartition(parts, "node"), "node", parts, "plan_check"
    )
    try:
        text = plan_text(prop.propagate_step(graph_, labels))
        assert "Bucketed: true" in text
        if graph_.hot is None:
            assert "Exchange hashpartitioning" not in text
        else:
            cold_side = text.split("Union")[1]
            assert "Bucketed: true" in cold_side
    finally:
        drop_bucketed_table(spark, name, path)
        graph_.release(spark)


def test_only_links_of_unassigned_nodes_are_counted(spark, scratch_dir):
    """Two made-up characters that the report lacks; only their links are kept, where they are read."""
    members = spark.createDataFrame([("m", 1, "4 Ana"), ("m", 2, "4 Bo"), ("m", 3, "5 Cy")], "file_name string, line_no long, line string")
    members.write.parquet(f"{scratch_dir}/membership_lines.parquet")
    links = [("Dan", "Ana", 0.3), ("Dan", "Bo", 0.2), ("Dan", "Cy", 0.4), ("Eve", "Dan", 1.0), ("Ana", "Cy", 1.0)]
    spark.createDataFrame(links, "src string, dst string, weight double").write.parquet(f"{scratch_dir}/name_links.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled = corpus.label_unassigned_nodes(spark, scratch_dir)
        semi = [line for line in plan_text(labelled).split("\n") if "LeftSemi" in line]
        assert len(semi) == 1 and "BroadcastHashJoin" in semi[0]
        assert {(r.node, r.label, r.score and float(r.score)) for r in labelled.collect()} == {("Dan", 4, 0.5), ("Eve", None, None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
