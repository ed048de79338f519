"""Reports and quarantined rows that jobs write beside their result, read back."""

from __future__ import annotations

import os

from labelweave.jobs import corpus, graph


def test_attribution_reports(spark, sf001, scratch_dir):
    rows = corpus.attribute_communities(spark, sf001, os.path.join(scratch_dir, "a")).collect()
    lines = spark.read.text(os.path.join(scratch_dir, "a", "labelToNovel")).collect()
    assert sorted(r.value for r in lines) == sorted(f"{r.label} {r.source}" for r in rows)
    rows = corpus.members_by_source(spark, sf001, os.path.join(scratch_dir, "m")).collect()
    lines = spark.read.text(os.path.join(scratch_dir, "m", "sortByNovel")).collect()
    assert sorted(r.value for r in lines) == sorted(f"{r.source or ''} {r.node}" for r in rows)


def test_rejected_rows_are_kept(spark, sf001, scratch_dir):
    corpus.parse_adjacency(spark, sf001, os.path.join(scratch_dir, "q"))
    kept = spark.read.parquet(os.path.join(scratch_dir, "q", "quarantine"))
    assert kept.count() == corpus.adjacency_line_errors(spark, sf001).count() > 0
    for i, job in enumerate((corpus.parse_label_state, corpus.parse_membership, graph.clean_links)):
        job(spark, sf001, os.path.join(scratch_dir, str(i)))
        assert spark.read.parquet(os.path.join(scratch_dir, str(i), "quarantine")).count() > 0


def test_membership_report(spark, sf001, scratch_dir):
    rows = graph.community_members(spark, sf001, scratch_dir).collect()
    lines = spark.read.text(os.path.join(scratch_dir, "sortByLabel")).collect()
    assert sorted(r.value for r in lines) == sorted(f"{r.label} {r.node}" for r in rows)
