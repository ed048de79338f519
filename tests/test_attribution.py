"""Mentions and attribution on a small corpus with known answers (all names made up)."""

from __future__ import annotations

import os

import pytest

from labelweave.operators import mentions as mn
from labelweave.sources.corpus import read_corpus

MEMBERS = [(0, "a"), (0, "b"), (4, "e"), (4, "f"), (9, "z")]
FILES = {"岚舟01.txt": "a a b e", "岚舟02.TXT.seg": "a f A a, ab", "other.txt": "z z e e e"}


@pytest.fixture()
def members(spark):
    return spark.createDataFrame(MEMBERS, "label bigint, node string")


def corpus_of(spark, files):
    return spark.createDataFrame([(f, 1, t) for f, t in files.items()], "file_name string, line_no bigint, text string")


def test_communities_go_to_the_source_that_mentions_them_most(spark, members):
    mentions = mn.match_mentions(corpus_of(spark, FILES), members, prefix="岚舟")
    assert sorted((r.source, r.pos, r.node, r.label) for r in mentions.collect()) == [
        ("岚舟01", 1, "a", 0), ("岚舟01", 2, "a", 0), ("岚舟01", 3, "b", 0), ("岚舟01", 4, "e", 4),
        ("岚舟02", 1, "a", 0), ("岚舟02", 2, "f", 4),
    ]
    counts = mn.mention_counts(mentions)
    assert {tuple(r) for r in counts.collect()} == {(0, "岚舟01", 3), (0, "岚舟02", 1), (4, "岚舟01", 1), (4, "岚舟02", 1)}
    attribution = mn.dominant_source(counts)
    assert {tuple(r) for r in attribution.collect()} == {(0, "岚舟01", 3), (4, "岚舟01", 1)}
    listed = {(r.node, r.source) for r in mn.members_by_source(members, attribution).collect()}
    assert listed == {("a", "岚舟01"), ("b", "岚舟01"), ("e", "岚舟01"), ("f", "岚舟01"), ("z", None)}


def test_repeated_rows_count_once(spark, members):
    twice = corpus_of(spark, FILES).unionByName(corpus_of(spark, FILES))
    assert mn.match_mentions(twice, members).count() == 11
    assert mn.match_mentions(twice, members, keep_copies=True).count() == 22


def test_only_files_of_the_chosen_author_are_opened(spark, scratch_dir):
    names = ["Ab[1] x.txt", "Ab[1]y.TXT.seg", "Ab1.txt", "other.txt"]
    for name in names:
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(f"{name}\nsecond\n")
    chosen = read_corpus(spark, scratch_dir, "Ab[1]")
    assert len(chosen.inputFiles()) == 2
    assert {(r.source, r.line_no) for r in chosen.collect()} == {("Ab[1] x", 1), ("Ab[1] x", 2), ("Ab[1]y", 1), ("Ab[1]y", 2)}
    assert read_corpus(spark, scratch_dir).count() == 8
