"""Runs of periodic words against a plain search over all periods (all texts made up)."""

from __future__ import annotations

import random

import numpy as np
import pytest

from labelweave.llm import periodic_runs


def all_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(least, 2 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_words(rng):
    words = []
    while len(words) < rng.randint(0, 150):
        block = [rng.randint(0, rng.choice((1, 2, 20))) for _ in range(rng.randint(1, 30))]
        words += (block * rng.randint(1, 5))[: rng.randint(1, 100)]
    return words


@pytest.mark.parametrize("least", [4, 5, 12, 13, 30])
def test_runs_equal_search_over_all_periods(least):
    rng = random.Random(least)
    for _ in range(400):
        words = made_up_words(rng)
        got = [tuple(r) for r in periodic_runs.runs(np.array(words, np.uint64) + np.uint64(3), least).tolist()]
        assert got == sorted(all_runs(words, least), key=lambda r: (r[0], r[2])), words


def test_long_texts_with_few_words():
    one = periodic_runs.runs(np.zeros(200_000, np.uint64))
    assert one.tolist() == [[0, 200_000, 1]]
    block = np.random.default_rng(1).integers(0, 2, 40_000).astype(np.uint64)
    assert [0, 100_000, 40_000] in periodic_runs.runs(np.tile(block, 3)[:100_000]).tolist()


def test_later_periods_are_dropped(spark):
    rows = [
        (1, "say " + "\tno\nmore " * 7 + "now", "x"),
        (2, None, "x"),
        (3, " \n", "x"),
        (None, "é　a é", "x"),
        (1, "a " * 11, "x"),
        (1, "a " * 12, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = docs.select("doc_id", periodic_runs.periodic_runs()("text").alias("r")).select("doc_id", "r.*").collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.n_words, r.collapsed) for r in got] == [
        (1, [(1, 14, 2)], 16, "say no more now"),
        (2, [], 0, ""),
        (3, [], 0, ""),
        (None, [], 2, "é　a é"),
        (1, [], 11, " ".join("a" * 11)),
        (1, [(0, 12, 1)], 12, "a"),
    ]
    assert docs.limit(0).select(periodic_runs.periodic_runs()("text")).collect() == []
