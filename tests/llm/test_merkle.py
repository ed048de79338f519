"""The Merkle manifest against a plain tree in Python (all rows made up)."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelweave.llm import merkle


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(leaves, fanout):
    """Per leaf the siblings of all levels in one string, and the root."""
    proofs, at, level = [""] * len(leaves), list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for k, i in enumerate(at):
            first = i // fanout * fanout
            proofs[k] += "".join(level[first:i] + level[i + 1 : first + fanout])
        level = [digest(level[i : i + fanout]) for i in range(0, len(level), fanout)]
        at = [i // fanout for i in at]
    return proofs, level[0]


def expected(rows, fanout):
    leaf = lambda row: digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    proofs = {s: plain_proofs([d for _, d in g], fanout) for s, g in groups.items()}
    upper, root = plain_proofs([r for _, r in proofs.values()], fanout)
    return sorted(
        ((i or -1, d, subroot, root, below + above))
        for (s, g), above, (own, subroot) in zip(groups.items(), upper, proofs.values())
        for (i, d), below in zip(g, own)
    )


@pytest.mark.parametrize("fanout, block", [(16, 3_000), (16, 50), (2, 7), (3, 1)])
def test_manifest_equals_plain_tree(spark, fanout, block):
    rows = [(i, ("a", "é", "b", None)[min(i % 7, 3)] if i > 3 else f"only {i}", f"text {i}" if i % 5 else None, i) for i in range(300)]
    rows += [(8, "a", "other", 1), (8, "a", "other", 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root long")
    made = docs.withColumn("leaf", merkle.row_digest("doc_id", "source", "text", "root"))
    got = merkle.manifest(made, fanout, block).withColumn(
        "folded", merkle.folded_root("leaf", "places", "siblings")
    ).withColumn("wrong", merkle.folded_root(F.sha2(F.col("leaf").cast("binary"), 256), "places", "siblings"))
    got = got.collect()
    assert all(r.folded == r.root != r.wrong for r in got)
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, "".join(r.siblings)) for r in got) == expected(rows, fanout)


def test_only_missing_nodes_are_fetched():
    missing = merkle.missing_nodes(np.arange(16, 40), 100, 16)
    assert [m.tolist() for m in missing] == [list(range(40, 48)), [0, 3, 4, 5, 6]]
    assert merkle.missing_nodes(np.array([0]), 1, 16) == []


def test_tables_without_rows_or_with_one(spark):
    one = spark.createDataFrame([(1, "s", "d")], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in merkle.manifest(one).collect()] == [(1, "s", "d", "d", "d", [], [])]
    assert merkle.manifest(one.limit(0)).collect() == []
