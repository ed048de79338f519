"""One GEXF document per source: contents, counts and reading back."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET
from collections import Counter
from urllib.parse import unquote

import pytest

from labelweave.jobs import corpus
from labelweave.operators.links import clean_links
from labelweave.sources.tables import read_table

NS = {"g": "http://www.gexf.net/1.2draft"}
MEMBERS = [
    ("A/B", "a", 1), ("A/B", 'b&<"', 1), ("A/B", "c", 2), ("A%2FB", "d", 3), ("a/b", "e", 3), ("", "f", 4), ("007", "g", 4), (None, "h", 5),
]
EDGES = [
    ("a", 'b&<"', "0.5"), ("a", 'b&<"', "0.5"), ("c", "c", "1"), ("a", "d", "0.25"), ("h", "a", "1"), ("d", "nobody", "1"),
    ("x", "y", "1"), ("x", "c", "1"), ("h", "x", "1"), ("f", "f", "1"),
]


def documents(folder):
    """Name and parsed XML of every document, from its part files in name order."""
    for path in glob.glob(os.path.join(folder, "graphs", "document=*")):
        parts = sorted(glob.glob(os.path.join(path, "part-*")))
        text = "".join(open(p, encoding="utf-8").read() for p in parts)
        yield unquote(os.path.basename(path).removeprefix("document=")).removesuffix(".gexf"), ET.fromstring(text)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_documents_hold_the_same_links_as_the_tables(spark, request, scratch_dir, tables):
    data = request.getfixturevalue(tables)
    rows = {r.source: r for r in corpus.novel_graph_exports(spark, data, scratch_dir).collect()}
    source = {r.node: (r.source, r.label) for r in corpus.members_by_source(spark, data).collect()}
    want = {s: Counter() for s, _ in source.values() if s is not None}
    for src, dst, weight in clean_links(read_table(spark, data, "name_links")).select("src", "dst", "weight").collect():
        ends = [source[n][0] if n in source else None for n in (src, dst)]
        if ends[0] is not None and ends[0] == ends[1]:
            want[ends[0]]["links"] += 1
        else:
            for own, other in zip(ends, (dst, src)):
                if own is not None:
                    want[own]["outside_links" if other in source else "unknown_links"] += 1
    assert set(rows) == set(want)
    for name, root in documents(scratch_dir):
        row = rows[name]
        assert [row[k] for k in ("links", "outside_links", "unknown_links")] == [want[name][k] for k in ("links", "outside_links", "unknown_links")]
        assert (len(root.findall(".//g:node", NS)), len(root.findall(".//g:edge", NS))) == (row.nodes, row.links)
        assert row.nodes == sum(s == name for s, _ in source.values())
