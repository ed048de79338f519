"""Line formats: parsing edge cases, writer round trips and the GEXF document."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET
from labelweave.operators.links import clean_links
from labelweave.sources.corpus import token_occurrences, with_source
from labelweave.sources.membership import parse_membership
from labelweave.sources.tables import read_table, read_text_lines

LINES = "file_name string, line_no bigint, line string"


def lines_of(spark, texts):
    return spark.createDataFrame([("part-0", i + 1, t) for i, t in enumerate(texts)], LINES)


def test_membership_lines(spark):
    # Made-up report lines with a carriage return, a letter prefix, a tab and a blank name.
    lines = lines_of(spark, ["5 name\r", "L12 x", "7\tname2", "", "3 name", "9 ", "8 two words"])
    m = parse_membership(lines)
    assert sorted(tuple(r) for r in m.members.collect()) == [(3, "name"), (7, "name2"), (8, "two words")]
    assert sorted(r["line"] for r in m.errors.collect()) == ["9 ", "L12 x"]


def test_source_names_and_tokens(spark):
    files = ["岚舟01 a+b.txt", "50%.txt", "x.Txt", "p,q.txt", "Lanmo1 v.TXT.seg"]
    df = spark.createDataFrame([(f, 1, "t") for f in files], "file_name string, line_no bigint, text string")
    assert [r["source"] for r in with_source(df).collect()] == ["岚舟01 a+b", "50%", "x.Txt", "p,q", "Lanmo1 v"]
    text = spark.createDataFrame([("f.txt", 1, "a\x0bb　c  d\r")], "file_name string, line_no bigint, text string")
    assert [(r["pos"], r["token"]) for r in token_occurrences(text).collect()] == [(1, "a"), (2, "b　c"), (3, "d")]


def _gexf_document(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_text_lines_are_numbered_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    names = ["Lanmo0 a b.txt", "50%+x.txt", "岚舟01.txt"]
    for i, name in enumerate(names):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            for j in range(3000 + i):
                fh.write(f"line {j + 1} of {name}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert {r["file_name"] for r in rows} == set(names)
    for r in rows:
        assert r["line"] == f"line {r['line_no']} of {r['file_name']}"
    assert len(rows) == 3000 + 3001 + 3002
