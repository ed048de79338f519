"""Names set off by blanks, against a plain scan from left to right."""

from __future__ import annotations

import random
import unicodedata

import pytest

from labelweave.jobs import corpus
from labelweave.operators.segmentation import segment_lines

BLANKS = " \t\n\v\f\r"


def latin(char):
    return char.isalpha() and "LATIN" in unicodedata.name(char, "")


def scan(text, names):
    """Reads ``text`` character by character and tries every name at each."""
    out, i, count, added = "", 0, 0, False
    while i < len(text):
        fits = [
            n
            for n in names
            if text.startswith(n, i)
            and not (i and latin(text[i - 1]) and latin(n[0]))
            and not (i + len(n) < len(text) and latin(n[-1]) and latin(text[i + len(n)]))
        ]
        if not fits:
            out, i = out + text[i], i + 1
            continue
        name = max(fits, key=len)
        out += "" if not out or out[-1] in BLANKS else " "
        i += len(name)
        out += name + ("" if i == len(text) or text[i] in BLANKS else " ")
        count += 1
    return out, count


def segmented(spark, texts, names, limit):
    lines = spark.createDataFrame([("s", "f.txt", i, t, 7) for i, t in enumerate(texts)], "source string, file_name string, line_no long, text string, names long")
    members = spark.createDataFrame([(n,) for n in names], "node string")
    got = segment_lines(lines, members, limit)
    assert got.columns == ["source", "file_name", "line_no", "text", "names"]
    return {r.line_no: (r.text, r.names) for r in got.collect()}


@pytest.mark.parametrize("limit", [1000, 0])
def test_known_lines(spark, limit):
    names = ["Ana", "Anabel", "狄云", "戚长发", "长发", "a&b", "Bó", "x y", "", None, "Zoë"]
    lines = {
        "Ana,Anabel": ("Ana , Anabel", 2),
        "Anabella Anab 的Ana的": ("Anabella Anab 的 Ana 的", 1),
        "狄云的戚长发长发": ("狄云 的 戚长发 长发", 3),
        "狄云狄云\t狄云\r": ("狄云 狄云\t狄云\r", 3),
        "　狄云　": ("　 狄云 　", 1),
        "a&bZoë,Zoëa": ("a&bZoë,Zoëa", 0),
        "1a&b2": ("1 a&b 2", 1),
        "x y": ("x y", 0),
        "": ("", 0),
        None: (None, 0),
    }
    assert segmented(spark, lines, names, limit) == dict(enumerate(lines.values()))


@pytest.mark.parametrize("limit", [1000, 0])
def test_equals_plain_scan(spark, limit):
    rng = random.Random(3)
    alphabet = "abé云的, \t"
    names = {"".join(rng.choices("abé云的,", k=rng.randint(1, 4))) for _ in range(40)}
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(300)]
    assert segmented(spark, texts, names, limit) == {i: scan(t, names) for i, t in enumerate(texts)}


def test_without_names_or_lines(spark):
    assert segmented(spark, ["a b"], [], 1000) == {0: ("a b", 0)}
    assert segmented(spark, [], ["a"], 1000) == {}


def test_mentions_stay_whole_tokens(spark, odd):
    text = {(r.file_name, r.line_no): r for r in corpus.segment_corpus(spark, odd).collect()}
    mentions = corpus.match_mentions(spark, odd).collect()
    assert mentions
    tokens = {k: r.text.translate(dict.fromkeys(map(ord, BLANKS), " ")).split(" ") for k, r in text.items()}
    assert all(m.node in tokens[m.file_name, m.line_no] for m in mentions)
    assert sum(r.names for r in text.values()) > len(mentions)


def test_many_names_need_no_join(spark, capsys):
    """A join with the names would make a row of every place in every line."""
    lines = spark.createDataFrame([("f", 1, "xn7,n299999")], "file_name string, line_no long, text string")
    names = spark.range(300_000).selectExpr("concat('n', id) AS node")
    got = segment_lines(lines, names)
    assert [(r.text, r.names) for r in got.collect()] == [("xn7, n299999", 1)]
    capsys.readouterr()
    got.explain()
    assert "Join" not in capsys.readouterr().out
