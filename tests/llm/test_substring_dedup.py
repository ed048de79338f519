"""Suffix arrays and the removal of repeated strings, against plain Python (all texts made up)."""

from __future__ import annotations

import random

import pytest

from labelweave.llm.substring_dedup import remove_repeated_strings
from labelweave.llm.suffix_array import suffix_array


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(2000):
        symbols = [rng.randint(0, rng.choice((1, 3, 9))) for _ in range(rng.randint(0, 40))]
        assert suffix_array(symbols).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array([7] * 5000).tolist() == list(range(4999, -1, -1))


def expected(rows, size):
    holders = {}
    texts = [(-1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - size + 1):
            string = text[at : at + size]
            holders[string] = min(holders.get(string, i), i)
    out = []
    for i, text in texts:
        gone = [False] * (len(text) + 1)
        for at in range(len(text) - size + 1):
            if holders[text[at : at + size]] < i:
                gone[at : at + size] = [True] * size
        begins = [at for at in range(len(text)) if gone[at] and not (at and gone[at - 1])]
        ends = [at + 1 for at in range(len(text)) if gone[at] and not gone[at + 1]]
        out.append((i, len(text), begins, ends, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out)


def made_up_rows():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdé", k=rng.randint(1, 9))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(4, 30))) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=15)) for _ in range(4)]
        text = " ".join(parts)
        at = rng.randrange(len(text))
        rows.append((i, text[:at] + rng.choice(["", "#", "éé"]) + text[at:]))
    rows += [(200 + i, rows[i][1]) for i in range(20)]
    return rows + [(300, None), (301, ""), (302, "ab" * 400), (303, "ab" * 300), (304, "b" + "ab" * 20), (None, passages[0]), (5, passages[1])]


@pytest.mark.parametrize("size, batch, common", [(50, 4 << 20, 5_000), (50, 6_000, 20), (17, 6_000, 20), (16, 30_000, 3)])
def test_repeated_strings_equal_brute_force(spark, size, batch, common):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, batch string")
    got = remove_repeated_strings(docs, size, batch, common).collect()
    found = sorted((-1 if r[0] is None else r[0], r[1], r[2], r[3], bytes(r[4])) for r in got)
    assert found == expected(rows, size)


def test_no_documents(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
