"""Deduplication, quality, fingerprints and similarity joins on small texts (all made up)."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from labelweave.llm import fingerprints, jaccard_join, line_dedup, quality

SCHEMA = "doc_id long, text string, row_id string, score string"
WORDS = [f"w{i}" for i in range(400)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def line(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_later_copies_of_long_runs_are_cut(spark):
    rng = random.Random(1)
    run, short = [line(rng, 20) for _ in range(3)], line(rng, 10)
    own = [line(rng, 30) for _ in range(6)]
    docs = [
        (1, "\n".join([own[0], *run, own[1]])),
        (2, "\n".join([own[2], short, "", *run, own[3]])),
        (3, "\n".join([short, own[4]])),
        (4, "\n".join(run)),
        (5, None),
        (6, ""),
        (2, "\n".join([own[2], short, "", *run, own[3]])),
        (None, own[5]),
    ]
    got = line_dedup.drop_repeated_lines(frame(spark, docs), 50)
    assert got.columns == ["doc_id", "text", "row_id", "score", "deleted_runs"]
    texts = sorted(((r.doc_id or 0, r.text) for r in got.collect()), key=lambda r: (r[0], r[1] or ""))
    cut = "\n".join([own[2], short, "", own[3]])
    assert texts == [(0, own[5]), (1, docs[0][1]), (2, cut), (2, cut), (3, docs[2][1]), (4, ""), (5, None), (6, "")]
    assert line_dedup.drop_repeated_lines(frame(spark, docs).limit(0)).collect() == []


def test_repeated_runs_are_cut_to_their_last_line(spark):
    rng = random.Random(5)
    long, short, other, own = line(rng, 60), line(rng, 40), line(rng, 45), line(rng, 30)
    docs = [
        (1, "\n".join([long, other])),
        (2, "\n".join([long, short, own])),
        (3, "\n".join([own, long, "", short])),
        (4, "\n".join([long, short])),
        (5, "\n".join([short, long, other, short])),
    ]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame(spark, docs), 50).collect()}
    assert got == {1: docs[0][1], 2: f"{short}\n{own}", 3: own, 4: "", 5: f"{short}\n{short}"}


def test_cut_lines_are_those_of_all_repeated_runs(spark):
    rng = random.Random(6)
    lines = [line(rng, n) for n in (3, 8, 15, 22, 30, 41, 49, 50, 70)]
    texts = [rng.choices(lines, k=rng.randint(1, 9)) for _ in range(120)]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        cut = set()
        for first in range(len(text)):
            for last in range(first, len(text)):
                run = tuple(text[first : last + 1])
                if len(" ".join(run).split()) >= 50:
                    of, end = seen.setdefault(run, (i, last))
                    if of < i or end < first:
                        cut.update(range(first, last + 1))
        expected[i] = "\n".join(x for j, x in enumerate(text) if j not in cut)
    docs = [(i, "\n".join(text)) for i, text in enumerate(texts)]
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame(spark, docs), 50).collect()} == expected


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [line(rng, 60).split() for _ in range(6)]
    for base in list(texts):
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, " \n"), (902, "A b"), (903, "a B")]
    sets = {i: {tuple(w[j : j + 3]) for j in range(max(1, len(w) - 2))} if w else set() for i, w in
            ((i, (t or "").lower().split()) for i, t in rows)}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = jaccard_join.similar_documents(frame(spark, rows), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = jaccard_join.one_per_group(frame(spark, rows), 3, 90)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if group[i] == i)


def test_one_near_copy_stays_whatever_its_id(spark):
    rng = random.Random(7)
    first, second, third, alone = (line(rng, 60) for _ in range(4))
    rows = [
        (1, first),
        (2, first + " end"),
        (2, alone),
        (3, second),
        (3, second + " end"),
        (None, second),
        (None, third),
        (None, third),
        (None, third + " end"),
        (None, " "),
        (None, " "),
        (4, None),
        (1, first),
    ]
    kept = [(r.doc_id, r.text) for r in jaccard_join.one_per_group(frame(spark, rows), 3, 90).collect()]
    assert len(kept) == 8
    assert kept.count((1, first)) == 2 and kept.count((2, alone)) == 1
    assert sum(t in (second, second + " end") for i, t in kept if i == 3) == 1
    assert sum((t or "").startswith(third) for i, t in kept if i is None) == 1
    assert kept.count((None, " ")) == 2 and kept.count((4, None)) == 1


def test_similar_documents_without_rows(spark):
    assert jaccard_join.similar_documents(frame(spark, [(1, "a")]).limit(0)).collect() == []


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels)).join(labels, "doc_id")
    rows = scored.where(quality.held_out(F.col("doc_id"))).select("score", "quality").collect()
    assert np.mean([(r.score >= 0.3) == (r.quality == 1) for r in rows]) > 0.95


def test_quality_of_odd_texts_without_labels(spark):
    docs = frame(spark, [(1, None), (2, ""), (None, "a" * 100_000)])
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    scores = [r.score for r in quality.with_quality(docs, quality.fit_quality(docs, labels)).collect()]
    assert scores == [0.5, 0.5, 0.5]


def test_fingerprints_follow_edits():
    rng = random.Random(4)
    text, other = line(rng, 500), " ".join(rng.choices(["lorem", "ipsum", "dolor"], k=500))
    edited = text[:-200] + other[:200]
    of = fingerprints.text_digest
    assert fingerprints.digest_likeness(of(text), of(text)) == 1
    assert fingerprints.digest_likeness(of(text), of(edited)) > fingerprints.digest_likeness(of(text), of(other)) >= 0
    assert of(None) == of("")


def test_each_document_is_followed_by_the_next_id(spark):
    for ids in ([5, 3, None, 8, -2, 30, 7, 4, 11], [6], [None], [None, 2], []):
        docs = spark.createDataFrame([(i, f"text {i}", "x") for i in ids], "doc_id long, text string, first string")
        order = sorted(ids, key=lambda i: (i is not None, i))
        got = {r.doc_id: r.next_text for r in fingerprints.with_next(docs, ["text"]).collect()}
        assert got == {i: f"text {n}" for i, n in zip(order, order[1:] + order[:1])}
