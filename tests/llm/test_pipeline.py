"""The whole pipeline on a small table (all texts and labels made up)."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from labelweave.llm.queries import tokenizer_file

WORDS = [f"word{i}" for i in range(500)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, deleted_runs string"


def line(rng, n=25):
    return " ".join(rng.choices(WORDS, k=n)) + "."


def made_up_tables(spark, folder):
    """Good prose and junk with labels, and some copies whose fate is known."""
    rng = random.Random(9)
    good = [(i, "\n".join(line(rng) for _ in range(6))) for i in range(150)]
    junk = [(i, " ".join("".join(rng.choices("#@$%0123", k=6)) for _ in range(80))) for i in range(150, 300)]
    # Every other line differs, so no two lines in a row repeat.
    near = "\n".join(t.rstrip(".") if n % 2 else t for n, t in enumerate(good[0][1].split("\n")))
    passage = "\n".join(good[1][1].split("\n")[:3])
    own = "\n".join(line(rng) for _ in range(4))
    extra = [(400, near), (401, f"{own}\n{passage}"), (402, good[2][1]), good[3], (403, None), (404, "")]
    rows = [(i, t, "en", "s", len(t or ""), f"score {i}", "kept") for i, t in good + junk + extra]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, int(i < 150)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    return dict(good), own


def test_stages_keep_the_right_documents(spark, scratch_dir):
    good, own = made_up_tables(spark, scratch_dir)
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(scratch_dir, name.replace(" ", "-"))
        stage(spark, docs, scratch_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = [r for r in docs.collect() if r.text]
    assert {r.doc_id: r.text for r in rows} == good | {401: own}
    assert len(rows) == 151
    assert all((r.n_chars, r.score, r.deleted_runs) == (len(r.text), f"score {r.doc_id}", "kept") for r in rows)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    packed = {i: np.frombuffer(b"".join(p.ids), "<u4").tolist() for i, p in pieces.groupby("doc_id")}
    for row in rows:
        assert packed[row.doc_id] == [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
