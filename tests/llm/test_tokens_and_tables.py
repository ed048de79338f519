"""Tokenising, packing, counting, chat formats, URL rules and vector search (all rows made up)."""

from __future__ import annotations

import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from labelweave.llm import byte_bpe, chat, packing, token_counts, url_filter, vector_search
from labelweave.llm.queries import tokenizer_file

TEXTS = [None, "", "a\n\n\nb " * 90, "x" * 700, " " * 300, "Don't, I'LL é ΣΑΣ <|endoftext|> 12a. " * 30, "\n" * 90 + "z"]


def test_bpe_equals_whole_text_encoding(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    coder: tiktoken.Encoding = byte_bpe._coder(ranks)[0]
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    decoded = byte_bpe.decoder(spark, ranks)
    for chunk, overlap in ((50, 12), (50_000, 1_000)):
        got = byte_bpe.encode(docs, ranks, chunk, overlap).withColumn("raw", decoded("ids")).collect()
        assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == {
            i: coder.encode_ordinary(t or "") for i, t in enumerate(TEXTS)
        }
        assert {r.doc_id: r.raw.decode() for r in got} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_packing_places_every_token_once(spark):
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(TEXTS * 5)), "doc_id long, text string")
    rows = packing.pack(packing.tokenized(docs, definition), size=64).toPandas()
    for i, text in enumerate(TEXTS * 5):
        pieces = rows[rows.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for _, pieces in rows.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        total = int(pieces.length.sum())
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert total <= 64 and total & (total - 1) == 0


def test_document_lengths_across_blocks(spark):
    streams = {"a": [1, 2, 9, 9, 3], "b": [9], "c": [1] * 7, "d": [4, 4, 4, 4, 9]}
    blocks = [
        (name, at // 2, bytearray(np.array(ids[at : at + 2], "<u2").tobytes()))
        for name, ids in streams.items()
        for at in range(0, len(ids), 2)
    ]
    got = token_counts.document_lengths(spark.createDataFrame(blocks, "file string, block long, tokens binary"), 9)
    assert sorted(map(tuple, got.collect())) == [
        ("a", 0, 2), ("a", 1, 0), ("a", 2, 1), ("b", 0, 0), ("c", 0, 7), ("d", 0, 4)
    ]


def test_chat_examples_read_back(spark):
    rows = [
        (1, 0, "user", "</s>[INST] \\ <|im_end|>\n"),
        (1, 1, "assistant", "<\\|im_start|> ok"),
        (1, 2, "user", None),
        (1, 3, "assistant", "two"),
        (2, None, None, "alone"),
    ]
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.example) for r in examples.collect()) == [(1, 1), (1, 3), (2, 0)]
    got = {r.conv_id: (r.turns, r.replies, r.n_turns) for r in chat.read_back(examples).collect()}
    turns = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in rows if c == 1)
    assert got == {1: (turns, "<\\|im_start|> oktwo", 4), 2: ("\nalone\n", "", 1)}


def test_longest_url_rule_wins(spark):
    urls = {
        "http://A.Example.NET/en/x?q": ("example.net/en/", "allow"),
        "http://example.net/de/": ("net/", "block"),
        "http://planet/": (None, "allow"),
        "http://net?x": (None, "allow"),
        "http://www.bad.org/": (None, "block"),
        "net/": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    got = url_filter.judge_urls(pages, ["example.net/en/"], ["net/"], ["bad.org"]).collect()
    assert {r.url: (r.rule, r.verdict) for r in got} == urls


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(7, rows[7][1]), (300, None), (301, [None] * 6), (302, [float("nan")] * 6), (None, [1.0] * 6)]
    vectors = vector_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=4, block_rows=70).collect()
    known = [(r.row, r.vec_id, np.array(r.vector)) for r in vectors.collect() if r.vector and r.vec_id is not None]
    want = []
    for row, query, q in known:
        if query % 20 == 0:
            best = sorted((-int(q @ v), i) for other, i, v in known if other != row)[:4]
            want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_very_long_white_space():
    coder = byte_bpe._coder(tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes())[0]
    for text in (" " * 120_000, "a" + " " * 120_000 + "b", "\n" * 110_000 + " x", "a " + "\t" * 130_000 + "\nb" + " " * 100_000):
        assert byte_bpe.encoded_text(coder, text) == coder.encode_ordinary(text)
    text = "a" + " " * 1_500_000 + "b"
    assert coder.decode(byte_bpe.encoded_text(coder, text)) == text


def test_packing_in_one_pass_gives_the_same_pieces(spark):
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    docs = spark.createDataFrame([*enumerate(TEXTS * 3), (None, "no id")], "doc_id long, text string").coalesce(1)
    both = packing.pack(packing.tokenized(docs, definition), size=64), packing.pack_texts(docs, definition, size=64)
    assert both[0].collect() == both[1].collect()
