"""Packs tokenised documents into fixed training windows.

Whole windows are cut off long documents first. What remains of each document goes,
in the order of arrival, to the fill level that keeps the sum of squares of the number
of open windows per level smallest. This spreads the levels, so later documents find a
window that they fill exactly. Windows still open at the end of a task are joined into
full ones by cutting documents; the last is cut into lengths that are powers of two.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from labelweave.llm.batches import sliced

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


# A word of plain letters, then plain punctuation: these are its two parts for the tokenizer.
_PLAIN = re.compile(r"([A-Za-zß-öø-ÿÀ-ÖØ-Þ]*)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of whole texts for lower-case byte-level tokenizers that drop white space.

    Such a tokenizer never joins characters across a space or newline, so a text's ids
    are those of its words in order. Each distinct word of a batch is looked up once. New words are
    split into parts, and each distinct part is tokenised once, while ``remembered`` words
    and parts fit in memory. Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, remembered: int = 300_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._remembered = remembered
        letters = [c for c in map(chr, range(0xC0, 0x100)) if c.isalpha()]
        self._as_bytes = str.maketrans({c: self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})
        self._words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def _split(self, word: str) -> list[str]:
        plain = _PLAIN.fullmatch(word)
        if plain:
            stem, marks = plain.groups()
            stem = stem.lower()
            return [stem if stem.isascii() else stem.translate(self._as_bytes), marks]
        normal = self._tokenizer.normalizer.normalize_str(word)
        return [part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            found = [t.id for t in self._tokenizer.model.tokenize(part)] if part else []
            ids = self._parts[part] = array("I", found).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._words[word] = b"".join(map(self._part, self._split(word)))
        return ids

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        for known in (self._words, self._parts):
            if len(known) > self._remembered:
                known.clear()
        column = pa.array([t or "" for t in texts], pa.large_string())
        lists = pc.split_pattern(pc.replace_substring(column, "\n", " "), " ")
        words = pc.list_flatten(lists).dictionary_encode()
        found = [self._word(w) for w in words.dictionary.to_pylist()]
        ids = np.frombuffer(b"".join(found), np.uint32)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        at, ends = words.indices.to_numpy(), lists.offsets.to_numpy()
        out = []
        for first, end in zip(ends[:-1], ends[1:]):
            own = at[first:end]
            counts = sizes[own]
            before = np.cumsum(counts) - counts
            out.append(ids[np.repeat(starts[own] - before, counts) + np.arange(counts.sum())])
        return out


@functools.lru_cache(2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


Frames = Iterator[pd.DataFrame]


def _tokenizing(docs: DataFrame, definition: str, end_id: int) -> Callable[[Frames], Frames]:
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Frames) -> Frames:
        encoder = _encoder(shared.value)
        for batch in sliced(batches):
            ids = [np.append(x, end_id).astype("<u4").tobytes() for x in encoder(batch["text"].tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "ids": ids})

    return encode


def tokenized(docs: DataFrame, definition: str, end_id: int = 1) -> DataFrame:
    """``doc_id, ids``: each whole text's token ids and ``end_id``, as little-endian 32-bit integers.

    ``definition`` is the tokenizer's JSON text. Null and empty texts have ``end_id`` only.
    """
    return docs.select("doc_id", "text").mapInPandas(_tokenizing(docs, definition, end_id), "doc_id long, ids binary")


class _Packer:
    """The open windows of one task and the level array that counts them."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self._close([(doc, start, ids[start : start + self.size], len(ids))])
        rest = len(ids) - whole
        if not rest:
            return
        # Change of the sum of squares when a window moves from level h to h + rest; full windows don't count.
        levels = self.levels
        change = 2 * levels[rest:] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * levels[1 : self.size - rest + 1]
        change[1:][levels[1 : self.size - rest + 1] == 0] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(change[::-1].argmin())
        window = self.open[level].pop() if level else []
        window.append((doc, whole, ids[whole:], len(ids)))
        levels[level] -= level > 0
        if level + rest == self.size:
            self._close(window)
        else:
            levels[level + rest] += 1
            self.open[level + rest].append(window)

    def finish(self) -> None:
        left = [piece for level in self.open for window in level for piece in window]
        room = sum(len(p[2]) for p in left)
        window, length = [], min(self.size, 1 << max(room, 1).bit_length() - 1)
        for doc, start, ids, total in left:
            while len(ids):
                part, ids = ids[:length], ids[length:]
                window.append((doc, start, part, total))
                start, length, room = start + len(part), length - len(part), room - len(part)
                if not length:
                    self._close(window)
                    window, length = [], min(self.size, 1 << max(room, 1).bit_length() - 1)

    def taken(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])


def _packing(size: int) -> Callable[[Frames], Frames]:
    def run(batches: Frames) -> Frames:
        packer = _Packer(size, TaskContext.get().partitionId() << 40)
        for batch in sliced(batches):
            for doc, ids in zip(batch["doc_id"].astype("Int64"), batch["ids"]):
                packer.add(None if doc is pd.NA else int(doc), np.frombuffer(ids or b"", "<u4"))
            yield packer.taken()
        packer.finish()
        yield packer.taken()

    return run


def pack(tokens: DataFrame, size: int = 2048) -> DataFrame:
    """Pieces of the documents in ``tokens`` (``doc_id, ids``), each placed in a sequence.

    ``size`` is the window length, a power of two. Every id of every row lies in exactly one
    piece; pieces fill a sequence from offset 0 without gaps, and each sequence's length
    is a power of two, so none needs padding. Rows without ids have no piece. Each task packs
    its own rows where they are, in their order, so read ``tokens`` from a table: a task
    that runs again then gives the same sequences.
    """
    return tokens.select("doc_id", "ids").mapInPandas(_packing(size), PIECES)


def pack_texts(docs: DataFrame, definition: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """The same as :func:`pack` after :func:`tokenized`, in one pass, so one Python worker per task does both."""
    encode, run = _tokenizing(docs, definition, end_id), _packing(size)
    return docs.select("doc_id", "text").mapInPandas(lambda batches: run(encode(batches)), PIECES)
