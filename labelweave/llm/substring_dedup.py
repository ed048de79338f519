"""Removes byte strings that a document with a smaller id holds as well.

Each string of ``size`` bytes chooses an anchor, a shorter string at a place that only its own
bytes decide, so equal strings have equal anchors. Neighbouring strings mostly share one, and
anchors that a single document holds need no further look. For the others, the
bytes around every occurrence are gathered by anchor and put into one suffix array, where equal strings are
neighbours; the smallest id among them keeps its copy.

Texts are handled in batches of a few megabytes, dealt out by a hash of the id. A batch settles its own copies
of the same surroundings and passes on only the earliest. Around an anchor with very
many holders, strings are gathered one by one by their whole content, so no group grows with a common passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelweave.llm.suffix_array import suffix_array

RESULT = "doc_id long, n_bytes long, begins array<long>, ends array<long>, kept binary"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
_LOW = np.uint64(0xFF)
_NO_ID = np.iinfo(np.int64).min


def _mixed(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ words) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


class _Texts:
    """The texts of one batch in a fixed order, and the anchors of their strings of ``size`` bytes."""

    def __init__(self, rows: pd.DataFrame, size: int):
        rows = rows.assign(text=rows["text"].fillna("")).sort_values(["doc_id", "text"], na_position="first")
        self.ids = rows["doc_id"].astype("Int64").to_numpy(np.int64, na_value=_NO_ID)
        texts = [t.encode("utf-8", "surrogatepass") for t in rows["text"]]
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.begins = self.ends - [len(t) for t in texts]
        self.data = np.frombuffer(b"".join([*texts, bytes(size + 8)]), np.uint8)
        self.words = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        self.size = size
        # An anchor has ``width`` bytes and starts at one of the first ``step`` bytes of a string.
        self.step = (size - 4) // 2
        self.width = size - self.step + 1

    def runs(self, chunk: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last start of neighbouring strings with the same anchor, and the anchor's place."""
        seed = 4 + (self.width - 4) % self.step
        seeds = np.uint64((1 << 8 * seed) - 1)
        total = int(self.ends[-1]) - self.size + 1 if len(self.ends) else 0
        found = []
        for at in range(0, total, chunk):
            n = min(chunk, total - at)
            key = (self.words[at : at + n + 2 * self.step - 1] & seeds) * _MULTIPLIER
            key = key >> np.uint64(32) << np.uint64(32) | np.arange(len(key), dtype=np.uint64)
            reach = 1
            while reach < 2 * self.step:
                more = min(reach, 2 * self.step - reach)
                key = np.minimum(key[:-more], key[more:])
                reach += more
            place = key.astype(np.uint32).astype(np.int64)
            place -= np.where(place - np.arange(n) >= self.step, self.step, 0)
            inside = np.ones(n + 2, bool)
            inside[[0, -1]] = False
            first, last = np.searchsorted(self.ends, [at, at + n + self.size])
            for end in self.ends[first : last + 1] - at:
                inside[max(1, end - self.size + 2) : max(1, end + 1)] = False
            changes = np.concatenate([[True], place[1:] != place[:-1], [True]])
            starts = np.flatnonzero(inside[1:-1] & (changes[:-1] | ~inside[:-2]))
            stops = np.flatnonzero(inside[1:-1] & (changes[1:] | ~inside[2:]))
            found.append((starts + at, stops + at, place[starts] + at))
        return tuple(np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in range(3))

    def hashes(self, at: np.ndarray, width: int) -> np.ndarray:
        """Hashes of the strings of ``width`` bytes at the given places."""
        out = np.full(len(at), width, np.uint64)
        for offset in (*range(0, width - 8, 8), width - 8):
            out = _mixed(out, self.words[at + offset])
        return out

    def documents(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, at, side="right")


def _by_slice(slices: np.ndarray, records: np.ndarray) -> tuple[list[int], list[bytes]]:
    """The records of each slice as bytes."""
    order = np.argsort(slices, kind="stable")
    names, first = np.unique(slices[order], return_index=True)
    return names.tolist(), [part.tobytes() for part in np.split(records[order], first[1:])][: len(names)]


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a group of equal neighbours begins, and each row's group."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new), np.cumsum(new) - 1


def _entry_type(step: int) -> np.dtype:
    """What a batch tells about the strings around an anchor: bytes on both sides, how many, and whose they are."""
    return np.dtype(
        [("anchor", "<u8"), ("id", "<i8"), ("row", "<i4"), ("start", "<i4"), ("left", "u1"), ("right", "u1")]
        + [("bytes", "u1", (2 * step - 2,))]
    )


# Strings to remove: the row in its batch, the first string's start, and a bit for each string from there on.
_REMOVED = np.dtype([("row", "<i4"), ("start", "<i4"), ("strings", "<u8")])


def _removed(entries: np.ndarray, strings: np.ndarray) -> np.ndarray:
    out = np.empty(len(entries), _REMOVED)
    out["row"], out["start"], out["strings"] = entries["row"], entries["start"], strings
    return out[strings > 0]


def _all_strings(entries: np.ndarray, step: int) -> np.ndarray:
    count = entries["left"].astype(np.uint64) + entries["right"] - np.uint64(step - 2)
    return (np.uint64(1) << count) - np.uint64(1)


def _entries(texts: _Texts, shared: np.ndarray) -> np.ndarray:
    """An entry for each run of strings around the ``shared`` anchors; common ones get an entry for each string."""
    first, last, place = texts.runs()
    anchor = texts.hashes(place, texts.width)
    shared = np.sort(shared)
    at = np.minimum(np.searchsorted(shared, anchor & ~_LOW), max(len(shared) - 1, 0))
    known = (shared[at] & ~_LOW) == (anchor & ~_LOW) if len(shared) else np.zeros(len(anchor), bool)
    common = known & ((shared[at] & _LOW) > 0) if len(shared) else known
    counts = np.where(common, last - first + 1, known.astype(np.int64))
    run = np.repeat(np.arange(len(first)), counts)
    begin = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    end = np.where(common[run], begin, last[run])
    place, common, step = place[run], common[run], texts.step

    out = np.zeros(len(run), _entry_type(step))
    out["anchor"] = np.where(common, texts.hashes(begin, texts.size), anchor[run])
    out["row"] = texts.documents(begin)
    out["id"] = texts.ids[out["row"]]
    out["start"] = begin - texts.begins[out["row"]]
    out["left"], out["right"] = place - begin, end + texts.size - place - texts.width
    sides = np.concatenate([np.arange(1 - step, 0), np.arange(step - 1)])
    for i, offset in enumerate(sides):
        used = out["left"] >= -offset if offset < 0 or i < step - 1 else out["right"] > offset
        source = place + offset + (0 if i < step - 1 else texts.width)
        out["bytes"][:, i] = np.where(used, texts.data[np.where(used, source, 0)], 0)
    return out


def _surroundings(entries: np.ndarray) -> np.ndarray:
    """A hash of the bytes on both sides of each anchor."""
    around = entries["left"].astype(np.uint64) << np.uint64(8) | entries["right"]
    padded = np.zeros((len(entries), -(-entries["bytes"].shape[1] // 8) * 8), np.uint8)
    padded[:, : entries["bytes"].shape[1]] = entries["bytes"]
    for word in padded.view("<u8").T:
        around = _mixed(around, word)
    return around


def _sorted(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by anchor, surroundings and id, and the hashes of the surroundings in that order."""
    around = _surroundings(entries)
    order = np.lexsort((entries["id"], around, entries["anchor"]))
    return order, around[order]


def _first_holders(classes: np.ndarray, step: int) -> np.ndarray:
    """For each string of each class (same anchor and surroundings) the smallest id that holds it."""
    left = np.arange(step - 1) >= step - 1 - classes["left"][:, None]
    right = np.arange(step - 1) < classes["right"][:, None]
    one = np.ones((len(classes), 1), bool)
    _, anchor = _groups(classes["anchor"])
    symbols = np.hstack(
        [
            np.zeros((len(classes), 1), np.int64),
            classes["bytes"][:, : step - 1] + np.int64(1),
            anchor[:, None] + 257,
            classes["bytes"][:, step - 1 :] + np.int64(1),
        ]
    )
    used = np.hstack([one, left, one, right])
    text = symbols[used]
    of = np.repeat(np.arange(len(classes)), used.sum(1))
    begins = np.cumsum(used.sum(1)) - used.sum(1) + 1
    number = np.arange(len(text)) - begins[of]
    strings = classes["left"].astype(np.int64) + classes["right"] - step + 2

    order = suffix_array(text)
    order = order[(number[order] >= 0) & (number[order] < strings[of[order]])]
    new = np.zeros(len(order), bool)
    new[:1] = True
    for offset in range(step):
        new[1:] |= text[order[1:] + offset] != text[order[:-1] + offset]
    holder = np.minimum.reduceat(classes["id"][of[order]], np.flatnonzero(new))
    out = np.full((len(classes), step), np.iinfo(np.int64).max)
    out[of[order], number[order]] = holder[np.cumsum(new) - 1]
    return out


def _judged(entries: np.ndarray, around: np.ndarray, step: int, at_once: int = 1000) -> np.ndarray:
    """Which strings of each entry a smaller id holds, as bits. Entries are sorted by anchor, surroundings and id."""
    firsts, class_of = _groups(entries["anchor"], around)
    classes = entries[firsts]
    starts, anchor_of = _groups(classes["anchor"])
    several = np.diff(np.append(starts, len(classes)))[anchor_of] > 1
    strings = np.where(entries["id"] > classes["id"][class_of], _all_strings(entries, step), np.uint64(0))
    chosen = np.flatnonzero(several)
    begins = np.flatnonzero(np.diff(anchor_of[chosen], prepend=-1))
    bounds = [0]
    for begin in (*begins[1:].tolist(), len(chosen)):
        if begin - bounds[-1] >= at_once or begin == len(chosen):
            bounds.append(begin)
    bits = np.uint64(1) << np.arange(step, dtype=np.uint64)
    ends = np.append(firsts, len(entries))
    for begin, end in zip(bounds[:-1], bounds[1:]):
        some = chosen[begin:end]
        if len(some):
            holders = _first_holders(classes[some], step)
            counts = ends[some + 1] - ends[some]
            local = np.repeat(np.arange(len(some)), counts)
            rows = np.repeat(ends[some] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            strings[rows] = ((holders[local] < entries["id"][rows, None]) * bits).sum(1, dtype=np.uint64)
    return strings


def remove_repeated_strings(
    docs: DataFrame, size: int = 50, batch_bytes: int = 4 << 20, common_holders: int = 5_000
) -> DataFrame:
    """``doc_id, n_bytes, begins, ends, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    A byte is removed if a string of ``size`` bytes (10 to 120) that covers it also starts in a document with a smaller
    id. Texts are compared as they came, in UTF-8, and never across documents. ``begins`` and ``ends`` bound the
    removed runs, ``kept`` joins the bytes that remain. Null and empty texts have none. A null id is
    smaller than all others; rows with the same id never remove each other's bytes. Other columns are ignored.

    Around anchors that more than ``common_holders`` documents hold, strings are compared one by one.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = 1 + total // batch_bytes
    step = (size - 4) // 2
    entry = _entry_type(step)
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(batches)).alias("batch"))

    def sliced(batch: int, hashes: np.ndarray, records: np.ndarray) -> pd.DataFrame:
        names, parts = _by_slice((hashes >> np.uint64(20)) % np.uint64(batches), records)
        return pd.DataFrame({"slice": names, "batch": batch, "records": parts})

    def anchors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        of = _Texts(rows, size)
        first, _, place = of.runs()
        hashes, documents = of.hashes(place, of.width) & ~_LOW, of.documents(first)
        order = np.lexsort((documents, hashes))
        distinct, _ = _groups(hashes[order], documents[order])
        hashes = hashes[order][distinct]
        begins, _ = _groups(hashes)
        holders = np.diff(np.append(begins, len(hashes)))
        records = hashes[begins] | np.minimum(holders, 255).astype(np.uint64)
        return sliced(key[0], records, records)

    def shared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(r, "<u8") for r in rows["records"]]
        records, batch = np.concatenate(parts), np.repeat(rows["batch"].to_numpy(), [len(p) for p in parts])
        order = np.argsort(records, kind="stable")
        begins, group = _groups(records[order] & ~_LOW)
        holders = np.add.reduceat((records[order] & _LOW).astype(np.int64), begins)[group]
        kept = holders > 1
        replies = records[order] & ~_LOW | (holders > common_holders).astype(np.uint64)
        names, parts = _by_slice(batch[order][kept], replies[kept])
        return pd.DataFrame({"batch": names, "records": parts})

    def surroundings(key: tuple, rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or replies.empty:
            return pd.DataFrame({"slice": [], "batch": [], "records": [], "removed": []})
        found = _entries(_Texts(rows, size), np.frombuffer(b"".join(replies["records"]), "<u8"))
        order, around = _sorted(found)
        found = found[order]
        firsts, group = _groups(found["anchor"], around)
        later = found["id"] > found["id"][firsts][group]
        settled = _removed(found[later], _all_strings(found[later], step)).tobytes()
        out = sliced(key[0], found["anchor"][~later], found[~later])
        out["removed"] = [settled, *[b""] * (len(out) - 1)]
        return out

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(r, entry) for r in rows["records"]]
        entries, batch = np.concatenate(parts), np.repeat(rows["batch"].to_numpy(), [len(p) for p in parts])
        order, around = _sorted(entries)
        entries, batch = entries[order], batch[order]
        strings = _judged(entries, around, step)
        names, found = _by_slice(batch[strings > 0], _removed(entries, strings))
        settled = rows[rows["removed"].map(len) > 0]
        return pd.DataFrame({"batch": [*names, *settled["batch"]], "removed": [*found, *settled["removed"]]})

    def cut(key: tuple, rows: pd.DataFrame, removals: pd.DataFrame) -> pd.DataFrame:
        of = _Texts(rows, size)
        removed = np.frombuffer(b"".join(removals["removed"]), _REMOVED)
        starts = of.begins[removed["row"]] + removed["start"]
        change = np.zeros(len(of.data) + 1, np.int32)
        for i in range(step):
            chosen = starts[(removed["strings"] >> np.uint64(i) & np.uint64(1)) > 0] + i
            np.add.at(change, chosen, 1)
            np.add.at(change, chosen + size, -1)
        gone = np.cumsum(change[:-1]) > 0
        out = []
        for doc, begin, end in zip(of.ids.tolist(), of.begins.tolist(), of.ends.tolist()):
            own = gone[begin:end]
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
            kept = of.data[begin:end][~own] if len(edges) else of.data[begin:end]
            out.append((None if doc == _NO_ID else doc, end - begin, edges[::2], edges[1::2], kept.tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "begins", "ends", "kept"]).astype({"doc_id": "Int64"})

    asked = texts.groupBy("batch").applyInPandas(anchors, "slice long, batch long, records binary")
    replies = asked.groupBy("slice").applyInPandas(shared, "batch long, records binary")
    entries = (
        texts.groupBy("batch")
        .cogroup(replies.groupBy("batch"))
        .applyInPandas(surroundings, "slice long, batch long, records binary, removed binary")
    )
    removals = entries.groupBy("slice").applyInPandas(compared, "batch long, removed binary")
    return texts.groupBy("batch").cogroup(removals.groupBy("batch")).applyInPandas(cut, RESULT)
