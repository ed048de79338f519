"""Finds stretches of words that repeat with a period, and drops all but their first period.

A run with period ``q`` is a stretch in which words ``q`` apart are identical, at least ``2 * q`` long and as
long as it can be. Its words agree with those ``q`` further on over at least ``q`` words in a row. So the
run's text holds equal sequences of a guaranteed length at that distance (lag), and both are found
in an index of word sequences: a seed. Lags are taken in bands, each with seeds as long as its lags guarantee, so the
number of pairs stays in proportion to the text even if it repeats a single word.

Seeds that follow one another on the same lag belong to one match. Only the first and the last of them are extended,
by less than a seed's length, so no stretch is compared twice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf

RUNS = "struct<runs:array<struct<start:long,length:long,period:long>>,n_words:long,collapsed:string>"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def _joined(names: np.ndarray, apart: int) -> np.ndarray:
    """Names of all longer sequences that consist of two named ones, which begin ``apart`` words from each other."""
    joined = (names[:-apart] * _MULTIPLIER) ^ names[apart:]
    joined = (joined ^ (joined >> np.uint64(31))) * _MULTIPLIER
    return joined ^ (joined >> np.uint64(29))


def _repeats(words: np.ndarray, size: int) -> bool:
    """Whether any sequence of ``size`` words occurs twice."""
    names, reach = words, 1
    while reach < size <= len(words):
        more = min(reach, size - reach)
        names, reach = _joined(names, more), reach + more
    return len(names) > 1 and bool((np.diff(np.sort(names)) == 0).any())


def _agreement(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words in a row agree from ``left`` and ``right`` on, forwards (step 1) or backwards (-1)."""
    total = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        names, size = levels[level], 1 << level
        while True:
            a, b = (x + total if step > 0 else x - total - size + 1 for x in (left, right))
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(names))
            same = inside.copy()
            same[inside] = names[a[inside]] == names[b[inside]]
            if not same.any():
                break
            total += size * same
            if level < len(levels) - 1:
                break
    return total


def _seed_pairs(names: np.ndarray, stride: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Every ``stride``-th sequence with each equal one ``low`` to ``high - 1`` words further on: place and lag."""
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    groups = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    # One number per occurrence that sorts by sequence, then by place.
    keys = groups * (2 * len(names) + high) + order
    group_of = np.empty(len(names), np.int64)
    group_of[order] = groups
    seeds = np.arange(0, len(names), stride)
    base = group_of[seeds] * (2 * len(names) + high) + seeds
    first = np.searchsorted(keys, base + low)
    counts = np.searchsorted(keys, base + high) - first
    place = np.repeat(seeds, counts)
    found = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return place, order[found] - place


def runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """``start, length, period`` of every run with at least ``least`` words, by start, then period.

    ``words`` holds a 64-bit name for each word.
    """
    n = len(words)
    found = [np.empty((0, 3), np.int64)]
    if n < least or not _repeats(words, -(-least // 2)):
        return found[0]
    levels = [words]
    low = 1
    while 2 * low <= n:
        high = 2 * low
        # Words that agree at the least over all lags of the band; two seeds in a row always fit in.
        overlap = min(max(least - lag, lag) for lag in range(low, min(high, least + low)))
        level = max(0, ((overlap + 1) // 2).bit_length() - 1)
        while len(levels) <= level and len(levels[-1]) > 1 << len(levels) - 1:
            levels.append(_joined(levels[-1], 1 << len(levels) - 1))
        if len(levels) <= level:
            break
        size = 1 << level
        place, lag = _seed_pairs(levels[level], size, low, high)
        if len(place):
            order = np.lexsort((place, lag))
            place, lag = place[order], lag[order]
            apart = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + size)
            first, last = np.flatnonzero(np.concatenate([[True], apart])), np.flatnonzero(np.concatenate([apart, [True]]))
            lag, start, end = lag[first], place[first], place[last] + size
            used = levels[: level + 1]
            start = start - _agreement(used, start - 1, start - 1 + lag, -1)
            end = end + _agreement(used, end, end + lag, 1) + lag
            found.append(np.stack([start, end - start, lag], 1)[end - start >= np.maximum(least, 2 * lag)])
        low = high
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # The same stretch also repeats with the multiples of its period.
    smallest = np.ones(len(rows), bool)
    smallest[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    rows = rows[smallest]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(text: str | None, least: int) -> tuple[np.ndarray, int, str]:
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if len(words) < least:
        return np.empty((0, 3), np.int64), len(words), b" ".join(words).decode("utf-8", "surrogatepass")
    named = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    found = runs(named, least)
    if len(found):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        words = [w for w, covered in zip(words, np.cumsum(change[:-1]).tolist()) if not covered]
    return found, len(named), b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(least: int = 12):
    """A column function from a text to its ``runs``, its ``n_words`` and the text ``collapsed``.

    Words are separated by the six ASCII white-space characters. Runs have at least ``least`` words (4 or more) and two periods;
    each is listed once, with its smallest period, by ``start`` (counted in words from 0), then ``period``.
    ``collapsed`` leaves out every word that some run holds after its first period, and joins the others by one blank.
    A null, empty or blank text has no words and no runs. A text is handled in one piece, in about 300 bytes of memory a word.
    """

    @pandas_udf(RUNS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, n_words, collapsed = _collapsed(text, least)
            rows.append(([dict(zip(("start", "length", "period"), r)) for r in found.tolist()], n_words, collapsed))
        return pd.DataFrame(rows, columns=["runs", "n_words", "collapsed"])

    return find
