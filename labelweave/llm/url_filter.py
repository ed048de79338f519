"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A Bloom filter never misses a listed key but also accepts some others. As the
collection's keys are all known, those others can be found and put in a second
filter, that filter's own mistakes among the listed keys in a third, and so on
until none is left. For every key of the collection the cascade then answers
exactly, with a few bits per listed key and without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelweave.llm.storage import written

BITS_PER_KEY = 10
HASHES = 5


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slots(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(words * 64)) for i in range(HASHES)]


class KeyCascade:
    """Exact membership of the keys of a known universe in a list."""

    def __init__(self, universe: DataFrame, listed: DataFrame):
        """Both frames have a column ``key``; ``listed`` may name keys that the universe lacks.

        The filters travel with every task. They take about two bytes per listed key.
        """
        inside = listed.select("key").distinct()
        outside = universe.select("key").distinct().join(inside, "key", "left_anti")
        self._levels: list[Column] = []
        self._words: list[int] = []
        while (size := inside.count()) > 0:
            self._add_level(inside, size)
            accepted = written(outside.where(self._holds(F.col("key"), len(self._levels) - 1)), "accepted-keys")
            inside, outside = accepted, inside

    def _add_level(self, keys: DataFrame, size: int) -> None:
        level, words = len(self._levels), math.ceil(size * BITS_PER_KEY / 64)
        slots = keys.select(F.explode(F.array(*_slots(F.col("key"), level, words))).alias("slot"))
        bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
        filled = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
        bits = dict.fromkeys(range(words), 0) | {r["word"]: r["bits"] for r in filled}
        self._levels.append(F.split(F.lit(",".join(map(str, bits.values()))), ",").cast("array<bigint>"))
        self._words.append(words)

    def _holds(self, key: Column, level: int) -> Column:
        found = F.lit(True)
        for slot in _slots(key, level, self._words[level]):
            word = F.get(self._levels[level], F.floor(slot / 64).cast("int"))
            found = found & (F.getbit(word, (slot % 64).cast("int")) == 1)
        return found

    def contains(self, key: Column) -> Column:
        """True when ``key``, which must belong to the universe, is listed."""
        answer = F.lit(len(self._levels) % 2 == 1)
        for level in reversed(range(len(self._levels))):
            answer = F.when(self._holds(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def _rule_keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every rule that could fit, longest first: the host and its parent domains, each with path starts."""
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    starts = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda s: s.isNotNull()
    )
    keys = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda s: F.struct(
        (F.length(h) + F.length(s)).alias("length"), F.length(h).alias("host_length"), F.concat(h, s).alias("key")))))
    return F.transform(F.reverse(F.array_sort(keys)), lambda k: k["key"])


def judge_urls(
    pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str], listed_hosts: Sequence[str] = ()
) -> DataFrame:
    """``pages`` plus ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    A rule such as ``example.net/en/`` fits its host and all subdomains when the URL's path
    starts with the rule's. Without a fitting rule, ``rule`` is null and the verdict is
    ``block`` for ``listed_hosts`` and their subdomains, ``allow`` for all others. URLs that
    are null or have no ``://`` have an empty host and path, which no rule fits. Columns of
    ``pages`` named like a new one are replaced.
    """
    spark = pages.sparkSession
    rules = [*allowed, *blocked]
    lengths = sorted({len(r) - r.index("/") for r in rules} | {0})
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    universe = written(
        parts.select("host", "path").distinct()
        .select(F.explode(_rule_keys(F.col("host"), F.col("path"), lengths)).alias("key")).distinct(),
        "url-keys",
    )
    allow, block, listed = (
        KeyCascade(universe, spark.createDataFrame([(k,) for k in keys], "key string"))
        for keys in (allowed, blocked, listed_hosts)
    )
    keys = _rule_keys(F.col("host"), F.col("path"), lengths)
    rule = F.get(F.filter(keys, lambda k: allow.contains(k) | block.contains(k)), F.lit(0))
    return parts.withColumn("rule", rule).withColumn(
        "verdict",
        F.when(F.col("rule").isNotNull(), F.when(block.contains(F.col("rule")), "block").otherwise("allow"))
        .when(F.exists(keys, listed.contains), "block")
        .otherwise("allow"),
    )
