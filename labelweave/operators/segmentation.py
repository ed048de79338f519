"""Sets names in running text off by blanks, so that names inside longer tokens become tokens of their own.

A line is read from its start. Where names begin, the longest counts and reading goes on behind it. A name
doesn't count where it would cut a word in Latin letters: ``Ana`` is no name in ``Anabel``, but 狄云 is one in 狄云的.

Up to ``table_max_rows`` names are kept in a table in each task, which looks up every place of a line in a single
pass. With more, every place of a line is joined with the names that begin like the text there.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable
from typing import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructType

from labelweave.functions import WHITESPACE_CLASS
from labelweave.session import row_count_at_most

# A name takes about 150 bytes of a task's memory.
TABLE_MAX_ROWS = 8_000_000

_SEGMENTED = StructType().add("text", StringType()).add("names", LongType())
_LATIN = regex.compile(r"[\p{Script=Latin}&&\p{L}]", regex.V1)
_BLANKS = frozenset(" \t\n\v\f\r")


@functools.lru_cache(4096)
def _is_latin(char: str) -> bool:
    return _LATIN.match(char) is not None


def _cuts_word(text: str, at: int) -> bool:
    """Whether Latin letters stand on both sides of the place ``at``."""
    return 0 < at < len(text) and _is_latin(text[at - 1]) and _is_latin(text[at])


def spaced(text: str, found: Iterable[tuple[int, int]]) -> tuple[str, int]:
    """``text`` with blanks around the names that count, and their number. ``found`` has all names' begins and ends."""
    longest: dict[int, int] = {}
    for begin, end in found:
        if end > longest.get(begin, 0) and not _cuts_word(text, begin) and not _cuts_word(text, end):
            longest[begin] = end
    parts, done, names = [], 0, 0
    for begin in sorted(longest):
        if begin < done:
            continue
        if begin > done:
            parts.append(text[done:begin])
        if parts and parts[-1][-1] not in _BLANKS:
            parts.append(" ")
        end = longest[begin]
        parts.append(text[begin:end])
        if end < len(text) and text[end] not in _BLANKS:
            parts.append(" ")
        done, names = end, names + 1
    return "".join([*parts, text[done:]]), names


def _lengths_by_head(names: Iterable[str], head: int) -> dict[str, tuple[int, ...]]:
    """The first ``head`` characters of the names, and how long the names are that begin so."""
    lengths: dict[str, tuple[int, ...]] = {}
    for name in names:
        known = lengths.get(name[:head], ())
        if len(name) not in known:
            lengths[name[:head]] = (*known, len(name))
    return lengths


def _with_table(lines: DataFrame, names: DataFrame) -> Column:
    shared = lines.sparkSession.sparkContext.broadcast(names.toPandas()["name"].to_list())

    @pandas_udf(_SEGMENTED)
    def segmented(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = frozenset(shared.value)
        head = min(map(len, known), default=1)
        lengths = _lengths_by_head(known, head)

        def places(text: str) -> list[tuple[int, int]]:
            starts = [i for i in range(len(text) - head + 1) if text[i : i + head] in lengths]
            return [(i, i + n) for i in starts for n in lengths[text[i : i + head]] if text[i : i + n] in known]

        for texts in batches:
            rows = [(None, 0) if text is None else spaced(text, places(text)) for text in texts]
            yield pd.DataFrame(rows, columns=["text", "names"])

    return segmented("text")


@pandas_udf(_SEGMENTED)
def _at_places(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = [
        (None, 0) if text is None else spaced(text, [(p["begin"], p["end"]) for p in found] if found is not None else [])
        for text, found in zip(texts, places)
    ]
    return pd.DataFrame(rows, columns=["text", "names"])


def _joined_places(lines: DataFrame, names: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and the ``places`` of all names in each line that has any, without a limit on the names."""
    head = names.agg(F.min(F.length("name"))).first()[0]
    known = names.select(F.substring("name", 1, head).alias("head"), "name")
    at = F.explode(F.sequence(F.lit(0), F.length("text") - head))
    starts = lines.where(F.length("text") >= head).select(*key, "text", at.alias("begin"))
    longest = names.agg(F.max(F.length("name"))).first()[0]
    # Only as much of the line as a name can take goes into the join.
    ahead = starts.select(*key, "begin", F.substr("text", F.col("begin") + 1, F.lit(longest)).alias("ahead"))
    hits = ahead.withColumn("head", F.substring("ahead", 1, head)).join(known, "head").where(F.startswith("ahead", "name"))
    place = F.struct("begin", (F.col("begin") + F.length("name")).alias("end"))
    return hits.groupBy(*key).agg(F.collect_list(place).alias("places"))


def segment_lines(lines: DataFrame, names: DataFrame, table_max_rows: int = TABLE_MAX_ROWS) -> DataFrame:
    """``lines`` with blanks set around every name in ``text``, plus ``names``: how many were found.

    ``lines`` has one row per ``file_name, line_no``; ``names`` has a column ``node``. Matching is exact. No blank is added
    where one of the six ASCII white-space characters, a line's edge or an added blank is already. Names
    that are null, empty or hold white space are left out, since no token can equal them. A null text stays null.
    """
    usable = F.col("node").isNotNull() & (F.col("node") != "") & ~F.regexp_like("node", F.lit(WHITESPACE_CLASS))
    distinct = names.where(usable).select(F.col("node").alias("name")).distinct()
    others = [c for c in lines.columns if c not in ("text", "names")]
    if row_count_at_most(distinct, table_max_rows):
        found = lines.select(*others, _with_table(lines, distinct).alias("segmented"))
    else:
        key = ["file_name", "line_no"]
        placed = lines.join(_joined_places(lines, distinct, key), key, "left")
        found = placed.select(*others, _at_places("text", "places").alias("segmented"))
    return found.select(*others, "segmented.text", "segmented.names")
