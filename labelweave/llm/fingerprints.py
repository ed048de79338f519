"""Short digests of texts that stay similar when a text is edited.

Triplets of nearby bytes are hashed into buckets. The digest keeps, for every bucket,
only the quartile of its count among all buckets, and the text's length on a logarithmic
scale. Two digests are compared bucket by bucket; the difference is bounded, so it
turns into a likeness from 0 to 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 256
_SHUFFLED = np.random.default_rng(5).permutation(256).astype(np.uint8)
# Offsets of the second and third byte of each triplet.
_TRIPLETS = ((1, 2), (1, 3), (2, 3))
# Difference of the length codes (sixteenths of a doubling) from which it counts in full, and its weight in buckets.
_LENGTH_SPAN, _LENGTH_WEIGHT = 64, 16


def text_digest(text: str | None) -> str:
    """Hexadecimal digest of a whole text; a null counts as empty."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for salt, (second, third) in enumerate(_TRIPLETS):
        n = len(data) - third
        if n > 0:
            mixed = _SHUFFLED[_SHUFFLED[data[:n] ^ np.uint8(salt)] ^ data[second : second + n]]
            counts += np.bincount(_SHUFFLED[mixed ^ data[third:]], minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(limits, counts, side="left").astype(np.uint8).reshape(-1, 4)
    packed = codes @ np.array([64, 16, 4, 1], np.uint8)
    length = min(65535, round(16 * np.log2(len(data) + 1)))
    return f"{length:04x}" + packed.astype(np.uint8).tobytes().hex()


def digest_likeness(a: str, b: str) -> float:
    """1 for equal digests, falling to 0 as bucket quartiles and lengths differ."""
    x, y = (np.frombuffer(bytes.fromhex(d[4:]), np.uint8) for d in (a, b))
    apart = sum(np.abs(((x >> s) & 3).astype(int) - ((y >> s) & 3)).sum() for s in (0, 2, 4, 6)) / 3
    length = min(1.0, abs(int(a[:4], 16) - int(b[:4], 16)) / _LENGTH_SPAN) * _LENGTH_WEIGHT
    return float(1 - (apart + length) / (BUCKETS + _LENGTH_WEIGHT))


@pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Column form of :func:`text_digest`."""
    return texts.map(text_digest)


@pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Column form of :func:`digest_likeness`; null when either digest is."""
    return pd.Series([digest_likeness(a, b) if a and b else None for a, b in zip(left, right)], dtype=float)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_`` copies of ``columns`` from the document with the next larger id.

    Ids are split into ranges. The first document of each range is copied to the range before
    (for the first range: the last), so every range finds its successors on its own. Null ids count as the
    smallest, rows with the same id follow each other, and the last row is followed by the first.
    """
    known = F.coalesce("doc_id", F.lit(-(2**63)))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    place = F.size(F.filter(F.lit([int(x) for x in limits]), lambda x: x <= known))
    if not limits:
        place = F.lit(0)
    firsts = docs.groupBy(place.alias("place")).agg(F.min(known).alias("first")).orderBy("place").collect()
    borrower = F.lit(None).cast("int")
    if firsts:
        names = [r["first"] for r in firsts]
        lender = F.create_map(*[F.lit(x) for i, n in enumerate(names) for x in (n, firsts[i - 1]["place"])])
        borrower = F.when(known.isin(names), F.element_at(lender, known))
    own = F.struct(place.alias("place"), F.lit(False).alias("lent"))
    lent = F.struct(borrower.alias("place"), F.lit(True).alias("lent"))
    spots = F.filter(F.array(own, lent), lambda s: s["place"].isNotNull())
    order = Window.partitionBy("spot.place").orderBy("spot.lent", "doc_id", F.xxhash64("text"))
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return docs.withColumn("spot", F.explode(spots)).select("*", *following).where(~F.col("spot.lent")).drop("spot")
