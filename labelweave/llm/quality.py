"""Text quality from a generalised additive model with pairwise interactions.

The score of a text is a sum of table entries, one per feature and one per pair of
interacting features, put through the logistic function. Boosting learns the tables:
it visits the features in turn, each time adding a small step towards a shallow tree
over that feature's bins. Scoring is one table lookup and addition per table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

FEATURES = (
    "characters (log)",
    "upper-case letters",
    "digits",
    "sentence punctuation",
    "other symbols",
    "blanks",
    "bytes per word",
    "words equal to the one before",
    "distinct words",
    "distinct lines",
)
_CODES = np.arange(256)
_CLASSES = np.stack(
    [
        (_CODES >= ord("A")) & (_CODES <= ord("Z")),
        (_CODES >= ord("0")) & (_CODES <= ord("9")),
        np.isin(_CODES, list(b".,;:?'\"()-")),
        (_CODES > 32) & (_CODES < 127) & ~np.isin(_CODES, list(b".,;:?'\"()-")) & ~np.char.isalnum(
            np.array([chr(c) for c in _CODES])
        ),
        np.isin(_CODES, list(b" \t\n\r\f\v")),
    ],
    axis=1,
).astype(float)


def text_features(text: str | None) -> list[float]:
    """The values of :data:`FEATURES` for a whole text; a null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = data.split(b"\n")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(1, len(data))
    n = max(1, len(words))
    return [
        float(np.log1p(len(data))),
        *shares.tolist(),
        len(data) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        len(set(lines)) / len(lines),
    ]


@pandas_udf(ArrayType(DoubleType()))
def quality_features(texts: pd.Series) -> pd.Series:
    """Column form of :func:`text_features`."""
    return texts.map(text_features)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, least: float = 5.0) -> np.ndarray:
    """Values of a shallow regression tree over binned data, as a table of the bins' shape."""
    gain, cut = 0.0, None
    total = gradient.sum() ** 2 / (weight.sum() + 1.0)
    for axis in range(gradient.ndim if depth else 0):
        other = tuple(a for a in range(gradient.ndim) if a != axis)
        g, w = np.cumsum(gradient.sum(axis=other)), np.cumsum(weight.sum(axis=other))
        left, right = w[:-1], w[-1] - w[:-1]
        gains = g[:-1] ** 2 / (left + 1.0) + (g[-1] - g[:-1]) ** 2 / (right + 1.0) - total
        gains[(left < least / 4) | (right < least / 4)] = 0
        if len(gains) and gains.max() > gain:
            gain, cut = gains.max(), (axis, int(gains.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, gradient.sum() / (weight.sum() + 1.0))
    parts = zip(np.split(gradient, [cut[1]], cut[0]), np.split(weight, [cut[1]], cut[0]))
    return np.concatenate([_tree(g, w, depth - 1, least) for g, w in parts], cut[0])


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``terms`` names the features of each table."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    base: float
    terms: list[tuple[int, ...]]
    tables: list[np.ndarray]

    def bins(self, x: np.ndarray, term: tuple[int, ...]) -> tuple[np.ndarray, ...]:
        edges = self.edges if len(term) == 1 else self.coarse
        return tuple(np.searchsorted(edges[f], x[:, f], side="right") for f in term)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of feature values."""
        total = np.full(len(x), self.base)
        for term, table in zip(self.terms, self.tables):
            total += table[self.bins(x, term)]
        return 1 / (1 + np.exp(-total))

    def column(self, features: Column) -> Column:
        """Column form of :meth:`score`."""

        @pandas_udf("double")
        def scores(values: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(values.to_list())) if len(values) else [], dtype=float)

        return scores(features)


def fit_additive_model(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Learn the tables by cyclic boosting, single features first, then the ``pairs`` strongest pairs.

    Without rows every score is 0.5.
    """
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.empty(0) for c in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(cuts(32), cuts(8), float(np.log(share / (1 - share))), [], [])
    total = np.full(len(y), model.base)

    def histograms(term: tuple[int, ...]) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
        edges = model.edges if len(term) == 1 else model.coarse
        shape = tuple(len(edges[f]) + 1 for f in term)
        where = model.bins(x, term)
        flat, p = np.ravel_multi_index(where, shape), 1 / (1 + np.exp(-total))
        count = lambda v: np.bincount(flat, v, int(np.prod(shape))).reshape(shape)
        return where, count(y - p), count(p * (1 - p))

    def boost(terms: list[tuple[int, ...]]) -> None:
        at = len(model.terms)
        model.terms += terms
        model.tables += [np.zeros(histograms(t)[1].shape) for t in terms]
        for _ in range(rounds):
            for i, term in enumerate(terms, at):
                where, gradient, weight = histograms(term)
                step = rate * np.clip(_tree(gradient, weight, 2), -4, 4)
                model.tables[i] += step
                total[:] += step[where]

    if len(y):
        boost([(f,) for f in range(x.shape[1])])

        def strength(term: tuple[int, ...]) -> float:
            _, gradient, weight = histograms(term)
            return float((gradient * _tree(gradient, weight, 2)).sum())

        boost(sorted(combinations(range(x.shape[1]), 2), key=strength, reverse=True)[:pairs])
    return model


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from, and for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents outside the held-out fifth.

    The rows with the smallest hash of their id are taken, so the sample is the same on
    every run. Null labels and labels without a document are ignored.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled_id"), "quality"
    )
    sample = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality").limit(sample_rows)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
        .select(quality_features("text").alias("x"), "quality")
        .toPandas()
    )
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, rows["quality"]))  # rows arrive in any order; sums must not depend on it
    return fit_additive_model(x[order], rows["quality"].to_numpy(float)[order])


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` plus ``score`` from 0 (poor) to 1 (good), from the whole text alone.

    Null and empty texts are scored like any other. A column already named ``score`` is replaced.
    """
    return docs.withColumn("score", model.column(quality_features("text")))
