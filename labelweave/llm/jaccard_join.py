"""Documents linked by the Jaccard similarity of their word shingles.

The join is exact. Shingles get one global order, rare ones first. Words and shingles of all
documents are counted in tables of fixed size, where several may share a cell. A shingle is at
most as frequent as its own cell and as its rarest word, so the smaller count places it. Any order gives
the same links; a good one keeps passages that many documents share out of the prefixes. Two sets that
are similar enough must share a shingle among the first few of that order (the prefix), so only
prefixes are joined. Length, position and suffix filters then discard pairs whose overlap cannot
suffice, and each remaining pair is verified once against the full sets.

Equal sets are collapsed to one before the join. Within a large group of near
copies, not every pair is formed: each round compares the sets that share a
shingle with a few pivots, merges what is linked, and the last round forms only
pairs whose documents are still in different components, at the first shingle that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from labelweave.llm.batches import sliced
from labelweave.llm.shingles import shingles, word_hashes
from labelweave.llm.storage import written
from labelweave.operators.components import component_roots
from labelweave.session import maybe_broadcast

# Cells of each of the two tables, of words and of shingles, that order the shingles.
FREQUENCY_CELLS = 1 << 20
# Pivots per shared shingle in the rounds before the one that forms all open pairs.
PIVOT_ROUNDS = (1, 8)
# Shingles before a shared one that are compared, so that a pair is rarely formed at a later shingle again.
PRECEDING = 8
# Bits of the parity signature behind the suffix filter.
PARITY_BITS = 256


def _word_cells(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)


def _shingle_cells(grams: np.ndarray) -> np.ndarray:
    return _word_cells(grams) + FREQUENCY_CELLS


def cell_counts(texts: DataFrame, n: int) -> np.ndarray:
    """How many words and ``n``-word shingles of all ``texts`` fall into each cell, words first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * FREQUENCY_CELLS, np.int64)
        for batch in sliced(batches):
            words = word_hashes(batch["text"].tolist())
            cells = [_word_cells(w) for w in words] + [_shingle_cells(shingles(w, n)) for w in words]
            total += np.bincount(np.concatenate(cells), minlength=2 * FREQUENCY_CELLS)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 100_000):
            cells = used[at : at + 100_000]
            yield pd.DataFrame({"cell": cells, "n": total[cells]})

    cells = texts.mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * FREQUENCY_CELLS, np.int64)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts


def _rare_first(words: np.ndarray, n: int, counts: np.ndarray) -> np.ndarray:
    """A text's distinct shingles by their count or that of their rarest word, then by hash."""
    grams = shingles(words, n)
    of_words = counts[_word_cells(words)]
    rarest = counts[_shingle_cells(grams)]
    for i in range(min(n, len(words))):
        rarest = np.minimum(rarest, of_words[i : i + len(grams)])
    grams, first = np.unique(grams, return_index=True)
    return grams[np.argsort(rarest[first], kind="stable")]


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, digest, rare-first prefix and parity bits of its shingle set.

    All columns but ``text`` are passed on; they hold whole numbers.
    """
    keys = [c for c in docs.columns if c != "text"]
    counts = docs.sparkSession.sparkContext.broadcast(cell_counts(docs.select("text"), n))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            rows = []
            for words in word_hashes(batch["text"].tolist()):
                ordered = _rare_first(words, n, counts.value)
                grams, size = np.sort(ordered), len(ordered)
                first = ordered[: size - -(-percent * size // 100) + 1 if size else 0]
                parity = np.bincount((grams >> np.uint64(40)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS) & 1
                rows.append(
                    (
                        size,
                        hashlib.blake2b(grams.tobytes(), digest_size=16).digest(),
                        first.view(np.int64),
                        np.packbits(parity.astype(bool)).view(np.int64),
                    )
                )
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "prefix", "parity"])
            for i, key in enumerate(keys):
                out.insert(i, key, batch[key].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield out

    schema = ", ".join(f"{key} long" for key in keys)
    schema += ", n_shingles long, digest binary, prefix array<long>, parity array<long>"
    return written(docs.mapInPandas(sign, schema), "shingle-signatures")


def _needed(percent: int) -> Column:
    """How many shingles the sets ``a`` and ``b`` must have in common."""
    return F.ceil(F.lit(percent) * (F.col("a.size") + F.col("b.size")) / (100 + percent))


def _first_in_common(percent: int) -> Column:
    """True where ``a`` and ``b``, if similar enough, share their first common shingle; rarely elsewhere.

    None of the shingles just before it is common, and what both sets share must fit into the rest of either.
    """
    rest = F.least(F.col("a.size") - F.col("a.pos"), F.col("b.size") - F.col("b.pos"))
    return (rest >= _needed(percent)) & ~F.arrays_overlap("a.before", "b.before")


def _may_be_similar(percent: int) -> Column:
    """Length, position and suffix filters for the sets ``a`` and ``b`` that share a prefix shingle."""
    total = F.col("a.size") + F.col("b.size")
    needed = _needed(percent)
    reachable = (
        F.least("a.pos", "b.pos") + 1 + F.least(F.col("a.size") - F.col("a.pos"), F.col("b.size") - F.col("b.pos")) - 1
    )
    # Every bit in which the parities differ stands for at least one shingle that only one set has.
    differing = sum(
        (F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i])) for i in range(PARITY_BITS // 64)),
        F.lit(0),
    )
    return (
        (F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent)
        & (reachable >= needed)
        & (differing <= total - 2 * needed)
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``set_id, grams`` of the wanted sets, each computed again from one document that has it."""

    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in sliced(batches):
            sets = [np.unique(shingles(words, n)).tobytes() for words in word_hashes(batch["text"].tolist())]
            same = [
                hashlib.blake2b(s, digest_size=16).digest() == d for s, d in zip(sets, batch["digest"])
            ]
            yield pd.DataFrame({"set_id": batch["set_id"], "grams": sets})[same]

    texts = docs.select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "text")
    same = (F.col("of_hash") == F.col("text_hash")) & F.col("of_id").eqNullSafe(F.col("doc_id"))
    found = texts.join(maybe_broadcast(wanted), same).select("set_id", "digest", "text")
    # Rows that repeat both id and text give their set more than once.
    sets = found.mapInPandas(rebuild, "set_id long, grams binary").dropDuplicates(["set_id"])
    return written(sets, "shingle-sets")


def _verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``(x, y)`` whose full sets reach the similarity."""

    @pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        hits = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            hits.append(100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(hits, dtype=bool)

    ids = pairs.select(F.explode(F.array("x", "y")).alias("set_id")).distinct()
    sets = _full_sets(docs, classes.select("set_id", "doc_id", "text_hash", "digest").join(ids, "set_id"), n)
    x = sets.select(F.col("set_id").alias("x"), F.col("grams").alias("x_grams"))
    y = sets.select(F.col("set_id").alias("y"), F.col("grams").alias("y_grams"))
    return pairs.join(x, "x").join(y, "y").where(similar("x_grams", "y_grams")).select("x", "y")


def _links(docs: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """``node, component`` over the distinct sets that are similar to another one."""
    postings = classes.select("set_id", F.posexplode("prefix").alias("pos", "gram"))
    shared = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    sets = classes.select("set_id", F.col("n_shingles").alias("size"), "parity", "prefix")
    before = F.slice("prefix", F.greatest(F.col("pos") - PRECEDING, F.lit(0)) + 1, F.least("pos", F.lit(PRECEDING)))
    placed = postings.join(shared, "gram").join(sets, "set_id").withColumn("before", before).drop("prefix")
    live = written(placed, "shared-shingles")
    links = docs.sparkSession.createDataFrame([], "x long, y long")
    judged = links
    merged = links.select(F.col("x").alias("node"), F.col("y").alias("component"))
    filters = _may_be_similar(percent)
    for pivots in (*PIVOT_ROUNDS, None):
        # The first round compares both holders of a shingle that only two sets have.
        open_grams = live if pivots == PIVOT_ROUNDS[0] else live.where("holders > 2")
        placed = open_grams.join(merged.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id")
        )
        apart = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") != F.col("b.component")) & filters
        if pivots is None:
            once = _first_in_common(percent) & (F.col("a.set_id") < F.col("b.set_id"))
            pairs = placed.alias("a").join(placed.alias("b"), apart & once)
        else:
            # One pivot per slot, so each row is shuffled once however many pivots there are. A lone
            # pivot is the same set for all shingles that it shares with a group.
            placed = placed.drop("before")
            slot = F.pmod(F.xxhash64("gram", "set_id"), F.lit(pivots))
            chosen = placed.groupBy("gram", slot.alias("slot")).agg(
                F.min_by(F.struct(*placed.columns), F.xxhash64("set_id")).alias("p")
            )
            pivot = chosen.select("p.*")
            pairs = placed.alias("a").join(pivot.alias("b"), apart)
        pairs = pairs.select(
            F.least("a.set_id", "b.set_id").alias("x"), F.greatest("a.set_id", "b.set_id").alias("y")
        ).distinct()
        # A pair that an earlier round found too different isn't verified again.
        pairs = written(pairs.join(judged, ["x", "y"], "left_anti"), "similar-candidates")
        judged = judged.unionByName(pairs)
        links = written(links.unionByName(_verified(pairs, docs, classes, n, percent)), "similar-sets")
        merged = component_roots(links)
    return merged


def _grouped(docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The signatures of ``docs``, and ``digest, doc_id, component`` of each distinct set with shingles."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = _signatures(docs, n, percent)
    classes = written(
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("lowest"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("prefix").alias("prefix"),
            F.first("parity").alias("parity"),
        )
        .select("*", "lowest.doc_id", "lowest.text_hash", F.monotonically_increasing_id().alias("set_id"))
        .drop("lowest"),
        "shingle-classes",
    )
    merged = _links(docs, classes, n, percent)
    placed = classes.select("set_id", "digest", "doc_id").join(
        merged.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return signed, placed.withColumn("component", F.coalesce("component", "set_id"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word shingles is at least ``percent`` / 100. ``component_id`` is the
    smallest ``doc_id`` that links reach, the document itself included. Texts that
    are null, empty or blank have no shingles and link with nothing. A null
    ``doc_id`` is kept and named only if its whole component has no other id.
    Rows that repeat an id are judged by their own texts. Other columns are ignored.
    """
    signed, placed = _grouped(docs, n, percent)
    names = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(names, "component").select("digest", "component_id")
    return signed.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    A document is an id with its text: an id that stands for several texts loses only
    those that are near copies, and rows that repeat both stay together. If no document of a
    group has an id, a single row of it stays. Texts without words are in no group and stay.
    """
    signed, placed = _grouped(docs, n, percent)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    sets = placed.select("digest", "component")
    lowest = signed.where("n_shingles > 0").groupBy("digest").agg(F.min(rank).alias("first"))
    firsts = sets.join(lowest, "digest").groupBy("component").agg(F.min("first").alias("first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    # Rows without an id can't be told from their copies, so those that stay are picked one by one.
    listed = (
        signed.join(sets.join(firsts, "component").select("digest", "first"), "digest")
        .select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), is_first.alias("is_first"))
        .where("not is_first or of_id is null")
        .distinct()
    )
    listed = written(listed, "near-copies")

    whole = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("of_id")) & (F.col("hash") == F.col("of_hash"))
    kept = whole.join(maybe_broadcast(listed), same, "left_anti").select("doc.*")
    unnamed = (
        whole.where("doc.doc_id is null")
        .join(maybe_broadcast(listed.where("is_first")), same, "left_semi")
        .select("doc.*")
        .dropDuplicates(["text"])
    )
    return kept.unionByName(unnamed)
