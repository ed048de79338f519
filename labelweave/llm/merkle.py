"""Merkle manifest of a table: digests that show which rows are still as they were.

The leaves are row digests. Each group of rows has a tree of its own, in which up to ``fanout`` neighbours
share a parent, and the groups' roots are the leaves of one more tree. A row's proof lists the other
children of each parent on its way to the root.

Leaves are proved in blocks. A block finds out which nodes its rows need that its own leaves
don't give, and each of these is fetched once for the whole block (an octopus multiproof). All nodes in between follow from
them, so every row's own proof is put together without further look-ups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from labelweave.llm.storage import written
from labelweave.operators.ranking import number_rows

_PROOF = (
    StructType()
    .add("subroot", StringType())
    .add("root", StringType())
    .add("places", ArrayType(IntegerType()))
    .add("siblings", ArrayType(StringType()))
)


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, ``:`` and itself, a null as ``-``."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def missing_nodes(known: np.ndarray, leaves: int, fanout: int) -> list[np.ndarray]:
    """Per level, the places of the nodes that the proofs of the ``known`` leaves need and cannot derive."""
    missing = []
    while leaves > 1:
        parents = np.unique(known // fanout)
        children = (parents[:, None] * fanout + np.arange(fanout)).ravel()
        missing.append(np.setdiff1d(children[children < leaves], known))
        known, leaves = parents, -(-leaves // fanout)
    return missing


def _parent(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def expand_proofs(
    known: np.ndarray, digests: Sequence[str], leaves: int, fetched: dict[tuple[int, int], str], fanout: int
) -> tuple[list[list[int]], list[list[str]], str]:
    """Each known leaf's place among its siblings and their joined digests, level by level, and the root.

    ``fetched`` holds the nodes of :func:`missing_nodes` by level and place.
    """
    places: list[list[int]] = [[] for _ in known]
    siblings: list[list[str]] = [[] for _ in known]
    level, at, nodes = 0, known.tolist(), dict(zip(known.tolist(), digests))
    while leaves > 1:
        parents, others = {}, {}
        for parent in sorted({i // fanout for i in nodes}):
            run = range(parent * fanout, min(leaves, (parent + 1) * fanout))
            children = [nodes[i] if i in nodes else fetched[level, i] for i in run]
            parents[parent] = _parent(children)
            for i in run:
                if i in nodes:
                    others[i] = "".join(children[: i - run.start] + children[i - run.start + 1 :])
        for k, i in enumerate(at):
            places[k].append(i % fanout)
            siblings[k].append(others[i])
        at, nodes = [i // fanout for i in at], parents
        level, leaves = level + 1, -(-leaves // fanout)
    return places, siblings, next(iter(nodes.values()))


@pandas_udf(StringType())
def folded_root(leaf: pd.Series, places: pd.Series, siblings: pd.Series) -> pd.Series:
    """The root that follows from a leaf and its proof. It is the true one only if the leaf is."""
    roots = []
    for digest, at, others in zip(leaf, places, siblings):
        for place, joined in zip(at, others):
            digest = _parent((joined[: 64 * place], digest, joined[64 * place :]))
        roots.append(digest)
    return pd.Series(roots, dtype=object)


def _nodes(leaves: DataFrame, fanout: int) -> DataFrame:
    """``tree, level, place, digest, width``: all nodes of the trees over ``leaves`` (``tree, place, digest, width``).

    ``width`` is the number of nodes on the level.
    """
    nodes = level = leaves.select("tree", F.lit(0).alias("level"), "place", "digest", "width")
    widest, number = leaves.agg(F.max("width")).first()[0] or 0, 0
    children = F.array_sort(F.collect_list(F.struct("place", "digest")))
    joined = F.array_join(F.transform("children", lambda c: c["digest"]), "")
    while widest > 1:
        widest, number = -(-widest // fanout), number + 1
        parents = level.where("width > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("parent"))
        level = written(
            parents.agg(children.alias("children"), F.first("width").alias("width")).select(
                "tree",
                F.lit(number).alias("level"),
                F.col("parent").alias("place"),
                F.sha2(joined.cast("binary"), 256).alias("digest"),
                F.ceil(F.col("width") / fanout).alias("width"),
            ),
            "merkle-level",
        )
        nodes = nodes.unionByName(level)
    return nodes


def _with_proofs(leaves: DataFrame, nodes: DataFrame, above: DataFrame | None, fanout: int, block: int) -> DataFrame:
    """``leaves`` plus ``subroot, root, places, siblings``.

    ``above`` continues the proof of each tree's root: ``tree, places, siblings``.
    """
    blocks = leaves.withColumn("block", F.floor(F.col("place") / block))
    schema = StructType([*leaves.schema, *_PROOF])

    def wanted(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        missing = missing_nodes(np.sort(rows["place"].to_numpy()), int(rows["width"].iloc[0]), fanout)
        level = np.repeat(np.arange(len(missing)), [len(m) for m in missing])
        place = np.concatenate([*missing, np.empty(0, np.int64)])
        return pd.DataFrame({"tree": key[0], "block": key[1], "level": level, "place": place})

    def expand(rows: pa.Table, given: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["block"]).sort_by("place")
        fetched, upper = {}, []
        for level, place, digest in zip(*(given[c].to_pylist() for c in ("level", "place", "digest"))):
            if level < 0:
                upper.append((-level, place, digest))
            else:
                fetched[level, place] = digest
        places, siblings, subroot = expand_proofs(
            rows["place"].to_numpy(), rows["digest"].to_pylist(), rows["width"][0].as_py(), fetched, fanout
        )
        root, upper = subroot, sorted(upper)
        for _, place, joined in upper:
            root = _parent((joined[: 64 * place], root, joined[64 * place :]))
        new = [
            [subroot] * len(rows),
            [root] * len(rows),
            [p + [place for _, place, _ in upper] for p in places],
            [s + [joined for _, _, joined in upper] for s in siblings],
        ]
        for field, values in zip(to_arrow_schema(_PROOF), new):
            rows = rows.append_column(field, pa.array(values, field.type))
        return rows

    asked = (
        blocks.select("tree", "block", "place", "width")
        .groupBy("tree", "block")
        .applyInPandas(wanted, "tree long, block long, level int, place long")
    )
    given = asked.join(nodes, ["tree", "level", "place"]).select("tree", "block", "level", "place", "digest")
    if above is not None:
        levels = above.select("tree", F.posexplode(F.arrays_zip("places", "siblings")).alias("i", "at"))
        upper = blocks.select("tree", "block").distinct().join(levels, "tree")
        given = given.unionByName(
            upper.select(
                "tree", "block", (-F.col("i") - 1).alias("level"), F.col("at.places").cast("long").alias("place"), F.col("at.siblings").alias("digest")
            )
        )
    return blocks.groupBy("tree", "block").cogroup(given.groupBy("tree", "block")).applyInArrow(expand, schema)


def manifest(rows: DataFrame, fanout: int = 16, block: int = 3_000) -> DataFrame:
    """``rows`` (``doc_id, source, leaf`` and others) plus ``subroot``, ``root`` and the proof ``places, siblings``.

    ``leaf`` is a row's digest (:func:`row_digest`). Each source's leaves are in the order of ``doc_id``, then ``leaf``; a null
    comes first, for sources too. At every level each ``fanout`` neighbours, or what is left of them at the end,
    have a common parent: the SHA-256 of their joined digests. ``siblings`` joins the
    digests of the other children for every level up to the root, and ``places`` is where the node's own belongs
    among them. Input columns with the names of the new ones are replaced.
    """
    rows = rows.drop(*(f.name for f in _PROOF))
    numbered = number_rows(rows.select(F.struct("*").alias("row")), ["row.source", "row.doc_id", "row.leaf"], name="number")
    counts = numbered.groupBy("row.source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("width"))
    sources = written(number_rows(counts, ["source"], name="tree"), "merkle-sources")
    leaves = written(
        numbered.join(sources, F.col("source").eqNullSafe(F.col("row.source"))).select(
            "row", "tree", (F.col("number") - F.col("first")).alias("place"), F.col("row.leaf").alias("digest"), "width"
        ),
        "merkle-leaves",
    )
    nodes = _nodes(leaves, fanout)
    width = F.lit(sources.count()).cast("long")
    tops = nodes.where("width = 1").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", width.alias("width"))
    tops = written(tops, "merkle-subroots")
    above = _with_proofs(tops, _nodes(tops, fanout), None, fanout, block)
    above = written(above.select(F.col("place").alias("tree"), "places", "siblings"), "merkle-upper-proofs")
    return _with_proofs(leaves, nodes, above, fanout, block).select("row.*", *(f.name for f in _PROOF))
