"""Synchronous weighted label propagation.

For an edge ``u -> v`` the node ``u`` adopts a label from its out-neighbours,
weighted by its own out-edges::

    score_t(u, l)  = sum of w(u, v) over edges u -> v with label_t(v) = l
    label_t+1(u)   = the l with the largest score_t(u, l)

Every round reads only the previous round's labels; a node's own label gets no
vote and no preference, and a node without out-edges keeps its label. Ties go
to the smallest label (``tie_break="min"``) or to the smallest
``md5(seed|round|node|label)`` (``tie_break="seeded"``), so runs are
reproducible. Weights are exact decimals, so sums do not depend on row order.
Rounds add them up as whole numbers of their last decimal place wherever these fit.

Nodes are numbered before the first round, because numbers are joined and sorted
faster than names. Labels and states are returned with the names.

Physical plan per round: the label table is joined to the (static) edge table
on the edge target, votes are summed per ``(source, label)`` with map-side
partial aggregation, the winner per source is an arg-min aggregate (constant
state per node), and the new labels are written to the checkpoint folder before
the one-row change statistics are computed from them.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Callable

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from labelweave.functions import tie_hash
from labelweave.operators.links import graph_nodes, merge_repeated_links
from labelweave.operators.ranking import count_off, number_rows
from labelweave.session import (
    BROADCAST_MAX_ROWS,
    bucketed_table,
    checkpoint,
    drop_bucketed_table,
    row_count_at_most,
    stored,
)

# Edges that a bucket of the edge table holds at most, as far as no single node has more.
EDGES_PER_BUCKET = 5_000_000
# Share of changed nodes up to which a round recounts only the nodes that point to one.
FRONTIER_SHARE = 0.1

STATS_SCHEMA = StructType(
    [
        StructField("round", IntegerType(), False),
        StructField("n_nodes", LongType(), False),
        StructField("n_changed", LongType(), False),
        StructField("change_ratio", DoubleType(), True),
        StructField("converged", BooleanType(), False),
    ]
)


def initial_labels(edges: DataFrame) -> DataFrame:
    """``node, label``: every endpoint gets the zero-based rank of its name (byte order)."""
    return number_rows(graph_nodes(edges), ["node"], name="label")


def label_votes(edges: DataFrame, labels: DataFrame, broadcast_labels: bool = False) -> DataFrame:
    """``node, label, score``: summed out-edge weight of each node per neighbour label."""
    targets = labels.select(F.col("node").alias("dst"), "label")
    if broadcast_labels:
        targets = F.broadcast(targets)
    return (
        edges.join(targets, "dst")
        .groupBy(F.col("src").alias("node"), "label")
        .agg(F.sum("weight").alias("score"))
    )


def _preference(tie_break: str, seed: int, round_no: int, name: str = "node"):
    if tie_break == "min":
        return F.struct((-F.col("score")).alias("k1"), F.col("label").alias("k2"))
    if tie_break == "seeded":
        return F.struct(
            (-F.col("score")).alias("k1"),
            tie_hash(seed, round_no, F.col(name), F.col("label")).alias("k2"),
            F.col("label").alias("k3"),
        )
    raise ValueError(f"unknown tie_break {tie_break!r}; use 'min' or 'seeded'")


def pick_labels(
    votes: DataFrame, tie_break: str = "min", seed: int = 0, round_no: int = 1
) -> DataFrame:
    """``node, label, score``: the winning label of each node that has votes."""
    best = votes.groupBy("node").agg(
        F.min_by(F.struct("label", "score"), _preference(tie_break, seed, round_no)).alias("w")
    )
    return best.select("node", F.col("w.label").alias("label"), F.col("w.score").alias("score"))


def pick_labels_with_ties(votes: DataFrame) -> DataFrame:
    """Smallest-label winners plus ``tied``: whether several labels reach the top score."""
    top = votes.groupBy("node").agg(F.max("score").alias("top"))
    return (
        votes.join(top, "node")
        .where(F.col("score") == F.col("top"))
        .groupBy("node")
        .agg(
            F.min("label").alias("label"),
            F.first("top").alias("score"),
            (F.count(F.lit(1)) > 1).alias("tied"),
        )
    )


@dataclass
class PreparedGraph:
    """Merged edges laid out once for all rounds.

    ``local`` (the label table is small enough to broadcast): edges are stored
    bucketed by source, and label tables are stored bucketed by node. A round
    then joins the broadcast labels on the edge target and aggregates votes per
    ``(source, label)`` and per node inside each bucket, with no shuffle.
    Sources with more than ``edges / buckets`` out-edges (at most ``buckets`` of
    them) are kept apart and go through a shuffled, partially aggregated path,
    so no bucket carries a hot source.

    ``split`` (too many nodes to broadcast): edges are stored bucketed by target,
    so the label table (bucketed by node) meets them without a shuffle; votes are
    then aggregated with two shuffles of partial sums. Edges into targets with
    more than ``edges / buckets`` in-edges are kept apart and joined to the
    broadcast labels of those few targets.

    ``names(node, id)`` is set if the edges hold numbers: a ``node`` of the rounds is then an ``id``.
    """

    mode: str
    buckets: int
    cold: DataFrame
    hot: DataFrame | None = None
    hot_nodes: DataFrame | None = None
    names: DataFrame | None = None
    tables: list[tuple[str, str]] = field(default_factory=list)

    def named(self, table: DataFrame) -> DataFrame:
        """``table`` with the names of its nodes."""
        if self.names is None:
            return table
        names = self.names.select(F.col("id").alias("node"), F.col("node").alias("name"))
        return table.join(names, "node").select(F.col("name").alias("node"), *[c for c in table.columns if c != "node"])

    def release(self, spark: SparkSession) -> None:
        """Drop the edge tables written for this graph."""
        for name, path in self.tables:
            drop_bucketed_table(spark, name, path)
        self.tables.clear()


def _summed_votes(joined: DataFrame) -> DataFrame:
    return joined.groupBy(F.col("src").alias("node"), "label").agg(F.sum("weight").alias("score"))


def _own_rows(labels: DataFrame) -> DataFrame:
    return labels.select("node", "label", F.lit(None).alias("score"))


def _decide(
    stream: DataFrame, tie_break: str, seed: int, round_no: int, names: DataFrame | None = None
) -> DataFrame:
    """Per node: the winning voted label and the previous label (the row without a score)."""
    name = "node"
    if names is not None and tie_break == "seeded":
        # Only labels with the top score need the name that their hash takes.
        top = F.max("score").over(Window.partitionBy("node"))
        stream = stream.withColumn("top", top).where("score is null or score = top")
        stream, name = stream.join(names.select(F.col("id").alias("node"), F.col("node").alias("name")), "node"), "name"
    pref = F.when(F.col("score").isNotNull(), _preference(tie_break, seed, round_no, name))
    best = stream.groupBy("node").agg(
        F.min_by("label", pref).alias("new_label"),
        F.max(F.when(F.col("score").isNull(), F.col("label"))).alias("prev_label"),
    )
    return best.select("node", "prev_label", F.coalesce("new_label", "prev_label").alias("label"))


def _stored_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """A stored copy of ``edges`` and its row count.

    Decimal weights become whole numbers of their last place, if every sum of a node's weights fits.
    """
    edges = edges.select("src", "dst", "weight")
    kind = edges.schema["weight"].dataType
    obs = Observation("edges")
    size = F.abs(F.col("weight").cast("double"))
    counts = [F.count(F.lit(1)).alias("n"), F.sum(size).alias("total"), F.max(size).alias("largest")]
    if not isinstance(kind, DecimalType):
        return stored(edges.observe(obs, *counts)), int(obs.get["n"])
    unit = 10**kind.scale
    whole = (F.col("weight") * F.lit(Decimal(unit))).try_cast("long")
    copy = stored(edges.observe(obs, *counts).withColumn("weight", whole))
    seen = obs.get
    # Half of the range is left for the rounding of the doubles.
    fits = (seen["total"] or 0) * unit < 2**62
    if not fits and seen["largest"] * unit < 2**62:
        sums = copy.groupBy("src").agg(F.sum(F.abs(F.col("weight").cast("double"))).alias("total"))
        fits = sums.agg(F.max("total")).first()[0] < 2**62
    return copy if fits else stored(edges), int(seen["n"])


def prepare_graph(edges: DataFrame, broadcast_labels: bool) -> PreparedGraph:
    """Merge repeated edges (votes add up either way) and lay them out for the rounds.

    There are as many buckets as the session has shuffle partitions, or more if the edges need them.
    ``broadcast_labels`` must only be true when the node count has been checked
    against the broadcast limit.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    all_edges, n_edges = _stored_edges(edges)
    parts = max(parts, -(-n_edges // EDGES_PER_BUCKET))
    limit = max(1, n_edges // parts)
    key = "src" if broadcast_labels else "dst"
    # Each hot node holds more than 1/parts of the edges, so there are fewer than
    # ``parts`` of them and the list is safe to bring to the driver.
    hot = [r[0] for r in all_edges.groupBy(key).count().where(F.col("count") > limit).select(key).collect()]
    cold_rows = all_edges.where(~F.col(key).isin(hot)) if hot else all_edges
    # Repeats of an edge meet in the bucket, so merging them there takes no shuffle of its own.
    merged = merge_repeated_links(cold_rows.repartition(parts, key)).select("src", "dst", "weight")
    cold, name, path = bucketed_table(merged, key, parts, f"edges_by_{key}")
    graph = PreparedGraph("local" if broadcast_labels else "split", parts, cold, tables=[(name, path)])
    if hot:
        graph.hot = checkpoint(merge_repeated_links(all_edges.where(F.col(key).isin(hot))).select("src", "dst", "weight"))
        graph.hot_nodes = spark.createDataFrame([(h,) for h in hot], f"hot {dict(all_edges.dtypes)[key]}")
    return graph


def numbered_graph(edges: DataFrame, labels: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> PreparedGraph:
    """As :func:`prepare_graph`, with numbers in place of the names of ``labels(node)``, which has one row per node."""
    names = checkpoint(count_off(labels.select("node"), "id"))
    few = row_count_at_most(names, broadcast_max_rows)
    ids = F.broadcast(names) if few else names
    numbered = edges.join(ids.select(F.col("node").alias("src"), F.col("id").alias("src_id")), "src").join(
        ids.select(F.col("node").alias("dst"), F.col("id").alias("dst_id")), "dst"
    )
    graph = prepare_graph(
        numbered.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight"), broadcast_labels=few
    )
    graph.names = names
    return graph


def frontier(graph: PreparedGraph, changed: DataFrame) -> DataFrame:
    """``src``: the nodes, hot ones apart, that point to a node of ``changed(node)``."""
    return graph.cold.join(changed.select(F.col("node").alias("dst")), "dst", "left_semi").select("src").distinct()


def propagate_step(
    graph: PreparedGraph,
    labels: DataFrame,
    tie_break: str = "min",
    seed: int = 0,
    round_no: int = 1,
    changed: DataFrame | None = None,
) -> DataFrame:
    """One synchronous round: ``node, prev_label, label`` for every node of ``labels``.

    Each node's current label joins the vote stream as a row without a score,
    so one aggregation per node yields both the winning label and the previous
    one; a node without votes keeps its label and no join with the old state
    is needed.

    ``changed`` are the nodes with a new label since the round before. If given, only nodes that point to
    one of them vote again; for the others, the same votes would lead to the label that they have.
    That holds for ties that go to the smallest label, not for seeded ones, which fall anew every round.
    """
    cold = graph.cold
    if changed is not None and tie_break == "min":
        cold = cold.join(frontier(graph, changed), "src", "left_semi")
    targets = labels.select(F.col("node").alias("dst"), "label")
    own = _own_rows(labels)
    if graph.mode == "local":
        shared = F.broadcast(targets)
        cold_votes = _summed_votes(cold.join(shared, "dst"))
        if graph.hot is None:
            return _decide(cold_votes.unionByName(own), tie_break, seed, round_no, graph.names)
        hot_set = F.broadcast(graph.hot_nodes.select(F.col("hot").alias("node")))
        cold_step = _decide(
            cold_votes.unionByName(own.join(hot_set, "node", "left_anti")), tie_break, seed, round_no, graph.names
        )
        hot_votes = _summed_votes(graph.hot.join(shared, "dst"))
        hot_step = _decide(
            hot_votes.unionByName(own.join(hot_set, "node", "left_semi")), tie_break, seed, round_no, graph.names
        ).repartition(graph.buckets, "node")
        return cold_step.unionByName(hot_step)
    joined = cold.join(targets, "dst")
    if graph.hot is not None:
        hot_targets = F.broadcast(targets.join(F.broadcast(graph.hot_nodes.select(F.col("hot").alias("dst"))), "dst", "left_semi"))
        joined = joined.unionByName(graph.hot.join(hot_targets, "dst"))
    return _decide(_summed_votes(joined).unionByName(own), tie_break, seed, round_no, graph.names)


def _stats_row(round_no: int, n_nodes: int, n_changed: int, tol: float) -> Row:
    ratio = n_changed / n_nodes if n_nodes else None
    return Row(
        round=round_no,
        n_nodes=n_nodes,
        n_changed=n_changed,
        change_ratio=ratio,
        converged=ratio is not None and ratio <= tol,
    )


def convergence_stats(step: DataFrame, round_no: int, tol: float = 0.025) -> Row:
    """Node count, changed count, their ratio and the stop decision of one round's
    ``node, prev_label, label`` table (runs one aggregation)."""
    r = step.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("label") != F.col("prev_label")).alias("n_changed"),
    ).first()
    return _stats_row(round_no, int(r["n_nodes"]), int(r["n_changed"]), tol)


def save_step(step: DataFrame, round_no: int, tol: float, buckets: int) -> tuple[DataFrame, Row, tuple[str, str]]:
    """Write a round's labels as a table bucketed by node, counting changes in the same job.

    Returns the table (``node, prev_label, label``), the round statistics and
    the table's ``(name, path)``.
    """
    obs = Observation(f"round-{round_no}")
    observed = step.observe(
        obs,
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("label") != F.col("prev_label")).alias("n_changed"),
    )
    table, name, path = bucketed_table(observed, "node", buckets, f"round_{round_no}")
    m = obs.get
    return table, _stats_row(round_no, int(m["n_nodes"]), int(m["n_changed"]), tol), (name, path)


def stats_frame(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """The per-round statistics as a DataFrame."""
    return spark.createDataFrame(
        [(r.round, r.n_nodes, r.n_changed, r.change_ratio, r.converged) for r in rows],
        STATS_SCHEMA,
    )


@dataclass
class PropagationResult:
    """Final labels, per-round statistics and the last states of a run."""

    labels: DataFrame
    history: list[Row]
    rounds: int
    converged: bool
    elapsed: float
    last_round: int
    states: list[DataFrame] = field(default_factory=list)

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return stats_frame(spark, self.history)

    def with_run_columns(self) -> DataFrame:
        """``node, label, rounds, converged``."""
        return self.labels.select(
            "node",
            "label",
            F.lit(self.rounds).cast("int").alias("rounds"),
            F.lit(self.converged).alias("converged"),
        )


def propagate(
    edges: DataFrame,
    labels: DataFrame | None = None,
    tol: float = 0.025,
    max_iter: int = 50,
    start_round: int = 1,
    tie_break: str = "min",
    seed: int = 0,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    keep_states: int = 3,
    on_round: Callable[[int, DataFrame, Row], None] | None = None,
    graph: PreparedGraph | None = None,
) -> PropagationResult:
    """Repeat synchronous rounds until ``changed / nodes <= tol`` or ``max_iter`` rounds ran.

    ``labels`` defaults to :func:`initial_labels`; when given it must hold one
    row per node. At least one round runs unless there are no nodes. Each
    round's labels are written (bucketed by node) before the next round starts;
    the last ``keep_states`` states, including the starting one as round
    ``start_round - 1``, are kept and returned newest first, and older ones are
    deleted. ``on_round(round, step, stats)`` is called after each round, e.g.
    to save the state as text. With a ``graph`` of the caller's, the nodes of ``step`` are as
    in that graph; ``graph.named`` gives them their names.
    """
    spark = edges.sparkSession
    started = time.perf_counter()
    if labels is None:
        labels = checkpoint(initial_labels(edges))
    labels = labels.select("node", "label")
    n_nodes = labels.count()
    own_graph = graph is None
    if own_graph:
        graph = numbered_graph(edges, labels, broadcast_max_rows)
    if graph.names is not None:
        labels = labels.join(graph.names, "node").select(F.col("id").alias("node"), "label")
    current, name, path = bucketed_table(
        labels.repartition(graph.buckets, "node"), "node", graph.buckets, "round_start"
    )
    kept: list[tuple[DataFrame, tuple[str, str]]] = [(current, (name, path))]
    if n_nodes == 0:
        if own_graph:
            graph.release(spark)
        return PropagationResult(
            graph.named(current), [], 0, True, time.perf_counter() - started, start_round - 1, [graph.named(current)]
        )
    changed = None
    history: list[Row] = []
    converged = False
    round_no = start_round - 1
    for round_no in range(start_round, start_round + max_iter):
        step, stats, table = save_step(
            propagate_step(graph, current, tie_break, seed, round_no, changed), round_no, tol, graph.buckets
        )
        history.append(stats)
        if on_round is not None:
            on_round(round_no, graph.named(step) if own_graph else step, stats)
        current = step.select("node", "label")
        few = stats.n_changed <= FRONTIER_SHARE * n_nodes
        changed = step.where(F.col("label") != F.col("prev_label")).select("node") if few else None
        kept = [(current, table)] + kept
        for _, (old_name, old_path) in kept[keep_states:]:
            drop_bucketed_table(spark, old_name, old_path)
        kept = kept[:keep_states]
        if stats.converged:
            converged = True
            break
    if own_graph:
        graph.release(spark)
    found = current if graph.names is None else checkpoint(graph.named(current))
    return PropagationResult(
        found,
        history,
        len(history),
        converged,
        time.perf_counter() - started,
        round_no,
        [found] + [graph.named(df) for df, _ in kept[1:]],
    )
