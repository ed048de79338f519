"""Jobs over the typed link table ``name_links``: cleaning, structure and communities.

Each job takes a session and the folder holding the tables and returns a
DataFrame. Community jobs run the synchronous label propagation of
:mod:`labelweave.operators.propagation` on the cleaned edges.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession

from labelweave.operators import communities as comm
from labelweave.operators import community_comparison as cmp
from labelweave.operators import links as lk
from labelweave.operators import name_variants as nv
from labelweave.operators import propagation as prop
from labelweave.operators.components import connected_components as components_of
from labelweave.operators.importance import pagerank
from labelweave.session import checkpoint, output_root, write_quarantine
from labelweave.sinks.text_reports import write_pairs
from labelweave.sources.tables import read_table


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "name_links")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.clean_links(_links(spark, data_dir))


def run_detection(
    spark: SparkSession,
    data_dir: str,
    tol: float = 0.025,
    tie_break: str = "min",
    seed: int = 0,
    max_iter: int = 50,
) -> tuple[DataFrame, prop.PropagationResult]:
    """Clean the links and detect communities; returns the edges and the run."""
    started = time.monotonic()
    edges = _edges(spark, data_dir)
    run = prop.propagate(edges, tol=tol, tie_break=tie_break, seed=seed, max_iter=max_iter)
    print(f"{len(run.history)} rounds in {time.monotonic() - started:.1f} seconds")
    return edges, run


def clean_links(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid weighted edges of the link table (repeats, self-loops and odd weights kept).

    Rows that are rejected, or that text outputs cannot carry, are quarantined with a reason.
    """
    write_quarantine(lk.link_quarantine(_links(spark, data_dir)), out_dir)
    return _edges(spark, data_dir)


def link_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw link rows graph jobs reject or text outputs cannot carry, with a reason."""
    return lk.link_quarantine(_links(spark, data_dir))


def initial_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct starting label per node: the rank of its name in byte order."""
    return prop.initial_labels(_edges(spark, data_dir))


def merge_repeated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per ordered pair with summed weight and a repeat count."""
    return lk.merge_repeated_links(_edges(spark, data_dir))


def inverse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge target with its sorted list of incoming weighted edges."""
    return lk.inverse_adjacency(_edges(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree and weighted strength of every node in both directions."""
    return lk.node_degrees(_edges(spark, data_dir))


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nodes with the most outgoing links."""
    return lk.top_hubs(lk.node_degrees(_edges(spark, data_dir)), 20)


def dangling_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that cannot vote (no out-edge) or cannot be voted for (no in-edge)."""
    return lk.dangling_nodes(lk.node_degrees(_edges(spark, data_dir)))


def weight_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources whose out-weights do not sum to one within print rounding."""
    return lk.weight_sum_check(_edges(spark, data_dir))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs linked in both directions, with the summed weight each way."""
    return lk.reciprocal_pairs(_edges(spark, data_dir))


def label_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round votes: summed out-edge weight per node and neighbour starting label."""
    edges = _edges(spark, data_dir)
    return prop.label_votes(edges, prop.initial_labels(edges))


def pick_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round winner per node, smallest label on ties, and whether it was tied."""
    edges = _edges(spark, data_dir)
    votes = prop.label_votes(edges, prop.initial_labels(edges))
    return prop.pick_labels_with_ties(votes).select("node", "label", "score", "tied")


def first_round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and stop decision after one round from the starting labels."""
    edges = _edges(spark, data_dir)
    run = prop.propagate(edges, max_iter=1)
    return run.history_frame(spark)


def detect_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities by synchronous weighted label voting (stop at 2.5% changed, 50 rounds)."""
    _, run = run_detection(spark, data_dir)
    return run.with_run_columns()


def detect_communities_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """As detect_communities, ties broken by a seeded hash (seed 0) instead of the smallest label."""
    _, run = run_detection(spark, data_dir, tie_break="seeded", seed=0)
    return run.with_run_columns()


def detect_communities_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As detect_communities with the stricter stop threshold of 0.5% changed nodes."""
    _, run = run_detection(spark, data_dir, tol=0.005)
    return run.with_run_columns()


def round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-round change statistics and stop decision of a detection run."""
    _, run = run_detection(spark, data_dir)
    return run.history_frame(spark)


def community_members(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members of each detected community, one row per node, also written as ``label node`` lines."""
    _, run = run_detection(spark, data_dir)
    members = comm.community_members(run.labels)
    write_pairs(members, "label", "node", os.path.join(output_root(spark, out_dir, "members"), "sortByLabel"))
    return members


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of every detected community, largest first."""
    _, run = run_detection(spark, data_dir)
    return comm.community_sizes(run.labels)


def community_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal and boundary weight and conductance per detected community."""
    edges, run = run_detection(spark, data_dir)
    return comm.community_quality(edges, run.labels)


def partition_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed weighted modularity of the detected partition."""
    edges, run = run_detection(spark, data_dir)
    return comm.partition_modularity(edges, run.labels)


def community_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condensed graph between detected communities."""
    edges, run = run_detection(spark, data_dir)
    return comm.community_links(edges, run.labels)


def oscillating_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes flipping between two labels over the last rounds of a detection run."""
    _, run = run_detection(spark, data_dir)
    return comm.oscillating_nodes(run.states)


def graph_export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge table for export: numbered links in input direction with endpoint communities."""
    edges, run = run_detection(spark, data_dir)
    return comm.graph_export_links(edges, run.labels)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components, named by their smallest node."""
    return components_of(_edges(spark, data_dir))


def community_sizes_by_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community sizes within each connected component of the novels' and the tales' links together."""
    links = _links(spark, data_dir).unionByName(read_table(spark, data_dir, "tale_links"))
    edges = checkpoint(lk.clean_links(links))
    return cmp.sizes_by_component(prop.propagate(edges).labels, components_of(edges))


def character_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every character's importance in the weighted link graph, within 0.1% of the exact PageRank."""
    return pagerank(_edges(spark, data_dir))


def unify_name_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The link graph with spellings of one name merged; each node's unified name is written too."""
    edges = _edges(spark, data_dir)
    path = os.path.join(output_root(spark, out_dir, "names"), "unified_names")
    nv.unified_names(edges).write.mode("errorifexists").parquet(path)
    return nv.rewire(edges, spark.read.parquet(path))


def community_stability_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of seeded-tie runs with the smallest-label run, per seed."""
    edges = _edges(spark, data_dir)
    return comm.seed_stability(edges, seeds=[0, 1, 2, 3])


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate out-degree quantiles over source nodes, for sizing skew handling."""
    from labelweave.operators.sketches import approx_degree_quantiles as quantiles

    return quantiles(lk.node_degrees(_edges(spark, data_dir)))


def node_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out- and in-vectors per character from implicit ALS on the weighted link matrix."""
    from labelweave.operators.learning import node_embeddings as embed

    return embed(_edges(spark, data_dir))
