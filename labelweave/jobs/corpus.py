"""Jobs over the text inputs: adjacency, label-state and membership lines, and the corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelweave.operators import corpus_reports as cr
from labelweave.operators import mentions as mn
from labelweave.operators import propagation as prop
from labelweave.operators import sketches as sk
from labelweave.operators.agreement import adjusted_rand_index
from labelweave.operators.links import clean_links, graph_nodes
from labelweave.operators.segmentation import segment_lines
from labelweave.plans.source_graphs import export_source_graphs
from labelweave.sources import corpus as cp
from labelweave.sources.adjacency import parse_adjacency as _parse_adjacency
from labelweave.sources.label_state import parse_label_state as _parse_label_state
from labelweave.sources.label_state import state_rows
from labelweave.sources.membership import parse_membership as _parse_membership
from labelweave.session import checkpoint, output_root, stored, write_quarantine
from labelweave.sinks.text_reports import write_pairs
from labelweave.sources.tables import read_table
from labelweave.session import maybe_broadcast

# Author whose novels the attribution jobs consider, matched as a name prefix.
AUTHOR_PREFIX = "Lanmo"


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_membership(read_table(spark, data_dir, "membership_lines")).members


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "novel_lines")


def _mentions(
    spark: SparkSession, data_dir: str, prefix: str | None = None, keep_copies: bool = False
) -> DataFrame:
    return mn.match_mentions(_lines(spark, data_dir), _members(spark, data_dir), prefix, keep_copies)


def parse_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weighted directed edges of the adjacency text lines; malformed lines are quarantined."""
    parsed = _parse_adjacency(read_table(spark, data_dir, "adjacency_lines"))
    write_quarantine(parsed.errors, out_dir)
    return parsed.rows


def adjacency_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lines the reader rejects, with the first broken rule."""
    return _parse_adjacency(read_table(spark, data_dir, "adjacency_lines")).errors


def parse_label_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counted records of a saved state as ``node, label, src, weight`` rows; malformed lines are quarantined."""
    state = _parse_label_state(read_table(spark, data_dir, "label_state_lines"))
    write_quarantine(state.errors, out_dir)
    return state_rows(state.records)


def label_state_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines, superseded duplicate records and listed sources without a record."""
    state = _parse_label_state(read_table(spark, data_dir, "label_state_lines"))
    malformed = state.errors.select(
        F.lit("malformed").alias("kind"),
        F.coalesce("node", "line").alias("node"),
        "file_name",
        "line_no",
    )
    counted = state.records.select(
        "node", F.col("file_name").alias("cf"), F.col("line_no").alias("cl")
    )
    duplicate = (
        state.valid.join(counted, "node")
        .where((F.col("file_name") != F.col("cf")) | (F.col("line_no") != F.col("cl")))
        .select(F.lit("duplicate").alias("kind"), "node", "file_name", "line_no")
    )
    listed = state.records.select(
        "file_name", "line_no", F.explode("in_edges").alias("e")
    ).select(F.col("e.src").alias("node"), "file_name", "line_no")
    first = listed.groupBy("node").agg(F.min(F.struct("file_name", "line_no")).alias("f"))
    no_record = first.join(state.records.select("node"), "node", "left_anti").select(
        F.lit("no_record").alias("kind"),
        "node",
        F.col("f.file_name").alias("file_name"),
        F.col("f.line_no").alias("line_no"),
    )
    return malformed.unionByName(duplicate).unionByName(no_record)


def parse_membership(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One label per node from the membership report (last valid line wins); malformed lines are quarantined."""
    write_quarantine(_parse_membership(read_table(spark, data_dir, "membership_lines")).errors, out_dir)
    return _members(spark, data_dir)


def membership_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members listed under more than one label, with the label that is kept."""
    valid = _parse_membership(read_table(spark, data_dir, "membership_lines")).valid
    return (
        valid.groupBy("node")
        .agg(
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.max_by("label", F.struct("file_name", "line_no")).alias("kept_label"),
        )
        .where(F.size("labels") > 1)
    )


def membership_vs_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in exactly one of the membership report and the link graph."""
    members = _members(spark, data_dir).select("node", F.lit(True).alias("in_membership"))
    nodes = graph_nodes(clean_links(read_table(spark, data_dir, "name_links"))).select(
        "node", F.lit(True).alias("in_graph")
    )
    both = members.join(nodes, "node", "full_outer").select(
        "node",
        F.coalesce("in_membership", F.lit(False)).alias("in_membership"),
        F.coalesce("in_graph", F.lit(False)).alias("in_graph"),
    )
    return both.where(F.col("in_membership") != F.col("in_graph"))


def label_unassigned_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph nodes missing from the membership report, labelled by their out-neighbours' vote."""
    members = checkpoint(_members(spark, data_dir))
    edges = clean_links(read_table(spark, data_dir, "name_links"))
    # The nodes are stored before members are taken out, so that each is compared once and not once per link.
    nodes = checkpoint(graph_nodes(edges))
    missing = checkpoint(nodes.join(members.select("node"), "node", "left_anti"))
    voters = maybe_broadcast(missing.select(F.col("node").alias("src")))
    votes = prop.label_votes(edges.join(voters, "src", "left_semi"), members)
    winners = prop.pick_labels(votes)
    return missing.join(winners, "node", "left").select(
        "node", "label", F.col("score").cast("decimal(38,12)").alias("score")
    )


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines, each once, tagged with the source named by the file."""
    return cp.load_corpus(_lines(spark, data_dir)).select("source", "file_name", "line_no", "text")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of the corpus with its 1-based position in the line."""
    return cp.tokenize_corpus(_lines(spark, data_dir))


def segment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines with blanks around every member name, also inside longer tokens, and how many there are."""
    return segment_lines(load_corpus(spark, data_dir), _members(spark, data_dir))


def filter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines of the sources whose name starts with the author prefix."""
    kept = cp.restrict_to_prefix(_lines(spark, data_dir), AUTHOR_PREFIX)
    return cp.load_corpus(kept).select("source", "file_name", "line_no", "text")


def match_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token equal to a member name, with the member's community."""
    return _mentions(spark, data_dir).select("source", "file_name", "line_no", "pos", "node", "label")


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each community in each source."""
    return mn.mention_counts(_mentions(spark, data_dir))


def member_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and mentioning lines of each member in each source."""
    return mn.member_mentions(_mentions(spark, data_dir))


def unmentioned_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members never mentioned in the corpus."""
    return mn.unmentioned_members(_members(spark, data_dir), _mentions(spark, data_dir, keep_copies=True))


def top_members_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most mentioned members of each community."""
    return mn.top_members_per_community(_mentions(spark, data_dir), 3)


def source_community_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community's mentions per source and their share of its total."""
    return mn.source_community_shares(mn.mention_counts(_mentions(spark, data_dir)))


def top_sources_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sources mentioning each community most."""
    return mn.top_sources_per_community(mn.mention_counts(_mentions(spark, data_dir)), 3)


def dominant_source_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mentioned community's most-mentioning source over the whole corpus."""
    return mn.dominant_source(mn.mention_counts(_mentions(spark, data_dir)))


def near_miss_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that almost name a member (case, trailing punctuation or 的)."""
    return cr.near_miss_mentions(_lines(spark, data_dir), _members(spark, data_dir))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: lines, empty lines, tokens, mentions, distinct members, attributed communities."""
    mentions = checkpoint(_mentions(spark, data_dir).select("source", "node", "label"))
    attribution = mn.dominant_source(mn.mention_counts(mentions))
    corpus = cp.load_corpus(_lines(spark, data_dir))
    return cr.source_summary(corpus, mentions, attribution)


def mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention totals by community and source, by community, by source and overall."""
    return cr.mention_rollup(_mentions(spark, data_dir))


def duplicate_corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows delivered more than once and texts repeated within a file."""
    return cr.duplicate_corpus_rows(_lines(spark, data_dir))


def daily_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per community per UTC day of file modification."""
    return cr.daily_mentions(_mentions(spark, data_dir))


def attribute_communities(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each community's most-mentioning novel of the main author, also written as ``label source`` lines."""
    attribution = checkpoint(mn.dominant_source(mn.mention_counts(_mentions(spark, data_dir, AUTHOR_PREFIX))))
    write_pairs(attribution, "label", "source", os.path.join(output_root(spark, out_dir, "attribution"), "labelToNovel"))
    return attribution


def community_source_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each community's mentions fall in its attributed novel, over all authors' sources."""
    counts = checkpoint(mn.mention_counts(_mentions(spark, data_dir)))
    attribution = mn.dominant_source(counts.where(F.col("source").startswith(AUTHOR_PREFIX)))
    totals = counts.groupBy("label").agg(F.sum("mentions").alias("total_mentions"))
    return attribution.join(totals, "label").select(
        "label", "source", "mentions", "total_mentions", (F.col("mentions") / F.col("total_mentions")).alias("purity")
    )


def _members_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    members = _members(spark, data_dir)
    counts = mn.mention_counts(mn.match_mentions(_lines(spark, data_dir), members, AUTHOR_PREFIX))
    return mn.members_by_source(members, mn.dominant_source(counts))


def members_by_source(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every member under the novel its community was attributed to, also written as ``source node`` lines."""
    listed = checkpoint(_members_by_source(spark, data_dir))
    write_pairs(listed, "source", "node", os.path.join(output_root(spark, out_dir, "members"), "sortByNovel"))
    return listed


def novel_graph_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A GEXF graph per novel with the members attributed to it, and what each graph holds and leaves out."""
    edges = clean_links(read_table(spark, data_dir, "name_links"))
    return export_source_graphs(edges, _members_by_source(spark, data_dir), output_root(spark, out_dir, "novel-graphs"))


def cooccurrence_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character graph from the corpus: members sharing a line are linked."""
    return cr.cooccurrence_links(_mentions(spark, data_dir, keep_copies=True))


def corpus_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of the co-occurrence graph, each attributed to its dominant source."""
    # Both the links and the attribution count them, and finding them reads the whole corpus.
    mentions = stored(_mentions(spark, data_dir).select("source", "file_name", "line_no", "node"))
    edges = stored(cr.cooccurrence_links(mentions).select("src", "dst", "weight"))
    run = prop.propagate(edges)
    detected = maybe_broadcast(run.labels)
    counts = mn.mention_counts(
        mentions.join(detected, "node")
    )
    attribution = mn.dominant_source(counts)
    return run.labels.join(attribution.select("label", "source"), "label", "left").select(
        "node", "label", "source"
    )


def partition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand index between a saved state's labels and a membership report."""
    state = _parse_label_state(read_table(spark, data_dir, "label_state_lines"))
    return adjusted_rand_index(state.records.select("node", "label"), _members(spark, data_dir))


def approx_distinct_members_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members mentioned per source, from HyperLogLog sketches."""
    return sk.approx_distinct_members(_mentions(spark, data_dir, keep_copies=True))


def approx_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention counts per community and source from theta sketches (no de-duplication pass)."""
    tokens = cp.token_occurrences(_lines(spark, data_dir))
    names = maybe_broadcast(_members(spark, data_dir).select(F.col("node").alias("token"), "label"))
    return sk.approx_mention_counts(tokens.join(names, "token"))


def approx_heavy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most mentioned member names, from a frequent-items sketch."""
    return sk.approx_heavy_names(_mentions(spark, data_dir))


def line_source_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted source of every held-out line (line numbers divisible by ten)."""
    from labelweave.operators.learning import line_source_classifier as classify

    run = classify(cp.load_corpus(_lines(spark, data_dir)))
    print(f"held-out accuracy: {run.accuracy}")
    return run.predictions


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlinked character pairs sharing corpus lines, scored by graph factorisation and co-occurrence."""
    from labelweave.operators import learning as ml

    edges = clean_links(read_table(spark, data_dir, "name_links"))
    shared = cr.shared_lines(_mentions(spark, data_dir, keep_copies=True))
    return ml.link_prediction(edges, shared, checkpoint(ml.node_embeddings(edges)))
