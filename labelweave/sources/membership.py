"""Membership report lines ``label node``: one label per node."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelweave.functions import is_blank
from labelweave.sources.tables import read_text_lines

_HEAD = r"^([^ \t\n\x0B\f\r]*)[ \t\n\x0B\f\r]([\s\S]*)$"


class Membership(NamedTuple):
    """``members(label, node)`` with one row per node, every valid line, and the rejected lines."""

    members: DataFrame
    valid: DataFrame
    errors: DataFrame


def parse_membership(lines: DataFrame) -> Membership:
    """Split each line at its first whitespace into an integer label and a node name.

    Trailing whitespace (such as a carriage return) is removed from the name. A
    node on several valid lines keeps the label of its last line in
    ``(file_name, line_no)`` order.
    """
    has_sep = F.regexp_like(F.col("line"), F.lit(_HEAD))
    label_text = F.regexp_extract(F.col("line"), _HEAD, 1)
    node = F.regexp_replace(F.regexp_extract(F.col("line"), _HEAD, 2), r"[ \t\n\x0B\f\r]+$", "")
    label = label_text.try_cast("bigint")
    reason = (
        F.when(~has_sep, F.lit("no separator after the label"))
        .when(~F.regexp_like(label_text, F.lit(r"^[+-]?[0-9]+$")), F.lit("label is not an integer"))
        .when(label.isNull(), F.lit("label out of range"))
        .when(node == F.lit(""), F.lit("empty node"))
    )
    checked = lines.where(~is_blank(F.col("line"))).select(
        "file_name",
        "line_no",
        "line",
        F.when(has_sep, node).alias("node"),
        label.alias("label"),
        reason.alias("reason"),
    )
    valid = checked.where(F.col("reason").isNull()).select("file_name", "line_no", "label", "node")
    errors = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    members = valid.groupBy("node").agg(
        F.max_by("label", F.struct("file_name", "line_no")).alias("label")
    ).select("label", "node")
    return Membership(members, valid, errors)


def read_label_pairs(spark, paths: str | list[str], value_col: str = "node") -> DataFrame:
    """Read the part files of a ``label value`` report (members by label, label to source)
    as one table ``label, <value_col>``; every valid line is kept."""
    folders = [paths] if isinstance(paths, str) else list(paths)
    lines = read_text_lines(spark, folders[0])
    for extra in folders[1:]:
        lines = lines.unionByName(read_text_lines(spark, extra))
    valid = parse_membership(lines).valid
    return valid.select("label", F.col("node").alias(value_col))
