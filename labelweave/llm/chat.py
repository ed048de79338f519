"""Conversations as training texts, one for each assistant reply.

Every reply becomes an example of its own: all turns before it are the context and
only the reply's text counts for the loss. Turns are marked by control strings. Where
a turn's own text contains such a string, a backslash after its first character breaks
it; strings that already have backslashes there get one more, so the change can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
# Control strings of common chat templates, without their first character.
_TAILS = r"\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    """Break every control string in ``text``."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_chars``, one row per assistant turn.

    ``text`` holds the turns up to the reply; the loss covers ``loss_chars`` characters from
    the zero-based ``loss_start``. Turns after the last reply form one more example without
    loss, so no turn is lost. Turns are ordered by ``turn`` (nulls first), then role and text;
    repeated rows are turns of their own. A null role or text counts as empty, a null
    ``conv_id`` is a conversation like any other, and further columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    head = lambda t: F.concat(F.lit(BEGIN), escape(t["role"]), F.lit("\n"))
    whole = lambda t: F.concat(head(t), escape(t["text"]), F.lit(END + "\n"))
    ordered = (
        conversations.groupBy("conv_id").agg(turns.alias("turns"))
        .select("conv_id", "turns", F.transform("turns", whole).alias("marked"))
    )
    last = F.col("pos") == F.size("turns") - 1
    examples = ordered.select("*", F.posexplode("turns").alias("pos", "target")).where(
        (F.col("target.role") == "assistant") | last
    )
    context = F.array_join(F.slice("marked", F.lit(1), F.col("pos")), "")
    trained = F.col("target.role") == "assistant"
    return examples.select(
        "conv_id",
        F.col("pos").alias("example"),
        F.concat(context, F.get("marked", F.col("pos"))).alias("text"),
        F.when(trained, F.length(context) + F.length(head(F.col("target")))).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(escape(F.col("target.text")))).otherwise(0).alias("loss_chars"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """``conv_id, turns, replies, n_turns, formatted_chars`` recovered from the examples alone.

    ``turns`` joins role, newline, text and newline of every turn, taken from each
    conversation's longest example; ``replies`` joins what the loss covers, in order.
    """
    loss = F.expr("substring(text, loss_start + 1, loss_chars)")
    parts = F.array_sort(F.collect_list(F.struct("example", unescape(loss).alias("reply"))))
    bare = F.replace(F.replace("longest", F.lit(BEGIN), F.lit("")), F.lit(END + "\n"), F.lit("\n"))
    marks = (F.length("longest") - F.length(F.replace("longest", F.lit(BEGIN), F.lit("")))) / len(BEGIN)
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("longest"),
            parts.alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            unescape(bare).alias("turns"),
            F.array_join(F.transform("parts", lambda p: p["reply"]), "").alias("replies"),
            marks.cast("long").alias("n_turns"),
            "formatted_chars",
        )
    )
