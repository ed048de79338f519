"""Column expressions for the line formats and the corpus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate tokens: space, tab, LF,
# vertical tab, form feed and CR. Other spaces (such as U+3000) are not separators.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Characters a name cannot hold in the text formats: whitespace, the pair
# separator `,`, the list brackets and the piece separator `|`.
UNWRITABLE_CLASS = r"[ \t\n\x0B\f\r,\[\]|]"


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of ASCII whitespace."""
    return F.regexp_like(line, F.lit(r"^[ \t\n\x0B\f\r]*$"))


def split_tokens(text: Column) -> Column:
    """Array of the non-empty whitespace-separated tokens of ``text``, in order."""
    return F.filter(F.split(text, WHITESPACE_CLASS), lambda t: t != F.lit(""))


def source_name(file_name: Column) -> Column:
    """File name cut before the first `.txt` or `.TXT` (the whole name if neither occurs)."""
    return F.regexp_replace(file_name, r"(?s)\.(txt|TXT).*$", "")


def simple_lower(text: Column) -> Column:
    """Each character in lower case by itself.

    ``lower`` maps two capitals by context or to two characters; they are replaced first.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))


def is_writable_name(name: Column) -> Column:
    """True when a name can be printed in the line formats without ambiguity."""
    return ~F.regexp_like(name, F.lit(UNWRITABLE_CLASS))


def split_first(text: Column, sep: str) -> tuple[Column, Column]:
    """Split at the first occurrence of literal ``sep``: (before, after or NULL)."""
    pos = F.instr(text, sep)
    before = F.when(pos > 0, F.substr(text, F.lit(1), pos - 1))
    after = F.when(pos > 0, F.substr(text, pos + len(sep)))
    return before, after
