"""Column-level building blocks shared by the sources, operators and sinks."""

from labelweave.functions.numbers import (
    SUM_TYPE,
    WEIGHT_TYPE,
    is_finite,
    plain_decimal,
    tie_hash,
    weight_from_double,
    weight_from_text,
)
from labelweave.functions.text import (
    WHITESPACE_CLASS,
    is_blank,
    is_writable_name,
    simple_lower,
    source_name,
    split_first,
    split_tokens,
)

__all__ = [
    "SUM_TYPE",
    "WEIGHT_TYPE",
    "WHITESPACE_CLASS",
    "is_blank",
    "is_finite",
    "is_writable_name",
    "plain_decimal",
    "simple_lower",
    "source_name",
    "split_first",
    "split_tokens",
    "tie_hash",
    "weight_from_double",
    "weight_from_text",
]
