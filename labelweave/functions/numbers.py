"""Column expressions for weights: exact decimals, parsing and printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Edge weights are held as exact decimals so that sums do not depend on the
# order rows arrive in; a sum of them widens to decimal(38,12).
WEIGHT_TYPE = DecimalType(28, 12)
SUM_TYPE = DecimalType(38, 12)

# A finite number written in plain or exponent notation.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_finite(x: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def weight_from_double(x: Column) -> Column:
    """Exact weight from a double, or NULL when it is null, NaN, infinite or too large."""
    return F.when(is_finite(x), x.try_cast(WEIGHT_TYPE))


def weight_from_text(s: Column) -> Column:
    """Exact weight from its printed form, or NULL when the text is not a finite number."""
    return F.when(F.regexp_like(s, F.lit(NUMBER_PATTERN)), s.try_cast(WEIGHT_TYPE))


def plain_decimal(x: Column) -> Column:
    """Decimal printed in plain notation without trailing zeros (``0.25``, ``3``)."""
    s = x.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")
    return F.when(F.instr(s, ".") > 0, trimmed).otherwise(s)


def tie_hash(seed: Column | int, round_no: Column | int, node: Column, label: Column) -> Column:
    """Lowercase hex MD5 of ``seed|round|node|label``, the seeded tie-break key."""
    seed_c = seed if isinstance(seed, Column) else F.lit(seed)
    round_c = round_no if isinstance(round_no, Column) else F.lit(round_no)
    return F.md5(
        F.concat_ws(
            "|",
            seed_c.cast("string"),
            round_c.cast("string"),
            node,
            label.cast("string"),
        )
    )
