"""Column expressions that turn export text into typed values.

All of them are plain Spark SQL expressions, so they run inside whole-stage
code generation and push down with the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgecost.schema import FAILED

# A decimal or scientific number, optionally signed: '12', '0.5', '.5', '4.2e+06'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A tile size: digits, a lower-case 'x', digits.
TILE_PATTERN = r"^([0-9]+)x([0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def to_number(c: str | Column) -> Column:
    """Trimmed decimal or scientific text as a double; anything else is null.

    '/', '-', empty text and words give null instead of failing the cast, so the
    expression is safe wherever Catalyst decides to evaluate it.
    """
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def is_failed(latency: str | Column) -> Column:
    """True when the run failed: latency is exactly the failure marker."""
    return _col(latency).eqNullSafe(F.lit(FAILED))


def is_feasible(latency: str | Column) -> Column:
    """True when the run completed; a null latency counts as completed."""
    return ~is_failed(latency)


def tile_area(c: str | Column, trim: bool = False) -> Column:
    """Width times height of a '<int>x<int>' tile; null for any other text."""
    t = trimmed(c) if trim else _col(c)
    w = F.regexp_extract(t, TILE_PATTERN, 1)
    h = F.regexp_extract(t, TILE_PATTERN, 2)
    return F.when(t.rlike(TILE_PATTERN), w.cast("double") * h.cast("double"))


def tile_area_strict(c: str | Column) -> Column:
    """Tile area that raises on malformed text ('224', '224X224', '224x224x3').

    Null stays null. Use it where the data guarantees well-formed tiles, so a
    broken export stops the job instead of turning into a silent null feature.
    """
    col = _col(c)
    return F.when(col.isNull(), F.lit(None).cast("double")).when(
        col.rlike(TILE_PATTERN), tile_area(col)
    ).otherwise(F.raise_error(F.concat(F.lit("malformed input_tile: "), col)).cast("double"))
