"""Per-row prediction errors and the rounding used in reports.

There are two relative errors and they must not be mixed up:

* ``floored_relative_error``: |p - y| / max(|y|, 2^-52), written to the
  performance tables. A true zero makes it huge.
* ``zero_safe_relative_error``: |p| when y is 0, else |p - y| / |y|, used in the
  cohort comparison reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgecost.schema import EPSILON_FLOOR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(pred: str | Column) -> Column:
    """A prediction that can be scored: not null and not NaN."""
    p = _col(pred)
    return p.isNotNull() & ~F.isnan(p)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that averages skip it instead of propagating it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def squared_error(y: str | Column, p: str | Column) -> Column:
    d = _col(p) - _col(y)
    return d * d


def absolute_error(y: str | Column, p: str | Column) -> Column:
    return F.abs(_col(p) - _col(y))


def floored_relative_error(y: str | Column, p: str | Column) -> Column:
    """|p - y| / max(|y|, 2^-52)."""
    return F.abs(_col(p) - _col(y)) / F.greatest(F.abs(_col(y)), F.lit(EPSILON_FLOOR))


def zero_safe_relative_error(y: str | Column, p: str | Column) -> Column:
    """|p| when the truth is 0, else |p - y| / |y|."""
    yy, pp = _col(y), _col(p)
    return F.when(yy == 0, F.abs(pp)).otherwise(F.abs(pp - yy) / F.abs(yy))


def round_2dp(c: str | Column) -> Column:
    """Round to two decimals, half to even on x * 100 (1.015 gives 1.01)."""
    return F.rint(_col(c) * 100) / 100
