"""Numeric helpers: percentages, truncated means and the two rounding regimes.

Reports work in exact decimals and round half away from zero; the feature
columns of the ETL are doubles rounded half to even after scaling, the way
array libraries round floats. Keeping both here stops them from mixing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands are narrowed to this type before dividing, so that Spark keeps at
# least 14 fractional digits in the quotient and a second rounding to 2 places
# cannot be disturbed by the first.
_OPERAND = "decimal(20,3)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * a / b rounded half up to 2 places as decimal(18,2); NULL when b = 0."""
    a = _col(numerator).cast(_OPERAND)
    b = _col(denominator).cast(_OPERAND)
    ratio = F.when(b != 0, a * F.lit(100).cast("decimal(3,0)") / b)
    return F.round(ratio, 2).cast("decimal(18,2)")


def round_half_up(value: Column | str, places: int, type_: str = "decimal(18,2)") -> Column:
    """Round a decimal (or double) half away from zero and cast to ``type_``."""
    return F.round(_col(value), places).cast(type_)


def mean_half_up(
    total: Column | str, count: Column | str, places: int, type_: str | None = None
) -> Column:
    """Exact decimal mean ``total / count`` rounded half up; NULL for no values.

    ``total`` must be a decimal with at most 3 fractional digits (or an
    integer) and 21 before the point; the division keeps 17 before rounding.
    """
    t = _col(total).cast("decimal(24,3)")
    n = _col(count).cast("decimal(20,0)")
    out = F.round(F.when(n > 0, t / n), places)
    return out.cast(type_ or f"decimal(18,{places})")


def mean_double(total: Column | str, count: Column | str) -> Column:
    """Mean of a decimal column as a double: exact decimal quotient, then one rounding.

    ``total`` is a decimal sum with at most 3 fractional digits; the quotient
    keeps 17 fractional digits before the cast, so no digits are lost the way
    a decimal ``avg`` (scale + 4) loses them.
    """
    t = _col(total).cast("decimal(24,3)")
    n = _col(count).cast("decimal(20,0)")
    return F.when(n > 0, t / n).cast("double")


def iavg(total: Column | str, count: Column | str) -> Column:
    """Integer mean truncated toward zero (``sum div count``); NULL for no values."""
    t = _col(total).cast("long")
    n = _col(count).cast("long")
    return F.when(n > 0, F.call_function("div", t, n))


def half_even(value: Column | str, places: int) -> Column:
    """Scale, round half to even with ``rint`` and scale back, on doubles."""
    scale = float(10**places)
    return F.rint(_col(value).cast("double") * scale) / scale
