"""Column expressions with the exact semantics the reports depend on.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.

Rounding.  Report figures round half away from zero.  Spark's decimal division
keeps a limited number of fraction digits and ``avg`` on decimals rounds twice,
so ratios are computed with integer arithmetic instead:
``round(n / d, s) = sign(n) * ((2 * |n| * 10^s + d) div (2 * d)) / 10^s``.
Operands are held as ``decimal(38, 0)`` so that large sums cannot overflow, and
the integral division uses ``(a - a % b) / b``, which is exact for decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces (tabs and no-break spaces stay)."""
    return F.trim(_col(c))


def clean(c: Column | str) -> Column:
    """Trimmed label, NULL when nothing is left."""
    t = trimmed(c)
    return F.when(t != F.lit(""), t)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or a zoneless timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(_col(c).cast("date"), "quarter")


def _integral_quotient(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative integral decimals, ``b > 0``."""
    return ((a - a % b) / b).cast(_WIDE)


def exact_ratio(
    numerator: Column | str,
    denominator: Column | str,
    scale: int,
    *,
    multiplier: int = 1,
    numerator_scale: int = 0,
    precision: int = 10,
) -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero.

    ``numerator`` is an integral count of units of ``10**-numerator_scale``
    (for example cents with ``numerator_scale=2``); decimal inputs with that
    scale are accepted as they are.  The result is a
    ``decimal(precision, scale)``.  It is NULL when either side is NULL or the
    denominator is not greater than zero.
    """
    shift = scale - numerator_scale
    if shift < 0:
        raise ValueError("result scale must be at least the numerator scale")
    n = _col(numerator)
    if numerator_scale:
        n = n * F.lit(10**numerator_scale)
    n = n.cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    scaled = (n * F.lit(multiplier * 10**shift).cast(_WIDE)).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    top = (two * F.abs(scaled) + d).cast(_WIDE)
    quotient = _integral_quotient(top, (two * d).cast(_WIDE))
    signed = F.when(scaled < 0, -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(Decimal(1))
    value = (signed.cast("decimal(28,0)") * unit).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Percentage ``100 * n / d`` as ``decimal(5,2)``; NULL when ``d`` is 0."""
    return exact_ratio(numerator, denominator, 2, multiplier=100, precision=5)


def mean_of(total: Column | str, count: Column | str, scale: int, *, total_scale: int = 0,
            precision: int = 10) -> Column:
    """Exact mean from a sum and a count, rounded half away from zero."""
    return exact_ratio(total, count, scale, numerator_scale=total_scale, precision=precision)


def count_where(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (NULL counts as false); 0 on no rows."""
    return F.coalesce(F.count_if(predicate), F.lit(0).cast("bigint"))
