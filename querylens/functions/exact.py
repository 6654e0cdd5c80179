"""Exact ratios with half-away-from-zero rounding.

Doubles round ties the wrong way (23/160 as a percentage is 14.375, which a
double stores as 14.37499...). The ratio is therefore rounded on integers:
``(2·|n|·f·10^s + d) div (2·d)`` is ``round(|n|·f / d, s)`` scaled by ``10^s``,
exactly, for ``d > 0``. The sign is put back afterwards.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def rounded_ratio(num: Column, den: Column, scale: int, factor: int = 1,
                  precision: int = 38) -> Column:
    """``round(factor · num / den, scale)`` as ``decimal(precision, scale)``.

    ``num`` and ``den`` are integer-valued (counts or integer sums). NULL when
    ``den`` is NULL or not positive, or when ``num`` is NULL.
    """
    n = num.cast(_WIDE) * F.lit(factor).cast(_WIDE)
    d = den.cast(_WIDE)
    unit = 10 ** scale
    scaled = F.call_function(
        "div",
        F.abs(n) * F.lit(2 * unit).cast(_WIDE) + d,
        d * F.lit(2).cast(_WIDE),
    )
    signed = F.when(n < 0, -scaled).otherwise(scaled)
    as_decimal = signed.cast(_WIDE) * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d > 0, as_decimal.cast(f"decimal({precision},{scale})"))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL for a zero or NULL denominator."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))
