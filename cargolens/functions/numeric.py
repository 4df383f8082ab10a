"""Exact rounding and guarded division.

Rates and means in the KPI views are computed exactly and rounded half away
from zero. A double is never rounded: the quotient is formed with exact
decimal integer division (SQL `div`), which has no intermediate rounding.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numer: Column, denom: Column, scale: int = 2, factor: int = 1,
                precision: int = 10) -> Column:
    """`factor * numer / denom` for integer operands (counts, day sums), rounded half
    away from zero to `scale` decimals.

    Long arithmetic, exact while `factor * 10**scale * numer` fits in a long;
    ANSI mode raises on overflow instead of returning a wrong value. NULL when
    either side is NULL or the divisor is 0. Result `decimal(precision, scale)`.
    """
    n = numer.cast("long") * F.lit(factor * 10**scale)
    d = denom.cast("long")
    return _finish(n, d, scale, precision)


def round_money_ratio(numer: Column, denom: Column, scale: int = 2, factor: int = 1,
                      precision: int = 10) -> Column:
    """Like `round_ratio` for decimal operands, with exact decimal arithmetic."""
    n = numer * F.lit(Decimal(factor * 10**scale))
    return _finish(n, denom, scale, precision)


def _finish(n: Column, d: Column, scale: int, precision: int) -> Column:
    # round(|x|) = floor((2|n| + |d|) / 2|d|) for x = n / d; `div` is exact.
    magnitude = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(36,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d.isNull() | n.isNull() | (d == 0), F.lit(None)).otherwise(
        value.cast(f"decimal({precision},{scale})"))


def div0(numer: Column, denom: Column) -> Column:
    """Ratio as a double that is 0 when the divisor is NULL or 0.

    Otherwise NULL when the dividend is NULL. Both sides are divided as
    doubles, so decimal sums keep full precision in the quotient.
    """
    return F.when(denom.isNull() | (denom == 0), F.lit(0.0)).otherwise(
        numer.cast("double") / denom.cast("double"))


def mean_or_null(total: Column, count: Column) -> Column:
    """total / count as a double; NULL when count is 0 or NULL."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def money_sum(col: str | Column) -> Column:
    """Exact sum of a money column as decimal(38,2); NULL if no value."""
    return F.sum(col).cast("decimal(38,2)")
