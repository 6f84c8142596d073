"""Rounding and exact means.

Means are summed as decimals, so they do not depend on how rows are split
across partitions, and rounded half to even on the decimal result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,10)"


def exact_mean(col: Column, digits: int) -> Column:
    """Mean of the non-null values, rounded half to even to `digits` places.

    Values are summed as decimals, so the mean is exact and does not depend
    on how rows are split across partitions. If a value does not fit the
    decimal (or the sum overflows), the floating-point mean is used instead,
    so an extreme value is never silently left out.
    """
    value = col.cast("double")
    finite = F.when(~F.isnan(value), value)
    as_decimal = finite.try_cast(_EXACT)
    exact = F.bround(F.try_avg(as_decimal), digits).cast("double")
    approximate = round_half_even(F.avg(finite), digits)
    exact_failed = (F.count_if(finite.isNotNull() & as_decimal.isNull()) > 0) | (exact.isNull() & approximate.isNotNull())
    return F.when(exact_failed, approximate).otherwise(exact)


def round_half_even(col: Column, digits: int) -> Column:
    """Scale by 10^digits, round half to even, scale back (as pandas does)."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
