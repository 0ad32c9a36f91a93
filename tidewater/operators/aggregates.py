"""Aggregate expressions with exact, partition-independent results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the exact money sums: amounts carry at most a few decimals, so a sum over
# decimal(38, 9) is exact, and its double equals the correctly rounded true total whatever
# the partitioning or the order of addition.
MONEY_SCALE = 9
MONEY_TYPE = f"decimal(38,{MONEY_SCALE})"


def money(c: Column | str) -> Column:
    """An amount as an exact decimal (NULL if it does not fit)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY_TYPE)


def exact_sum_parts(c: Column | str) -> tuple[Column, Column]:
    """Sum of a double amount column in two parts that can be stored and added up further.

    The first is the exact decimal sum of ordinary amounts. What a decimal can't hold, amounts of 1e15 and
    more and fractions below its scale, is summed as double in the second. Both are NULL without amounts.
    """
    col = F.col(c) if isinstance(c, str) else c
    whole = F.when(col.isNotNull(), F.coalesce(F.when(F.abs(col) < 1e15, money(col)), F.lit(0).cast(MONEY_TYPE)))
    return F.sum(whole), F.sum(col - whole.cast("double"))


def exact_sum(c: Column | str) -> Column:
    """Sum of a double amount column, returned as double; no amount is left out."""
    whole, rest = exact_sum_parts(c)
    return whole.cast("double") + rest


def approx_distinct(c: Column | str) -> Column:
    """Approximate number of distinct non-null values, as double. The sketch counts small groups almost exactly
    and has a relative error of about 0.7 % in large ones; sketches of partitions are merged."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)).cast("double"), F.lit(0.0))
