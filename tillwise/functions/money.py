"""Exact, order-independent money arithmetic.

Summing doubles gives a result that depends on the order rows reach the
aggregate, so two runs (or two engines) can disagree in the last bits.  Shop
amounts are whole cents, so they are summed as ``decimal(18, 2)``: the total is
exact whatever the partitioning, and is rounded once when cast back to double.
``scale`` is a parameter for sources that carry finer amounts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 2


def as_money(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal(18,{scale})")


def money_sum_exact(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Exact decimal sum of non-NULL values (NULL when every value is NULL)."""
    return F.sum(as_money(col, scale))


def money_sum(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Sum of non-NULL amounts as a double, computed exactly."""
    return money_sum_exact(col, scale).cast("double")


def money_mean(col: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Plain mean of non-NULL amounts (NULL when there are none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(money_sum(c, scale), F.count(c).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
