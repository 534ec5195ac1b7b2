"""Exact money arithmetic.

Amounts carry two decimals.  Summing them as doubles drifts in the last digit
and makes results depend on partitioning, so every sum is taken over decimals
and only the result is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: Column | str, scale: int = 2) -> Column:
    """A price as an exact decimal; doubles are rounded to ``scale`` places."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(f"decimal(18,{scale})")


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price as an exact decimal; null when either is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast("decimal(19,0)") * money(price)


def exact_sum(c: Column | str, scale: int = 2) -> Column:
    """Sum of amounts with ``scale`` decimals, exact, returned as DOUBLE.

    Nulls are ignored; an all-null group gives null.
    """
    return F.sum(money(c, scale)).cast("double")
