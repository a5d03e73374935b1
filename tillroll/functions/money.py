"""Exact money arithmetic for discounts.

Amounts stay decimals end to end: sums of doubles depend on the order rows
arrive in, decimals do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capped_discount(amount: Column, rate: Column, cap: Column) -> Column:
    """``least(amount * rate, cap)``, NULL when any input is NULL.

    Spark's ``least`` skips NULLs; a missing rate or cap must not turn into
    an uncapped or a cap-only discount, so NULL is propagated explicitly.
    """
    x = amount * rate
    return F.when(amount.isNotNull() & rate.isNotNull() & cap.isNotNull(), F.least(x, cap))


def capped_discount_or_cap(amount: Column, rate: Column, cap: Column) -> Column:
    """``CASE WHEN amount * rate <= cap THEN amount * rate ELSE cap END``.

    Unlike :func:`capped_discount` this returns the cap when only the amount
    or the rate is missing.
    """
    x = amount * rate
    return F.when(x <= cap, x).otherwise(cap)


def zero_if_missing(col: Column, data_type: str) -> Column:
    """Replace NULL by a zero of the given type."""
    return F.coalesce(col, F.lit(0).cast(data_type))
