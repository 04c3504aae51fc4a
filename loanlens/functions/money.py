"""Exact money arithmetic on decimal columns.

Money is carried as ``decimal(18,2)`` so that sums do not depend on how rows
are partitioned, and rounding is half away from zero as in the source system.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(12, 3)
ONE_HUNDREDTH = Decimal("0.01")


def money(c: Column | str) -> Column:
    """Cast a column to the money type ``decimal(18,2)``."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def rate(c: Column | str) -> Column:
    """Cast a margin or spread (quoted in hundredths of a percent) to ``decimal(12,3)``."""
    return (F.col(c) if isinstance(c, str) else c).cast(RATE)


def percent_of(rate_col: Column, amount_col: Column) -> Column:
    """``round(rate * amount / 100, 2)`` computed exactly, rounded half away from zero."""
    return F.round(rate_col * amount_col * F.lit(ONE_HUNDREDTH), 2).cast(MONEY)


def sum_or_zero(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0, not null, over no values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0).cast(DecimalType(28, 2)))
