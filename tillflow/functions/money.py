"""Money arithmetic in exact decimals.

Line amounts are stored as doubles in silver, but totals are summed as wide
decimals, so that they do not depend on the order in which partial sums meet
across executors, and are rounded to ``decimal(18,2)`` once, at the end.  A
total too large for that is NULL and leaves other groups alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed rupee-per-dollar rate the reports convert with; the Currency column is ignored.
USD_RATE = "83.9713"

MONEY = "decimal(18,2)"
ADDEND = "decimal(30,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c: str | Column) -> Column:
    """A double amount as an exact decimal to be summed; NULL beyond its range."""
    return _col(c).try_cast(ADDEND)


def exact_sum(c: str | Column, where: Column | None = None) -> Column:
    """Exact decimal sum of amounts, NULLs skipped; NULL when nothing is summed."""
    value = exact_money(c)
    if where is not None:
        value = F.when(where, value)
    return F.try_sum(value)


def round_money(c: str | Column) -> Column:
    """Round half-up to two places, as a double."""
    return F.round(_col(c), 2).cast("double")


def to_decimal(c: str | Column) -> Column:
    """Round half-up to two places, as ``decimal(19,2)``."""
    return F.round(_col(c).try_cast("decimal(38,6)"), 2).try_cast("decimal(19,2)")


def to_usd(c: str | Column, rate: str = USD_RATE) -> Column:
    """Rupees as given, rounded or not, to dollars at a fixed rate, rounded half-up to two places, as a double.

    The rupees are held in so few digits that the quotient keeps 16 decimals, enough to round it only once.
    """
    rupees = _col(c).try_cast("decimal(24,6)")
    return F.round(rupees / F.lit(rate).cast("decimal(10,4)"), 2).cast("double")
