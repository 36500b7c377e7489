"""Exact money arithmetic over integer cents.

Summing doubles gives results that depend on the order of additions, which
differs between partitions, engines and runs.  Amounts with two decimals are
therefore turned into integer cents per row, summed as ``bigint`` (exact and
order-independent) and only turned back into a double at the end.  Means are
rounded half away from zero on the exact cent sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """A two-decimal amount as integer cents (NULL stays NULL)."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.round(amount * F.lit(100)).try_cast("bigint")


def cents_to_amount(total_cents: Column | str) -> Column:
    """Integer cents back to a double amount."""
    total_cents = F.col(total_cents) if isinstance(total_cents, str) else total_cents
    return total_cents.cast("double") / F.lit(100.0)


def half_up_mean(total_cents: Column, n: Column) -> Column:
    """Mean in whole cents of ``total_cents / n``, rounded half away from zero.

    NULL when ``n`` is 0 or NULL.  Only integer arithmetic is involved, so the
    result is exact (the final division is by an exact multiple).
    """
    magnitude = F.abs(total_cents).cast("bigint") * 2 + n
    divisor = n.cast("bigint") * 2
    whole = ((magnitude - F.pmod(magnitude, divisor)) / divisor).cast("bigint")
    return F.when(n > 0, F.signum(total_cents).cast("bigint") * whole)


def half_up_mean_amount(total_cents: Column, n: Column) -> Column:
    """Mean amount (double) rounded half away from zero to 2 decimals."""
    return cents_to_amount(half_up_mean(total_cents, n).cast("bigint"))
