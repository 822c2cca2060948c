"""Money and ratio expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def commission(amount: Column, rate: Column) -> Column:
    """Commission on ``amount`` at ``rate``, rounded half-up to cents."""
    return F.round(amount * rate, 2).cast("decimal(18,2)")


def money_sum(c: Column) -> Column:
    """Exact sum of a decimal(18,2) column as decimal(28,2)."""
    return F.sum(c).cast("decimal(28,2)")


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def cents_share(total_cents: Column, parts: Column, index: Column) -> Column:
    """Share ``index`` (0-based) of ``total_cents`` split into ``parts`` whole
    cents as evenly as possible; the earliest parts take the extra cents."""
    base = F.call_function("div", total_cents, parts)
    extra = total_cents - base * parts
    return base + F.when(index < extra, 1).otherwise(0)
