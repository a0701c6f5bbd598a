"""Money and ratio helpers.

Money is carried in integer cents through every aggregation and converted to ``decimal(18,2)`` only at
the end, so sums are exact. Ratios are doubles computed from exact sums, guarded against a zero or
missing denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Amounts, in cents, that mark test payments and test prices.
TEST_AMOUNTS = (100, 200)


def cents_to_usd(cents: Column | str) -> Column:
    """Exact cents / 100 as decimal(18,2); no currency conversion."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def decimal_text(text: Column | str) -> Column:
    """Numeric text (e.g. spend) as decimal(18,2); bad text is NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("decimal(38,6)").cast(MONEY)


def not_test_amount(col: Column | str) -> Column:
    """True for a real payment: amount not 100 or 200. NULL (and so dropped by a filter) when missing."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.isin(*TEST_AMOUNTS)


def safe_ratio(num: Column, den: Column, scale: float = 1.0, digits: int | None = None,
               fallback: Column | None = None) -> Column:
    """num / den as a double when den > 0, else ``fallback`` (NULL by default)."""
    r = num.cast("double") / den.cast("double") * F.lit(scale)
    if digits is not None:
        r = F.round(r, digits)
    out = F.when(den > 0, r)
    return out.otherwise(fallback) if fallback is not None else out


def sum_usd(cents: Column) -> Column:
    """Exact sum of cents, as dollars; an empty or all-NULL sum is 0.00."""
    return cents_to_usd(F.coalesce(F.sum(cents), F.lit(0)))
