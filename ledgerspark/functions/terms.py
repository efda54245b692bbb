"""Loan and deposit terms: months to maturity and the rate of each named term."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named terms with their length in months and their yearly rate, in order.
TERMS = (
    ("One Month", 1, 0.5),
    ("Six Month", 6, 3.0),
    ("Twelve Month", 12, 6.0),
    ("Eighteen Month", 18, 10.0),
    ("Twenty-Four Month", 24, 13.0),
    ("Thirty Month", 30, 16.0),
    ("Thirty-Six Month", 36, 19.0),
    ("Forty-Two Month", 42, 22.0),
    ("Forty-Eight Month", 48, 25.0),
    ("Fifty-Four Month", 54, 28.0),
    ("Sixty Month", 60, 30.0),
)


def _literal_map(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def term_months(period: Column) -> Column:
    """Months of an exactly named term; NULL for anything else."""
    return F.try_element_at(_literal_map((n, m) for n, m, _ in TERMS), period)


def term_rate(period: Column) -> Column:
    """Yearly rate of an exactly named term; NULL for anything else."""
    return F.try_element_at(_literal_map((n, r) for n, _, r in TERMS), period)


def maturity(start: Column, months: Column) -> Column:
    """``start`` plus whole months, keeping the time and clamping to month end."""
    return start + F.make_ym_interval(F.lit(0), months.cast("int"))
