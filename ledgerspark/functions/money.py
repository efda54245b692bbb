"""Money rules: decimal types, fees and statement text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transfer fee rate: 0.02 percent of the amount.
FEE_RATE = "0.0002"


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Cast to DECIMAL(p, s), rounding half up; a value that does not fit gives NULL."""
    return c.try_cast(f"decimal({precision},{scale})")


def transfer_fee(amount: Column) -> Column:
    """0.02 percent of the amount, rounded half up to cents, computed in decimal."""
    exact = amount.try_cast("decimal(16,2)") * F.lit(FEE_RATE).cast("decimal(5,4)")
    return F.round(exact, 2).try_cast("decimal(7,2)")


def statement_text(balance: Column) -> Column:
    """``1,234,567.5 VND``: comma groups, one or two decimals, leading minus."""
    return F.concat(F.call_function("format_number", balance, F.lit("#,##0.0#")), F.lit(" VND"))
