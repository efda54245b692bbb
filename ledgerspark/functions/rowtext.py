"""Canonical text of a row, for seeded hashing.

Doubles are written in their shortest round-trip decimal form with at least
one fractional digit (``3252693.0``), integers plainly and NULL as an empty
field; the fields are joined by ``|``.  Everything is a native expression:
the double goes through ``DECIMAL(38,18)``, whose conversion keeps the
double's shortest decimal digits, and trailing zeros are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def double_text(c: Column) -> Column:
    plain = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when(c == 0, F.when(c.cast("string").startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
        .otherwise(plain)
    )


def field_text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        t = double_text(c.cast("double"))
    else:
        t = c.cast("string")
    return F.coalesce(t, F.lit(""))


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    cols = columns or df.columns
    return F.concat_ws("|", *[field_text(df, c) for c in cols])


def seeded_hash(df: DataFrame, seed: int = 0, columns: list[str] | None = None) -> Column:
    """Lower-case hex MD5 of ``'<seed>|'`` followed by the row text."""
    return F.md5(F.concat(F.lit(f"{seed}|"), row_text(df, columns)))
