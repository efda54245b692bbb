"""Timestamp and date rules.  Local wall times are ``TIMESTAMP_NTZ``; the
session zone is UTC (see :func:`ledgerspark.session.use_utc`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALL_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def to_seconds(c: Column) -> Column:
    """Truncate a local timestamp to whole seconds, keeping it local."""
    return F.date_trunc("second", c).cast("timestamp_ntz")


def parse_local(c: Column, fmt: str = WALL_FORMAT) -> Column:
    """Parse text as a local timestamp; text of any other shape gives NULL."""
    return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")


def parse_date(c: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date; other text, empty text or NULL gives NULL."""
    return F.try_to_timestamp(c, F.lit(fmt)).cast("date")


def utc_seconds_local(c: Column) -> Column:
    """A UTC instant as its UTC wall time in whole seconds."""
    return F.date_trunc("second", c).cast("timestamp_ntz")
