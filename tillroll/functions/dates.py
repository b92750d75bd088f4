"""Date literals and range tests."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_literal(day: date) -> Column:
    return F.lit(day)


def midnight(day: date) -> Column:
    """Start of ``day`` as a zone-less timestamp literal."""
    return F.lit(day).cast("timestamp_ntz")


def before_day(ts: Column | str, day: date) -> Column:
    """``date(ts) < day``, written on the timestamp itself.

    Comparing the raw column with midnight of ``day`` is the same test, and it
    reaches the Parquet scan as a pushed filter.  NULL fails.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return col < midnight(day)


def in_window(d: Column, window: tuple[date, date]) -> Column:
    start, end = window
    return (d >= F.lit(start)) & (d < F.lit(end))


def in_windows(d: Column | str, windows) -> Column:
    """True when ``d`` falls in any of the half-open windows."""
    col = F.col(d) if isinstance(d, str) else d
    return reduce(lambda a, b: a | b, [in_window(col, w) for w in windows])
