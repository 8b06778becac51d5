"""Differences between wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end``, two columns without zone, the same in every session time zone."""
    span = f"cast({end} as timestamp_ntz) - cast({start} as timestamp_ntz)"
    return F.expr(f"cast(cast(cast({span} as interval second) as decimal(20, 6)) * 1000000 as bigint)")
