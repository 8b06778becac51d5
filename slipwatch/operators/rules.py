"""The lateness rule and the changed-value rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwatch import schema as S


def completion_date(col: Column | str, lead_days: int = S.DEFAULT_LEAD_DAYS) -> Column:
    """Expected completion: the offline date plus ``lead_days`` calendar days, time of day kept.

    Interval arithmetic keeps the time of day, which ``date_add`` would drop.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c + F.make_dt_interval(F.lit(int(lead_days)))


def changed(old: Column | str, new: Column | str) -> Column:
    """True when the values differ or either is null (two nulls count as a change)."""
    o = F.col(old) if isinstance(old, str) else old
    n = F.col(new) if isinstance(new, str) else new
    return F.coalesce(o != n, F.lit(True))


def is_late(offline: Column | str, promised: Column | str, lead_days: int = S.DEFAULT_LEAD_DAYS) -> Column:
    """Completion strictly after the promised date; null inputs are never late."""
    p = F.col(promised) if isinstance(promised, str) else promised
    return F.coalesce(completion_date(offline, lead_days) > p, F.lit(False))


def filter_changed(pairs: DataFrame, column: str = S.SCHEDULED) -> DataFrame:
    """Pairs whose ``column`` differs between the old and the new version (nulls count as changed)."""
    return pairs.where(changed(f"{column}_old", f"{column}_new"))


def filter_late(pairs: DataFrame, lead_days: int = S.DEFAULT_LEAD_DAYS, offline: str = "offline_date_new",
                promised: str = S.PROMISED) -> DataFrame:
    """Pairs whose expected completion falls strictly after the promised date."""
    return pairs.where(is_late(offline, promised, lead_days))
