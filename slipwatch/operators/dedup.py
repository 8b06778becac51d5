"""Stacking two snapshots and the four deduplications of the snapshot diff.

The comparison stacks the baseline rows before the current rows.  ``side``
says which day a row came from (0 baseline, 1 current) and ``stack_pos``
numbers the stack from 1: baseline rows keep their ``row_pos``, current rows
follow after the last baseline row.  Row order is explicit, so every
"first"/"last" choice below is an aggregate over ``stack_pos`` rather than a
property of partition order.

None of these use ``dropDuplicates``, which keeps an arbitrary row.  All are
hash or sort aggregates that combine on the map side, so a key holding a large
share of the rows is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwatch import schema as S

POS = "stack_pos"


def stack_snapshots(
    old: DataFrame,
    new: DataFrame,
    old_rows: int | None = None,
    order: str = "row_pos",
    columns: Sequence[str] = S.VALUE_COLUMNS,
) -> DataFrame:
    """Ordered union all: the baseline tagged ``side`` 0, then the current snapshot tagged 1.

    ``stack_pos`` is ``row_pos`` for baseline rows and ``old_rows + row_pos``
    for current rows; ``old_rows`` defaults to the largest baseline position.
    """
    if old_rows is None:
        old_rows = old.agg(F.max(order)).first()[0] or 0
    keep = [order, *columns]
    o = old.select(*keep).withColumn("side", F.lit(0)).withColumn(POS, F.col(order).cast("long"))
    n = new.select(*keep).withColumn("side", F.lit(1)).withColumn(POS, F.col(order) + F.lit(old_rows))
    return o.unionByName(n)


def drop_repeated_rows(df: DataFrame, columns: Sequence[str] = S.VALUE_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose values in ``columns`` occur exactly once (within each ``by`` group).

    Nulls compare equal to each other.  Every other column of ``df`` is carried
    from that single row.
    """
    rest = [c for c in df.columns if c not in set(columns) and c not in set(by)]
    carried = [F.min(c).alias(c) for c in rest]
    return (
        df.groupBy(*by, *columns)
        .agg(F.count(F.lit(1)).alias("_copies"), *carried)
        .where(F.col("_copies") == 1)
        .drop("_copies")
        .select(*df.columns)
    )


def _row_struct(df: DataFrame, exclude: Sequence[str]) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns if c not in set(exclude)])


def _pick(df: DataFrame, key: str, order: str, by: Sequence[str], last: bool) -> DataFrame:
    row = _row_struct(df, [*by, key])
    pick = F.max_by if last else F.min_by
    return df.groupBy(*by, key).agg(pick(row, F.col(order)).alias("_row")).select(*by, key, "_row.*").select(*df.columns)


def keep_last(df: DataFrame, key: str = "pk", order: str = POS, by: Sequence[str] = ()) -> DataFrame:
    """The last row of each key in ``order`` (a null key is one group)."""
    return _pick(df, key, order, by, last=True)


def keep_first(df: DataFrame, key: str = "pk", order: str = POS, by: Sequence[str] = ()) -> DataFrame:
    """The first row of each key in ``order`` (a null key is one group)."""
    return _pick(df, key, order, by, last=False)


def keep_unique_keys(df: DataFrame, key: str = "pk", order: str = POS, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose key occurs exactly once.  After removing repeated rows these are added or removed lines."""
    row = _row_struct(df, [*by, key])
    return (
        df.groupBy(*by, key)
        .agg(F.count(F.lit(1)).alias("_n"), F.min_by(row, F.col(order)).alias("_row"))
        .where(F.col("_n") == 1)
        .select(*by, key, "_row.*")
        .select(*df.columns)
    )
