"""Column conforming and the composite order-line key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwatch import schema as S


def conform_columns(
    df: DataFrame,
    mapping: Mapping[str, str] = S.EXPORT_CODES,
    types: Mapping = S.VALUE_TYPES,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Keep the mapped columns in mapping order, renamed and cast; absent ones become typed nulls.

    ``mapping`` maps a source column name to its target name.  Columns not in
    the mapping are dropped except those named in ``keep``.
    """
    present = set(df.columns)
    cols = [F.col(c) for c in keep]
    for source, target in mapping.items():
        dtype = types[target]
        if source in present:
            cols.append(F.col(source).cast(dtype).alias(target))
        else:
            cols.append(F.lit(None).cast(dtype).alias(target))
    return df.select(*cols)


def line_key(keys: Iterable[str] = S.KEY_COLUMNS, sep: str = "_") -> Column:
    """``order_no + sep + item_no`` in decimal; null when any part is null.

    ``concat`` (unlike ``concat_ws``) yields null when an input is null, so all
    lines with a missing order or item number share the one null key.
    """
    parts = []
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(k).cast("string"))
    return F.concat(*parts)


def with_line_key(df: DataFrame, keys: Iterable[str] = S.KEY_COLUMNS, sep: str = "_", name: str = "pk") -> DataFrame:
    return df.withColumn(name, line_key(keys, sep))


def with_spread(df: DataFrame, values: Iterable[str] = S.VALUE_COLUMNS) -> DataFrame:
    """Add ``_spread``, a hash of the values of rows without a line key: they are one group, but may be many."""
    return df.withColumn("_spread", F.when(line_key().isNull(), F.xxhash64(*values)))


def null_safe_equal(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when every pair is equal or both null."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
