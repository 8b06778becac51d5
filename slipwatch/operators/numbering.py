"""Consecutive row numbers over a sort order, computed without a one-task window.

``row_number()`` over a window with no partition moves every row to one task.
Here the rows are range-partitioned on the sort order and sorted inside each
partition; each partition then knows the position of a row inside it, and a
small table of per-partition counts (one row per partition and group) gives
the number of rows in earlier partitions.  The work is spread over all
partitions however the rows are skewed, and the only collected state is that
count table, bounded by partitions + groups.

The range-partitioned, position-tagged rows are written to a reliable checkpoint,
and both the count table and the numbered rows read that one copy.  Two
independent evaluations would each sample their own range bounds (column pruning
makes the two exchanges differ), and their partitions would not agree.  The
numbers hold whatever is cached, released or lost before the result is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipwatch.session import checkpoint_root

_LOCAL_BITS = 33


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, 3... in ``order``, restarting in each ``group``.

    ``order`` holds columns or sort expressions such as ``asc_nulls_last``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_last() for g in group] + [_as_col(c) for c in order]
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint()
    )
    counts = tagged.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cond = [F.col("t._part") == F.col("o._part")] + [F.col(f"t.{g}").eqNullSafe(F.col(f"o.{g}")) for g in group]
    out = tagged.alias("t").join(offsets.alias("o"), cond, "inner").select(
        "t.*", (F.col("o._before") + F.col("t._idx") - F.col("o._first") + 1).alias(name)
    )
    return out.drop("_mid", "_part", "_idx")
