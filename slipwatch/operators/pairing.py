"""Pairing the old and the new version of each changed order line.

The comparison works on the stacked snapshots (see ``dedup``):

1. remove every row whose seven values occur more than once in the stack;
2. group the rest by line key ``pk`` (a null key is one group);
3. in a group of two or more rows, the first row in stack order is the old
   version and the last is the new one, whichever day each came from;
4. keep the pair when old and new agree, null-safely, on the key columns and
   the stable columns.

``version_groups`` fuses steps 1-3 into two aggregates: one on all values and
one on ``pk``.  Both combine partially before they shuffle, so a key holding a
large share of the rows does not reach one task whole, and no join is needed.
Rows of many runs come gathered by line and are not shuffled again.  The step-by-step operators below (after/before
images, pair_versions) compute the same pairs and are kept for composition and
for testing the fused plan against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.operators.dedup import POS, drop_repeated_rows, keep_first, keep_last, keep_unique_keys
from slipwatch.operators.keys import null_safe_equal, with_line_key

# Rows that agree on these belong to one line; those without a line key are spread (see ``with_spread``).
GATHER_KEY = [*S.KEY_COLUMNS, "_spread"]

PAIR_KEYS = [S.ORDER_NO, S.ITEM_NO, *S.STABLE_COLUMNS]


def remaining_rows(stacked: DataFrame, by: Sequence[str] = (), values: Sequence[str] = S.VALUE_COLUMNS) -> DataFrame:
    """Stacked rows whose values occur once, with their line key ``pk``."""
    spread = [c for c in stacked.columns if c == "_spread"]
    return with_line_key(drop_repeated_rows(stacked, values, [*by, *spread]))


def version_groups(stacked: DataFrame, by: Sequence[str] = (), values: Sequence[str] = S.VALUE_COLUMNS) -> DataFrame:
    """One row per (``by``, ``pk``) group of remaining rows: ``versions``, ``old`` and ``new`` row structs.

    ``stacked`` holds ``by`` columns, ``side``, ``stack_pos``, optionally
    ``row_pos``, and the values.  ``old``/``new`` carry every non-grouping column.
    Rows gathered by line are grouped where they lie; only those without a line
    key, which are one group, are combined across partitions.
    """
    rest = remaining_rows(stacked, by, values)
    gathered = "_spread" in rest.columns
    row = F.struct(*[F.col(c) for c in rest.columns if c not in {*by, "pk", "_spread"}])
    groups = rest.groupBy(*by, *(GATHER_KEY if gathered else ["pk"])).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(row, F.col(POS)).alias("old"),
        F.max_by(row, F.col(POS)).alias("new"),
    )
    if not gathered:
        return groups
    groups = with_line_key(groups).select(*by, "pk", "versions", "old", "new")
    keyless = groups.where(F.col("pk").isNull()).groupBy(*by, "pk").agg(
        F.sum("versions").alias("versions"),
        F.min_by("old", F.col(f"old.{POS}")).alias("old"),
        F.max_by("new", F.col(f"new.{POS}")).alias("new"),
    )
    return groups.where(F.col("pk").isNotNull()).unionByName(keyless)


def stable_match(on: Sequence[str] = PAIR_KEYS) -> Column:
    return null_safe_equal([F.col(f"old.{c}") for c in on], [F.col(f"new.{c}") for c in on])


def changes_from_groups(groups: DataFrame, by: Sequence[str] = (), on: Sequence[str] = PAIR_KEYS,
                        carry: Sequence[str] = ()) -> DataFrame:
    """Paired versions in the flat change-record layout: shared columns once, tracked ones as _old/_new.

    ``carry`` names further columns of the stacked rows to take from the new version.
    """
    return groups.where((F.col("versions") >= 2) & stable_match(on)).select(
        *by,
        "pk",
        *[F.col(f"new.{c}").alias(c) for c in PAIR_KEYS],
        F.col(f"old.{S.SCHEDULED}").alias("scheduled_date_old"),
        F.col(f"new.{S.SCHEDULED}").alias("scheduled_date_new"),
        F.col(f"old.{S.OFFLINE}").alias("offline_date_old"),
        F.col(f"new.{S.OFFLINE}").alias("offline_date_new"),
        F.col(f"new.{POS}").alias("new_pos"),
        *[F.col(f"new.{c}").alias(c) for c in carry],
    )


def snapshot_diff(stacked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every modified line with its old and new tracked values (the fused plan)."""
    return changes_from_groups(version_groups(stacked, by), by)


def schedule_only_pairs(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pairs that also agree on the offline date, so only the scheduled date moved."""
    on = [*PAIR_KEYS, S.OFFLINE]
    return groups.where((F.col("versions") >= 2) & stable_match(on)).select(
        *by,
        "pk",
        *[F.col(f"new.{c}").alias(c) for c in on],
        F.col(f"old.{S.SCHEDULED}").alias("scheduled_date_old"),
        F.col(f"new.{S.SCHEDULED}").alias("scheduled_date_new"),
        F.col(f"new.{POS}").alias("new_pos"),
    )


def unpaired_from_groups(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups of two or more versions that do not pair, with the names of the columns that differ."""
    flags = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in PAIR_KEYS]
    return groups.where((F.col("versions") >= 2) & ~stable_match()).select(
        *by,
        "pk",
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("changed"),
        F.col(f"old.{S.PROMISED}").alias("promised_date_old"),
        F.col(f"new.{S.PROMISED}").alias("promised_date_new"),
        F.col(f"old.{S.SALES_REP}").alias("sales_rep_old"),
        F.col(f"new.{S.SALES_REP}").alias("sales_rep_new"),
        F.col(f"old.{S.SCHEDULED}").alias("scheduled_date_old"),
        F.col(f"new.{S.SCHEDULED}").alias("scheduled_date_new"),
    )


def single_versions(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups with one remaining row: the line exists on one side only (added or removed)."""
    return groups.where(F.col("versions") == 1).select(*by, "pk", "new.*")


# Step-by-step operators.  Each is one anti join or merge over the remaining rows.


def after_images(rest: DataFrame, key: str = "pk", by: Sequence[str] = ()) -> DataFrame:
    """Last row of each key, minus the keys that occur once."""
    singles = keep_unique_keys(rest, key, POS, by).select(*by, key)
    cond = [rest_col.eqNullSafe(s_col) for rest_col, s_col in
            zip([F.col(f"l.{c}") for c in [*by, key]], [F.col(f"s.{c}") for c in [*by, key]])]
    last = keep_last(rest, key, POS, by)
    return last.alias("l").join(singles.alias("s"), cond, "left_anti")


def before_images(rest: DataFrame, key: str = "pk", by: Sequence[str] = ()) -> DataFrame:
    """First row of each key, minus the keys that occur once."""
    singles = keep_unique_keys(rest, key, POS, by).select(*by, key)
    cond = [a.eqNullSafe(b) for a, b in
            zip([F.col(f"f.{c}") for c in [*by, key]], [F.col(f"s.{c}") for c in [*by, key]])]
    first = keep_first(rest, key, POS, by)
    return first.alias("f").join(singles.alias("s"), cond, "left_anti")


def pair_versions(new: DataFrame, old: DataFrame, on: Sequence[str] = ("pk", *PAIR_KEYS),
                  by: Sequence[str] = ()) -> DataFrame:
    """Inner join of after- and before-images on ``on`` (null-safe); other columns get _new/_old suffixes."""
    keys = [*by, *on]
    cond = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in keys]
    rest = [c for c in new.columns if c not in set(keys)]
    return new.alias("n").join(old.alias("o"), cond, "inner").select(
        *[F.col(f"n.{c}").alias(c) for c in keys],
        *[F.col(f"n.{c}").alias(f"{c}_new") for c in rest],
        *[F.col(f"o.{c}").alias(f"{c}_old") for c in rest],
    )


def pair_schedule_only(new: DataFrame, old: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``pair_versions`` with the offline date as one more join key."""
    return pair_versions(new, old, ("pk", *PAIR_KEYS, S.OFFLINE), by)
