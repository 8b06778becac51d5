"""The two-file check: delivery alerts between a yesterday workbook and a today workbook.

Both workbooks are decoded on executors, stacked (baseline first, each ordered
by sheet row) and run through exactly the comparison and alert rules used for
the daily snapshots.  A lock file, an unreadable file or a missing sheet fails
the check instead of comparing against nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.operators.dedup import POS
from slipwatch.operators.pairing import snapshot_diff
from slipwatch.plans.changes import ALERT_COLUMNS, alerts_from_changes
from slipwatch.session import cache
from slipwatch.sources.workbooks import decode_workbooks

# Stack positions of the current workbook start after every possible baseline sheet row.
_SIDE_OFFSET = 1 << 40


class WorkbookError(RuntimeError):
    """One of the two workbooks could not be used."""


def workbook_pair_alerts(files: DataFrame, old_path: str, new_path: str, sheet: int | str = 0,
                         lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Alerts between the workbook at ``old_path`` (baseline) and the one at ``new_path`` (current)."""
    chosen = files.where(F.col("path").isin(old_path, new_path))
    records = cache(decode_workbooks(chosen, sheet))
    status = {r["path"]: r for r in records.where(F.col("kind") != "row").select("path", "kind", "reason").collect()}
    for p in (old_path, new_path):
        if p not in status:
            raise WorkbookError(f"{p}: not in the file listing")
        if status[p]["kind"] == "error":
            raise WorkbookError(f"{p}: {status[p]['reason']}")
    # A workbook compared with itself stands on both sides.
    sides = F.array_compact(F.array(F.when(F.col("path") == old_path, 0), F.when(F.col("path") == new_path, 1)))
    rows = records.where(F.col("kind") == "row").withColumn("side", F.explode(sides))
    side = F.col("side")
    stacked = rows.select(
        F.lit(None).cast("date").alias("run_date"),
        side.alias("side"),
        (side.cast("long") * F.lit(_SIDE_OFFSET) + F.col("sheet_row")).alias(POS),
        F.col("sheet_row").alias("row_pos"),
        *S.VALUE_COLUMNS,
    )
    alerts = alerts_from_changes(snapshot_diff(stacked, by=["run_date"]), lead_days, by=["run_date"])
    return alerts.select(*ALERT_COLUMNS)
