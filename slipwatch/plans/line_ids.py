"""Following order lines by the ERP's own id, which survives corrections of the order or item number.

The daily comparison pairs lines by order and item number, as the report shows them.  With the id of each
exported row one can tell what that comparison overlooks, and how a line went on after its alert.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.operators.pairing import changes_from_groups, version_groups
from slipwatch.operators.rules import changed, is_late
from slipwatch.plans.changes import compare_runs
from slipwatch.plans.snapshots import ExportHistory, file_stats
from slipwatch.session import cache

LINE_ID = "line_id"
#: Columns whose correction hides a line from the comparison.
PAIRED_COLUMNS = [S.ORDER_NO, S.ITEM_NO, S.PROMISED, S.ORDER_DATE, S.SALES_REP]


#: What identifies an exported row.
SHEET_ROW = ["file_id", "sheet_row"]


class IdentifiedHistory(ExportHistory):
    """The export history with the ``line_id`` of each row, null where it has none.

    Ids are looked up only for the rows and the columns that are asked for.
    """

    def __init__(self, snapshots: DataFrame, files: DataFrame, line_ids: DataFrame):
        super().__init__(snapshots, files, file_stats(snapshots))
        self.line_ids = line_ids.select(*SHEET_ROW, LINE_ID)

    def rows(self, days: Iterable[date] | None = None, columns: Sequence[str] = S.VALUE_COLUMNS) -> DataFrame:
        rows = super().rows(days, [c for c in columns if c != LINE_ID])
        return rows.join(self.line_ids, SHEET_ROW, "left") if LINE_ID in columns else rows


def identified_history(snapshots: DataFrame, files: DataFrame, line_ids: DataFrame) -> IdentifiedHistory:
    return IdentifiedHistory(snapshots, files, line_ids)


def alerted_lines(hist: IdentifiedHistory, lead_days: int) -> DataFrame:
    """Alerts of every run with the line id of their new row."""
    stacked = compare_runs(hist, None, [*S.VALUE_COLUMNS, *SHEET_ROW]).stacked.drop("side", "row_pos")
    groups = version_groups(stacked, by=["run_date"], values=S.VALUE_COLUMNS)
    alerts = changes_from_groups(groups, by=["run_date"], carry=SHEET_ROW).where(
        changed("scheduled_date_old", "scheduled_date_new") & is_late("offline_date_new", S.PROMISED, lead_days))
    # Only the few alerted rows are joined with their ids.
    return alerts.join(hist.line_ids.where(F.col(LINE_ID).isNotNull()), SHEET_ROW)


def missed_alerts(hist: IdentifiedHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Rescheduled lines at risk of late delivery that no alert of their run day names.

    ``hist`` comes from ``identified_history``.  A line's versions are its last rows on the baseline and the run
    day.  ``changed`` lists the corrected columns that kept the versions from pairing, and ``repeated`` tells whether
    the line has several rows on either day, which can hide a change too.
    """
    stacked = compare_runs(hist, None, [*S.VALUE_COLUMNS, LINE_ID], by=[LINE_ID]).stacked
    row = F.struct(*S.VALUE_COLUMNS)
    lines = stacked.where(F.col(LINE_ID).isNotNull()).groupBy("run_date", LINE_ID).agg(*[
        f for side, name in ((0, "old"), (1, "new")) for f in (
            F.max_by(row, F.when(F.col("side") == side, F.col("row_pos"))).alias(name),
            F.count(F.when(F.col("side") == side, True)).alias(f"{name}_rows"))])
    at_risk = lines.where(
        (F.col("old_rows") > 0) & (F.col("new_rows") > 0)
        & ~F.col(f"old.{S.SCHEDULED}").eqNullSafe(F.col(f"new.{S.SCHEDULED}"))
        & is_late(F.col(f"new.{S.OFFLINE}"), F.col(f"new.{S.PROMISED}"), lead_days))
    missed = at_risk.join(alerted_lines(hist, lead_days).select("run_date", LINE_ID), ["run_date", LINE_ID], "left_anti")
    corrected = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in PAIRED_COLUMNS]
    return missed.select(
        "run_date", LINE_ID, *[F.col(f"new.{c}").alias(c) for c in (S.ORDER_NO, S.ITEM_NO, S.SALES_REP, S.PROMISED)],
        F.col(f"old.{S.SCHEDULED}").alias("scheduled_date_old"), F.col(f"new.{S.SCHEDULED}").alias("scheduled_date_new"),
        F.col(f"new.{S.OFFLINE}").alias("offline_date_new"), F.array_compact(F.array(*corrected)).alias("changed"),
        ((F.col("old_rows") > 1) | (F.col("new_rows") > 1)).alias("repeated"))


def rep_response_time(hist: IdentifiedHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Per salesperson of a line's first alert: how long its schedule kept moving after that.

    ``hist`` comes from ``identified_history``.  A line is followed over the complete days from its first alert until
    one lacks it.  It *settled* on the first of its last days with one schedule, if these are two or more; otherwise it
    *left* on the day that lacks it, or is *open* while no such day has come.  ``mean_days`` and ``median_days`` count
    calendar days from the alert to settling or leaving.
    """
    # The report lists alerts in this order, so the first one has the smallest row number.
    place = F.struct("run_date", *[f(c) for c in (S.SALES_REP, S.ORDER_NO) for f in (lambda c: F.col(c).isNull().alias(f"no_{c}"), F.col)], "new_pos")
    # One row per alerted line, kept because it is needed twice.
    first = cache(alerted_lines(hist, lead_days).groupBy(LINE_ID).agg(F.min(place).alias("first")).select(
        LINE_ID, F.col("first.run_date").alias("alerted"), F.col(f"first.{S.SALES_REP}").alias(S.SALES_REP)))

    # One row per complete day.
    dates = [r["snapshot_date"] for r in hist.day_rows if r["complete"]]
    days = F.broadcast(hist.snapshots.sparkSession.createDataFrame(
        list(zip(dates, range(len(dates)), [*dates[1:], None])), "snapshot_date date, day int, next_day date"))
    seen = hist.rows(dates, [S.SCHEDULED, LINE_ID]).where(F.col(LINE_ID).isNotNull()).groupBy(LINE_ID, "snapshot_date").agg(
        F.max_by(S.SCHEDULED, "row_pos").alias("value"))
    seen = seen.join(first, LINE_ID).where("snapshot_date >= alerted").join(days, "snapshot_date").join(
        days.select(F.col("snapshot_date").alias("alerted"), F.col("day").alias("start")), "alerted")
    order = Window.partitionBy(LINE_ID).orderBy("day")
    followed = seen.withColumn("at", F.row_number().over(order) - 1).withColumn(
        "moved", (F.col("at") == 0) | ~F.col("value").eqNullSafe(F.lag("value").over(order))).where("day - start = at")
    last = followed.groupBy(LINE_ID).agg(
        F.max("snapshot_date").alias("last"), F.max(F.when(F.col("moved"), F.col("snapshot_date"))).alias("stable"),
        F.max_by("next_day", "day").alias("gone"))
    ends = first.join(last, LINE_ID, "left").withColumn("settled", F.coalesce(F.col("last") > F.col("stable"), F.lit(False)))
    # A line that is not on the day of its alert left that day.
    end = F.when(F.col("last").isNull(), F.col("alerted")).when(F.col("settled"), F.col("stable")).otherwise(F.col("gone"))
    ends = ends.withColumn("days", F.datediff(end, "alerted"))
    return ends.groupBy(S.SALES_REP).agg(
        F.count("*").alias("n_lines"), F.count_if("settled").alias("n_settled"),
        F.count_if(~F.col("settled") & F.col("days").isNotNull()).alias("n_left"), F.count_if(F.col("days").isNull()).alias("n_open"),
        F.avg("days").alias("mean_days"), F.median("days").alias("median_days"))
