"""Comparing a run day's snapshot with its baseline, and the delivery alerts.

A *run* compares the snapshot of a complete export day (the run date) with the
snapshot of its baseline, the latest complete day before it.  Any number of
runs are compared in one plan: every snapshot row is tagged with the run(s) it
takes part in (as the current side of its own day's run and as the baseline
side of the next run), and the diff groups by ``run_date`` as well as by line.
One run and the whole history therefore share one code path, and the result
for a day never depends on which other days are computed with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwatch.functions.times import micros_between
from slipwatch import schema as S
from slipwatch.operators.dedup import POS
from slipwatch.operators.keys import with_spread
from slipwatch.operators.numbering import number_rows
from slipwatch.operators.pairing import (
    GATHER_KEY,
    schedule_only_pairs,
    single_versions,
    snapshot_diff,
    unpaired_from_groups,
    version_groups,
)
from slipwatch.operators.rules import completion_date, filter_changed, filter_late, is_late
from slipwatch.plans.snapshots import ExportHistory



def report_order() -> list[F.Column]:
    """Salesperson, then order number (both ascending by code point, nulls last), then stack position."""
    return [
        F.col(S.SALES_REP).asc_nulls_last(),
        F.col(S.ORDER_NO).asc_nulls_last(),
        F.col("new_pos").asc(),
    ]


@dataclass
class Comparison:
    """The stacked rows of a set of runs and the tables they were derived from."""

    stacked: DataFrame
    roles: DataFrame
    days: DataFrame

    def groups(self) -> DataFrame:
        return version_groups(self.stacked, by=["run_date"])


def run_roles(days: DataFrame, run_dates: Iterable[date] | None = None) -> DataFrame:
    """Which day plays which side of which run: one current and one baseline row per run.

    ``offset`` is the stack position before a side's first row: 0 for the
    baseline, the baseline's row count for the current snapshot.
    """
    runs = days.where(F.col("baseline_date").isNotNull())
    if run_dates is not None:
        runs = runs.where(F.col("snapshot_date").isin(*[F.lit(d) for d in run_dates]))
    base = days.select(F.col("snapshot_date").alias("baseline_date"), F.col("rows").alias("baseline_rows"))
    runs = runs.select(F.col("snapshot_date").alias("run_date"), "baseline_date").join(base, "baseline_date")
    current = runs.select(
        F.col("run_date").alias("day"), "run_date", "baseline_date",
        F.lit(1).alias("side"), F.col("baseline_rows").cast("long").alias("offset"),
    )
    baseline = runs.select(
        F.col("baseline_date").alias("day"), "run_date", "baseline_date",
        F.lit(0).alias("side"), F.lit(0).cast("long").alias("offset"),
    )
    return current.unionByName(baseline)


# Rows that one task compares when many runs are compared at once.
PARTITION_ROWS = 250_000


def gather_rows(rows: DataFrame, total: int, by: Sequence[str] = GATHER_KEY) -> DataFrame:
    """``rows`` (``total`` of them) with those that agree on ``by``, normally those of one line, in one partition.

    Most days take part in two runs.  Rows gathered before they are placed in
    their runs are shuffled once, and grouping them by run and ``by`` needs no
    further shuffle.  The number of partitions follows the number of rows, so a
    task needs no more memory for a longer history.  Copies of one row meet in
    one task, where they become one group as they are read.
    """
    if by == GATHER_KEY:
        rows = with_spread(rows)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // PARTITION_ROWS))
    return rows.repartition(tasks, *by)


def compare_runs(
    hist: ExportHistory,
    run_dates: Iterable[date] | None = None,
    columns: Sequence[str] = S.VALUE_COLUMNS,
    by: Sequence[str] = GATHER_KEY,
) -> Comparison:
    """Stack every run's baseline and current rows, tagged with ``run_date``, ``side`` and ``stack_pos``.

    Only the days of the runs are scanned; the day list is read from the cached
    per-day table (one row per day).  ``by`` names the columns that the stacked
    rows will be grouped by within each run.
    """
    days = hist.days
    runs = hist.run_days(run_dates)
    roles = run_roles(days, [r for r, _ in runs])
    scan_days = {d for run in runs for d in run}
    rows = hist.compared_rows(scan_days, columns)
    # The two days of a single run are shuffled once anyway, with copies combined before.
    if len(runs) > 1:
        rows = gather_rows(rows, sum(r["rows"] for r in hist.day_rows if r["snapshot_date"] in scan_days), by)
    return Comparison(stack_rows(rows, roles, columns), roles, days)


def stack_rows(rows: DataFrame, roles: DataFrame, columns: Sequence[str] = S.VALUE_COLUMNS) -> DataFrame:
    """Snapshot rows placed in the runs that ``roles`` gives their day a side of."""
    # One or two role rows per calendar day with an export: broadcast.
    return rows.join(F.broadcast(roles), rows.snapshot_date == roles.day).select(
        "run_date",
        "side",
        (F.col("offset") + F.col("row_pos")).alias(POS),
        "row_pos",
        *columns,
        *[c for c in rows.columns if c == "_spread"],
    )


def changes_for_runs(hist: ExportHistory, run_dates: Iterable[date] | None = None) -> DataFrame:
    """Every modified line of the given runs (all runs when None), keyed by run_date and pk."""
    return snapshot_diff(compare_runs(hist, run_dates).stacked.drop("side", "row_pos"), by=["run_date"])


def alerts_from_changes(changes: DataFrame, lead_days: int = S.DEFAULT_LEAD_DAYS, by: Sequence[str] = ()) -> DataFrame:
    """Rescheduled lines (nulls count as a change) now expected to complete after the promised date, numbered."""
    return number_rows(filter_late(filter_changed(changes), lead_days), report_order(), group=by, name="row_no")


ALERT_COLUMNS = ["row_no", *S.REPORT_COLUMNS]


def report_columns(df: DataFrame) -> DataFrame:
    """The report's columns in report order: salesperson, order date, order, item, promised date,
    old and new schedule, new offline date, led by ``row_no`` (and ``run_date``) when present."""
    lead = [c for c in ("run_date", "row_no") if c in df.columns]
    return df.select(*lead, *S.REPORT_COLUMNS)


def label_columns(df: DataFrame, labels: dict[str, str] = S.REPORT_LABELS) -> DataFrame:
    """Rename the report columns to their reader-facing labels (other columns keep their names)."""
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})


def sort_report(df: DataFrame) -> DataFrame:
    """The report in reading order: by run date when present, then row number."""
    lead = [F.col("run_date").asc()] if "run_date" in df.columns else []
    return df.orderBy(*lead, F.col("row_no").asc())


def snapshot_changes(hist: ExportHistory, run_date: date) -> DataFrame:
    """Lines modified between the run day's snapshot and its baseline, old and new tracked dates side by side."""
    return changes_for_runs(hist, [run_date]).drop("run_date")


def delivery_alerts(hist: ExportHistory, run_date: date, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """The report: rescheduled lines at risk of late delivery, numbered by salesperson and order."""
    alerts = alerts_from_changes(changes_for_runs(hist, [run_date]), lead_days, by=["run_date"])
    return report_columns(alerts.drop("run_date"))


def added_and_removed_lines(hist: ExportHistory, run_date: date) -> DataFrame:
    """Lines present on one side only after unchanged rows are removed; never alerted."""
    groups = compare_runs(hist, [run_date]).groups()
    return single_versions(groups).select(
        "pk",
        "side",
        F.when(F.col("side") == 0, F.lit("removed")).otherwise(F.lit("added")).alias("change"),
        "row_pos",
        *S.VALUE_COLUMNS,
    )


def pair_schedule_only(hist: ExportHistory, run_date: date) -> DataFrame:
    """Pairs that also agree on the offline date, so only scheduled-date changes pair."""
    groups = compare_runs(hist, [run_date]).groups()
    return schedule_only_pairs(groups)


def unpaired_versions(hist: ExportHistory, run_date: date) -> DataFrame:
    """Changed lines dropped from the comparison because a key or stable column changed too."""
    groups = compare_runs(hist, [run_date]).groups()
    return unpaired_from_groups(groups)


def at_risk_lines(hist: ExportHistory, day: date, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Rows of a day's snapshot (complete or not) expected to complete after the promised date."""
    rows = hist.rows([day])
    late = rows.where(is_late(S.OFFLINE, S.PROMISED, lead_days)).withColumn(
        "completion_date", completion_date(S.OFFLINE, lead_days)
    )
    return late.select(
        "row_pos",
        *S.VALUE_COLUMNS,
        "completion_date",
        (micros_between(S.PROMISED, "completion_date") / F.lit(3_600_000_000.0)).alias("hours_over"),
    )
