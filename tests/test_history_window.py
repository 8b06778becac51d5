"""A history of the latest export days finds the same run and baseline as the whole history."""

from __future__ import annotations

import datetime as dt

from builders import snapshot_tables
from pyspark.sql import functions as F

from slipwatch.plans import changes as C
from slipwatch.plans.snapshots import ExportHistory


def _line(item, scheduled, offline="2023-01-20"):
    return {"order_no": "SO-9", "item_no": item, "promised_date": dt.datetime(2023, 1, 25),
            "scheduled_date": dt.datetime.fromisoformat(scheduled), "order_date": dt.datetime(2023, 1, 1),
            "sales_rep": "R5", "offline_date": dt.datetime.fromisoformat(offline)}


def _tables(spark, incomplete_tail: int):
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    snaps, files = snapshot_tables(
        spark, [(d, [_line(1, f"2023-01-{10 + i:02d}"), _line(2, "2023-01-10")]) for i, d in enumerate(days)]
    )
    # The last days declare one row more than they hold, so they are incomplete.
    short = days[-incomplete_tail:] if incomplete_tail else []
    files = files.withColumn(
        "declared_rows",
        F.when(F.col("snapshot_date").isin(*[F.lit(d) for d in short]), F.col("declared_rows") + 1)
        .otherwise(F.col("declared_rows")),
    )
    return snaps, files


def test_window_widens_past_incomplete_days(spark):
    snaps, files = _tables(spark, incomplete_tail=5)
    full = ExportHistory(snaps, files)
    recent = ExportHistory.recent(snaps, files, first_window=1)
    run = full.latest_run_date()
    assert run == dt.date(2023, 1, 7)
    assert recent.latest_run_date() == run and recent.baseline_of(run) == full.baseline_of(run)
    assert len(recent.window) < 12
    got = sorted(tuple(r) for r in C.delivery_alerts(recent, run).collect())
    assert got == sorted(tuple(r) for r in C.delivery_alerts(full, run).collect())
    assert len(got) == 1


def test_window_without_any_run_covers_every_day(spark):
    snaps, files = _tables(spark, incomplete_tail=11)
    recent = ExportHistory.recent(snaps, files, first_window=2)
    assert recent.latest_run_date() is None
    assert len(recent.window) == 12


def test_window_until_a_past_day_finds_that_days_run(spark):
    snaps, files = _tables(spark, incomplete_tail=0)
    until = dt.date(2023, 1, 6)
    recent = ExportHistory.recent(snaps, files, until=until, first_window=2)
    assert recent.latest_run_date() == until
    assert recent.baseline_of(until) == dt.date(2023, 1, 5)
    assert max(recent.window) == until
