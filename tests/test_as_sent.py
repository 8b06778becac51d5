"""Runs as they happened, on small deliveries and against a replay of the manifest in plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import snapshot_tables
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.plans.as_sent import SENT_SCHEMA, baselines_as_run, replay_runs, run_times
from slipwatch.plans.history import backfill_alerts
from slipwatch.plans.notify import history_store
from slipwatch.plans.snapshots import ExportHistory, file_stats
from slipwatch.sources.store import PartitionStore

DAYS = [dt.date(2023, 3, d) for d in (1, 2, 3, 4)]


def line(item, scheduled):
    return {"order_no": "SO-7", "item_no": item, "promised_date": dt.datetime(2023, 3, 25), "scheduled_date": dt.datetime(2023, 3, scheduled),
            "order_date": dt.datetime(2023, 2, 1), "sales_rep": "R3", "offline_date": dt.datetime(2023, 3, 20)}


@pytest.fixture()
def deliveries(spark):
    # Item 1 moves every day, item 2 on the third.
    return snapshot_tables(spark, [(d, [line(1, 10 + i), line(2, 10 + i // 2)]) for i, d in enumerate(DAYS)])


def replay(spark, scratch, snapshots, files):
    sent = PartitionStore(spark, f"{scratch}/sent", "run_date", SENT_SCHEMA)
    history = history_store(spark, f"{scratch}/history")
    rows = replay_runs(snapshots, files, sent, history).collect()
    return sorted((r.run_date.day, r.baseline_date.day, r.row_no, r.item_no, r.scheduled_date_old.day, r.scheduled_date_new.day) for r in rows), history


def test_files_in_order_give_the_alerts_of_the_history(spark, scratch, deliveries):
    got, history = replay(spark, scratch, *deliveries)
    expected = backfill_alerts(ExportHistory(*deliveries)).collect()
    assert got == sorted((r.run_date.day, r.baseline_date.day, r.row_no, r.item_no, r.scheduled_date_old.day, r.scheduled_date_new.day) for r in expected)
    assert len(got) == 4 and history.values() == DAYS


def test_late_and_resent_files(spark, scratch, deliveries):
    snapshots, files = deliveries
    # Day 2 arrives after day 3 has run.  Day 3 is sent again with other dates after day 4 has run.
    day = F.col("snapshot_date")
    files = files.withColumn("received_at", F.when(day == F.lit(DAYS[1]), F.lit(dt.datetime(2023, 3, 3, 12))).otherwise(F.col("received_at")))
    resent = {"file_id": F.lit(9).cast("long"), "received_at": F.lit(dt.datetime(2023, 3, 5))}
    files = files.unionByName(files.where(day == F.lit(DAYS[2])).withColumns(resent))
    snapshots = snapshots.unionByName(snapshots.where(day == F.lit(DAYS[2])).withColumns(
        {"file_id": F.lit(9).cast("long"), "scheduled_date": F.lit(dt.datetime(2023, 3, 28))}))
    got, history = replay(spark, scratch, snapshots, files)
    assert got == [(2, 1, 1, 1, 10, 11), (3, 1, 1, 1, 10, 12), (3, 1, 2, 2, 10, 11), (4, 3, 1, 1, 12, 13)]
    assert {r.scheduled_date.day for r in history.read([DAYS[2]]).collect()} == {11, 12}


def test_days_that_never_run(spark, scratch, deliveries):
    snapshots, files = deliveries
    assert replay(spark, scratch, snapshots, files.withColumn("declared_rows", F.lit(3).cast("long")))[0] == []


def test_run_times_follow_the_manifest(spark, data_root):
    tables = f"{data_root}/sf0.01"
    files = spark.read.schema(S.EXPORT_FILES_SCHEMA).parquet(f"{tables}/export_files.parquet")
    stats = file_stats(spark.read.parquet(f"{tables}/order_snapshots.parquet"))
    rows, expected = {r.file_id: r.rows_present for r in stats.collect()}, {}
    manifest = files.collect()
    for day in {f.snapshot_date for f in manifest}:
        of_day = [f for f in manifest if f.snapshot_date == day]
        for now in sorted(f.received_at for f in of_day):
            latest = {f.source_file: None for f in of_day}
            for f in sorted(of_day, key=lambda f: (f.received_at, f.file_id)):
                if f.received_at <= now and f.status == "loaded":
                    latest[f.source_file] = f
            if all(f and f.declared_rows in (None, rows.get(f.file_id, 0)) for f in latest.values()):
                expected[day] = now
                break
    assert {r.snapshot_date: r.ran_at for r in run_times(files, stats).collect()} == expected
    for day, baseline in baselines_as_run(expected).items():
        assert baseline == max((d for d in expected if d < day and expected[d] <= expected[day]), default=None)
