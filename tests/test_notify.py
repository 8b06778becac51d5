"""The daily run's state: seeding, replays, a crash between the two writes, and incomplete days."""

from __future__ import annotations

import datetime as dt

from builders import snapshot_tables
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.plans import notify as N
from slipwatch.plans.snapshots import ExportHistory

DAYS = [dt.date(2023, 3, 1), dt.date(2023, 3, 2), dt.date(2023, 3, 3), dt.date(2023, 3, 4)]


def _line(item, scheduled, offline="2023-03-20"):
    return {"order_no": "SO-7", "item_no": item, "promised_date": dt.datetime(2023, 3, 25),
            "scheduled_date": dt.datetime.fromisoformat(scheduled), "order_date": dt.datetime(2023, 2, 1),
            "sales_rep": "R3", "offline_date": dt.datetime.fromisoformat(offline)}


def _setup(spark, scratch, incomplete=()):
    # Item 1 is rescheduled every day and late each time; item 2 never moves.
    snaps, files = snapshot_tables(
        spark, [(d, [_line(1, f"2023-03-{10 + i:02d}"), _line(2, "2023-03-10")]) for i, d in enumerate(DAYS)]
    )
    files = files.withColumn(
        "declared_rows",
        F.when(F.col("snapshot_date").isin(*[F.lit(d) for d in incomplete]), F.lit(99)).otherwise(F.col("declared_rows")),
    )
    # Made-up addresses on an example domain, for the test only.
    recipients = spark.createDataFrame([("all", "alerts@example.com", "a@example.com, b@example.com")],
                                       S.RECIPIENTS_SCHEMA)
    hist = ExportHistory(snaps, files)
    return hist, recipients, N.outbox_store(spark, f"{scratch}/outbox"), N.history_store(spark, f"{scratch}/history")


def _outbox(store):
    return sorted((r.run_date, r.audience, r.page, r.n_alerts) for r in store.read().collect())


def test_first_day_seeds_the_baseline_and_sends_nothing(spark, scratch):
    hist, recipients, outbox, history = _setup(spark, scratch)
    assert N.notify_run(spark, hist, recipients, DAYS[0], outbox, history).count() == 0
    assert history.values() == [DAYS[0]]
    assert N.notify_run(spark, hist, recipients, DAYS[1], outbox, history).count() == 1
    assert _outbox(outbox) == [(DAYS[1], "all", 1, 1)]
    assert history.values() == DAYS[:2]


def test_replaying_a_day_keeps_each_message_once(spark, scratch):
    hist, recipients, outbox, history = _setup(spark, scratch)
    for _ in range(3):
        N.notify_run(spark, hist, recipients, DAYS[1], outbox, history)
    assert _outbox(outbox) == [(DAYS[1], "all", 1, 1)]
    assert history.read([DAYS[1]]).count() == 2


def test_crash_between_outbox_and_baseline_is_repaired_by_the_rerun(spark, scratch):
    hist, recipients, outbox, history = _setup(spark, scratch)
    N.write_outbox(outbox, N.messages_for_runs(hist, recipients, [DAYS[2]]), [DAYS[2]])
    assert DAYS[2] not in history.values()
    N.notify_run(spark, hist, recipients, DAYS[2], outbox, history)
    assert _outbox(outbox) == [(DAYS[2], "all", 1, 1)]
    assert DAYS[2] in history.values()


def test_incomplete_day_is_skipped_and_the_next_day_compares_with_the_last_complete_one(spark, scratch):
    hist, recipients, outbox, history = _setup(spark, scratch, incomplete=[DAYS[2]])
    assert hist.baseline_of(DAYS[2]) is None
    assert hist.baseline_of(DAYS[3]) == DAYS[1]
    assert N.notify_run(spark, hist, recipients, DAYS[2], outbox, history).count() == 0
    assert DAYS[2] not in history.values()
    rows = N.notify_run(spark, hist, recipients, DAYS[3], outbox, history).collect()
    assert [(r.run_date, r.n_alerts) for r in rows] == [(DAYS[3], 1)]
    assert rows[0].subject.startswith("03/04") and rows[0].recipients == ["a@example.com", "b@example.com"]


def test_baseline_comes_from_the_store_until_a_delivery_changes_its_day(spark, scratch):
    hist, recipients, outbox, history = _setup(spark, scratch)
    N.notify_run(spark, hist, recipients, DAYS[1], outbox, history)
    assert hist.stored_days(DAYS) == {DAYS[1]}
    # A stored snapshot that differs from the exports, made up to show which of the two is read.
    stored = history.read([DAYS[1]]).withColumn(
        "scheduled_date", F.when(F.col("item_no") == 1, F.lit(dt.datetime(2023, 3, 12))).otherwise(F.col("scheduled_date")))
    history.write(stored, [DAYS[1]], history.notes())
    assert N.notify_run(spark, hist, recipients, DAYS[2], outbox, history).count() == 0
    # The baseline's file arrives again, so the exports count.
    files = hist.files
    again = files.where(F.col("snapshot_date") == F.lit(DAYS[1])).withColumn(
        "file_id", F.lit(5000).cast("long")).withColumn("received_at", F.lit(dt.datetime(2023, 3, 9)))
    rows = hist.snapshots.where(F.col("snapshot_date") == F.lit(DAYS[1])).withColumn("file_id", F.lit(5000).cast("long"))
    resent = ExportHistory(hist.snapshots.unionByName(rows), files.unionByName(again))
    assert N.notify_run(spark, resent, recipients, DAYS[2], outbox, history).count() == 1
    assert resent.stored_days(DAYS) == {DAYS[2]}
