"""The daily notification run and its two stores: the outbox and the snapshot history.

Order of effects, kept by every entry point here: compute the run's messages,
replace the run date's rows in the outbox, and only then store the day's whole
snapshot as the next baseline.  A failure before the outbox write (an
unreadable input, say) leaves both stores untouched, so a rerun finds the same
changes; a failure between the two writes is repaired by the rerun, which
replaces the same outbox rows.  Inputs are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.plans.changes import ALERT_COLUMNS, alerts_from_changes, changes_for_runs
from slipwatch.plans.digest import compose_messages, render_digest, rep_digests
from slipwatch.plans.snapshots import ExportHistory
from slipwatch.sources.store import PartitionStore


def outbox_store(spark: SparkSession, path: str) -> PartitionStore:
    """Messages partitioned by run_date; a write replaces its run dates as one unit."""
    return PartitionStore(spark, path, "run_date", S.OUTBOX_SCHEMA)


def history_store(spark: SparkSession, path: str) -> PartitionStore:
    """Complete daily snapshots partitioned by snapshot_date; the commit log is the manifest of finished days."""
    return PartitionStore(spark, path, "snapshot_date", S.HISTORY_SCHEMA)


def alerts_for_runs(hist: ExportHistory, run_dates: Iterable[date] | None,
                    lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Numbered alerts of the given runs (all when None), with their run_date."""
    alerts = alerts_from_changes(changes_for_runs(hist, run_dates), lead_days, by=["run_date"])
    return alerts.select("run_date", *ALERT_COLUMNS)


def messages_for_runs(hist: ExportHistory, recipients: DataFrame, run_dates: Iterable[date] | None,
                      page_size: int = S.DEFAULT_PAGE_SIZE, per_rep: bool = False,
                      title: str = S.MESSAGE_TITLE) -> DataFrame:
    """Ready-to-send messages: one per digest page, for one audience ``all`` or one per salesperson."""
    alerts = alerts_for_runs(hist, run_dates)
    digests = rep_digests(alerts, page_size=page_size) if per_rep else render_digest(alerts, page_size=page_size)
    return compose_messages(digests, recipients, title)


def write_outbox(store: PartitionStore, messages: DataFrame, run_dates: Iterable[date]) -> str:
    """Replace the outbox rows of ``run_dates`` with ``messages`` (no messages empties a run date)."""
    return store.write(messages, run_dates)


def advance_baseline(store: PartitionStore, hist: ExportHistory, days: Iterable[date]) -> list[date]:
    """Store the whole snapshot of each complete day in ``days`` as baseline; incomplete days are skipped.

    The days are written in one job, then recorded as finished in one commit,
    so a half-written day is never used.  Returns the days recorded.
    """
    complete = {r["snapshot_date"] for r in hist.day_rows if r["complete"]}
    recorded = sorted(set(days) & complete)
    if not recorded:
        return []
    rows = hist.rows(recorded, [*S.VALUE_COLUMNS, "source_file"])
    store.write(rows.select(*[f.name for f in S.HISTORY_SCHEMA.fields]), recorded, hist.fingerprints())
    return recorded


def notify_run(spark: SparkSession, hist: ExportHistory, recipients: DataFrame, run_date: date,
               outbox: PartitionStore, history: PartitionStore, page_size: int = S.DEFAULT_PAGE_SIZE,
               title: str = S.MESSAGE_TITLE) -> DataFrame:
    """The daily entry point for one explicit run date; returns the run date's outbox rows.

    No alerts, an incomplete day or a day without baseline write no message
    (and still replace the run date's earlier messages).  The baseline is read
    from ``history`` if an earlier run kept it there and no delivery has changed
    that day since; otherwise it is read from the exports.
    """
    hist.stored = history
    messages = messages_for_runs(hist, recipients, [run_date], page_size, per_rep=False, title=title)
    write_outbox(outbox, messages, [run_date])
    advance_baseline(history, hist, [run_date])
    return outbox.read([run_date])


def rep_messages(spark: SparkSession, hist: ExportHistory, recipients: DataFrame, run_date: date,
                 outbox: PartitionStore, page_size: int = S.DEFAULT_PAGE_SIZE,
                 title: str = S.MESSAGE_TITLE) -> DataFrame:
    """Per-salesperson run: each reachable salesperson gets only their own alerted lines."""
    messages = messages_for_runs(hist, recipients, [run_date], page_size, per_rep=True, title=title)
    write_outbox(outbox, messages, [run_date])
    return outbox.read([run_date])


def ingest_snapshot_history(hist: ExportHistory, history: PartitionStore) -> DataFrame:
    """Batch load of every complete day into the history; incomplete days are held back.

    Loading again replaces the same days with the same rows.
    """
    complete = [r["snapshot_date"] for r in hist.day_rows if r["complete"]]
    advance_baseline(history, hist, complete)
    return history.read()


def history_rows(history: PartitionStore) -> DataFrame:
    return history.read().select(*[f.name for f in S.HISTORY_SCHEMA.fields])


def outbox_rows(outbox: PartitionStore) -> DataFrame:
    return outbox.read().select(*[f.name for f in S.OUTBOX_SCHEMA.fields])
