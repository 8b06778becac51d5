"""Runnable jobs: each takes a session and the folder holding the landed tables.

Every job reads the tables from ``tables_dir`` (``order_snapshots``,
``export_files``, ``workbooks`` and ``recipients``, one Parquet dataset each)
and returns a DataFrame.  Jobs with a day parameter use the latest export day
that has a baseline (for comparisons) or the latest export day (for one day's
snapshot); the plan functions in ``slipwatch.plans`` take any day.  Jobs that
keep state write it to a fresh folder under the session's shared checkpoint
folder and return the state read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.operators.profile import profile_columns as profile
from slipwatch.plans import changes as C
from slipwatch.plans import digest as D
from slipwatch.plans import history as H
from slipwatch.plans import line_ids as L
from slipwatch.plans import notify as N
from slipwatch.plans import snapshots as P
from slipwatch.plans.as_sent import SENT_SCHEMA, replay_runs
from slipwatch.plans.forecast import alert_forecast as alerts_ahead
from slipwatch.plans.forecast import forecast_day
from slipwatch.plans.workbook_alerts import workbook_pair_alerts as pair_alerts
from slipwatch.session import new_work_dir
from slipwatch.sources import workbooks as W
from slipwatch.sources.store import PartitionStore
from slipwatch.sources.tables import Tables
from slipwatch.streaming import cycle, ingest


def _hist(spark: SparkSession, tables_dir: str) -> P.ExportHistory:
    t = Tables(tables_dir)
    return P.ExportHistory(t.order_snapshots(spark), t.export_files(spark))


def _recent(spark: SparkSession, tables_dir: str, need_run: bool = True) -> P.ExportHistory:
    """The latest export days only: enough for the latest run (or, without ``need_run``, the latest day)."""
    t = Tables(tables_dir)
    return P.ExportHistory.recent(t.order_snapshots(spark), t.export_files(spark),
                                  first_window=8 if need_run else 1, need_run=need_run)


def _run_date(hist: P.ExportHistory):
    d = hist.latest_run_date()
    if d is None:
        d = hist.latest_day()
    return d


# Snapshots and the manifest


def snapshot_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir, need_run=False)
    return P.snapshot_of_day(hist, hist.latest_day())


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.snapshot_completeness(_hist(spark, tables_dir))


def baseline_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hist(spark, tables_dir).days.select("snapshot_date", "complete", "baseline_date")


def duplicate_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_line_keys(_hist(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_deliveries(Tables(tables_dir).export_files(spark))


def approx_open_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_open_lines(_hist(spark, tables_dir))


# One run day compared with its baseline


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir)
    return C.snapshot_changes(hist, _run_date(hist))


def delivery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir)
    return C.delivery_alerts(hist, _run_date(hist))


def added_and_removed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir)
    return C.added_and_removed_lines(hist, _run_date(hist))


def pair_schedule_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir)
    return C.pair_schedule_only(hist, _run_date(hist))


def unpaired_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir)
    return C.unpaired_versions(hist, _run_date(hist))


def at_risk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir, need_run=False)
    return C.at_risk_lines(hist, hist.latest_day())


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir)
    return profile(C.snapshot_changes(hist, _run_date(hist)))


# The whole history


def backfill_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.backfill_alerts(_hist(spark, tables_dir))


def change_log_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.change_log_all_days(_hist(spark, tables_dir))


def daily_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.daily_change_summary(_hist(spark, tables_dir))


def alert_counts_by_rep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.alert_counts_by_rep(_hist(spark, tables_dir))


def reschedule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.reschedule_counts(_hist(spark, tables_dir))


def scheduled_date_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.scheduled_date_history(_hist(spark, tables_dir))


def slip_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.slip_quantiles(_hist(spark, tables_dir))


def customer_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.customer_exposure(_hist(spark, tables_dir))


def rep_slip_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.rep_slip_trend(_hist(spark, tables_dir))


def restated_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.restated_alerts(_hist(spark, tables_dir))


def chronic_slip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.chronic_slip_lines(_hist(spark, tables_dir))


def alert_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.alert_aging(_hist(spark, tables_dir))


def _identified(spark: SparkSession, tables_dir: str) -> L.IdentifiedHistory:
    t = Tables(tables_dir)
    return L.identified_history(t.order_snapshots(spark), t.export_files(spark), t.order_line_ids(spark))


def missed_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.missed_alerts(_identified(spark, tables_dir))


def rep_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rep_response_time(_identified(spark, tables_dir))


def alert_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _identified(spark, tables_dir)
    day = forecast_day(hist)
    return alerts_ahead(hist, day if day is not None else hist.latest_day())


# Digests and messages


def _run_alerts(spark: SparkSession, tables_dir: str):
    hist = _recent(spark, tables_dir)
    d = _run_date(hist)
    return hist, d, N.alerts_for_runs(hist, [d])


def render_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, d, alerts = _run_alerts(spark, tables_dir)
    return D.render_digest(alerts)


def rep_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, d, alerts = _run_alerts(spark, tables_dir)
    return D.rep_digests(alerts)


def compose_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, d, alerts = _run_alerts(spark, tables_dir)
    return D.compose_messages(D.render_digest(alerts), Tables(tables_dir).recipients(spark))


def unreachable_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, d, alerts = _run_alerts(spark, tables_dir)
    return D.unreachable_audiences(D.rep_digests(alerts), Tables(tables_dir).recipients(spark))


# Stores: outbox and history


def notify_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir)
    work = new_work_dir(spark, "notify_run")
    return N.notify_run(spark, hist, Tables(tables_dir).recipients(spark), _run_date(hist),
                        N.outbox_store(spark, f"{work}/outbox"), N.history_store(spark, f"{work}/history"))


def rep_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _recent(spark, tables_dir)
    work = new_work_dir(spark, "rep_messages")
    return N.rep_messages(spark, hist, Tables(tables_dir).recipients(spark), _run_date(hist),
                          N.outbox_store(spark, f"{work}/outbox"))


def write_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of every run date written to a fresh outbox, the latest run date written twice."""
    hist = _hist(spark, tables_dir)
    store = N.outbox_store(spark, f"{new_work_dir(spark, 'write_outbox')}/outbox")
    runs = [r for r, _ in hist.run_days()]
    recipients = Tables(tables_dir).recipients(spark)
    N.write_outbox(store, N.messages_for_runs(hist, recipients, None), runs)
    if runs:
        N.write_outbox(store, N.messages_for_runs(hist, recipients, runs[-1:]), runs[-1:])
    return N.outbox_rows(store)


def advance_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's messages to the outbox, then every complete day into the baseline history."""
    hist = _hist(spark, tables_dir)
    work = new_work_dir(spark, "advance_baseline")
    outbox = N.outbox_store(spark, f"{work}/outbox")
    history = N.history_store(spark, f"{work}/history")
    runs = [r for r, _ in hist.run_days()]
    N.write_outbox(outbox, N.messages_for_runs(hist, Tables(tables_dir).recipients(spark), None), runs)
    N.advance_baseline(history, hist, [r["snapshot_date"] for r in hist.day_rows])
    return history.read().select("snapshot_date", "row_pos", *S.VALUE_COLUMNS)


def alerts_as_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts that each day's run really sent, whatever was delivered later."""
    t, work = Tables(tables_dir), new_work_dir(spark, "alerts_as_sent")
    sent = PartitionStore(spark, f"{work}/sent", "run_date", SENT_SCHEMA)
    return replay_runs(t.order_snapshots(spark), t.export_files(spark), sent, N.history_store(spark, f"{work}/history"))


def ingest_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = _hist(spark, tables_dir)
    history = N.history_store(spark, f"{new_work_dir(spark, 'ingest_snapshot_history')}/history")
    return N.ingest_snapshot_history(hist, history)


# Streaming


def _streams(spark: SparkSession, tables_dir: str):
    t = Tables(tables_dir)
    files = ingest.table_stream(spark, t.path("export_files"), S.EXPORT_FILES_SCHEMA)
    rows = ingest.table_stream(spark, t.path("order_snapshots"), S.ORDER_SNAPSHOTS_SCHEMA)
    return files, rows


def daily_alert_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "daily_alert_cycle")
    files, rows = _streams(spark, tables_dir)
    outbox = cycle.run_daily_cycle(spark, files, rows, Tables(tables_dir).recipients(spark), work,
                                   f"{work}/checkpoint")
    return N.outbox_rows(outbox)


def stream_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_snapshot_ingest")
    files, rows = _streams(spark, tables_dir)
    history = ingest.stream_snapshot_ingest(spark, files, rows, work, f"{work}/checkpoint")
    return N.history_rows(history)


def stream_workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_workbook_ingest")
    stream = ingest.table_stream(spark, Tables(tables_dir).path("workbooks"), S.WORKBOOKS_SCHEMA)
    store = ingest.stream_workbook_ingest(spark, stream, work, f"{work}/checkpoint")
    return ingest.workbook_rows(store)


# Workbooks


def read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.read_workbooks(Tables(tables_dir).workbooks(spark))


def workbook_load_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.workbook_load_errors(Tables(tables_dir).workbooks(spark))


def workbook_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.workbook_headers(Tables(tables_dir).workbooks(spark))


def workbook_pair_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-file check between the last two readable workbooks of the listing, in path order."""
    files = Tables(tables_dir).workbooks(spark)
    readable = W.workbook_headers(files).select("path").orderBy(F.col("path").desc()).limit(2).collect()
    paths = sorted(r["path"] for r in readable)
    if len(paths) < 2:
        raise ValueError("the two-file check needs two readable workbooks")
    return pair_alerts(files, paths[0], paths[1])
