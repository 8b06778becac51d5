"""Comparing many runs at once: rows are shuffled once, and a task's share does not grow with the history."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from builders import snapshot_tables

from slipwatch import schema as S
from slipwatch.operators.pairing import remaining_rows
from slipwatch.plans import as_sent
from slipwatch.plans import changes as C
from slipwatch.plans.forecast import alert_forecast
from slipwatch.plans.line_ids import alerted_lines, identified_history, missed_alerts, rep_response_time
from slipwatch.plans.notify import history_store
from slipwatch.plans.snapshots import ExportHistory
from slipwatch.sources.store import PartitionStore

DAYS = [dt.date(2023, 3, d) for d in range(1, 11)]


def line(item, scheduled):
    return {"order_no": "SO-4", "item_no": item, "promised_date": dt.datetime(2023, 3, 25), "scheduled_date": dt.datetime(2023, 3, scheduled),
            "order_date": dt.datetime(2023, 2, 1), "sales_rep": "R3", "offline_date": dt.datetime(2023, 3, 20)}


@pytest.fixture()
def tables(spark):
    # Item 0 moves every day, the others never.
    return snapshot_tables(spark, [(d, [line(item, 10 + (i if item == 0 else 0)) for item in range(4)]) for i, d in enumerate(DAYS)])


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_many_runs_are_shuffled_once(spark, tables, monkeypatch):
    monkeypatch.setattr(C, "PARTITION_ROWS", 1)
    stacked = C.compare_runs(ExportHistory(*tables)).stacked
    assert stacked.rdd.getNumPartitions() == max(40, spark.sparkContext.defaultParallelism)
    plan = plan_of(remaining_rows(stacked, ["run_date"]))
    assert "REPARTITION_BY_NUM" in plan and "hashpartitioning(run_date" not in plan


def test_replayed_runs_are_shuffled_once(spark, tables, scratch, monkeypatch):
    seen, diff = [], as_sent.snapshot_diff
    monkeypatch.setattr(as_sent, "snapshot_diff", lambda stacked, by: seen.append(stacked) or diff(stacked, by))
    sent = PartitionStore(spark, f"{scratch}/sent", "run_date", as_sent.SENT_SCHEMA)
    alerts = as_sent.replay_runs(*tables, sent, history_store(spark, f"{scratch}/history"))
    assert [(r.run_date, r.item_no) for r in alerts.orderBy("run_date").collect()] == [(d, 0) for d in DAYS[1:]]
    plan = plan_of(remaining_rows(seen[0], ["run_date"]))
    assert "REPARTITION_BY_NUM" in plan and "hashpartitioning(run_date" not in plan


@pytest.fixture()
def identified(spark, tables):
    ids = [(1000 + i, item + 2, item) for i in range(len(DAYS)) for item in range(4)]
    return identified_history(*tables, spark.createDataFrame(ids, S.ORDER_LINE_IDS_SCHEMA))


def test_forecast_finds_the_alerts_once(identified):
    forecast = alert_forecast(identified, DAYS[2], horizon=2)
    assert {r.line_id: r.alerted for r in forecast.collect()} == {0: True, 1: False, 2: False, 3: False}
    assert re.search(r"InMemoryTableScan \[(run_date#\d+, line_id|line_id#\d+L?, run_date)", plan_of(forecast))


def test_ids_are_looked_up_for_alerts_only(identified):
    alerts = alerted_lines(identified, S.DEFAULT_LEAD_DAYS)
    assert {r.line_id for r in alerts.collect()} == {0}
    assert "line_id" not in C.compare_runs(identified).stacked.columns
    # The ids are joined above the comparison, so they come first in the plan.
    plan = plan_of(alerts)
    assert 0 < plan.index("line_id") < plan.index("REPARTITION_BY_NUM")


def test_response_time_finds_first_alerts_once(identified):
    times = rep_response_time(identified)
    assert [tuple(r)[:5] for r in times.collect()] == [("R3", 1, 0, 0, 1)]
    assert re.search(r"InMemoryTableScan \[line_id#\d+L?, alerted", plan_of(times))


def test_lines_of_many_runs_are_shuffled_once(identified):
    missed = missed_alerts(identified)
    assert missed.count() == 0
    assert re.search(r"hashpartitioning\(line_id#\d+L?, \d+\), REPARTITION_BY_NUM", plan_of(missed))


def test_only_several_runs_are_gathered_first(tables):
    hist = ExportHistory(*tables)
    groups = [plan_of(remaining_rows(C.compare_runs(hist, days).stacked, ["run_date"])) for days in (DAYS[4:8], DAYS[4:5])]
    assert ["REPARTITION_BY_NUM" in plan for plan in groups] == [True, False]
    # A day's changes are the same, whichever runs it is compared with.
    both = [C.changes_for_runs(hist, days).where("run_date = '2023-03-05'").collect() for days in (DAYS[4:8], DAYS[4:5])]
    assert both[0] == both[1] and len(both[0]) == 1


def test_lines_of_many_runs_are_paired_where_they_lie(spark, tables):
    plan = plan_of(C.changes_for_runs(ExportHistory(*tables)))
    # Above the shuffle that gathers the rows there is no other one.
    until_gathered = plan[:plan.index("REPARTITION_BY_NUM")]
    assert len(re.findall(r"Exchange hashpartitioning\(", until_gathered)) == 1


def test_rows_without_a_line_key_are_one_group_in_any_number_of_runs(spark, monkeypatch):
    monkeypatch.setattr(C, "PARTITION_ROWS", 1)
    days = [(d, [line(None, 10 + i), line(1, 10), {**line(2, 11 + i), "order_no": None}, line(None, 12 + i)]) for i, d in enumerate(DAYS[:5])]
    hist = ExportHistory(*snapshot_tables(spark, days))
    together = C.compare_runs(hist).groups().orderBy("run_date").collect()
    alone = [g for d in DAYS[1:5] for g in C.compare_runs(hist, [d]).groups().collect()]
    assert together == alone and len(together) == 4
    assert {(g.pk, g.versions) for g in together} == {(None, 6)}
