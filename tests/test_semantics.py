"""The alert rules on small hand-built snapshots: the decision table and the null and duplicate edge cases."""

from __future__ import annotations

import datetime as dt

from builders import snapshot_tables, ts

from slipwatch.plans import changes as C
from slipwatch.plans.snapshots import ExportHistory

D0, D1 = dt.date(2021, 4, 1), dt.date(2021, 4, 2)


def _line(order_no, item_no, promised, scheduled, offline, rep="R01", ordered="2021-04-01"):
    return {
        "order_no": order_no,
        "item_no": item_no,
        "promised_date": ts(promised),
        "scheduled_date": ts(scheduled),
        "order_date": ts(ordered),
        "sales_rep": rep,
        "offline_date": ts(offline),
    }


# Decision table: every combination of schedule changed, offline date changed and late.
DECISION = [
    (1, "2021-04-28", "2021-05-03", "2021-04-15", "2021-04-25"),
    (2, "2021-04-28", "2021-04-29", "2021-04-15", "2021-04-18"),
    (3, "2021-04-28", "2021-05-03", "2021-04-25", "2021-04-25"),
    (4, "2021-04-28", "2021-04-29", "2021-04-15", "2021-04-15"),
    (5, "2021-04-28", "2021-04-28", "2021-04-15", "2021-04-25"),
    (6, "2021-04-28", "2021-04-28", "2021-04-15", "2021-04-18"),
    (7, "2021-04-28", "2021-04-28", "2021-04-25", "2021-04-25"),
    (8, "2021-04-28", "2021-04-28", "2021-04-15", "2021-04-15"),
]


def _alerts(spark, old, new):
    snaps, files = snapshot_tables(spark, [(D0, old), (D1, new)])
    hist = ExportHistory(snaps, files)
    return C.delivery_alerts(hist, D1).orderBy("row_no").collect()


def test_decision_table_reports_items_1_and_3(spark):
    old = [_line("SO-1", i, "2021-04-30", s_old, o_old) for i, s_old, _, o_old, _ in DECISION]
    new = [_line("SO-1", i, "2021-04-30", s_new, o_new) for i, _, s_new, _, o_new in DECISION]
    rows = _alerts(spark, old, new)
    assert [(r.row_no, r.item_no) for r in rows] == [(1, 1), (2, 3)]
    assert rows[0].scheduled_date_old == ts("2021-04-28") and rows[0].scheduled_date_new == ts("2021-05-03")


def test_quiet_day_gives_no_alert(spark):
    old = [_line("SO-1", i, "2021-04-30", s_old, o_old) for i, s_old, _, o_old, _ in DECISION]
    new = [_line("SO-1", i, "2021-04-30", "2021-04-28" if i in (1, 3) else s_new, o_new)
           for i, _, s_new, _, o_new in DECISION]
    assert _alerts(spark, old, new) == []


# Edge cases as (order, old rows, new rows); a row is (promised, scheduled, rep, offline).
EDGE = [
    ("exactly-on-time", [("2021-04-30", "2021-04-28", "R01", "2021-04-20")], [("2021-04-30", "2021-05-03", "R01", "2021-04-20")]),
    ("late-by-a-second", [("2021-04-30", "2021-04-28", "R01", "2021-04-20")],
     [("2021-04-30", "2021-05-03", "R01", "2021-04-20 00:00:01")]),
    ("moved-earlier", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")], [("2021-04-30", "2021-04-26", "R01", "2021-04-25")]),
    ("schedule-appears", [("2021-04-30", None, "R01", "2021-04-25")], [("2021-04-30", "2021-05-03", "R01", "2021-04-25")]),
    ("schedule-cleared", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")], [("2021-04-30", None, "R01", "2021-04-25")]),
    ("no-schedule-offline-moved", [("2021-04-30", None, "R01", "2021-04-24")], [("2021-04-30", None, "R01", "2021-04-25")]),
    ("no-schedule-unchanged", [("2021-04-30", None, "R01", "2021-04-25")], [("2021-04-30", None, "R01", "2021-04-25")]),
    ("offline-cleared", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")], [("2021-04-30", "2021-05-03", "R01", None)]),
    ("no-promise", [(None, "2021-04-28", "R01", "2021-04-25")], [(None, "2021-05-03", "R01", "2021-04-25")]),
    ("no-rep", [("2021-04-30", "2021-04-28", None, "2021-04-25")], [("2021-04-30", "2021-05-03", None, "2021-04-25")]),
    ("promise-moved", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")], [("2021-05-01", "2021-05-03", "R01", "2021-04-25")]),
    ("rep-changed", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")], [("2021-04-30", "2021-05-03", "R02", "2021-04-25")]),
    ("removed", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")], []),
    ("added", [], [("2021-04-30", "2021-05-03", "R01", "2021-04-25")]),
    ("two-versions-baseline-only", [("2021-04-30", "2021-04-28", "R01", "2021-04-25"), ("2021-04-30", "2021-05-03", "R01", "2021-04-25")], []),
    ("repeated-current-row", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")],
     [("2021-04-30", "2021-05-03", "R01", "2021-04-25"), ("2021-04-30", "2021-05-03", "R01", "2021-04-25")]),
    ("two-current-versions", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")],
     [("2021-04-30", "2021-05-09", "R01", "2021-04-25"), ("2021-04-30", "2021-05-03", "R01", "2021-04-25")]),
    ("markup<b>&", [("2021-04-30", "2021-04-28", "R01", "2021-04-25")], [("2021-04-30", "2021-05-03", "R01", "2021-04-25")]),
    (None, [("2021-04-30", "2021-04-28", "R01", "2021-04-25")], [("2021-04-30", "2021-05-03", "R01", "2021-04-25")]),
]


def _edge_rows(side: int):
    out = []
    for order, old, new in EDGE:
        for promised, scheduled, rep, offline in (old if side == 0 else new):
            out.append(_line(order, 1, promised, scheduled, offline, rep=rep))
    return out


def test_edge_cases_report_order(spark):
    rows = _alerts(spark, _edge_rows(0), _edge_rows(1))
    assert [r.order_no for r in rows] == [
        "late-by-a-second", "markup<b>&", "moved-earlier", "no-schedule-offline-moved", "schedule-appears",
        "schedule-cleared", "two-current-versions", "two-versions-baseline-only", None, "no-rep",
    ]
    assert [r.row_no for r in rows] == list(range(1, 11))
    two = [r for r in rows if r.order_no == "two-current-versions"][0]
    assert (two.scheduled_date_old, two.scheduled_date_new) == (ts("2021-04-28"), ts("2021-05-03"))


def test_swapping_days_changes_the_report(spark):
    rows = _alerts(spark, _edge_rows(1), _edge_rows(0))
    assert "late-by-a-second" not in [r.order_no for r in rows]


def test_identical_snapshots_give_nothing(spark):
    day = _edge_rows(1)
    assert _alerts(spark, day, day) == []


def test_longer_lead_time_never_removes_a_row(spark):
    snaps, files = snapshot_tables(spark, [(D0, _edge_rows(0)), (D1, _edge_rows(1))])
    hist = ExportHistory(snaps, files)
    short = {r.order_no for r in C.delivery_alerts(hist, D1, lead_days=10).collect()}
    long = {r.order_no for r in C.delivery_alerts(hist, D1, lead_days=30).collect()}
    assert short <= long


def test_unpaired_and_added_removed(spark):
    snaps, files = snapshot_tables(spark, [(D0, _edge_rows(0)), (D1, _edge_rows(1))])
    hist = ExportHistory(snaps, files)
    unpaired = {r.pk: r.changed for r in C.unpaired_versions(hist, D1).collect()}
    assert unpaired == {"promise-moved_1": ["promised_date"], "rep-changed_1": ["sales_rep"]}
    changes = {(r.pk, r.change) for r in C.added_and_removed_lines(hist, D1).collect()}
    assert ("removed_1", "removed") in changes and ("added_1", "added") in changes
    # The repeated current row vanishes, leaving its baseline row alone.
    assert ("repeated-current-row_1", "removed") in changes
