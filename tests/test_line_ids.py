"""Lines followed by their ERP id, against loops over the snapshots in plain Python."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from builders import snapshot_tables

from slipwatch import schema as S
from slipwatch.plans.history import backfill_alerts
from slipwatch.plans.line_ids import identified_history, missed_alerts, rep_response_time

DAYS = [dt.date(2023, 3, d) for d in range(1, 7)]


def line(line_id, scheduled, order_no="SO-1", **other):
    values = {"order_no": order_no, "item_no": line_id, "promised_date": dt.datetime(2023, 3, 25),
              "scheduled_date": scheduled and dt.datetime(2023, 3, scheduled), "order_date": dt.datetime(2023, 2, 1), "sales_rep": "R3",
              "offline_date": dt.datetime(2023, 3, 20)}
    return line_id, values | other


def history(spark, days):
    """One file a day; a line without an id has the id None."""
    snapshots, files = snapshot_tables(spark, [(d, [values for _, values in lines]) for d, lines in days])
    ids = [(1000 + i, j + 2, line_id) for i, (_, lines) in enumerate(days) for j, (line_id, _) in enumerate(lines) if line_id]
    return identified_history(snapshots, files, spark.createDataFrame(ids, S.ORDER_LINE_IDS_SCHEMA))


def test_every_reason_for_a_missed_alert(spark):
    late = dt.datetime(2023, 3, 24)
    before = [line(i, 10) for i in range(1, 12)] + [line(20, 10), line(20, 11), (None, line(30, 10)[1])]
    after = [
        line(1, 11), line(2, 11, "so-1 "), line(3, 11, item_no=33), line(4, 11, promised_date=late), line(5, 11, order_date=None),
        line(6, 11, sales_rep="R4"), line(7, 10, sales_rep="R4"), line(8, 11, sales_rep="R4", offline_date=None),
        line(9, None, "SO-9", sales_rep=None), line(10, 11, "SO-9", offline_date=dt.datetime(2023, 3, 15)), line(20, 10), line(20, 12),
        line(20, 12), (None, line(30, 11, sales_rep="R4")[1])]
    rows = {r.line_id: r for r in missed_alerts(history(spark, [(DAYS[0], before), (DAYS[1], after)])).collect()}
    assert {i: r.changed for i, r in rows.items()} == {
        2: ["order_no"], 3: ["item_no"], 4: ["promised_date"], 5: ["order_date"], 6: ["sales_rep"], 9: ["order_no", "sales_rep"], 20: []}
    assert {i for i, r in rows.items() if r.repeated} == {20}
    assert (rows[20].scheduled_date_old.day, rows[20].scheduled_date_new.day, rows[4].promised_date) == (11, 12, late)
    assert rows[9].scheduled_date_new is None


def test_settled_left_and_open_lines(spark):
    plans = {  # the scheduled day of each line on each export day, or None without the line
        1: [10, 11, 12, 12, 12, 12], 2: [10, 11, 12, None, None, None], 3: [10, 11, 12, 13, 14, 15], 4: [10, 11, 11, None, 12, 13],
        5: [10, 10, 10, 11, None, None], 6: [10, 10, 10, 10, 10, 11], 7: [10] * 6}
    days = [(d, [line(i, plan[at], sales_rep=None if i > 4 else "R3") for i, plan in plans.items() if plan[at]]) for at, d in enumerate(DAYS)]
    rows = {r.sales_rep: tuple(r)[1:] for r in rep_response_time(history(spark, days)).collect()}
    assert rows == {"R3": (4, 2, 1, 1, 1.0, 1.0), None: (2, 0, 1, 1, 1.0, 1.0)}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_both_equal_loops_over_the_given_snapshots(spark, data_root, tables):
    read = {name: spark.read.parquet(f"{data_root}/{tables}/{name}.parquet") for name in ("order_snapshots", "export_files", "order_line_ids")}
    hist = identified_history(read["order_snapshots"], read["export_files"], read["order_line_ids"])
    days: dict = {}
    place: dict = {}
    for r in sorted(hist.rows(columns=[*S.VALUE_COLUMNS, "line_id"]).where("complete").collect(), key=lambda r: (r.snapshot_date, r.row_pos)):
        if r.line_id is not None:
            days.setdefault(r.snapshot_date, {}).setdefault(r.line_id, []).append(r)
    for day, lines in days.items():
        for line_id, versions in lines.items():
            for r in versions:
                place.setdefault((day, *[r[c] for c in S.REPORT_COLUMNS if c in r], r.scheduled_date, r.offline_date), set()).add(line_id)
    baselines = dict(hist.run_days())
    alerted: dict = {}
    for a in sorted(backfill_alerts(hist).collect(), key=lambda a: (a.run_date, a.row_no)):
        key = (a.sales_rep, a.order_date, a.order_no, a.item_no, a.promised_date, a.scheduled_date_new, a.offline_date_new)
        # Values of a new row occur once on both days together.
        for line_id in place.get((a.run_date, *key)) or place.get((baselines[a.run_date], *key)) or ():
            alerted.setdefault(line_id, []).append(a)

    expected = set()
    for day, baseline in baselines.items():
        for line_id, versions in days[day].items():
            new, old = versions[-1], days[baseline].get(line_id, [None])[-1]
            if old is None or old.scheduled_date == new.scheduled_date or None in (new.offline_date, new.promised_date):
                continue
            if new.offline_date + dt.timedelta(days=10) > new.promised_date and day not in {a.run_date for a in alerted.get(line_id, [])}:
                changed = tuple(c for c in ("order_no", "item_no", "promised_date", "order_date", "sales_rep") if old[c] != new[c])
                expected.add((day, line_id, changed, len(versions) + len(days[baseline][line_id]) > 2))
    assert {(r.run_date, r.line_id, tuple(r.changed), r.repeated) for r in missed_alerts(hist).collect()} == expected

    reps: dict = {}
    for line_id, alerts in alerted.items():
        first, values, left = alerts[0].run_date, [], None
        for day in (d for d in sorted(days) if d >= first):
            if line_id not in days[day]:
                left = day
                break
            values.append((day, days[day][line_id][-1].scheduled_date))
        stretch = [day for i, (day, _) in enumerate(values) if len({v for _, v in values[i:]}) == 1]
        end, state = (stretch[0], 0) if len(stretch) > 1 else (left, 1) if left else (None, 2)
        reps.setdefault(alerts[0].sales_rep, []).append((state, end and (end - first).days))
    got = {r.sales_rep: tuple(r)[1:] for r in rep_response_time(hist).collect()}
    assert got.keys() == reps.keys()
    for rep, ends in reps.items():
        spans = [span for _, span in ends if span is not None]
        numbers = (statistics.mean(spans), statistics.median(spans)) if spans else (None, None)
        assert got[rep] == pytest.approx((len(ends), *(sum(s == k for s, _ in ends) for k in range(3)), *numbers)), rep
