"""The forecast ranks lines as well as their gap to the promise does, and knows nothing of later days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slipwatch.plans.forecast import alert_forecast, forecast_day
from slipwatch.plans.history import backfill_alerts
from slipwatch.plans.line_ids import identified_history


def ranking(pairs):
    """The chance that an alerted line outscores one that is not (ties count half)."""
    below, ties, wins = 0, {}, 0.0
    for score, alerted in pairs:
        ties.setdefault(score, [0, 0])[alerted] += 1
    for score in sorted(ties):
        other, hit = ties[score]
        wins += hit * (below + other / 2)
        below += other
    return wins / (below * sum(hit for _, hit in ties.values()))


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("order_snapshots", "export_files", "order_line_ids")]


def test_forecast(spark, tables):
    hist = identified_history(*tables)
    day = forecast_day(hist)
    rows = {r.line_id: r for r in alert_forecast(hist, day).collect()}
    last = {}
    for r in sorted(hist.rows([day], ["promised_date", "offline_date", "line_id"]).collect(), key=lambda r: r.row_pos):
        last[r.line_id] = r
    last.pop(None, None)
    assert rows.keys() == last.keys() and all(0 <= r.score <= 1 for r in rows.values())
    gaps = {i: (r.offline_date - r.promised_date).total_seconds() if r.offline_date and r.promised_date else float("-inf") for i, r in last.items()}
    assert ranking((r.score, r.alerted) for r in rows.values()) >= ranking((gaps[i], r.alerted) for i, r in rows.items()) - 0.01
    week = [a for a in backfill_alerts(hist).collect() if day < a.run_date <= day + dt.timedelta(days=7)]
    assert 0 < sum(r.alerted for r in rows.values()) <= len(week)

    snapshots, files, ids = tables
    until = F.col("snapshot_date") <= F.lit(day)
    early = alert_forecast(identified_history(snapshots.where(until), files.where(until), ids), day)
    assert {r.line_id: pytest.approx(r.score) for r in early.collect()} == {i: r.score for i, r in rows.items()}
