"""The approximate monitoring queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from compare import duck

from slipwatch import jobs
from slipwatch.plans.reference_sql import SNAPSHOT_CTES

EXACT_LINES_SQL = SNAPSHOT_CTES + """
SELECT d.snapshot_date, count(DISTINCT {'o': s.order_no, 'i': s.item_no}) AS lines, count(s.row_pos) AS n
FROM day_tbl d LEFT JOIN snap s USING (snapshot_date) GROUP BY d.snapshot_date
"""

EXACT_SLIPS_SQL = SNAPSHOT_CTES + """
SELECT run_date, list(date_diff('microsecond', scheduled_date_old, scheduled_date_new) / 86400000000.0
                      ORDER BY date_diff('microsecond', scheduled_date_old, scheduled_date_new)) AS slips
FROM changes
WHERE scheduled_date_old IS NOT NULL AND scheduled_date_new IS NOT NULL AND scheduled_date_old <> scheduled_date_new
GROUP BY run_date
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_open_lines_within_three_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {d: (lines, n) for d, lines, n in duck(tables).execute(EXACT_LINES_SQL).fetchall()}
    got = {r.snapshot_date: r for r in jobs.approx_open_lines(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, (lines, n) in exact.items():
        assert got[day].rows == n
        assert abs(got[day].approx_lines - lines) <= 0.03 * lines


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_slip_quantiles_are_slips_near_their_rank(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = dict(duck(tables).execute(EXACT_SLIPS_SQL).fetchall())
    got = {r.run_date: r for r in jobs.slip_quantiles(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, slips in exact.items():
        row, n = got[day], len(slips)
        assert row.n_pairs == n
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, s in enumerate(slips) if abs(s - value) < 1e-9]
            assert ranks, (day, q, value)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (day, q, value)


EXACT_TREND_SQL = SNAPSHOT_CTES + """
SELECT CAST(date_trunc('week', run_date) AS DATE) AS week, sales_rep, count(DISTINCT run_date) AS run_days,
       count(*) AS alerted_lines,
       count(*) FILTER (WHERE scheduled_date_new > scheduled_date_old) AS moved_later,
       list(date_diff('microsecond', scheduled_date_old, scheduled_date_new) / 86400000000.0
            ORDER BY date_diff('microsecond', scheduled_date_old, scheduled_date_new))
         FILTER (WHERE scheduled_date_old IS NOT NULL AND scheduled_date_new IS NOT NULL) AS slips
FROM alerted GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rep_slip_trend_counts_exact_and_median_near_its_rank(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {(w, rep): rest for w, rep, *rest in duck(tables).execute(EXACT_TREND_SQL).fetchall()}
    got = {(r.week, r.sales_rep): r for r in jobs.rep_slip_trend(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, (run_days, lines, later, slips) in exact.items():
        row = got[key]
        assert (row.run_days, row.alerted_lines, row.moved_later) == (run_days, lines, later)
        slips = slips or []
        if not slips:
            assert row.median_slip_days is None
            continue
        ranks = [i + 1 for i, s in enumerate(slips) if abs(s - row.median_slip_days) < 1e-9]
        assert ranks and min(abs(r - 0.5 * len(slips)) for r in ranks) <= 0.01 * len(slips) + 1
