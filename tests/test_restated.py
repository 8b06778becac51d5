"""Alerts added or removed by redeliveries equal the difference of two SQL readings of the history."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import _norm, duck

from slipwatch import jobs
from slipwatch.plans.reference_sql import SNAPSHOT_CTES

LAST_ORDER = "ORDER BY received_at DESC, file_id DESC"
KEYS = ("run_date, pk, order_no, item_no, sales_rep, promised_date, scheduled_date_old, scheduled_date_new, "
        "offline_date_new")
ALERTED_SQL = SNAPSHOT_CTES + f"SELECT {KEYS} FROM alerted"
FIRST_ALERTED_SQL = SNAPSHOT_CTES.replace(LAST_ORDER, "ORDER BY received_at ASC, file_id ASC") + \
    f"SELECT {KEYS} FROM alerted"


def _rows(con, sql):
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


# Redeliveries change alerts only at the largest table set; the others check the empty case.
@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_restated_alerts_equal_the_sql_difference(spark, data_root, folder):
    assert LAST_ORDER in SNAPSHOT_CTES
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    now, then = _rows(con, ALERTED_SQL), _rows(con, FIRST_ALERTED_SQL)
    want = Counter()
    for row, n in now.items():
        if row not in then:
            want[("added", *row)] += n
    for row, n in then.items():
        if row not in now:
            want[("removed", *row)] += n
    cols = ["change", *[k.strip() for k in KEYS.split(",")]]
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in jobs.restated_alerts(spark, tables).collect())
    assert got == want
    if folder == "sf0.1":
        assert {"added", "removed"} <= {k[0] for k in got}
