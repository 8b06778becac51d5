"""Generated snapshot pairs: the distributed diff and report equal a brute-force reading of the rules.

The brute force walks the stacked rows in plain Python, following the rules
one by one: drop rows whose seven values repeat, group by line key, take the
first and last remaining row per key, pair them on the key and stable columns,
keep rescheduled lines expected to finish after the promised date, and sort by
salesperson, then order number, then stack position.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from builders import snapshot_tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from slipwatch import schema as S
from slipwatch.operators.dedup import POS, stack_snapshots
from slipwatch.operators.pairing import after_images, before_images, pair_versions, remaining_rows, snapshot_diff
from slipwatch.plans import changes as C
from slipwatch.plans.snapshots import ExportHistory

D0, D1 = dt.date(2022, 6, 1), dt.date(2022, 6, 2)
BASE = dt.datetime(2022, 6, 10)

# Few distinct values per column, so repeats, shared keys, ties and nulls are common.
orders = st.sampled_from(["A", "B", "b", " A", "C<&>", None])
items = st.sampled_from([1, 2, 10, None])
stamps = st.sampled_from([None, BASE, BASE + dt.timedelta(days=3), BASE - dt.timedelta(days=8),
                          BASE + dt.timedelta(hours=5), BASE - dt.timedelta(days=10)])
reps = st.sampled_from(["R1", "R2", "r1", None])
line = st.fixed_dictionaries({
    S.ORDER_NO: orders, S.ITEM_NO: items, S.PROMISED: stamps, S.SCHEDULED: stamps,
    S.ORDER_DATE: st.sampled_from([BASE - dt.timedelta(days=20), None]), S.SALES_REP: reps, S.OFFLINE: stamps,
})
snapshot = st.lists(line, max_size=14)

VALUES = S.VALUE_COLUMNS
STABLE = [S.ORDER_NO, S.ITEM_NO, *S.STABLE_COLUMNS]


def brute_force_changes(old, new):
    stack = [(1 + i, r) for i, r in enumerate(old)] + [(1 + len(old) + i, r) for i, r in enumerate(new)]
    copies = Counter(tuple(r[c] for c in VALUES) for _, r in stack)
    rest = [(p, r) for p, r in stack if copies[tuple(r[c] for c in VALUES)] == 1]
    groups: dict = {}
    for p, r in rest:
        key = None if r[S.ORDER_NO] is None or r[S.ITEM_NO] is None else f"{r[S.ORDER_NO]}_{r[S.ITEM_NO]}"
        groups.setdefault(key, []).append((p, r))
    out = []
    for key, rows in groups.items():
        if len(rows) < 2:
            continue
        (_, o), (p, n) = rows[0], rows[-1]
        if all(o[c] == n[c] for c in STABLE):
            out.append({"pk": key, **{c: n[c] for c in STABLE}, "scheduled_date_old": o[S.SCHEDULED],
                        "scheduled_date_new": n[S.SCHEDULED], "offline_date_old": o[S.OFFLINE],
                        "offline_date_new": n[S.OFFLINE], "new_pos": p})
    return out


def brute_force_alerts(old, new, lead_days=10):
    def late(c):
        off, prom = c["offline_date_new"], c[S.PROMISED]
        return off is not None and prom is not None and off + dt.timedelta(days=lead_days) > prom

    def rescheduled(c):
        a, b = c["scheduled_date_old"], c["scheduled_date_new"]
        return a is None or b is None or a != b

    kept = [c for c in brute_force_changes(old, new) if rescheduled(c) and late(c)]
    kept.sort(key=lambda c: (c[S.SALES_REP] is None, c[S.SALES_REP] or "", c[S.ORDER_NO] is None,
                             c[S.ORDER_NO] or "", c["new_pos"]))
    return [(i + 1, c[S.ORDER_NO], c[S.ITEM_NO], c["scheduled_date_old"], c["scheduled_date_new"])
            for i, c in enumerate(kept)]


def _hist(spark, old, new, partitions):
    snaps, files = snapshot_tables(spark, [(D0, old), (D1, new)])
    return ExportHistory(snaps.repartition(partitions), files)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=snapshot, new=snapshot, partitions=st.integers(1, 5))
def test_report_equals_brute_force(spark, old, new, partitions):
    hist = _hist(spark, old, new, partitions)
    got = [(r.row_no, r.order_no, r.item_no, r.scheduled_date_old, r.scheduled_date_new)
           for r in C.delivery_alerts(hist, D1).orderBy("row_no").collect()]
    assert got == brute_force_alerts(old, new)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=snapshot, new=snapshot)
def test_changes_equal_brute_force_and_the_step_by_step_operators(spark, old, new):
    hist = _hist(spark, old, new, 3)
    cols = ["pk", *STABLE, "scheduled_date_old", "scheduled_date_new", "offline_date_old", "offline_date_new",
            "new_pos"]
    fused = sorted((tuple(r[c] for c in cols) for r in C.snapshot_changes(hist, D1).collect()), key=repr)
    want = sorted((tuple(c[k] for k in cols) for c in brute_force_changes(old, new)), key=repr)
    assert fused == want

    rows_old = hist.rows([D0]).where(f"snapshot_date = '{D0}'")
    rows_new = hist.rows([D1]).where(f"snapshot_date = '{D1}'")
    rest = remaining_rows(stack_snapshots(rows_old, rows_new, old_rows=len(old)))
    paired = pair_versions(after_images(rest), before_images(rest)).select(
        "pk", *STABLE, "scheduled_date_old", "scheduled_date_new", "offline_date_old", "offline_date_new",
        "stack_pos_new")
    steps = sorted((tuple(r) for r in paired.collect()), key=repr)
    assert steps == want
    assert snapshot_diff(stack_snapshots(rows_old, rows_new, old_rows=len(old))).count() == len(want)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(day=snapshot)
def test_equal_snapshots_give_no_change(spark, day):
    assert C.snapshot_changes(_hist(spark, day, day, 2), D1).count() == 0


def test_fused_diff_is_two_aggregates_and_no_join(spark):
    rows = [{S.ORDER_NO: "A", S.ITEM_NO: 1, S.PROMISED: BASE, S.SCHEDULED: BASE, S.ORDER_DATE: BASE,
             S.SALES_REP: "R1", S.OFFLINE: BASE, "row_pos": 1}]
    fields = [f for f in S.ORDER_SNAPSHOTS_SCHEMA.fields if f.name in VALUES]
    day = spark.createDataFrame(rows, T.StructType([*fields, T.StructField("row_pos", T.LongType())]))
    stacked = stack_snapshots(day, day, old_rows=1)
    plan = snapshot_diff(stacked)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert POS in stacked.columns
