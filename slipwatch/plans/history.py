"""Queries over the whole history: every complete day compared with its own baseline.

All runs are compared in one plan (``changes.compare_runs`` with no run
dates), so the work grows with the history and is spread over the cluster by
(run_date, line); nothing loops over days on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipwatch import schema as S
from slipwatch.operators.pairing import changes_from_groups, stable_match, version_groups
from slipwatch.operators.rules import changed, is_late
from slipwatch.plans.changes import ALERT_COLUMNS, alerts_from_changes, changes_for_runs, compare_runs, micros_between
from slipwatch.plans.snapshots import ExportHistory

CHANGE_COLUMNS = [
    "pk", S.ORDER_NO, S.ITEM_NO, S.PROMISED, S.ORDER_DATE, S.SALES_REP,
    "scheduled_date_old", "scheduled_date_new", "offline_date_old", "offline_date_new", "new_pos",
]


def _baselines(hist: ExportHistory) -> DataFrame:
    # One row per export day: broadcast.
    return F.broadcast(
        hist.days.where(F.col("baseline_date").isNotNull()).select(
            F.col("snapshot_date").alias("run_date"), "baseline_date"
        )
    )


def change_log_all_days(hist: ExportHistory) -> DataFrame:
    """Every modified line of every complete day, with the day it was compared with."""
    changes = changes_for_runs(hist)
    return changes.join(_baselines(hist), "run_date").select("run_date", "baseline_date", *CHANGE_COLUMNS)


def backfill_alerts(hist: ExportHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Delivery alerts of every complete day against its own baseline, numbered per run date."""
    alerts = alerts_from_changes(changes_for_runs(hist), lead_days, by=["run_date"])
    return alerts.join(_baselines(hist), "run_date").select("run_date", "baseline_date", *ALERT_COLUMNS)


def _alert_rows(hist: ExportHistory, lead_days: int) -> DataFrame:
    """Alerted change rows of every run, without report numbering (for counts)."""
    changes = changes_for_runs(hist)
    return changes.where(
        changed("scheduled_date_old", "scheduled_date_new") & is_late("offline_date_new", S.PROMISED, lead_days)
    )


def alert_counts_by_rep(hist: ExportHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Alerted lines and distinct orders per salesperson and run day (a null order number counts once)."""
    alerts = _alert_rows(hist, lead_days)
    return alerts.groupBy("run_date", S.SALES_REP).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        (F.countDistinct(S.ORDER_NO) + F.max(F.col(S.ORDER_NO).isNull().cast("long"))).alias("n_orders"),
    )


def reschedule_counts(hist: ExportHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Per line: how many run days rescheduled it and how many of those alerted it.

    A run day's alert for a line is its own change row passing the alert rule,
    since a run has at most one change row per line key.
    """
    changes = changes_for_runs(hist)
    moved = changes.where(changed("scheduled_date_old", "scheduled_date_new"))
    alerted = is_late("offline_date_new", S.PROMISED, lead_days)
    return moved.groupBy("pk").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(alerted, True)).alias("n_alerted"),
        F.min("run_date").alias("first_change"),
        F.max("run_date").alias("last_change"),
    )


def daily_change_summary(hist: ExportHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """One monitoring row per compared day, all counts from one aggregate over the version groups."""
    groups = compare_runs(hist).groups()
    pair = (F.col("versions") >= 2) & stable_match()
    sched_changed = pair & changed("old.scheduled_date", "new.scheduled_date")
    alert = sched_changed & is_late("new.offline_date", "new.promised_date", lead_days)
    single = F.col("versions") == 1
    counts = groups.groupBy("run_date").agg(
        F.count(F.when(pair, True)).alias("pairs"),
        F.count(F.when(sched_changed, True)).alias("schedule_changed"),
        F.count(F.when(alert, True)).alias("alerts"),
        F.count(F.when(single & (F.col("new.side") == 1), True)).alias("added"),
        F.count(F.when(single & (F.col("new.side") == 0), True)).alias("removed"),
        F.count(F.when((F.col("versions") >= 2) & ~stable_match(), True)).alias("unpaired"),
    )
    days = hist.days
    runs = F.broadcast(
        days.where(F.col("baseline_date").isNotNull()).alias("r").join(
            days.alias("b"), F.col("r.baseline_date") == F.col("b.snapshot_date")
        ).select(
            F.col("r.snapshot_date").alias("run_date"),
            F.col("r.baseline_date").alias("baseline_date"),
            F.col("r.rows").alias("current_rows"),
            F.col("b.rows").alias("baseline_rows"),
        )
    )
    metrics = ["pairs", "schedule_changed", "alerts", "added", "removed", "unpaired"]
    return runs.join(counts, "run_date", "left").select(
        "run_date", "baseline_date", "current_rows", "baseline_rows",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics],
    )


def scheduled_date_history(hist: ExportHistory) -> DataFrame:
    """Validity intervals of each line's scheduled date over consecutive complete days.

    A line's value on a day is the scheduled date of its last row that day
    (one aggregate).  Complete days are numbered in date order; a run of a
    value continues while the line appears on the next complete day with an
    equal value (null equal to null).  The window per line holds one row per
    complete day, so its size is bounded by the calendar, not by the data.
    """
    complete = hist.days.where("complete").select(
        "snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("day_idx")
    )
    complete_days = [r["snapshot_date"] for r in hist.day_rows if r["complete"]]
    rows = hist.rows(complete_days, [S.ORDER_NO, S.ITEM_NO, S.SCHEDULED])
    daily = rows.groupBy("snapshot_date", S.ORDER_NO, S.ITEM_NO).agg(
        F.max_by(S.SCHEDULED, "row_pos").alias(S.SCHEDULED)
    ).join(F.broadcast(complete), "snapshot_date")
    line = Window.partitionBy(S.ORDER_NO, S.ITEM_NO).orderBy("day_idx")
    prev_idx = F.lag("day_idx").over(line)
    prev_val = F.lag(S.SCHEDULED).over(line)
    starts = daily.withColumn(
        "_start",
        (prev_idx.isNull() | (F.col("day_idx") != prev_idx + 1) | ~F.col(S.SCHEDULED).eqNullSafe(prev_val)).cast("int"),
    ).withColumn("_run", F.sum("_start").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(S.ORDER_NO, S.ITEM_NO, "_run").agg(
        F.min_by(S.SCHEDULED, "day_idx").alias(S.SCHEDULED),
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.count(F.lit(1)).alias("days"),
    ).drop("_run")


def slip_quantiles(hist: ExportHistory, accuracy: int = 10_000) -> DataFrame:
    """Per run day: how far scheduled dates moved (days, negative when earlier), as approximate deciles.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    the quantiles cost one partial aggregate whatever the number of pairs.
    """
    from slipwatch.plans.changes import micros_between

    changes = changes_for_runs(hist)
    moved = changes.where(
        F.col("scheduled_date_old").isNotNull()
        & F.col("scheduled_date_new").isNotNull()
        & (F.col("scheduled_date_old") != F.col("scheduled_date_new"))
    ).withColumn("slip", micros_between("scheduled_date_old", "scheduled_date_new") / F.lit(86_400_000_000.0))
    q = F.percentile_approx("slip", [0.1, 0.5, 0.9], accuracy)
    return moved.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("_q")).select(
        "run_date",
        "n_pairs",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def customer_exposure(hist: ExportHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Per run day and customer: alerted lines and orders, their amount and the largest slip in days.

    Customer and amount are carried from the new version of each alerted line;
    they take no part in the comparison, so the alerts are exactly those of
    ``backfill_alerts``.  Lines are first reduced per order, then per customer,
    both map-side combined, so a customer holding a large share of the lines
    never reaches one task whole.  A null order number counts as one order.
    """
    extra = [S.CUSTOMER_NO, S.AMOUNT]
    comp = compare_runs(hist, None, [*S.VALUE_COLUMNS, *extra])
    groups = version_groups(comp.stacked, by=["run_date"], values=S.VALUE_COLUMNS)
    alerts = changes_from_groups(groups, by=["run_date"], carry=extra).where(
        changed("scheduled_date_old", "scheduled_date_new") & is_late("offline_date_new", S.PROMISED, lead_days)
    )
    slip = micros_between("scheduled_date_old", "scheduled_date_new") / F.lit(86_400_000_000.0)
    per_order = alerts.groupBy("run_date", S.CUSTOMER_NO, S.ORDER_NO).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(S.AMOUNT).alias("_amount"), F.max(slip).alias("_slip")
    )
    return per_order.groupBy("run_date", S.CUSTOMER_NO).agg(
        F.sum("_lines").cast("long").alias("alerted_lines"),
        F.count(F.lit(1)).alias("alerted_orders"),
        F.sum("_amount").alias("alerted_amount"),
        F.max("_slip").alias("max_slip_days"),
    )


def rep_slip_trend(hist: ExportHistory, lead_days: int = S.DEFAULT_LEAD_DAYS, accuracy: int = 10_000) -> DataFrame:
    """Per salesperson and week (weeks start on Monday): alerted lines, and how far and which way they slipped.

    ``run_days`` counts the run days of the week with an alert for the
    salesperson; ``moved_later`` the alerted lines whose scheduled date moved
    later; ``median_slip_days`` is an approximate median of the slips in days
    over lines with both dates present (null when there are none).  The median
    is a mergeable quantile summary, so a salesperson holding a large share of
    the lines costs one partial aggregate, not one task holding all their slips.
    """
    alerts = _alert_rows(hist, lead_days)
    slip = micros_between("scheduled_date_old", "scheduled_date_new") / F.lit(86_400_000_000.0)
    weekly = alerts.withColumn("week", F.date_trunc("week", F.col("run_date")).cast("date")).withColumn("_slip", slip)
    return weekly.groupBy("week", S.SALES_REP).agg(
        F.countDistinct("run_date").alias("run_days"),
        F.count(F.lit(1)).alias("alerted_lines"),
        F.count(F.when(F.col("_slip") > 0, True)).alias("moved_later"),
        F.percentile_approx("_slip", 0.5, accuracy).alias("median_slip_days"),
    )


RESTATED_COLUMNS = [
    "run_date", "change", "pk", S.ORDER_NO, S.ITEM_NO, S.SALES_REP, S.PROMISED,
    "scheduled_date_old", "scheduled_date_new", "offline_date_new",
]


def restated_alerts(hist: ExportHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Alerts that redeliveries added or removed: each run as first delivered against the run as it stands.

    The first view chooses, for every export file, the loaded copy received
    first; the current view the copy received last.  Both views run the whole
    comparison (completeness, baselines, diff and alert rule), so a truncated
    first copy that left a day incomplete, or a later copy that changed rows,
    shows up here.  An alert is *added* when the current view has it and the
    first view has not (compared on run date, line key and the reported
    values, nulls equal), *removed* the other way round.  Both sides are
    anti joins on the same key, so the cost is two history-wide comparisons.
    """
    first = ExportHistory(hist.snapshots, hist.files, hist.stats, hist.window, pick="first")
    keys = ["run_date", "pk", S.ORDER_NO, S.ITEM_NO, S.SALES_REP, S.PROMISED,
            "scheduled_date_old", "scheduled_date_new", "offline_date_new"]

    def alerts(h: ExportHistory) -> DataFrame:
        return _alert_rows(h, lead_days).select(*keys)

    now, then = alerts(hist), alerts(first)

    def only_in(a: DataFrame, b: DataFrame, change: str) -> DataFrame:
        cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
        return a.alias("a").join(b.alias("b"), cond, "left_anti").withColumn("change", F.lit(change))

    return only_in(now, then, "added").unionByName(only_in(then, now, "removed")).select(*RESTATED_COLUMNS)


def chronic_slip_lines(hist: ExportHistory, min_days: int = 3, span_days: int = 14,
                       lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Lines alerted on ``min_days`` or more run days within some ``span_days``-day window.

    A line has at most one alert per run day, so the window per line key holds
    one row per alerted day: bounded by the calendar, whatever the data size.
    ``max_days_in_span`` is the most alert days in any window of ``span_days``
    calendar days ending on an alert day.
    """
    days = _alert_rows(hist, lead_days).select(
        "pk", "run_date", F.unix_date(F.col("run_date")).alias("_day"), S.SALES_REP, "new_pos"
    )
    span = Window.partitionBy("pk").orderBy("_day").rangeBetween(-(span_days - 1), 0)
    counted = days.withColumn("_in_span", F.count(F.lit(1)).over(span))
    return counted.groupBy("pk").agg(
        F.count(F.lit(1)).alias("alert_days"),
        F.max("_in_span").alias("max_days_in_span"),
        F.min("run_date").alias("first_alert"),
        F.max("run_date").alias("last_alert"),
        F.max_by(S.SALES_REP, F.struct("run_date", "new_pos")).alias(S.SALES_REP),
    ).where(F.col("max_days_in_span") >= min_days)


# Order age buckets, in days from the order date to the run date: (label, largest age in the bucket).
AGE_BUCKETS = [("0-7", 7), ("8-14", 14), ("15-30", 30)]
OLDEST_BUCKET = "31+"


def alert_aging(hist: ExportHistory, lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Per run day and order-age bucket: alerted lines, how many are already past the promised date,
    the fewest days left to a promised date and the oldest order date, to put the oldest promises first.

    Age is whole days from the order date to the run date (``unknown`` without an
    order date); days to promise are whole days from the run date to the
    promised date, negative once it has passed.  One map-side-combined
    aggregate over the alerts.
    """
    alerts = _alert_rows(hist, lead_days)
    age = F.datediff(F.col("run_date"), F.to_date(S.ORDER_DATE))
    bucket = F.when(age.isNull(), F.lit("unknown"))
    for label, top in AGE_BUCKETS:
        bucket = bucket.when(age <= top, F.lit(label))
    bucket = bucket.otherwise(F.lit(OLDEST_BUCKET))
    to_promise = F.datediff(F.to_date(S.PROMISED), F.col("run_date"))
    past = F.col(S.PROMISED) < F.col("run_date").cast("timestamp_ntz")
    return alerts.groupBy("run_date", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("alerted_lines"),
        F.count(F.when(past, True)).alias("past_promise"),
        F.min(to_promise).alias("min_days_to_promise"),
        F.min(S.ORDER_DATE).alias("oldest_order_date"),
    )
