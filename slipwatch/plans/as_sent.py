"""Every daily run as it happened: what was known when the day first became complete.

Later deliveries change what a day's snapshot *is*, but not what its run *saw*.
So the history has two time axes: the export day, and the time a file copy was
received.  A day runs once, as soon as all of its files have a complete copy,
and is compared with the latest earlier day that had run by then, as that day
was stored.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slipwatch import schema as S
from slipwatch.operators.pairing import snapshot_diff
from slipwatch.plans.changes import ALERT_COLUMNS, alerts_from_changes, gather_rows, run_roles, stack_rows
from slipwatch.plans.snapshots import ExportHistory, file_stats
from slipwatch.session import cache
from slipwatch.sources.store import PartitionStore

_REPORT_TYPES = {c: S.VALUE_TYPES[c.removesuffix("_old").removesuffix("_new")] for c in S.REPORT_COLUMNS}

SENT_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("ran_at", T.TimestampNTZType()),
    T.StructField("baseline_date", T.DateType()),
    T.StructField("row_no", T.LongType()),
    *[T.StructField(c, t) for c, t in _REPORT_TYPES.items()],
])


def run_times(files: DataFrame, stats: DataFrame) -> DataFrame:
    """``snapshot_date`` and ``ran_at`` of each day that ever became complete.

    A file's latest copy decides whether the file is complete, so each copy may
    add one complete file to its day or take one away.  The day runs when their
    running total first reaches the number of its files.  ``stats`` has the row
    count of each copy.
    """
    copies = files.where(F.col("status") == "loaded").join(
        stats.select("file_id", "snapshot_date", "rows_present"), ["file_id", "snapshot_date"], "left")
    whole = F.coalesce(F.col("declared_rows") == F.coalesce("rows_present", F.lit(0)), F.lit(True)).cast("int")
    file = ["snapshot_date", "source_file"]
    # Of copies received at the same moment, the one with the larger file_id counts.
    states = copies.groupBy(*file, "received_at").agg(F.max_by(whole, "file_id").alias("whole"))
    before = F.lag("whole", 1, 0).over(Window.partitionBy(*file).orderBy("received_at"))
    steps = states.withColumn("step", F.col("whole") - before).groupBy("snapshot_date", "received_at").agg(F.sum("step").alias("step"))
    total = F.sum("step").over(Window.partitionBy("snapshot_date").orderBy("received_at"))
    wanted = files.groupBy("snapshot_date").agg(F.countDistinct("source_file").alias("files"))
    return steps.withColumn("complete", total).join(wanted, "snapshot_date").where("complete = files").groupBy(
        "snapshot_date").agg(F.min("received_at").alias("ran_at"))


def baselines_as_run(ran_at: dict[date, datetime]) -> dict[date, date | None]:
    """For each day, the latest earlier day that had run by the time this one ran."""
    found, candidates = {}, []
    for day in sorted(ran_at):
        # A day that ran after this one serves no later day that this one does not serve better.
        while candidates and ran_at[candidates[-1]] > ran_at[day]:
            candidates.pop()
        found[day] = candidates[-1] if candidates else None
        candidates.append(day)
    return found


def replay_runs(snapshots: DataFrame, files: DataFrame, sent: PartitionStore, history: PartitionStore,
                lead_days: int = S.DEFAULT_LEAD_DAYS) -> DataFrame:
    """Run every day as it happened and return the alerts in ``sent`` (``SENT_SCHEMA``).

    Each run's whole snapshot goes to ``history`` and baselines are read from
    there.  The snapshots are written first but only become part of the history
    once the alerts are stored, so a crash in between leaves runs to repeat,
    never a baseline whose alerts are missing.  All runs are compared in one plan.
    """
    spark = snapshots.sparkSession
    stats = cache(file_stats(snapshots))
    times = cache(run_times(files, stats))
    # One row per export day.
    ran_at = {r["snapshot_date"]: r["ran_at"] for r in times.collect()}
    if not ran_at:
        return sent.read()
    known = files.join(F.broadcast(times), "snapshot_date").where("received_at <= ran_at").drop("ran_at")
    hist = ExportHistory(snapshots, known, stats)
    rows = hist.rows(columns=[*S.VALUE_COLUMNS, "source_file"]).select(*[f.name for f in S.HISTORY_SCHEMA.fields])
    write_id = history.stage(rows, ran_at)

    baselines = baselines_as_run(ran_at)
    size = {r["snapshot_date"]: r["rows"] for r in hist.day_rows}
    runs = spark.createDataFrame(
        [(day, ran_at[day], baselines[day], size[day]) for day in sorted(ran_at)],
        "snapshot_date date, ran_at timestamp_ntz, baseline_date date, rows bigint")
    stored = history.read_staged(write_id, ran_at).select("snapshot_date", "row_pos", *S.VALUE_COLUMNS)
    stacked = stack_rows(gather_rows(stored, sum(size.values())), run_roles(runs)).drop("side", "row_pos")
    alerts = alerts_from_changes(snapshot_diff(stacked, ["run_date"]), lead_days, by=["run_date"])
    about = runs.select(F.col("snapshot_date").alias("run_date"), "ran_at", "baseline_date")
    sent.write(alerts.join(F.broadcast(about), "run_date").select("run_date", "ran_at", "baseline_date", *ALERT_COLUMNS), ran_at)
    history.commit(write_id, ran_at, hist.fingerprints())
    return sent.read()
