"""Daily snapshots from the delivered export rows and the delivery manifest.

For each export day and source file the *chosen copy* is the loaded delivery
received last (ties: the larger file_id); failed copies never count.  A day is
*complete* when every one of its source files has a chosen copy holding
exactly the declared number of rows (a null declaration accepts any count).
The snapshot of a day is the rows of its chosen copies, numbered by
``row_pos`` from 1 in (source_file, sheet_row) order.

Everything here is computed from two aggregates: one over the manifest and one
over the snapshot rows by file_id (map-side combined).  The per-file and per-day
tables they give are small (one row per delivered file or per day), and the
snapshot rows are numbered by joining them with their file's offset instead of
sorting a whole day in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slipwatch.functions.times import micros_between
from slipwatch import schema as S
from slipwatch.session import cache
from slipwatch.sources.store import PartitionStore

# Rows of a file whose sheet rows have gaps are ranked in blocks of this many sheet rows.
RANK_BLOCK_BITS = 16


def _date_filter(df: DataFrame, days: Iterable[date] | None, col: str = "snapshot_date") -> DataFrame:
    if days is None:
        return df
    days = sorted(set(days))
    return df.where(F.col(col).isin(*[F.lit(d) for d in days])) if days else df.where(F.lit(False))


def file_copies(files: DataFrame, days: Iterable[date] | None = None, pick: str = "last") -> DataFrame:
    """Per (snapshot_date, source_file): copies, failed copies and the chosen copy.

    ``pick`` "last" chooses the loaded copy received last (the snapshot as it
    stands); "first" the loaded copy received first (the snapshot as it was
    when the file first arrived).
    """
    loaded = F.col("status") == "loaded"
    candidate = F.when(loaded, F.struct("received_at", "file_id", "declared_rows"))
    chosen = F.max(candidate) if pick == "last" else F.min(candidate)
    return (
        _date_filter(files, days)
        .groupBy("snapshot_date", "source_file")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count(F.when(F.col("status") == "failed", True)).alias("failed_copies"),
            chosen.alias("_chosen"),
        )
        .select(
            "snapshot_date",
            "source_file",
            "copies",
            "failed_copies",
            F.col("_chosen.file_id").alias("chosen_file_id"),
            F.col("_chosen.declared_rows").alias("declared_rows"),
        )
    )


def file_stats(snapshots: DataFrame, days: Iterable[date] | None = None) -> DataFrame:
    """Per delivered file: row count and the range of its sheet rows."""
    return (
        _date_filter(snapshots, days)
        .groupBy("file_id", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("rows_present"),
            F.min("sheet_row").alias("first_sheet_row"),
            F.max("sheet_row").alias("last_sheet_row"),
        )
    )


def merge_file_stats(partial: DataFrame) -> DataFrame:
    """Combine per-file stats computed over separate parts of the rows (for example one per micro-batch)."""
    return partial.groupBy("file_id", "snapshot_date").agg(
        F.sum("rows_present").cast("long").alias("rows_present"),
        F.min("first_sheet_row").alias("first_sheet_row"),
        F.max("last_sheet_row").alias("last_sheet_row"),
    )


def snapshot_files(files: DataFrame, snapshots: DataFrame, days: Iterable[date] | None = None,
                   stats: DataFrame | None = None, pick: str = "last") -> DataFrame:
    """One row per (snapshot_date, source_file) with its chosen copy, completeness and row offset.

    ``file_offset`` is the number of snapshot rows in earlier source files of
    the same day; ``consecutive`` says whether the file's sheet rows have no gaps.
    ``stats`` gives the per-file stats when they are kept already, so the rows
    need not be scanned for them.
    """
    copies = file_copies(files, days, pick)
    stats = file_stats(snapshots, days) if stats is None else _date_filter(stats, days)
    joined = copies.join(
        stats,
        (copies.chosen_file_id == stats.file_id) & (copies.snapshot_date == stats.snapshot_date),
        "left",
    ).select(copies["*"], "rows_present", "first_sheet_row", "last_sheet_row")
    present = F.when(F.col("chosen_file_id").isNotNull(), F.coalesce("rows_present", F.lit(0))).otherwise(F.lit(0))
    day = Window.partitionBy("snapshot_date")
    earlier = day.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    return (
        joined.withColumn("rows_present", present.cast("long"))
        .withColumn(
            "file_complete",
            F.col("chosen_file_id").isNotNull()
            & (F.col("declared_rows").isNull() | (F.col("declared_rows") == F.col("rows_present"))),
        )
        .withColumn("day_complete", F.min(F.col("file_complete").cast("int")).over(day) == 1)
        .withColumn("file_offset", F.coalesce(F.sum("rows_present").over(earlier), F.lit(0)).cast("long"))
        .withColumn(
            "consecutive",
            F.coalesce(F.col("last_sheet_row") - F.col("first_sheet_row") + 1 == F.col("rows_present"), F.lit(True)),
        )
    )


def day_status(file_table: DataFrame) -> DataFrame:
    """One row per export day: complete, rows, baseline_date and the run it is the baseline of.

    ``baseline_date`` is the latest complete day strictly before a complete
    day; ``next_run`` is the day a complete day is the baseline of.  The table
    has one row per calendar day with an export, so its window runs in one
    small task.
    """
    days = file_table.groupBy("snapshot_date").agg(
        (F.min(F.col("file_complete").cast("int")) == 1).alias("complete"),
        F.sum("rows_present").cast("long").alias("rows"),
    )
    before = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("snapshot_date").rowsBetween(1, Window.unboundedFollowing)
    complete_day = F.when(F.col("complete"), F.col("snapshot_date"))
    return (
        days.withColumn("baseline_date", F.when(F.col("complete"), F.max(complete_day).over(before)))
        .withColumn("next_run", F.when(F.col("complete"), F.min(complete_day).over(after)))
    )


def baseline_dates(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For every export day: whether it is complete and the earlier day it is compared with."""
    return day_status(snapshot_files(files, snapshots)).select("snapshot_date", "complete", "baseline_date")


# The chosen-file table (one row per delivered file, about 80 bytes each) is broadcast up to this
# many rows, about 40 MB; beyond it the rows are joined with it by a shuffle.
BROADCAST_ROWS = 500_000


def maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


class ExportHistory:
    """The delivered export rows and their manifest, with the per-file and per-day tables derived once.

    ``file_table`` has one row per (snapshot_date, source_file) and ``days`` one
    row per export day.  Both are cached; one job fills them and reads the day
    table (one row per calendar day with an export) back to the driver, which
    gives the date lists used for scan pruning and the file count that decides
    whether the file table may be broadcast.
    """

    def __init__(self, snapshots: DataFrame, files: DataFrame, stats: DataFrame | None = None,
                 window: Iterable[date] | None = None, pick: str = "last"):
        if pick not in ("last", "first"):
            raise ValueError("pick is 'last' or 'first'")
        self.snapshots = snapshots
        self.files = files
        self.stats = stats
        self.window = None if window is None else sorted(set(window))
        self.pick = pick
        #: Store of complete daily snapshots that comparisons read instead of the exports, where it is up to date.
        self.stored: PartitionStore | None = None
        self._file_table: DataFrame | None = None
        self._days: DataFrame | None = None
        self._day_rows: list | None = None

    @classmethod
    def recent(cls, snapshots: DataFrame, files: DataFrame, until: date | None = None, first_window: int = 8,
               stats: DataFrame | None = None, need_run: bool = True) -> "ExportHistory":
        """The history of the latest export days (up to ``until``), widened until it holds a run.

        Completeness is decided per day, and a day's baseline is the latest
        complete day before it, so once the window holds a complete day with a
        complete day before it, the latest such day and its baseline are the
        same as over the whole history.  The window starts at ``first_window``
        export days and doubles until it holds a run or every day; a daily run
        therefore reads the rows of a few days, not of the whole history.  The
        day list comes from the manifest (one row per export day).  With
        ``need_run`` false the first window is kept as it is.
        """
        manifest = files if until is None else files.where(F.col("snapshot_date") <= F.lit(until))
        days = sorted(r["snapshot_date"] for r in manifest.select("snapshot_date").distinct().collect())
        size = max(1, first_window)
        while True:
            hist = cls(snapshots, files, stats, days[-size:])
            if not need_run or size >= len(days) or hist.latest_run_date() is not None:
                return hist
            hist.release()
            size *= 2

    def release(self) -> None:
        """Unpersist the cached per-file and per-day tables."""
        for df in (self._file_table, self._days):
            if df is not None:
                df.unpersist()
        self._file_table = self._days = self._day_rows = None

    @property
    def file_table(self) -> DataFrame:
        if self._file_table is None:
            self._file_table = cache(snapshot_files(self.files, self.snapshots, self.window, self.stats, self.pick))
        return self._file_table

    @property
    def days(self) -> DataFrame:
        if self._days is None:
            per_day = self.file_table.groupBy("snapshot_date").agg(
                F.count(F.lit(1)).alias("files"),
                F.count(F.when(~F.col("consecutive"), True)).alias("gapped_files"),
                F.bit_xor(F.xxhash64("source_file", "chosen_file_id", "rows_present")).alias("fingerprint"),
            )
            self._days = cache(day_status(self.file_table).join(per_day, "snapshot_date"))
        return self._days

    @property
    def day_rows(self) -> list:
        """The day table on the driver, in date order (one row per export day)."""
        if self._day_rows is None:
            self._day_rows = sorted(self.days.collect(), key=lambda r: r["snapshot_date"])
        return self._day_rows

    def file_count(self) -> int:
        return sum(r["files"] for r in self.day_rows)

    def has_gapped_files(self) -> bool:
        return any(r["gapped_files"] for r in self.day_rows)

    def run_days(self, run_dates: Iterable[date] | None = None) -> list[tuple[date, date]]:
        """(run_date, baseline_date) of every run among ``run_dates`` (all runs when None)."""
        wanted = None if run_dates is None else set(run_dates)
        return [
            (r["snapshot_date"], r["baseline_date"])
            for r in self.day_rows
            if r["baseline_date"] is not None and (wanted is None or r["snapshot_date"] in wanted)
        ]

    def baseline_of(self, run_date: date) -> date | None:
        runs = self.run_days([run_date])
        return runs[0][1] if runs else None

    def latest_run_date(self) -> date | None:
        runs = self.run_days()
        return runs[-1][0] if runs else None

    def fingerprints(self) -> dict[date, str]:
        """For each complete day a text that changes when a delivery changes its snapshot."""
        return {r["snapshot_date"]: f"{r['files']}-{r['fingerprint']}" for r in self.day_rows if r["complete"]}

    def stored_days(self, days: Iterable[date]) -> set[date]:
        """Those of ``days`` whose stored snapshot is the one that the exports give now."""
        if self.stored is None:
            return set()
        notes, now = self.stored.notes(), self.fingerprints()
        return {d for d in days if d in now and notes.get(d) == now[d]}

    def latest_day(self) -> date | None:
        return self.day_rows[-1]["snapshot_date"] if self.day_rows else None

    def compared_rows(self, days: Iterable[date] | None = None, columns: Sequence[str] = S.VALUE_COLUMNS) -> DataFrame:
        """``snapshot_date``, ``row_pos`` and ``columns`` of the given days, from the store where it is up to date."""
        wanted = ["snapshot_date", "row_pos", *columns]
        stored = self.stored_days(days) if days is not None and set(columns) <= set(S.VALUE_COLUMNS) else set()
        if not stored:
            return self.rows(days, columns).select(*wanted)
        return self.rows(set(days) - stored, columns).select(*wanted).unionByName(self.stored.read(stored).select(*wanted))

    def rows(self, days: Iterable[date] | None = None, columns: Sequence[str] = S.VALUE_COLUMNS) -> DataFrame:
        """Snapshot rows of the given days (all when None) with row_pos, source_file and completeness."""
        chosen = self.file_table.where(F.col("chosen_file_id").isNotNull()).select(
            F.col("chosen_file_id").alias("file_id"),
            "snapshot_date",
            "source_file",
            F.col("day_complete").alias("complete"),
            "file_offset",
            "first_sheet_row",
            "consecutive",
        )
        chosen = maybe_broadcast(_date_filter(chosen, days), self.file_count())
        wanted = [c for c in columns if c not in ("file_id", "snapshot_date", "sheet_row", "source_file")]
        rows = _date_filter(self.snapshots, days).select("file_id", "snapshot_date", "sheet_row", *wanted)
        joined = rows.join(chosen, ["file_id", "snapshot_date"])
        out = ["file_id", "snapshot_date", "sheet_row", *wanted, "source_file", "complete", "row_pos"]
        dense = joined.withColumn(
            "row_pos", F.col("file_offset") + F.col("sheet_row") - F.col("first_sheet_row") + 1
        )
        if not self.has_gapped_files():
            return dense.select(*out)
        return dense.where("consecutive").select(*out).unionByName(
            rank_gapped_rows(joined.where(~F.col("consecutive"))).select(*out)
        )


def rank_gapped_rows(joined: DataFrame) -> DataFrame:
    """``row_pos`` for rows of files whose sheet rows have gaps.

    The rows are ranked in blocks of sheet rows: a per-block count gives each
    block's offset inside the file, and a window ranks the rows inside one
    block, so no window ever holds more than one block.
    """
    blocked = joined.withColumn("_block", F.shiftright(F.col("sheet_row"), RANK_BLOCK_BITS))
    block_counts = blocked.groupBy("file_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_counts.withColumn(
        "_block_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    ).drop("_n")
    in_block = F.row_number().over(Window.partitionBy("file_id", "_block").orderBy("sheet_row"))
    return (
        blocked.join(block_offsets, ["file_id", "_block"])
        .withColumn("row_pos", F.col("file_offset") + F.col("_block_offset") + in_block)
        .drop("_block", "_block_offset")
    )


def snapshot_pair(hist: ExportHistory, run_date: date,
                  columns: Sequence[str] = S.VALUE_COLUMNS) -> tuple[DataFrame, DataFrame] | None:
    """The baseline and current snapshot rows of a run (each with ``row_pos``), or None without a baseline.

    Only the two days are scanned: the day filter reaches the Parquet reader.
    """
    baseline = hist.baseline_of(run_date)
    if baseline is None:
        return None
    return hist.rows([baseline], columns), hist.rows([run_date], columns)


def snapshot_of_day(hist: ExportHistory, day: date) -> DataFrame:
    """Rows that make up one export day's snapshot, in export order, and whether the day is complete."""
    rows = hist.rows([day])
    return rows.select("snapshot_date", "row_pos", "complete", "file_id", "source_file", *S.VALUE_COLUMNS)


def snapshot_completeness(hist: ExportHistory) -> DataFrame:
    """Every export day's files checked against the manifest, with file and day completeness."""
    return hist.file_table.select(
        "snapshot_date",
        "source_file",
        "copies",
        "failed_copies",
        "chosen_file_id",
        "declared_rows",
        "rows_present",
        "file_complete",
        "day_complete",
    )


def duplicate_line_keys(hist: ExportHistory) -> DataFrame:
    """Line keys occurring on two or more rows of a day's snapshot (complete or not).

    Counting versions needs the distinct value tuples per key, so the rows are
    first reduced to one row per (day, key, tuple) and then counted per key;
    both aggregates combine on the map side, so a key repeated on a large
    share of the rows is pre-aggregated before any shuffle.
    """
    rows = hist.rows()
    key = ["snapshot_date", S.ORDER_NO, S.ITEM_NO]
    per_version = rows.groupBy(*key, *[c for c in S.VALUE_COLUMNS if c not in key]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("row_pos").alias("_first"), F.max("row_pos").alias("_last")
    )
    return (
        per_version.groupBy(*key)
        .agg(
            F.sum("_n").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("_first").alias("first_row_pos"),
            F.max("_last").alias("last_row_pos"),
        )
        .where(F.col("n_rows") >= 2)
    )


def late_deliveries(files: DataFrame, grace_hours: float = 24.0) -> DataFrame:
    """Deliveries received more than ``grace_hours`` after export, and how many later days were already in.

    ``later_days_before`` counts distinct later export days with some copy
    received before this delivery.  Each late delivery looks them up in the
    first receipts of all days, kept as one array in day order, so it stays one
    row.
    """
    hours = micros_between("exported_at", "received_at") / F.lit(3_600_000_000.0)
    late = files.withColumn("hours_late", hours).where(F.col("hours_late") > F.lit(float(grace_hours)))
    first = files.groupBy("snapshot_date").agg(F.min("received_at").alias("first")).orderBy("snapshot_date")
    # One row per calendar day with an export.
    days = first.withColumn("first", F.col("first").cast("string")).collect()
    dates = F.array(*[F.lit(r["snapshot_date"]) for r in days]).cast("array<date>")
    received = F.array(*[F.lit(r["first"]) for r in days]).cast("array<timestamp_ntz>")
    later = F.slice(received, F.array_position(dates, F.col("snapshot_date")).cast("int") + 1, F.lit(max(len(days), 1)))
    return late.withColumn("later_days_before", F.size(F.filter(later, lambda x: x < F.col("received_at"))).cast("long")).select(
        "file_id", "snapshot_date", "source_file", "status", "received_at", "hours_late", "later_days_before"
    )


def approx_open_lines(hist: ExportHistory, rsd: float = 0.005) -> DataFrame:
    """Per export day: an estimate of distinct (order_no, item_no) keys and the exact row count.

    HyperLogLog++ sketches merge on the map side, so the estimate costs one
    partial aggregate.  Null is a value of its own, so the hashed key keeps a
    null part distinct from any text.
    """
    rows = hist.rows(columns=[S.ORDER_NO, S.ITEM_NO])
    key = F.struct(F.col(S.ORDER_NO).isNull(), F.coalesce(F.col(S.ORDER_NO), F.lit("")),
                   F.col(S.ITEM_NO).isNull(), F.coalesce(F.col(S.ITEM_NO), F.lit(0)))
    per_day = rows.groupBy("snapshot_date").agg(
        F.approx_count_distinct(F.xxhash64(key), rsd).cast("double").alias("approx_lines"),
        F.count(F.lit(1)).alias("rows"),
    )
    return hist.days.select("snapshot_date").join(per_day, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("approx_lines", F.lit(0.0)).alias("approx_lines"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
    )
