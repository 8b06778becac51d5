"""Streaming loads: export deliveries into the daily snapshot history, and raw workbooks into rows.

Both run as Structured Streaming file-source queries with declared schemas and
a checkpoint, so each landed file is read exactly once across restarts.  Each
micro-batch is written under its batch id with a replace-on-rewrite store, so
a batch that is re-run after a failure replaces its own output instead of
adding to it.  Input files are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slipwatch import schema as S
from slipwatch.plans.notify import advance_baseline, history_store
from slipwatch.plans.snapshots import ExportHistory, file_stats, merge_file_stats
from slipwatch.session import release_cached
from slipwatch.sources.store import PartitionStore
from slipwatch.sources.workbooks import RECORD_SCHEMA, decode_workbooks


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), False)])


FILE_STATS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("rows_present", T.LongType()),
    T.StructField("first_sheet_row", T.LongType()),
    T.StructField("last_sheet_row", T.LongType()),
])


def landing_stores(spark: SparkSession, root: str) -> tuple[PartitionStore, PartitionStore, PartitionStore]:
    """Raw landed rows of both export tables, kept per micro-batch exactly as delivered.

    Rows are laid out by export day inside each batch, so a job reading a few
    days prunes the folders of all others.  The third store keeps each batch's
    per-file row counts and sheet-row range (one row per file and batch), so
    later batches merge those small tables instead of scanning every landed
    row again.
    """
    files = PartitionStore(spark, f"{root}/export_files", "batch_id", _with_batch(S.EXPORT_FILES_SCHEMA))
    rows = PartitionStore(spark, f"{root}/order_snapshots", "batch_id", _with_batch(S.ORDER_SNAPSHOTS_SCHEMA),
                          sub_partition="snapshot_date")
    stats = PartitionStore(spark, f"{root}/file_stats", "batch_id", _with_batch(FILE_STATS_SCHEMA))
    return files, rows, stats


def export_stream(files_stream: DataFrame, rows_stream: DataFrame) -> DataFrame:
    """One stream of both tables: each record carries a manifest row or a snapshot row."""
    file_t = S.EXPORT_FILES_SCHEMA
    row_t = S.ORDER_SNAPSHOTS_SCHEMA
    files = files_stream.select(
        F.lit("file").alias("kind"),
        F.struct(*[F.col(f.name) for f in file_t.fields]).alias("file"),
        F.lit(None).cast(row_t).alias("row"),
    )
    rows = rows_stream.select(
        F.lit("row").alias("kind"),
        F.lit(None).cast(file_t).alias("file"),
        F.struct(*[F.col(f.name) for f in row_t.fields]).alias("row"),
    )
    return files.unionByName(rows)


def land_batch(batch: DataFrame, batch_id: int, stores: tuple[PartitionStore, PartitionStore, PartitionStore]) -> list:
    """Store one micro-batch of deliveries; returns the export days it touched (one row per day)."""
    files_store, rows_store, stats_store = stores
    files = batch.where(F.col("kind") == "file").select("file.*").withColumn("batch_id", F.lit(batch_id))
    rows = batch.where(F.col("kind") == "row").select("row.*").withColumn("batch_id", F.lit(batch_id))
    files_store.write(files, [batch_id])
    rows_store.write(rows, [batch_id])
    stats = file_stats(rows_store.read([batch_id])).withColumn("batch_id", F.lit(batch_id))
    stats_store.write(stats, [batch_id])
    # The days come from the batch's manifest rows and per-file stats, both one row per file.
    touched = files_store.read([batch_id]).select("snapshot_date").unionByName(
        stats_store.read([batch_id]).select("snapshot_date")
    ).distinct()
    return sorted(r["snapshot_date"] for r in touched.collect() if r["snapshot_date"] is not None)


def landed_history(stores: tuple[PartitionStore, PartitionStore, PartitionStore]) -> ExportHistory:
    files_store, rows_store, stats_store = stores
    stats = merge_file_stats(stats_store.read().drop("batch_id"))
    return ExportHistory(rows_store.read().drop("batch_id"), files_store.read().drop("batch_id"), stats)


def refresh_history(history: PartitionStore, hist: ExportHistory, days: list) -> None:
    """Replace the touched days in the history: complete days with their snapshot, others are dropped."""
    recorded = advance_baseline(history, hist, days)
    dropped = sorted((set(days) - set(recorded)) & set(history.values()))
    if dropped:
        history.drop(dropped)


def stream_snapshot_ingest(spark: SparkSession, files_stream: DataFrame, rows_stream: DataFrame,
                           work_root: str, checkpoint: str, trigger_once: bool = True) -> PartitionStore:
    """Load deliveries as they land into the history of complete daily snapshots.

    Every micro-batch lands its raw rows, then re-derives the touched days from
    everything landed so far: a day enters the history once complete, and a
    later delivery that becomes a file's chosen copy replaces its day's rows.
    """
    stores = landing_stores(spark, f"{work_root}/landing")
    history = history_store(spark, f"{work_root}/history")

    def process(batch: DataFrame, batch_id: int) -> None:
        try:
            days = land_batch(batch, batch_id, stores)
            if days:
                refresh_history(history, landed_history(stores), days)
        finally:
            release_cached()

    writer = export_stream(files_stream, rows_stream).writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return history


def stream_workbook_ingest(spark: SparkSession, workbook_stream: DataFrame, work_root: str, checkpoint: str,
                           sheet: int | str = 0, trigger_once: bool = True) -> PartitionStore:
    """Decode workbooks as they land; each micro-batch's records are stored under its batch id.

    The file source's checkpoint lists the files already read, so a restart
    reads no file twice and skips none; a re-run batch replaces its records.
    """
    store = PartitionStore(spark, f"{work_root}/workbook_records", "batch_id", _with_batch(RECORD_SCHEMA))

    def process(batch: DataFrame, batch_id: int) -> None:
        store.write(decode_workbooks(batch, sheet).withColumn("batch_id", F.lit(batch_id)), [batch_id])

    writer = workbook_stream.select("path", "content").writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return store


def workbook_rows(store: PartitionStore) -> DataFrame:
    return store.read().where(F.col("kind") == "row").select("path", "sheet_row", *S.VALUE_COLUMNS)


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of one Parquet table as its files land.

    ``path`` is the table's folder, or a single Parquet file; for a file the
    stream watches its folder for files of that name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
