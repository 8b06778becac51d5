"""The incremental daily job: compare each completed day with its baseline as files arrive.

Each micro-batch of export deliveries is landed, then every run whose inputs
it may have changed is recomputed from all deliveries landed so far:

* the export days the batch touched (their chosen copies or completeness may
  have changed), and
* the next complete day after each of them (its baseline may have changed).

Those run dates' messages are replaced in the outbox, and only after that the
touched days are replaced in the snapshot history.  A day completed late is
therefore compared with its own baseline, and the following day's messages are
redone against it.  The streaming checkpoint and the replace-on-rewrite stores
make a restart, a rerun without new files or a replayed batch leave the same
outbox, each message once.  No watermark or state store is needed: the state
is the landed deliveries themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipwatch import schema as S
from slipwatch.plans.notify import history_store, messages_for_runs, outbox_store, write_outbox
from slipwatch.plans.snapshots import ExportHistory
from slipwatch.session import release_cached
from slipwatch.sources.store import PartitionStore
from slipwatch.streaming.ingest import export_stream, land_batch, landed_history, landing_stores, refresh_history


def runs_to_redo(hist: ExportHistory, touched: list) -> list:
    """Touched days plus, for each, the next complete day after it (whose baseline may have moved)."""
    complete = [r["snapshot_date"] for r in hist.day_rows if r["complete"]]
    redo = set(touched)
    for d in touched:
        later = [c for c in complete if c > d]
        if later:
            redo.add(later[0])
    return sorted(redo)


def run_daily_cycle(spark: SparkSession, files_stream: DataFrame, rows_stream: DataFrame, recipients: DataFrame,
                    work_root: str, checkpoint: str, page_size: int = S.DEFAULT_PAGE_SIZE,
                    title: str = S.MESSAGE_TITLE, trigger_once: bool = True) -> PartitionStore:
    """Run the cycle over the deliveries landed so far (``trigger_once``) or continuously; returns the outbox."""
    stores = landing_stores(spark, f"{work_root}/landing")
    outbox = outbox_store(spark, f"{work_root}/outbox")
    history = history_store(spark, f"{work_root}/history")

    def process(batch: DataFrame, batch_id: int) -> None:
        try:
            touched = land_batch(batch, batch_id, stores)
            if not touched:
                return
            hist = landed_history(stores)
            hist.stored = history
            redo = runs_to_redo(hist, touched)
            messages = messages_for_runs(hist, recipients, redo, page_size, per_rep=False, title=title)
            write_outbox(outbox, messages, redo)
            refresh_history(history, hist, touched)
        finally:
            release_cached()

    writer = export_stream(files_stream, rows_stream).writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return outbox
