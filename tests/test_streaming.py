"""Streaming jobs end with the same outbox and history as the batch jobs, however files arrive."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from compare import spark_rows

from slipwatch import schema as S
from slipwatch.plans import notify as N
from slipwatch.plans.snapshots import ExportHistory
from slipwatch.sources.tables import Tables
from slipwatch.streaming import cycle, ingest


def _land(folder: str, table, name: str, parts: list[list[int]], key: str, start: int) -> int:
    os.makedirs(f"{folder}/{name}", exist_ok=True)
    for i, keys in enumerate(parts):
        piece = table.filter(pc.is_in(table[key], value_set=pa.array(keys)))
        pq.write_table(piece, f"{folder}/{name}/part-{start + i:04d}.parquet")
    return start + len(parts)


def _split_landing(data_root: str):
    """Two arrival phases: the first holds most deliveries, but one day's manifest row arrives later."""
    files = pq.read_table(f"{data_root}/sf0.001/export_files.parquet")
    rows = pq.read_table(f"{data_root}/sf0.001/order_snapshots.parquet")
    ids = sorted(files["file_id"].to_pylist())
    days = sorted(set(files["snapshot_date"].to_pylist()))
    late_day = days[len(days) // 2]
    late_ids = [i for i, d in zip(files["file_id"].to_pylist(), files["snapshot_date"].to_pylist()) if d == late_day]
    early = [i for i in ids if i not in late_ids]
    chunks = [early[k:k + 7] for k in range(0, len(early), 7)]
    phase1 = (chunks[: len(chunks) // 2 + 1], [late_ids] + chunks[len(chunks) // 2 + 1:])
    return files, rows, phase1


def _run_both_phases(spark, data_root, scratch, job):
    landing = f"{scratch}/landing"
    files, rows, (first, second) = _split_landing(data_root)
    n = _land(landing, files, "export_files", [c for c in first if c], "file_id", 0)
    _land(landing, rows, "order_snapshots", [c for c in first + second[:1] if c], "file_id", 0)

    def run():
        f = ingest.table_stream(spark, f"{landing}/export_files", S.EXPORT_FILES_SCHEMA, max_files=2)
        r = ingest.table_stream(spark, f"{landing}/order_snapshots", S.ORDER_SNAPSHOTS_SCHEMA, max_files=3)
        return job(f, r)

    run()
    _land(landing, files, "export_files", [c for c in second if c], "file_id", n)
    _land(landing, rows, "order_snapshots", [c for c in second[1:] if c], "file_id", 100)
    run()
    return run()


def _batch_history(spark, data_root):
    t = Tables(f"{data_root}/sf0.001")
    return ExportHistory(t.order_snapshots(spark), t.export_files(spark))


def test_stream_snapshot_ingest_equals_batch(spark, data_root, scratch):
    work = f"{scratch}/work"
    store = _run_both_phases(
        spark, data_root, scratch,
        lambda f, r: ingest.stream_snapshot_ingest(spark, f, r, work, f"{work}/checkpoint"),
    )
    hist = _batch_history(spark, data_root)
    batch = N.ingest_snapshot_history(hist, N.history_store(spark, f"{scratch}/batch_history"))
    assert spark_rows(N.history_rows(store)) == spark_rows(batch)


def test_daily_cycle_equals_batch_messages(spark, data_root, scratch):
    work = f"{scratch}/work"
    recipients = Tables(f"{data_root}/sf0.001").recipients(spark)
    outbox = _run_both_phases(
        spark, data_root, scratch,
        lambda f, r: cycle.run_daily_cycle(spark, f, r, recipients, work, f"{work}/checkpoint"),
    )
    hist = _batch_history(spark, data_root)
    expected = N.messages_for_runs(hist, recipients, None)
    assert spark_rows(N.outbox_rows(outbox)) == spark_rows(expected.select(*[f.name for f in S.OUTBOX_SCHEMA.fields]))
