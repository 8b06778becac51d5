"""Small snapshot tables for tests."""

from __future__ import annotations

import datetime as dt

from slipwatch import schema as S


def ts(text: str | None):
    if text is None or text == "":
        return None
    return dt.datetime.fromisoformat(text)


def snapshot_tables(spark, days: list[tuple[dt.date, list[dict]]], declared: bool = True):
    """Build an order_snapshots and an export_files table: one file per day holding the given rows in order."""
    rows, files = [], []
    for i, (day, lines) in enumerate(days):
        file_id = 1000 + i
        files.append(
            {
                "file_id": file_id,
                "snapshot_date": day,
                "source_file": f"{day:%Y%m%d}/export_S0.xlsx",
                "site": "S0",
                "declared_rows": len(lines) if declared else None,
                "exported_at": dt.datetime.combine(day, dt.time(5)),
                "received_at": dt.datetime.combine(day, dt.time(6)),
                "status": "loaded",
            }
        )
        for j, line in enumerate(lines):
            rec = {f.name: None for f in S.ORDER_SNAPSHOTS_SCHEMA.fields}
            rec.update(file_id=file_id, snapshot_date=day, sheet_row=j + 2,
                       last_modified=dt.datetime.combine(day, dt.time(4)))
            rec.update(line)
            rows.append(rec)
    snaps = spark.createDataFrame(rows, S.ORDER_SNAPSHOTS_SCHEMA) if rows else spark.createDataFrame(
        [], S.ORDER_SNAPSHOTS_SCHEMA)
    return snaps, spark.createDataFrame(files, S.EXPORT_FILES_SCHEMA)
