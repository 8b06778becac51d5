"""Readers for the landed tables, always with declared schemas.

``order_snapshots`` holds one row per sheet row of a delivered export file,
``order_line_ids`` the ERP's id of each such row's order line,
``export_files`` the delivery manifest of those files, ``workbooks`` the raw
export workbooks as a binary file listing, and ``recipients`` the mail
audiences.  Each reader selects only the declared columns, so the Parquet scan
prunes everything else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slipwatch import schema as S


def _read(spark: SparkSession, path: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(path)


def read_order_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.ORDER_SNAPSHOTS_SCHEMA)


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.EXPORT_FILES_SCHEMA)


def read_order_line_ids(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.ORDER_LINE_IDS_SCHEMA)


def read_workbooks_table(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.WORKBOOKS_SCHEMA)


def read_recipients(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, S.RECIPIENTS_SCHEMA)


@dataclass(frozen=True)
class Tables:
    """Paths of the landed tables in one folder, one Parquet dataset per table."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def order_snapshots(self, spark: SparkSession) -> DataFrame:
        return read_order_snapshots(spark, self.path("order_snapshots"))

    def export_files(self, spark: SparkSession) -> DataFrame:
        return read_export_files(spark, self.path("export_files"))

    def order_line_ids(self, spark: SparkSession) -> DataFrame:
        return read_order_line_ids(spark, self.path("order_line_ids"))

    def workbooks(self, spark: SparkSession) -> DataFrame:
        return read_workbooks_table(spark, self.path("workbooks"))

    def recipients(self, spark: SparkSession) -> DataFrame:
        return read_recipients(spark, self.path("recipients"))
