"""Replace-on-rewrite partition store: each value holds exactly its latest write."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T

from slipwatch.sources.store import FOLD_EVERY, PartitionStore

SCHEMA = T.StructType([T.StructField("d", T.DateType()), T.StructField("v", T.StringType())])
A, B, C = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _rows(store):
    return sorted((r.d, r.v) for r in store.read().collect())


def test_latest_write_wins_and_others_are_untouched(spark, scratch):
    store = PartitionStore(spark, f"{scratch}/box", "d", SCHEMA)
    store.write(spark.createDataFrame([(A, "a1"), (B, "b1")], SCHEMA), [A, B])
    store.write(spark.createDataFrame([(B, "b2"), (B, "b3")], SCHEMA), [B])
    assert _rows(store) == [(A, "a1"), (B, "b2"), (B, "b3")]
    # A write with no rows empties the value it names.
    store.write(spark.createDataFrame([], SCHEMA), [A])
    assert _rows(store) == [(B, "b2"), (B, "b3")]
    # Replaying the same write gives the same contents.
    for _ in range(2):
        store.write(spark.createDataFrame([(C, "c1")], SCHEMA), [C])
    assert _rows(store) == [(B, "b2"), (B, "b3"), (C, "c1")]
    assert store.values() == [A, B, C]


@pytest.mark.parametrize("stray", [B, None])
@pytest.mark.parametrize("named", [[A], []])
def test_rows_outside_the_named_values_are_an_error(spark, scratch, stray, named):
    store = PartitionStore(spark, f"{scratch}/box", "d", SCHEMA)
    with pytest.raises(Exception, match="named"):
        store.write(spark.createDataFrame([(A, "a"), (stray, "b")], SCHEMA), named)
    assert _rows(store) == []


def test_empty_store_reads_empty_with_schema(spark, scratch):
    store = PartitionStore(spark, f"{scratch}/none", "d", SCHEMA)
    df = store.read()
    assert df.schema == SCHEMA and df.count() == 0


def test_dropped_values_are_no_longer_listed(spark, scratch):
    store = PartitionStore(spark, f"{scratch}/box", "d", SCHEMA)
    store.write(spark.createDataFrame([(A, "a"), (B, "b")], SCHEMA), [A, B], notes={A: "first"})
    store.drop([B, C])
    assert store.values() == [A] and store.notes() == {A: "first"} and _rows(store) == [(A, "a")]


def test_staged_rows_show_after_their_commit(spark, scratch):
    store = PartitionStore(spark, f"{scratch}/box", "d", SCHEMA)
    write_id = store.stage(spark.createDataFrame([(A, "a")], SCHEMA), [A])
    assert store.values() == [] and _rows(store) == []
    assert [tuple(r) for r in store.read_staged(write_id, [A, B]).collect()] == [(A, "a")]
    store.commit(write_id, [A])
    assert _rows(store) == [(A, "a")]


def test_a_read_opens_few_files_after_many_writes(spark, scratch, monkeypatch):
    store = PartitionStore(spark, f"{scratch}/box", "d", SCHEMA)
    for i in range(400):
        store.commit(f"write-{i}", [A + dt.timedelta(days=i % 30)])
    opened, load = [], store._load
    monkeypatch.setattr(store, "_load", lambda name: opened.append(name) or load(name))
    assert store.current_versions() == {A + dt.timedelta(days=i % 30): f"write-{i}" for i in range(370, 400)}
    assert len(opened) <= FOLD_EVERY + 1


@pytest.mark.parametrize("open_partitions", [100, 2])
def test_partitions_are_written_side_by_side(spark, scratch, monkeypatch, open_partitions):
    # Sorting a task's rows by partition first would need room for all of them.
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(setting)
    monkeypatch.setattr("slipwatch.sources.store.OPEN_PARTITIONS", open_partitions)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(spark.conf.get(setting)), write(self, path)))
    rows = [(day, f"{i}") for i in range(4) for day in (A, B, C)]
    store = PartitionStore(spark, f"{scratch}/box", "d", SCHEMA)
    store.write(spark.createDataFrame(rows, SCHEMA).coalesce(1), [A, B, C])
    assert _rows(store) == sorted(rows)
    assert seen == [str(open_partitions)] and spark.conf.get(setting) == before
