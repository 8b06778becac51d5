"""A Parquet table partitioned by a date column whose partitions are replaced as one unit.

Plain Parquet cannot replace a partition atomically: an overwrite deletes the
old files before the new ones exist, and a dynamic partition overwrite with no
rows leaves the old rows in place.  Here every write goes to a folder of its
own, and only then is a small commit file written (to a temporary name, then
renamed) that lists which partition values the write replaces.  A reader takes,
for each value, the files of the latest commit naming it.  So readers never see
a half-written value, a write without rows for a value empties it, and values a
write does not name are untouched.  Older versions stay in place as an audit
trail; nothing is ever deleted.

Commits are numbered, so their order does not depend on any clock.  After
``FOLD_EVERY`` commits a new folder of them starts with a file that holds the
whole state, and readers open only the files of the latest folder.  A store has
one writer at a time.

Files are accessed through the Hadoop FileSystem of the session, so the store
works on any shared file system the cluster uses.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Commits in one folder.
FOLD_EVERY = 50
#: Partitions that one task writes side by side.  Only rows of further ones are sorted before they are written.
OPEN_PARTITIONS = 100


@contextmanager
def _side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within this context, tasks write rows to their partitions as they come instead of sorting them first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class PartitionStore:
    """Partitions by ``column`` (a date or an integer); ``write`` replaces the named values, ``read`` the current rows."""

    def __init__(self, spark: SparkSession, root: str, column: str, schema: T.StructType,
                 sub_partition: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.column = column
        # A second column laid out as folders inside each value, so filters on it prune folders too.
        self.sub_partition = sub_partition
        self.schema = schema
        self._dtype = schema[column].dataType
        self._is_date = isinstance(self._dtype, T.DateType)
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # Layout: <root>/data/write=<id>/<column>=<value>[/<sub_partition>=<v>]/part-*.parquet,
    # <root>/_commits/<folder>/state.json and <root>/_commits/<folder>/<number>.json

    def write(self, df: DataFrame, values: Iterable, notes: dict | None = None) -> str:
        """Replace the partitions ``values`` with the rows of ``df`` (rows outside them are an error)."""
        values = sorted(set(values))
        write_id = self.stage(df, values)
        self.commit(write_id, values, notes)
        return write_id

    def stage(self, df: DataFrame, values: Iterable) -> str:
        """Write rows that readers do not see before ``commit`` names the write."""
        values = sorted(set(values))
        write_id = uuid.uuid4().hex
        rows = df.select(*[f.name for f in self.schema.fields])
        if not values:
            if rows.take(1):
                raise ValueError(f"rows to write, but no {self.column} named")
            return write_id
        named = F.col(self.column).isin(*[F.lit(v) for v in values])
        stray = F.raise_error(F.concat(F.lit(f"row outside the named values of {self.column}: "),
                                       F.coalesce(F.col(self.column).cast("string"), F.lit("null"))))
        allowed = rows.withColumn(self.column, F.when(named, F.col(self.column)).otherwise(
            stray.cast(self.schema[self.column].dataType)))
        parts = [self.column, *([self.sub_partition] if self.sub_partition else [])]
        with _side_by_side(allowed.sparkSession):
            allowed.write.mode("errorifexists").option("compression", "zstd").partitionBy(*parts).parquet(f"{self.root}/data/write={write_id}")
        return write_id

    def commit(self, write_id: str, values: Iterable, notes: dict | None = None) -> None:
        """Make the staged write the current version of ``values``; ``notes`` keeps a short text for some of them."""
        notes = notes or {}
        self._append({self._encode(v): [write_id, notes.get(v)] for v in values})

    def drop(self, values: Iterable) -> None:
        """Forget ``values``: they are no longer listed, and have no rows."""
        self._append({self._encode(v): None for v in values})

    def _append(self, changes: dict) -> None:
        folder, commits = self._latest()
        if len(commits) == FOLD_EVERY:
            state, folder, commits = self._state(), folder + 1, []
            self._save(f"{folder}/state.json", state)
        self._save(f"{folder}/{len(commits)}.json", changes)

    def _encode(self, v) -> str:
        return v.isoformat() if self._is_date else str(int(v))

    def _decode(self, text: str):
        return date.fromisoformat(text) if self._is_date else int(text)

    def _numbers(self, path: str) -> list[int]:
        """Numbers that name files or folders in ``path``, in order."""
        folder = self._Path(f"{self.root}/_commits/{path}".rstrip("/"))
        if not self._fs.exists(folder):
            return []
        names = (status.getPath().getName().removesuffix(".json") for status in self._fs.listStatus(folder))
        return sorted(int(name) for name in names if name.isdigit())

    def _latest(self) -> tuple[int, list[int]]:
        """The latest folder of commits and the numbers of those in it."""
        folder = max([0, *self._numbers("")])
        return folder, self._numbers(str(folder))

    def _save(self, name: str, content: dict) -> None:
        final, tmp = (self._Path(f"{self.root}/_commits/{n}") for n in (name, f"_tmp-{uuid.uuid4().hex}"))
        self._fs.mkdirs(final.getParent())
        out = self._fs.create(tmp, False)
        out.write(bytearray(json.dumps(content).encode("utf-8")))
        out.close()
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            raise OSError(f"could not commit {final}: is there a second writer?")

    def _load(self, name: str) -> dict:
        stream = self._fs.open(self._Path(f"{self.root}/_commits/{name}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _state(self) -> dict:
        """For each encoded value, its current write and note, or null once dropped."""
        folder, commits = self._latest()
        state = self._load(f"{folder}/state.json") if folder else {}
        for number in commits:
            state.update(self._load(f"{folder}/{number}.json"))
        return {value: version for value, version in state.items() if version}

    def current_versions(self) -> dict:
        """For each value, the write that holds its rows."""
        return {self._decode(value): write_id for value, (write_id, _) in self._state().items()}

    def notes(self) -> dict:
        """The note of each value, null where its write gave none."""
        return {self._decode(value): note for value, (_, note) in self._state().items()}

    def values(self) -> list:
        return sorted(self.current_versions())

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Current rows of the store (of ``values`` only, when given)."""
        versions = self.current_versions()
        return self._rows(versions if values is None else {v: versions[v] for v in set(values) if v in versions})

    def read_staged(self, write_id: str, values: Iterable) -> DataFrame:
        """Rows of one write, committed or not."""
        return self._rows(dict.fromkeys(values, write_id))

    def _rows(self, versions: dict) -> DataFrame:
        paths = [f"{self.root}/data/write={write_id}/{self.column}={self._encode(v)}" for v, write_id in sorted(versions.items())]
        paths = [p for p in paths if self._fs.exists(self._Path(p))]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        data_fields = [f for f in self.schema.fields if f.name != self.column]
        df = self.spark.read.schema(T.StructType(data_fields)).option("basePath", f"{self.root}/data").parquet(*paths)
        return df.withColumn(self.column, F.col(self.column).cast(self._dtype)).select(
            *[f.name for f in self.schema.fields]
        )
