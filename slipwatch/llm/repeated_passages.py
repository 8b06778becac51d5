"""Removing passages that repeat across or within documents, with FM-indexes over shards of the text.

A window of 35 words that also starts anywhere else is repeated, and its words go.  Windows are dealt to
shards by their smallest 10-word hash, so equal windows meet; neighbouring windows with the same hash travel
as one segment, and only segments whose hash occurs twice travel at all.  Each shard indexes its segments and
reads off, for every segment, the runs of words that occur at least twice.  Where one hash has more segments than an
index should hold, as with a passage that very many documents share, its windows are counted one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwatch.llm.fm_index import FMIndex
from slipwatch.llm.words import Words, gram_hashes, split_words

WINDOW = 35
ANCHOR = 10
#: Words in one index, about; a shard with more builds several, each over whole groups of segments.  No larger group is
#: indexed.
INDEX_WORDS = 1_000_000


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """What is left of each document without its repeated passages.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (lowercase hex) and ``kept``, the
    remaining words joined by single spaces.  Equal texts repeat each other.  A null text has no words.
    """
    digest = F.unhex(F.md5("text"))
    texts = docs.where("text is not null").select(digest.alias("digest"), "text").groupBy("digest").agg(
        F.first("text").alias("text"), (F.count("*") > 1).alias("copied"))
    # Every step below takes all columns of ``texts``, so that one shuffle of the texts serves them all.
    runs = texts.mapInArrow(
        lambda batches: _runs(batches, window), "anchor bigint, digest binary, first int, words int, times int")
    shared = runs.groupBy("anchor").agg(F.sum("times").alias("times"), F.sum("words").alias("size")).where("times > 1")
    shared = shared.select("anchor", (F.col("size") > INDEX_WORDS).alias("large"))
    wanted = runs.join(shared, "anchor").groupBy("digest").agg(
        F.collect_list(F.when(~F.col("large"), F.struct("first", "words", "anchor"))).alias("runs"),
        F.collect_list(F.when(F.col("large"), F.struct("first", "words"))).alias("large"))
    wanted = texts.join(wanted, "digest")
    segments = wanted.where(F.size("runs") > 0).mapInArrow(_segments, "anchor bigint, digest binary, first int, segment string")
    repeats = segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _repeats(batches, window), "digest binary, first int, last int")
    windows = wanted.where(F.size("large") > 0).mapInArrow(
        lambda batches: _windows(batches, window), "window bigint, digest binary, first int")
    # Counts combine before the shuffle, and the join spreads a window with very many places over several tasks.
    twice = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window")
    repeats = repeats.union(windows.join(twice, "window").select("digest", "first", F.col("first") + window))
    repeats = repeats.groupBy("digest").agg(F.collect_list(F.struct("first", "last")).alias("repeats"))
    kept = texts.join(repeats, "digest", "left").mapInArrow(
        lambda batches: _keep(batches, window), "digest binary, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
    return docs.select("doc_id", digest.alias("digest")).join(kept, "digest", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_words", "n_removed")],
        F.coalesce("kept_sha256", F.sha2(F.lit(""), 256)).alias("kept_sha256"), F.coalesce("kept", F.lit("")).alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document in ``documents`` repeat, and a checksum of the rest."""
    return drop_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")


def _runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with the same anchor: its hash, the first word and the words covered.

    ``times`` is 2 where the anchor may occur again inside the run, as in text that repeats a few words.
    """
    anchor = min(ANCHOR, window)
    for batch in batches:
        for words in split_words(batch.column("text")):
            _, grams = gram_hashes(words.hashes, np.array([0, len(words.hashes)]), anchor)
            least, span = grams, 1
            while len(least) and span < window - anchor + 1:
                step = min(span, window - anchor + 1 - span)
                least, span = np.minimum(least[:-step], least[step:]), span + step
            again = np.zeros(len(grams) + 1, bool)
            for apart in range(1, span):
                again[1 + apart :] |= grams[apart:] == grams[:-apart]
            again = np.cumsum(again)
            row = words.row_of()
            at = np.arange(len(least))
            at = at[row[at] == row[at + window - 1]] if len(at) else at
            if not len(at):
                continue
            row, least = row[at], least[at]
            begin = np.flatnonzero((np.diff(least, prepend=~least[:1]) != 0) | (np.diff(row, prepend=-1) != 0))
            count = np.diff(begin, append=len(at))
            within = again[np.minimum(at[begin] + count - 1 + span, len(again) - 1)] > again[at[begin]]
            yield pa.RecordBatch.from_arrays([
                pa.array(least[begin].view(np.int64)), batch.column("digest").take(pa.array(words.row + row[begin])),
                pa.array((at[begin] - words.first[row[begin]]).astype(np.int32)),
                pa.array((count + window - 1).astype(np.int32)),
                pa.array(np.where(within | (count > span), 2, 1).astype(np.int32))], ["anchor", "digest", "first", "words", "times"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted run."""
    for batch in batches:
        runs = batch.column("runs")
        bounds, flat = runs.offsets.to_numpy(), runs.values
        first, count = (flat.field(name).to_numpy() for name in ("first", "words"))
        for words in split_words(batch.column("text")):
            own = slice(bounds[words.row], bounds[words.row + words.rows])
            row = np.repeat(np.arange(words.rows), np.diff(bounds[words.row : words.row + words.rows + 1]))
            at = words.first[row] + first[own]
            start, end = words.start[at], words.end[at + count[own] - 1]
            data = words.data.tobytes()
            yield pa.RecordBatch.from_arrays([
                flat.field("anchor")[own], batch.column("digest").take(pa.array(words.row + row)), pa.array(first[own]),
                pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()).cast(pa.string())],
                ["anchor", "digest", "first", "segment"])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The hash of each window in the large runs, and its first word."""
    for batch in batches:
        runs = batch.column("large")
        bounds, flat = runs.offsets.to_numpy(), runs.values
        first, count = (flat.field(name).to_numpy() for name in ("first", "words"))
        for words in split_words(batch.column("text")):
            own = slice(bounds[words.row], bounds[words.row + words.rows])
            row = np.repeat(np.arange(words.rows), np.diff(bounds[words.row : words.row + words.rows + 1]))
            begin = words.first[row] + first[own]
            inside = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(inside, begin, 1)
            np.add.at(inside, begin + count[own] - window + 1, -1)
            at, hashes = words.grams(window)
            wanted = np.cumsum(inside)[at] > 0
            at, hashes = at[wanted], hashes[wanted]
            row = words.row_of()[at]
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), batch.column("digest").take(pa.array(words.row + row)),
                pa.array((at - words.first[row]).astype(np.int32))], ["window", "digest", "first"])


def _repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Repeated runs of words in segments that come ordered by anchor."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size >= INDEX_WORDS:
            # Segments that share the last anchor held stay together.
            anchors = batch.column("anchor").to_numpy()
            same = int(np.searchsorted(anchors, held[-1].column("anchor")[-1].as_py(), "right"))
            held.append(batch.slice(0, same))
            batch = batch.slice(same)
            if batch.num_rows:
                yield from _index(held, window)
                held, size = [], 0
        if batch.num_rows:
            held.append(batch)
            size += batch.column("segment").nbytes // 6
    if held:
        yield from _index(held, window)


def _index(batches: list[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches).combine_chunks()
    pieces: list[Words] = list(split_words(table["segment"].combine_chunks()))
    codes = np.concatenate([w.hashes for w in pieces])
    counts = np.concatenate([np.diff(w.first) for w in pieces])
    first = np.concatenate([[0], np.cumsum(counts)])
    # Equal segments are indexed once.  They repeat from end to end; the index finds the others' repeats.
    names = np.array([hashlib.md5(codes[a:b].tobytes()).digest() for a, b in zip(first, first[1:])])
    _, chosen, kind, times = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    single = times[kind] == 1
    whole = np.flatnonzero(~single)
    found = [(whole, np.zeros(len(whole), np.int64), counts[whole])]
    if single.any():
        chosen = np.sort(chosen)
        inside = np.zeros(len(counts), bool)
        inside[chosen] = True
        kept = codes[np.repeat(inside, counts)]
        index = FMIndex(kept, np.concatenate([[0], np.cumsum(counts[chosen])]))
        alone = np.flatnonzero(single)
        segment, start, end = index.repeats(
            codes[np.repeat(single, counts)], np.concatenate([[0], np.cumsum(counts[alone])]), window)
        found.append((alone[segment], start, end))
    row, start, end = (np.concatenate(x) for x in zip(*found))
    offset = table["first"].to_numpy()[row]
    yield pa.RecordBatch.from_arrays([
        table["digest"].combine_chunks().take(pa.array(row)), pa.array((offset + start).astype(np.int32)),
        pa.array((offset + end).astype(np.int32))], ["digest", "first", "last"])


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, copied, repeats in zip(*(batch.column(c) for c in ("text", "copied", "repeats"))):
            words = text.as_py().encode().split()
            total = len(words)
            if copied.as_py() and total >= window:
                words = []
            elif repeats.is_valid:
                keep = np.ones(total, bool)
                for first, last in zip(*(repeats.values.field(i).to_pylist() for i in (0, 1))):
                    keep[first:last] = False
                words = list(compress(words, keep.tolist()))
            kept = b" ".join(words)
            out.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
        columns = [pa.array(list(c), t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
        if out:
            yield pa.RecordBatch.from_arrays([batch.column("digest"), *columns], ["digest", "n_words", "n_removed", "kept_sha256", "kept"])
