"""Near-duplicate documents by Order MinHash and banded alignment.

Two texts are near duplicates if their sequences of five-word shingles align well: with ``m`` shingles
matched in order, ``m / (n1 + n2 - m)`` is at least 0.8.  Candidates come from Order MinHash sketches: each
of several tables keeps the two shingles with the smallest hashes, in text order, and texts with the
same two shingles in the same order meet.  Shingles that repeat inside a text are numbered, so repeats
count.  A class joins everything that near-duplicate links connect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwatch.llm.components import connected_components
from slipwatch.llm.words import mix, split_words
from slipwatch.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At similarity 0.8, two texts share both shingles of one table with probability 0.64; with 10 tables
#: they fail to meet once in 27,000 cases.
TABLES = 10
#: Texts in one block, about, where all texts of a bucket are compared.
BLOCK_TEXTS = 256
#: Different shingles counted at a time.
_COLUMNS = 4096

_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest doc_id in the class)
    and ``class_size`` (rows in the class).  Equal texts always share a class, empty ones included.  A
    null text equals nothing: its row is a class of its own.  Other columns are ignored.
    """
    rows = docs.select("doc_id", _digest("text").alias("digest"))
    roots = connected_components(_links(docs, _distinct_texts(docs), similarity))
    rows = rows.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
        "doc_id", F.coalesce("root", "digest").alias("root"))
    classes = rows.where("root is not null").groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "root", "left").select(
        "doc_id",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the smallest doc_id.

    Rows with a null text all stay.  Columns and their order are kept, whatever their names.
    """
    texts = _distinct_texts(docs)
    roots = connected_components(_links(docs, texts, similarity))
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    members = texts.select("digest", "doc_id").join(roots.withColumnRenamed("node", "digest"), "digest")
    gone = members.join(members.groupBy("root").agg(F.min(first).alias("kept")), "root").where(
        "digest != kept.digest").select("digest")
    kept = texts.join(gone, "digest", "left_anti").select("doc.*")
    return kept.unionByName(docs.where("text is null")) if len(set(docs.columns)) == len(docs.columns) else kept.union(
        docs.where("text is null"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document in ``documents``."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _digest(text: str):
    return F.unhex(F.md5(F.col(text)))


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Each different text once, with the row that has the smallest doc_id."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.struct(*docs.columns).alias("doc"))
    rows = docs.where("text is not null").select(_digest("text").alias("digest"), row.alias("row"))
    return rows.groupBy("digest").agg(F.min_by("row", F.struct("row.no_id", "row.doc_id")).alias("row")).select(
        "digest", "row.doc_id", "row.doc")


def _links(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of digests whose texts are near duplicates, enough of them to connect each class.

    In each bucket, every text is first compared with two hubs drawn anew for each table.  Where that leaves the
    bucket in several parts, as with texts that share a template, all its texts of different parts are compared.
    """
    checkpoint_root(texts.sparkSession)
    texts = texts.select("digest", F.col("doc.text").alias("text"))
    # Copies are sketched again, which costs less than bringing them together first: only sketches are shuffled here.
    sketches = docs.where("text is not null").select(_digest("text").alias("digest"), "text").mapInArrow(
        _sketch, "digest binary, bucket long").distinct().checkpoint()
    drawn = F.struct(F.xxhash64("digest", "bucket").alias("draw"), "digest")
    hubs = sketches.groupBy("bucket").agg(F.min(drawn).alias("one"), F.max(drawn).alias("two")).where("one != two")
    pairs = (
        sketches.join(hubs, "bucket")
        .select("digest", F.explode(F.array("one.digest", "two.digest")).alias("hub"))
        .select(F.least("digest", "hub").alias("a"), F.greatest("digest", "hub").alias("b"))
        .where("a != b").distinct()
    )
    one, two = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    roots = connected_components(pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        lambda batches: _verify(batches, similarity), "a binary, b binary"))
    blocks = _open_blocks(sketches, roots).join(texts, "digest").groupBy("bucket", "low", "high")
    return roots.toDF("a", "b").union(blocks.applyInArrow(lambda block: _compare(block, similarity), "a binary, b binary"))


def _open_blocks(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of buckets in several parts, dealt so that any two of different parts meet in some pair of blocks.

    Texts of a bucket's largest part need not meet each other, so a large class costs little.
    """
    placed = sketches.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
        "bucket", "digest", F.coalesce("root", "digest").alias("root"))
    parts = placed.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("inside"), F.sum("n").alias("n")).where("n > inside")
    parts = parts.select(
        "bucket", "main", F.expr(f"ceil((n - inside) / {BLOCK_TEXTS})").alias("others"), F.expr(f"ceil(inside / {BLOCK_TEXTS})").alias("mains"))
    return placed.join(parts, "bucket").withColumn("draw", F.xxhash64("digest", "bucket")).withColumn(
        "block", F.expr("if(root = main, others + pmod(draw, mains), pmod(draw, others))")).select(
        "digest", "bucket", "root", "block", F.explode(F.expr("sequence(0, if(root = main, 0, mains) + others - 1)")).alias("other")).select(
        "digest", "bucket", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _compare(block: pa.Table, similarity: float) -> pa.Table:
    """Near duplicates among texts of different parts, enough of them to connect the parts."""
    digests, part, side = block["digest"], *(
        block[name].combine_chunks().dictionary_encode().indices.to_numpy().copy() for name in ("root", "block"))
    shingles = list(_shingles(block["text"].combine_chunks()))
    counts = np.array([len(x) for x in shingles])
    # Values matched in order are at most as many as the values that both have.
    enough = _common(shingles, counts) >= similarity * (counts[:, None] + counts) / (1 + similarity) - 1e-6
    apart = (side[:, None] != side) | (side.max() == 0)
    found = []
    for i, j in np.argwhere(np.triu(enough & apart & (part[:, None] != part), 1)).tolist():
        if part[i] != part[j] and aligned_similarity(shingles[i], shingles[j], similarity) >= similarity:
            part[part == part[j]] = part[i]
            found.append((i, j))
    one, two = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": digests.take(pa.array(one)), "b": digests.take(pa.array(two))})


def _common(shingles: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """How many values each two sequences have in common, repeats included."""
    row = np.repeat(np.arange(len(counts)), counts)
    _, code, times = np.unique(_number_repeats(np.concatenate(shingles), row), return_inverse=True, return_counts=True)
    shared = times > 1
    row, code = row[shared[code]], (np.cumsum(shared) - 1)[code[shared[code]]]
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    common = np.zeros((len(counts), len(counts)), np.float32)
    for begin in range(0, int(shared.sum()), _COLUMNS):
        own = slice(*np.searchsorted(code, [begin, begin + _COLUMNS]))
        has = np.zeros((len(counts), min(_COLUMNS, int(shared.sum()) - begin)), np.float32)
        has[row[own], code[own] - begin] = 1
        common += has @ has.T
    return common


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, TABLES + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
    for batch in batches:
        for words in split_words(batch.column("text")):
            at, shingle = words.grams(SHINGLE_WORDS, short=True)
            if not len(at):
                continue
            row = words.row_of()[at]
            begin = np.flatnonzero(np.diff(row, prepend=-1))
            counts = np.diff(begin, append=len(row))
            label = _number_repeats(shingle, row)
            buckets = []
            for factor in factors:
                draw = label * factor
                one = _take_least(draw, begin, counts)
                two = np.where(counts > 1, _take_least(draw, begin, counts), one)
                low, high = shingle[np.minimum(one, two)], shingle[np.maximum(one, two)]
                buckets.append(mix(mix(low + factor) + high))
            rows = pa.array(np.tile(words.row + row[begin], len(factors)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest").take(rows), pa.array(np.concatenate(buckets).view(np.int64))], ["digest", "bucket"])


def _number_repeats(shingle: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that tell a shingle's first occurrence in its row from its second, and so on."""
    key = mix(shingle + row.astype(np.uint64) * np.uint64(0x8EBC6AF09C88C6E3))
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return shingle
    at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key)
    at = at[np.argsort(key[at], kind="stable")]
    begin = np.flatnonzero(np.diff(key[at], prepend=~key[at[:1]]))
    nth = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
    label = shingle.copy()
    label[at] = np.where(nth > 0, mix(shingle[at] + nth.astype(np.uint64)), shingle[at])
    return label


def _take_least(draw: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where each row's smallest draw is; it is then taken out of the draws."""
    hits = np.flatnonzero(draw == np.repeat(np.minimum.reduceat(draw, begin), counts))
    hits = hits[np.searchsorted(hits, begin)]
    draw[hits] = _TOP
    return hits


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        one, two = (_shingles(batch.column(name)) for name in ("text_a", "text_b"))
        good = [i for i, (x, y) in enumerate(zip(one, two)) if aligned_similarity(x, y, similarity) >= similarity]
        yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))


def _shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in split_words(texts):
        at, shingle = words.grams(SHINGLE_WORDS, short=True)
        yield from np.split(shingle, np.searchsorted(at, words.first[1:-1]))


def aligned_similarity(x: np.ndarray, y: np.ndarray, least: float) -> float:
    """Values of two sequences matched in order, over all values of both less those matched.

    Exact if it is ``least`` or more; else some number below ``least``.
    """
    if len(x) > len(y):
        x, y = y, x
    if not len(y):
        return 1.0
    if len(x) < least * len(y):
        return 0.0
    need = least * (len(x) + len(y)) / (1 + least)  # as many matches make the similarity ``least``
    same = x == y[: len(x)]
    head = len(x) if same.all() else int(np.argmin(same))
    x, y, total = x[head:], y[head:], len(x) + len(y)
    tail = 0
    if len(x):
        same = x[::-1] == y[::-1][: len(x)]
        tail = len(x) if same.all() else int(np.argmin(same))
        x, y = x[: len(x) - tail], y[: len(y) - tail]
    matched = head + tail
    if len(x) and matched + np.isin(x, y).sum() >= need - 1e-9:
        matched += _band_matches(x, y, int(total - 2 * need) + 1)
    return matched / (total - matched)


#: Rows of the alignment between two moves of its band.
_BAND_STEP = 512


def _band_matches(x: np.ndarray, y: np.ndarray, width: int) -> int:
    """Length of the longest common subsequence that strays at most ``width`` places from the diagonal.

    A bit of ``gain`` is 0 where the best match count rises from one place of ``x`` to the next.  One
    row of the alignment takes a few operations on whole numbers as long as the band.
    """
    codes, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    places: dict[int, list[int]] = {}
    for i, code in enumerate(at[: len(x)].tolist()):
        places.setdefault(code, []).append(i)
    rows, matched, low, high, gain = at[len(x):].tolist(), 0, 0, 0, 0
    for begin in range(0, len(rows), _BAND_STEP):
        part = rows[begin : begin + _BAND_STEP]
        left, right = min(max(begin - width, low), len(x)), min(begin + _BAND_STEP + width, len(x))
        passed = gain & ((1 << (left - low)) - 1)
        matched += left - low - passed.bit_count()
        gain = (gain >> (left - low)) | (((1 << (right - high)) - 1) << (high - left) if high >= left else (1 << (right - left)) - 1)
        low, high = left, right
        full = (1 << (high - low)) - 1
        masks = {code: sum(1 << (i - low) for i in places.get(code, ()) if low <= i < high) for code in set(part)}
        for code in part:
            if mask := masks[code]:
                hit = gain & mask
                gain = ((gain + hit) | (gain - hit)) & full
    return matched + (high - low) - gain.bit_count()
