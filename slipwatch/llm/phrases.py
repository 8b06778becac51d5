"""Mining collocations: phrases whose words occur together more often than their parts would by chance.

Phrases are counted with weighted acyclic automata.  Each state stands for the beginning of some phrases and weighs as often
as these occur.  Every task turns its share of the texts into sorted phrases with counts; Spark brings together those that
begin alike, in order, and the automaton of each such range is built incrementally: a state is complete, and
leaves memory, once a phrase with another beginning follows.  The parts of a phrase are then looked up among the states.

A phrase is never more frequent than its parts.  So pairs are counted for frequent words only, and longer phrases for
frequent pairs only, by filters of a fixed size that may let more through but never less.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipwatch.llm.words import Words, mix, range_hashes, split_words
from slipwatch.session import new_work_dir

#: Words of the longest phrase.
LONGEST = 5
#: Bits of a filter, which is sent to every task.
FILTER_BITS = 1 << 25

_IDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_COUNTED = f"lang string, {', '.join(f'{w} bigint' for w in _IDS)}, n bigint"


def _folded() -> np.ndarray:
    """Lower-case A-Z, and a newline for each mark that ends a piece of text."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(b".,;:!?\n\x0b\x0c\r")] = 10
    return table


_FOLDED = _folded()


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language in ``docs`` (``text``, ``lang``).

    Texts are split at ``. , ; : ! ?`` and line ends, and then into words at spaces and tabs, without case of A-Z.  Candidates are
    phrases of 2 to 5 words that occur ``least`` times.  A phrase that occurs ``a`` times, cut into parts that occur ``l`` and
    ``r`` times, scores 1000 * a * n / (l * r), rounded down, where ``n`` counts all words; its lowest cut counts (ties: the
    first).  Candidates that always occur inside a longer one are left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``, ranked by score, then ``a``, then phrase.  A null language is ``und``; null texts have no words.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    docs = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = docs.mapInArrow(_words, "lang string, w1 bigint, word string, n bigint").groupBy("lang", "w1", "word").agg(F.sum("n").alias("n"))
    # Rare words are only needed for the total.
    rare = F.col("n") < least
    words = stored(words.groupBy("lang", F.when(~rare, F.col("w1")).alias("w1"), F.when(~rare, F.col("word")).alias("word")).agg(F.sum("n").alias("n")), "words")
    totals, words = words.groupBy("lang").agg(F.sum("n").alias("total")), words.where("w1 is not null")

    none = [F.lit(0).cast("bigint").alias(w) for w in _IDS]
    words = words.select("lang", "w1", *none[1:], "n", "word")
    pairs = docs.mapInArrow(partial(_phrases, _filter(words), 1, 2), _COUNTED).groupBy("lang", "w1", "w2").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.where(F.col("n") >= least).select("lang", "w1", "w2", *none[2:], "n"), "pairs")
    longer = docs.mapInArrow(partial(_phrases, _filter(pairs), 2, LONGEST), _COUNTED)
    longer = stored(longer.repartition("lang", *_IDS[:3]).sortWithinPartitions("lang", *_IDS).mapInArrow(partial(_states, 3, least), _COUNTED), "longer")
    phrases = pairs.union(longer)
    states = words.drop("word").union(phrases)

    # A phrase inside a much longer one is also inside one with a single word more, so that one settles it.
    inside = longer.select("lang", "n", F.explode(F.array(_part(0, -1), _part(1, None))).alias("part")).select("lang", "part.*", "n").distinct()
    open_phrases = phrases.join(inside, ["lang", *_IDS, "n"], "left_anti")
    scored = _score(open_phrases, states, totals)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    scored = scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank")
    spelled = scored.select("*", F.posexplode(F.array(*_IDS)).alias("at", "id")).where("id != 0").join(
        words.select("lang", F.col("w1").alias("id"), "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", *_IDS, "a", "l", "r", "total", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    place = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return spelled.withColumn("rank", place).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of each language in ``documents``."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _part(start: int, stop: int | None):
    """Some words of a phrase as a struct of all id columns."""
    words = F.filter(F.array(*_IDS), lambda w: w != 0)
    size = F.size(words) - start + (stop or 0)
    part = F.concat(F.slice(words, F.lit(start + 1), size), F.array_repeat(F.lit(0).cast("bigint"), LONGEST - size))
    return F.struct(*[part[i].alias(w) for i, w in enumerate(_IDS)])


def _score(phrases: DataFrame, states: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the counts of its lowest-scoring cut."""
    words = F.filter(F.array(*_IDS), lambda w: w != 0)
    cuts = phrases.withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    for side, ids in (("l", [F.when(F.col("k") > i, F.col(w)).otherwise(0) for i, w in enumerate(_IDS)]),
                      ("r", [F.coalesce(F.get(F.array(*_IDS), F.col("k") + i), F.lit(0)) for i in range(LONGEST)])):
        parts = states.select("lang", *[F.col(w).alias(f"{side}{w}") for w in _IDS], F.col("n").alias(side))
        cuts = cuts.select("*", *[x.alias(f"{side}{w}") for x, w in zip(ids, _IDS)]).join(parts, ["lang", *[f"{side}{w}" for w in _IDS]])
    # Products may pass 64 bits.
    cuts = cuts.join(totals, "lang").withColumn("score", F.expr(
        "(cast(1000 * a as decimal(19, 0)) * cast(total as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", *_IDS, "a", "total").agg(lowest).select("lang", *_IDS, "a", "total", "cut.score", "cut.l", "cut.r")


def _filter(counted: DataFrame) -> np.ndarray:
    """One bit for each word or pair of words in ``counted``, so at most ``FILTER_BITS`` in the driver."""
    key = F.col("w1").bitwiseXOR(F.shiftrightunsigned("w2", 25)).bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = counted.select(key.alias("key")).groupBy(F.shiftright("key", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(key & 63))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _passes(bits: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    key = (one ^ (two >> np.uint64(25))) & np.uint64(64 * len(bits) - 1)
    return (bits[key >> np.uint64(6)] >> (key & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a batch with their ids, languages (as places in the batch's dictionary), and where each piece of text starts."""
    code = batch.column("lang").dictionary_encode().indices.to_numpy()
    for words in split_words(batch.column("text"), _FOLDED):
        if not len(words.start):
            continue
        breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
        fresh = np.concatenate([[True], breaks[words.start[1:]] != breaks[words.end[:-1]]])
        fresh[words.first[:-1][np.diff(words.first) > 0]] = True
        yield words, np.maximum(words.hashes, 1), code[words.row + words.row_of()], np.append(np.flatnonzero(fresh), len(fresh))


def _names(batch: pa.RecordBatch) -> pa.Array:
    return batch.column("lang").dictionary_encode().dictionary


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each language, for each piece of the input."""
    for batch in batches:
        for words, ids, code, _ in _pieces(batch):
            _, at, times = np.unique(mix(ids + code.astype(np.uint64)), return_index=True, return_counts=True)
            data = words.data.tobytes()
            text = [data[a:b] for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
            yield pa.record_batch({
                "lang": _names(batch).take(pa.array(code[at])), "w1": ids[at].view(np.int64), "word": pa.array(text, pa.binary()).cast(pa.string()), "n": times})


def _phrases(bits: np.ndarray, known: int, longest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different phrases of some text, each with its count and as long as all its runs of ``known`` words pass the filter."""
    for batch in batches:
        for words, ids, code, first in _pieces(batch):
            at, stop = np.arange(len(ids)), np.repeat(first[1:], np.diff(first))
            frequent = _passes(bits, ids, np.append(ids[1:], ids[:1]) if known == 2 else np.zeros_like(ids))
            size, going = np.full(len(ids), known - 1), np.ones(len(ids), bool)
            for step in range(longest - known + 1):
                going &= (at + step + known <= stop) & frequent[np.minimum(at + step, len(ids) - 1)]
                size += going
            at = np.flatnonzero(size > known)
            size = size[at]
            _, chosen, times = np.unique(
                mix(range_hashes(ids, at, at + size) + code[at].astype(np.uint64)), return_index=True, return_counts=True)
            at, size = at[chosen], size[chosen]
            columns = {w: np.where(size > i, ids[np.minimum(at + i, len(ids) - 1)], 0).view(np.int64) for i, w in enumerate(_IDS)}
            yield pa.record_batch({"lang": _names(batch).take(pa.array(code[at])), **columns, "n": times})


def _states(shortest: int, least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States of ``shortest`` or more words that weigh ``least``, of the automaton of phrases that come in order."""
    path: dict[int, tuple[tuple, int]] = {}  # for each length, the state that may still grow

    def closed(states: list[tuple[tuple, int]]) -> pa.RecordBatch:
        states = [(key, n) for key, n in states if n >= least and key[-1]]
        ids = {w: pa.array([key[i] if i < len(key) else 0 for key, _ in states], pa.int64()) for i, w in enumerate(_IDS, 1)}
        return pa.record_batch({"lang": pa.array([key[0] for key, _ in states], pa.string()), **ids, "n": pa.array([n for _, n in states], pa.int64())})

    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch.column("lang").dictionary_encode()
        code, names = names.indices.to_numpy(), names.dictionary
        ids, n = [batch.column(w).to_numpy() for w in _IDS], batch.column("n").to_numpy()
        other, done = code[1:] != code[:-1], []
        for size in range(1, LONGEST + 1):
            other = other | (ids[size - 1][1:] != ids[size - 1][:-1])
            if size < shortest:
                continue
            start = np.concatenate([[0], np.flatnonzero(other) + 1])
            weight = np.add.reduceat(n, start)
            begin, end = ((names[code[row]].as_py(), *(int(w[row]) for w in ids[:size])) for row in (0, start[-1]))
            if size in path:
                if path[size][0] == begin:
                    weight[0] += path[size][1]
                else:
                    done.append(path[size])
            path[size] = end, int(weight[-1])
            start, weight = start[:-1], weight[:-1]
            keep = (weight >= least) & (ids[size - 1][start] != 0)
            start = start[keep]
            yield pa.record_batch({
                "lang": names.take(pa.array(code[start])), "n": weight[keep],
                **{w: ids[i][start] if i < size else np.zeros(len(start), np.int64) for i, w in enumerate(_IDS)}}).select(["lang", *_IDS, "n"])
        yield closed(done)
    yield closed(list(path.values()))
