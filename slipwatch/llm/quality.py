"""Judging documents by how far they diverge from their language.

Two histograms of a document, its classes of characters and its use of the language's most common words, are compared with
those of all documents of that language by their Jensen-Shannon distance, from 0 (alike) to 1 (nothing in common).
Plain rules on length and repetition come first.  Histograms of short texts say little, so they are not judged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipwatch.llm.words import Words, mix, split_words

#: Fewest words of a document, and the largest share of them in repeated runs of three words.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Most common words of a language that are compared.
COMMON_WORDS = 50
#: Languages with most words that get a reference, which bounds what every task holds.
LANGUAGES = 1000
#: Histograms are judged from so many characters or words on.
LEAST_CHARACTERS, LEAST_COMPARED = 200, 50
#: Largest distances of a document that stays.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.3, 0.45

SYMBOLS = "#*$%&|<>"
_PUNCTUATION = ".,;:!?'\"()-"
#: Lower and upper case letters, digits, white space, punctuation, other ASCII, and three ranges beyond ASCII.
_CLASSES = 9


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: its class (the last one for bytes inside a character), whether it is a symbol, and its folded form."""
    byte = np.arange(256)
    classes = np.select(
        [(byte >= 97) & (byte <= 122), (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57), (byte == 32) | (byte >= 9) & (byte <= 13),
         np.isin(byte, list(_PUNCTUATION.encode())), byte < 128, byte < 192, byte < 0xCA, byte < 0xE0],
        [0, 1, 2, 3, 4, 5, _CLASSES, 6, 7], 8)
    folded = np.where(classes == 1, byte + 32, np.where(classes == 4, 32, byte)).astype(np.uint8)
    return classes, np.isin(byte, list(SYMBOLS.encode())), folded


_CLASS, _SYMBOL, _FOLDED = _tables()


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and a verdict for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Words are parted by white space.  Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word, equal to an earlier one), ``n_repeat_words`` (words in runs of three found more
    than once), ``base_failed`` (too short or too repetitive), ``kept``, ``class_distance`` and ``word_distance`` (null
    where not judged).  A null text is empty, so it fails.  Documents without a language are compared with each other, and
    those of a language beyond the ``LANGUAGES`` largest are judged by the plain rules only.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    judged = docs.mapInArrow(
        _measure(_references(docs)),
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "class_distance double, word_distance double")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    near = [F.coalesce(F.col(c) <= most, F.lit(True)) for c, most in (("class_distance", MOST_CLASS_DISTANCE), ("word_distance", MOST_WORD_DISTANCE))]
    return judged.select(
        *judged.columns[:6], failed.alias("base_failed"), (~failed & near[0] & near[1]).alias("kept"), "class_distance", "word_distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document in ``documents``."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each language: the share of each character class, its most common words as hashes, and their shares.

    What comes to the driver is bounded by the number of languages and of common words.
    """
    counts = docs.select("lang", "text").mapInArrow(_counts, "lang string, word boolean, item bigint, n bigint").groupBy(
        "lang", "word", "item").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", "word").orderBy(F.desc("n"), "item")
    top = counts.withColumn("at", F.row_number().over(order)).where(F.col("at") <= COMMON_WORDS)
    langs = top.groupBy("lang").agg(
        F.max(F.when(~F.col("word") & (F.col("item") == _CLASSES), F.col("n"))).alias("total"),
        *[F.map_from_entries(F.collect_list(F.when(kind, F.struct("item", "n")))).alias(name) for kind, name in ((F.col("word"), "words"), (~F.col("word"), "classes"))])
    found = {}
    for row in langs.orderBy(F.desc("total"), "lang").limit(LANGUAGES).collect():
        classes, words = np.array([row["classes"][i] for i in range(_CLASSES)]), sorted(row["words"].items())
        found[row["lang"]] = (
            classes / max(classes.sum(), 1), np.array([w for w, _ in words], np.int64), np.array([n for _, n in words]) / max(row["total"], 1))
    return found


def _class_counts(piece: Words) -> np.ndarray:
    rows = np.repeat(np.arange(piece.rows), np.diff(piece.bounds))
    return np.bincount(rows * (_CLASSES + 1) + _CLASS[piece.data], minlength=piece.rows * (_CLASSES + 1)).reshape(-1, _CLASSES + 1)[:, :-1]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each class of characters occurs in each language of a batch.

    The item after the last class is the number of words.
    """
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        code, names = langs.indices.to_numpy(), langs.dictionary
        classes, words = np.zeros((len(names), _CLASSES), np.int64), [[] for _ in names]
        for piece in split_words(batch.column("text")):
            np.add.at(classes, code[piece.row : piece.row + piece.rows], _class_counts(piece))
        for piece in split_words(batch.column("text"), _FOLDED):
            lang = code[piece.row : piece.row + piece.rows][piece.row_of()]
            for i in np.unique(lang):
                words[i].append(piece.hashes[lang == i])
        for i, name in enumerate(names.to_pylist()):
            items, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *words[i]]), return_counts=True)
            for word, item, times in ((True, items.view(np.int64), n), (False, np.arange(_CLASSES + 1), np.append(classes[i], n.sum()))):
                yield pa.record_batch({"lang": pa.repeat(name, len(item)), "word": pa.repeat(word, len(item)), "item": item, "n": times})


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The distance of each row of ``p`` from the same row of ``q``, both shares that sum to 1."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1) for x in (p, q)]
    return np.sqrt(np.clip((parts[0] + parts[1]) / 2, 0, 1))


def _measure(references: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    langs = {lang: i for i, lang in enumerate(references)}
    shares = np.array([c for c, _, _ in references.values()]).reshape(-1, _CLASSES)
    # Common words of all languages in one sorted list; the last column holds all other words.
    usual = np.zeros((len(langs), COMMON_WORDS + 1))
    for i, (_, words, share) in enumerate(references.values()):
        usual[i, : len(words)] = share
    usual[:, -1] = 1 - usual.sum(axis=1)
    keys = np.concatenate([np.zeros(0, np.uint64), *(_of_lang(w.view(np.uint64), i) for i, (_, w, _) in enumerate(references.values()))])
    places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(w)) for _, w, _ in references.values())])
    order = np.argsort(keys)
    keys, places = np.append(keys[order], 0), np.append(places[order], COMMON_WORDS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([langs.get(name, -1) for name in batch.column("lang").to_pylist()], np.int64)
            counts = np.zeros((batch.num_rows, 5), np.int64)
            distance = np.full((batch.num_rows, 2), np.nan)
            counts[:, 3] = [_repeated_lines(text.as_py()) for text in batch.column("text")]
            for piece in split_words(batch.column("text")):
                rows = slice(piece.row, piece.row + piece.rows)
                classes = _class_counts(piece)
                counts[rows, 0] = np.diff(piece.first)
                counts[rows, 1] = classes.sum(axis=1) - classes[:, 3]
                counts[rows, 2] = np.diff(np.concatenate([[0], np.cumsum(_SYMBOL[piece.data])])[piece.bounds])
                counts[rows, 4] = _repeated_words(piece)
                size = classes.sum(axis=1)
                fit = np.flatnonzero((lang[rows] >= 0) & (size >= LEAST_CHARACTERS))
                distance[piece.row + fit, 0] = jensen_shannon(classes[fit] / size[fit, None], shares[lang[rows][fit]])
            for piece in split_words(batch.column("text"), _FOLDED):
                row = piece.row_of()
                wanted = _of_lang(piece.hashes, lang[piece.row + row])
                at = np.searchsorted(keys[:-1], wanted)
                place = np.where(keys[at] == wanted, places[at], COMMON_WORDS)
                used = np.bincount(row * (COMMON_WORDS + 1) + place, minlength=piece.rows * (COMMON_WORDS + 1)).reshape(piece.rows, -1)
                size = used.sum(axis=1)
                fit = np.flatnonzero((lang[piece.row : piece.row + piece.rows] >= 0) & (size >= LEAST_COMPARED))
                distance[piece.row + fit, 1] = jensen_shannon(used[fit] / size[fit, None], usual[lang[piece.row + fit]])
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), **{name: counts[:, i] for i, name in enumerate(names)},
                **{name: pa.array(distance[:, i], from_pandas=True) for i, name in enumerate(["class_distance", "word_distance"])}})

    return measure


def _of_lang(hashes: np.ndarray, lang: np.ndarray | int) -> np.ndarray:
    return mix(hashes + np.uint64(0x9E3779B97F4A7C15) * np.asarray(lang, np.int64).astype(np.uint64))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(piece: Words) -> np.ndarray:
    """Words of each row that lie in a run of three words found more than once in that row."""
    at, hashes = piece.grams(3)
    row = piece.row_of()
    _, same, times = np.unique(_of_lang(hashes, row[at]), return_inverse=True, return_counts=True)
    at = at[times[same] > 1]
    covered = np.zeros(len(row), bool)
    for i in range(3):
        covered[at + i] = True
    return np.bincount(row[covered], minlength=piece.rows)
