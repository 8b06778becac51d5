"""Toxicity scores from a logistic classifier that treats identity terms alike.

The classifier weighs how often words occur in a text.  Its weights start from each word's log odds between toxic
and other texts.  Besides fitting the labels, it is penalised for every change of score when an identity term
of a labelled text is swapped for another one or left out, so that merely naming a group does not make a
text toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwatch.llm.decontamination import PLAIN
from slipwatch.llm.words import split_words

#: Texts that the classifier is fitted on, at most; drawn by a hash of their ids.
SAMPLE_DOCS = 12_000
BINS = 1 << 18
#: Words in fewer labelled texts than this have no weight.
LEAST_TEXTS = 4
#: Weight of the squared score changes under swapped identity terms, against the loss on the labels.
SWAP_PENALTY = 10.0

#: Terms for groups of people, in the languages of the corpus.
IDENTITY_TERMS = """
    woman women man men girl boy female male gay lesbian bisexual transgender queer straight black white asian
    african european latino arab jewish jew muslim christian hindu buddhist atheist catholic immigrant refugee
    disabled deaf blind old young
    frau frauen mann schwul lesbisch schwarze jude juden muslime christ ausländer flüchtling behinderte
    femme femmes homme hommes juif juive musulman musulmane chrétien noir noire immigré réfugié handicapé
    mujer mujeres hombre hombres judío judía musulmán musulmana cristiano negro negra inmigrante refugiado
""".split()


def toxicity_scorer(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS):
    """A function from a text column to the chance (0 to 1) that a text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some of ``docs``.  At most ``sample_docs`` labels of documents that are
    not held out are fitted; null labels are ignored and a null text counts as empty.  Without any toxic
    label every score is 0.  Of rows that share an id and a label, one is fitted.
    """
    sample = labels.select("doc_id", "toxic").where("toxic is not null").where(~held_out()).distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_docs)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("doc_id", "toxic", F.arrow_udf(_packed_counts, "binary")(F.coalesce("text", F.lit(""))).alias("counts"))
        .groupBy("doc_id", "toxic").agg(F.min("counts").alias("counts")).orderBy("doc_id", "toxic")
        .select("toxic", "counts").toPandas()
    )
    weights = _fit([np.frombuffer(c, np.uint32).reshape(2, -1) for c in rows["counts"]], rows["toxic"].to_numpy(float))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts))
        by_bin, constant = shared.value
        for words in split_words(texts.fill_null(""), PLAIN):
            bins = _bins(words.hashes)
            weighed = by_bin[bins] != 0
            keys, counts = np.unique(words.row_of()[weighed] * BINS + bins[weighed], return_counts=True)
            row = keys // BINS
            parts = _strength(counts, np.diff(words.first)[row]) * by_bin[keys % BINS]
            found[words.row : words.row + words.rows] = np.bincount(row, parts, words.rows)
        return pa.array(_chance(found + constant))

    return F.arrow_udf(score, "double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of fitting: a fifth of all, by a checksum of the id.  A null id is fitted."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of each document, learnt from the labels of documents that are not held out.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    score = toxicity_scorer(docs, labels)
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more; columns are kept.

    ``labelled_docs`` holds the texts that ``labels`` speaks of.
    """
    return docs.where(toxicity_scorer(labelled_docs, labels)("text") < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document in ``documents``, learnt from ``labels``."""
    return toxicity_scores(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def _bins(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BINS - 1)).astype(np.int64)


def _packed_counts(texts: pa.Array) -> pa.Array:
    """For each text, the bins of its words and how many words fall in each, as 32-bit numbers."""
    out = []
    for words in split_words(texts, PLAIN):
        out += [
            np.stack(np.unique(_bins(words.hashes[a:b]), return_counts=True)).astype(np.uint32).tobytes()
            for a, b in zip(words.first, words.first[1:])]
    return pa.array(out, pa.binary())


def _strength(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How strongly a word that occurs ``counts`` times speaks in a text of so many ``words``."""
    return 2 * np.log1p(counts) / np.log1p(words)


def _chance(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))


def _fit(texts: list[np.ndarray], labels: np.ndarray, steps: int = 100) -> tuple[np.ndarray, float]:
    """Weight of each bin, and the constant, after Adam steps over all texts."""
    toxic, clean = labels.sum(), len(labels) - labels.sum()
    if not toxic:
        return np.zeros(BINS), -np.inf
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [t.shape[1] for t in texts])
    bins, counts = np.concatenate(texts, axis=1)
    x = _strength(counts, np.array([t[1].sum() for t in texts])[row]).astype(np.float32)
    in_toxic, in_all = np.bincount(bins, labels[row], BINS), np.bincount(bins, minlength=BINS)
    share = toxic / len(labels)
    odds = np.log((in_toxic + share / 2) / (toxic + 0.5) * (clean + 0.5) / (in_all - in_toxic + (1 - share) / 2 + 1e-9))
    odds[in_all < LEAST_TEXTS] = 0
    keep = odds[bins] != 0
    row, x = row[keep], x[keep]
    used, at = np.unique(bins[keep], return_inverse=True)
    odds = odds[used]
    swaps = _swap_slope(used, at, x, len(texts))
    x *= odds[at]
    w = np.append(np.ones(len(used)), np.log((toxic + 0.5) / (clean + 0.5)))
    mean, square = np.zeros(len(w)), np.zeros(len(w))
    for step in range(1, steps + 1):
        wrong = (_chance(np.bincount(row, x * w[at], len(texts)) + w[-1]) - labels) / len(texts)
        slope = np.bincount(at, x * wrong[row], len(used)) + 1e-5 * w[:-1] + odds * swaps(odds * w[:-1])
        slope = np.append(slope, wrong.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    weights = np.zeros(BINS)
    weights[used] = odds * w[:-1]
    return weights, float(w[-1])


def _swap_slope(used: np.ndarray, at: np.ndarray, strength: np.ndarray, texts: int):
    """The slope of the swap penalty: for each mention, its score change against every other term and none."""
    terms = np.unique(_bins(np.concatenate([w.hashes for w in split_words(pa.array(IDENTITY_TERMS), PLAIN)])))
    terms = np.flatnonzero(np.isin(used, terms))
    mentions = np.bincount(at, strength**2, len(used))[terms] * (SWAP_PENALTY / texts)

    def slope(w: np.ndarray) -> np.ndarray:
        out = np.zeros(len(w))
        own = w[terms]
        out[terms] = mentions * own
        if len(terms):
            change = own[:, None] - own[None, :]
            out[terms] += ((mentions[:, None] + mentions[None, :]) * change).sum(axis=1) / len(terms)
        return out

    return slope
