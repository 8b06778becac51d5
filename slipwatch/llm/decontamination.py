"""Benchmark decontamination by pigeonhole edit matching.

A test item of ``n`` words may appear in a document with up to ``n // 5`` word edits.  Cut into one piece
more than that, at least one piece of it must appear unchanged.  Each place where a piece starts is then
checked with Myers' bit-parallel edit distance over words.  Words are compared without ASCII case and
punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructType

from slipwatch.llm.words import gram_hashes, split_words

#: A piece has at least so many words, or the whole item if that is shorter; short items get fewer edits for it.
PIECE_WORDS = 4
#: Characters of test items looked for in one pass over the documents; more items take more passes.
BLOCK_CHARS = 16_000_000

#: Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
PLAIN = np.array([b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)
PLAIN[ord("A") : ord("Z") + 1] += 32


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold a benchmark item, exactly or with few word edits.

    Returns ``doc_id``, ``first_word`` (from 0), ``item_id``, ``n_words`` and ``edits`` of each passage.  Documents
    without one, null texts and items without words give no row.  Each repeated row counts for itself.
    """
    found = [
        docs.select("doc_id", F.explode(find("text")).alias("hit")).select("doc_id", "hit.*")
        for find in _finders(benchmark)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item.  Null texts stay, and columns are kept."""
    for find in _finders(benchmark):
        docs = docs.where(F.coalesce(F.size(find("text")), F.lit(0)) <= 0)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``documents`` that hold an item of ``benchmark``."""
    return benchmark_passages(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def _finders(benchmark: DataFrame) -> Iterator:
    """One function for each block of test items, from a text column to the passages found in it."""
    kind = StructType().add("first_word", LongType()).add("item_id", benchmark.schema["item_id"].dataType)
    kind = ArrayType(kind.add("n_words", LongType()).add("edits", LongType()))
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    ids, texts, chars, any_yet = [], [], 0, False
    for row in items.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        chars += len(row.text)
        if chars >= BLOCK_CHARS:
            yield F.arrow_udf(_Items(ids, texts, kind).search, kind)
            ids, texts, chars, any_yet = [], [], 0, True
    if ids or not any_yet:
        yield F.arrow_udf(_Items(ids, texts, kind).search, kind)


class _Items:
    """Test items as word hashes, with an index of their pieces."""

    def __init__(self, ids: list, texts: list[str], kind: ArrayType):
        self.kind = to_arrow_type(kind)
        words = [
            w.hashes[a:b] for w in split_words(pa.array(texts, pa.string()), PLAIN) for a, b in zip(w.first, w.first[1:])]
        self.items = [(i, w) for i, w in zip(ids, words) if len(w)]
        pieces: dict[int, list] = {}
        for at, (_, w) in enumerate(self.items):
            size = min(PIECE_WORDS, len(w))
            count = self.budget(len(w)) + 1
            for piece in range(count):
                offset = piece * len(w) // count
                key = gram_hashes(w[offset : offset + size], np.array([0, size]), size)[1][0]
                pieces.setdefault(size, []).append((key, at, offset))
        #: By piece length: sorted hashes, their items and offsets, and the low 16 bits that occur.
        self.pieces = {}
        for size, rows in pieces.items():
            rows.sort()
            keys = np.array([r[0] for r in rows], np.uint64)
            seen = np.zeros(1 << 16, bool)
            seen[keys & np.uint64(0xFFFF)] = True
            self.pieces[size] = keys, np.array([r[1:] for r in rows]), seen

    @staticmethod
    def budget(n: int) -> int:
        """Word edits allowed in an item of ``n`` words."""
        return max(0, min(n // 5, n // PIECE_WORDS - 1))

    def search(self, texts: pa.Array) -> pa.Array:
        """For each text, the passages that hold an item, in text order; of overlapping ones, the closest."""
        found: list[list] = [[] for _ in range(len(texts))]
        for words in split_words(texts.fill_null(""), PLAIN):
            row_of, spots = words.row_of(), set()
            for size, (keys, owners, seen) in self.pieces.items():
                at, grams = words.grams(size)
                at = at[likely := seen[grams & np.uint64(0xFFFF)]]
                low, high = (np.searchsorted(keys, grams[likely], side) for side in ("left", "right"))
                for i in np.flatnonzero(high > low):
                    for item, offset in owners[low[i] : high[i]].tolist():
                        spots.add((int(row_of[at[i]]), item, int(at[i]) - offset))
            hits = set()
            for row, item, start in spots:
                wanted = self.items[item][1]
                budget = self.budget(len(wanted))
                begin = max(start - budget, int(words.first[row]))
                end = min(start + len(wanted) + budget, int(words.first[row + 1]))
                if hit := closest_match(wanted.tolist(), words.hashes[begin:end].tolist(), budget):
                    first, last, edits = hit
                    hits.add((row, item, edits, begin + first - int(words.first[row]), last - first))
            taken: dict[tuple, list] = {}
            for row, item, edits, first, count in sorted(hits):
                if all(first >= b or first + count <= a for a, b in taken.setdefault((row, item), [])):
                    taken[row, item].append((first, first + count))
                    found[words.row + row].append((first, self.items[item][0], count, edits))
        names = "first_word", "item_id", "n_words", "edits"
        return pa.array([[dict(zip(names, hit)) for hit in sorted(hits, key=lambda h: h[0])] for hits in found], self.kind)


def closest_match(wanted: list[int], text: list[int], budget: int) -> tuple[int, int, int] | None:
    """Bounds in ``text`` of the passage closest to ``wanted``, and its edit distance; none beyond ``budget``.

    The distance counts inserted, deleted and replaced values (Myers 1999); the first such passage wins.
    """
    edits, last = min(((d, i) for i, d in enumerate(_distances(wanted, text, True))))
    if edits > budget:
        return None
    back = _distances(wanted[::-1], text[:last][::-1], False)
    return last - min((d, i) for i, d in enumerate(back))[1], last, edits


def _distances(wanted: list[int], text: list[int], anywhere: bool) -> Iterator[int]:
    """Edit distance of ``wanted`` to the text that ends at each place and starts ``anywhere`` or at 0."""
    places: dict[int, int] = {}
    for i, value in enumerate(wanted):
        places[value] = places.get(value, 0) | 1 << i
    full, top = (1 << len(wanted)) - 1, 1 << len(wanted) >> 1
    up, down, score = full, 0, len(wanted)
    yield score
    for value in text:
        same = places.get(value, 0)
        across = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(across | up)), up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | (not anywhere)) & full, fall << 1 & full
        same |= down
        up, down = fall | (full & ~(same | rise)), rise & same
        yield score
