"""Grouping the spelling variants of a corpus' words.

Words are arranged in a trie by how often each of a few letter groups occurs in them, one group a level.  An edit
changes such counts very little: a replaced letter adds one to a group and takes one from another, a left-out letter
only takes one.  A depth-first search therefore carries a surplus and a deficit of one each, and gives up a branch as
soon as they are spent.  Words in the leaves that it reaches are verified letter by letter.

The first levels of the trie are spread over the cluster: each subtree is one group of rows, and a word is
sent to all subtrees within its budget.  Subtrees of many words are split into blocks, which are searched one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipwatch.llm.words import range_hashes
from slipwatch.session import new_work_dir

#: Letters counted together, one group a level; all others are counted on the last level.
LETTER_GROUPS = ["e", "a", "tn", "io", "hs", "rd", "l"]
#: Levels of the trie that are spread over the cluster.
SPREAD_LEVELS = 3
#: Words of a subtree that one task holds at a time.
BLOCK_WORDS = 500_000
#: Search states and letters that a task works on at a time.
_STATES, _LETTERS = 1 << 18, 1 << 22

#: What parts words; a class that lists ranges is matched far quicker than one that excludes them.
_BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts of ``docs``, with A-Z lower-cased: ``doc_id`` and ``word``.

    Letters are A-Z, a-z and the code points from U+00C0 to U+00FF.  A null or empty text has none.
    """
    runs = docs.select("doc_id", F.explode(F.split("text", _BETWEEN)).alias("word")).where("word != ''")
    # Only words with letters beyond ASCII need the slower way, which leaves those letters as they are.
    plain = F.octet_length("word") == F.length("word")
    return runs.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _UPPER.lower())))


def spelling_variants(words: DataFrame, least_letters: int = 5, least_times: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of each distinct word in column ``word``, which has one row per occurrence.

    Words count if they have ``least_letters`` code points and occur ``least_times``.  Two are near if they differ by one
    inserted, deleted or replaced code point.  The form of a word is its most frequent near word (ties: the first in code-point
    order), if that occurs at least ``ratio`` times as often.  Returns ``word``, ``form``, ``root`` (the
    end of the chain of forms, or the word itself), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``.
    Null words do not count, other columns are ignored, and no words give an empty table.
    """
    spark, folder = words.sparkSession, new_work_dir(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= least_times).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    near = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    counted.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    return forms.join(_roots(forms, folder), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root`` of all words with a form.  Each step doubles the length of chain that a link skips."""
    spark = forms.sparkSession
    links, step = forms.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    while True:
        links.write.parquet(f"{folder}/links-{step}")
        links = spark.read.parquet(f"{folder}/links-{step}")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step += 1


def near_words(counted: DataFrame) -> DataFrame:
    """All pairs of near words among the distinct words of ``counted`` (``word``, ``n``), in both directions.

    Returns ``word``, ``near`` and ``near_n``.
    """
    placed = counted.select("word", "n").mapInArrow(_subtrees, "subtree bigint, asking boolean, word string, n bigint")
    sizes = placed.where("not asking").groupBy("subtree").count()
    # At most one subtree per BLOCK_WORDS words is that large, so this table is small.
    large = sizes.where(F.col("count") > BLOCK_WORDS).select("subtree", F.ceil(F.col("count") / BLOCK_WORDS).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    held = F.array(F.pmod(F.xxhash64("word"), blocks))
    dealt = placed.join(F.broadcast(large), "subtree", "left").withColumn(
        "block", F.explode(F.when(F.col("asking"), F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(held))).drop("blocks")
    # The words of a block come before those that ask for near ones, so only the former are held in memory.
    return dealt.repartition("subtree", "block").sortWithinPartitions("subtree", "block", "asking").groupBy("subtree", "block").applyInArrow(
        _search_block, "word string, near string, near_n bigint")


class LetterTrie:
    """A trie of words by their letter-group counts."""

    def __init__(self, words: pa.Array):
        self.letters, self.first, counts = _letter_counts(words)
        self.base = _base(counts)
        self.levels, node = _arranged(counts)
        length = np.diff(self.first)
        self.leaf_length = np.zeros(len(self.levels[-1]), np.int64)
        self.leaf_length[node] = length
        # A word with one edit still has the same first or the same second half, so leaves are ordered by each half.
        middle = self.first[:-1] + length // 2
        self.halves = []
        for start, end in ((self.first[:-1], middle), (middle, self.first[1:])):
            keys = _in_leaf(range_hashes(self.letters, start, end), node)
            order = np.argsort(keys)
            self.halves.append((keys[order], order))

    def near(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (index in ``words``, index in the trie) of words with one letter replaced, or left out in the trie's."""
        letters, first, counts = _letter_counts(words)
        member = _arranged(counts)[1]
        order = np.argsort(member, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(member))])
        vectors = counts[order[bounds[:-1]]]
        found = [(np.zeros(0, np.int64),) * 2]
        for vector, leaf in self._leaves(vectors):
            at, word = _ranges(bounds[vector], bounds[vector + 1])
            found += self._verified(letters, first, order[word], leaf[at])
        return tuple(np.concatenate(side) for side in zip(*found))

    def _leaves(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Depth-first search from all ``vectors`` at once: pairs of a vector and a leaf within its budget."""
        every = np.arange(len(vectors))
        stack = [(0, every, np.zeros_like(every), np.ones_like(every), np.ones_like(every))]
        while stack:
            level, vector, node, surplus, deficit = stack.pop()
            if len(vector) > _STATES:
                half = len(vector) // 2
                stack += [(level, *(s[part] for s in (vector, node, surplus, deficit))) for part in (slice(half), slice(half, None))]
                continue
            if level == len(self.levels):
                # A surplus without a deficit leads to longer words, which find this one themselves.
                fits = surplus >= deficit
                yield vector[fits], node[fits]
                continue
            steps = []
            for change in (-1, 0, 1):
                count = vectors[vector, level] + change
                able = np.flatnonzero((count >= 0) & (count < self.base) & (surplus >= change) & (deficit >= -change))
                key = node[able] * self.base + count[able]
                child = np.minimum(np.searchsorted(self.levels[level], key), len(self.levels[level]) - 1)
                hit = self.levels[level][child] == key
                able, child = able[hit], child[hit]
                steps.append((vector[able], child, surplus[able] - (change > 0), deficit[able] - (change < 0)))
            stack.append((level + 1, *(np.concatenate(s) for s in zip(*steps))))

    def _verified(self, letters, first, word, leaf) -> list[tuple[np.ndarray, np.ndarray]]:
        """Near words among the pairs of a word and a leaf."""
        found, length = [], self.leaf_length[leaf]
        half = length // 2
        begin, end = first[word], first[word + 1]
        middle = (begin + half, end - (length - half))
        for side, (start, stop) in enumerate(((begin, middle[0]), (middle[1], end))):
            keys, order = self.halves[side]
            wanted = _in_leaf(range_hashes(letters, start, stop), leaf)
            pair, at = _ranges(np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right"))
            other = order[at]
            # Only the halves that may differ are left to compare.
            mine, its = (begin, self.first[other]) if side else (stop, self.first[other] + half[pair])
            size = half[pair] if side else (length - half)[pair]
            extra = (end - begin - length)[pair]
            shared, near = one_edit_apart(letters, mine[pair], self.letters, its, size, extra)
            if side:  # pairs with the same first half are known already
                near &= shared < size
            found.append((word[pair[near]], other[near]))
        return found


def one_edit_apart(letters, start, others, others_start, size, extra) -> tuple[np.ndarray, np.ndarray]:
    """Compares runs of ``size + extra`` letters with runs of ``size`` others, where ``extra`` is 0 or 1.

    Returns how many letters are shared at the start, and whether exactly one is replaced or added.
    """
    shared, near = np.zeros(len(size), np.int64), np.zeros(len(size), bool)
    order, at = np.argsort(size), 0
    while at < len(order):
        # Runs of similar length are compared together, in pieces of bounded memory.
        some = order[at : at + _LETTERS // 16]
        some = some[: max(1, _LETTERS // (int(size[some[-1]]) + 1))]
        at += len(some)
        length, width = size[some], np.arange(int(size[some[-1]]) + 1)
        inside, ends = width < length[:, None], []
        for mine, its, way in ((start[some], others_start[some], width),
                               (start[some] + (length + extra[some] - 1), others_start[some] + (length - 1), -width)):
            same = letters.take(mine[:, None] + way, mode="clip") == others.take(its[:, None] + way, mode="clip")
            ends.append(np.argmin(inside & same, axis=1))
        shared[some] = ends[0]
        near[some] = np.where(extra[some] == 0, ends[0] + ends[1] == length - 1, ends[0] + ends[1] >= length)
    return shared, near


def _letter_counts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, where each word starts (and the last one ends), and letter-group counts."""
    values = words.to_pylist()
    letters = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    groups = np.full(129, len(LETTER_GROUPS))
    for i, group in enumerate(LETTER_GROUPS):
        groups[[ord(letter) for letter in group]] = i
    levels = len(LETTER_GROUPS) + 1
    places = np.repeat(np.arange(len(values)) * levels, lengths) + groups[np.minimum(letters, 128)]
    return letters, np.concatenate([[0], np.cumsum(lengths)]), np.bincount(places, minlength=len(values) * levels).reshape(-1, levels)


def _base(counts: np.ndarray) -> int:
    """What a trie's node numbers are multiplied by, so that the count of the next level can be added."""
    return int(counts.max(initial=0)) + 2


def _arranged(counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The nodes of each level of a trie of these rows, as parent and count in one number, and the leaf of each row."""
    levels, node, base = [], np.zeros(len(counts), np.int64), _base(counts)
    for level in range(counts.shape[1]):
        children, node = np.unique(node * base + counts[:, level], return_inverse=True)
        levels.append(children)
    return levels, node


def _in_leaf(hashes: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    return hashes + leaf.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``low`` to before ``high``, each with the index of its range."""
    sizes = high - low
    which = np.repeat(np.arange(len(low)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[which]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its own subtree, and asking in all subtrees within its budget."""
    one = np.eye(SPREAD_LEVELS, dtype=np.int64)
    moves = [0 * one[0], *one, *-one, *(a - b for a in one for b in one if (a != b).any())]
    weights = np.random.default_rng(1).integers(-1 << 62, 1 << 62, SPREAD_LEVELS)
    for batch in batches:
        counts = _letter_counts(batch.column("word"))[2][:, :SPREAD_LEVELS]
        for i, move in enumerate([moves[0], *moves]):
            able = np.flatnonzero((counts + move >= 0).all(axis=1))
            rows = batch.take(pa.array(able))
            yield pa.record_batch({
                "subtree": pa.array((counts[able] + move) @ weights), "asking": pa.array(np.full(len(able), i > 0)),
                "word": rows.column("word"), "n": rows.column("n")})


def _search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of all that ask, among the words of one block, which come first."""
    held, trie = [], None
    for batch in batches:
        asking = batch.column("asking")
        asked = batch.filter(asking)
        if trie is None:
            held.append(batch.filter(pc.invert(asking)))
            if not asked.num_rows:
                continue
            block = pa.Table.from_batches(held).combine_chunks()
            if not block.num_rows:
                return
            names, times = (pa.concat_arrays(block.column(c).chunks) for c in ("word", "n"))
            trie = LetterTrie(names)
        mine, other = trie.near(asked.column("word"))
        length = np.diff(trie.first)
        back = pc.utf8_length(asked.column("word")).to_numpy(zero_copy_only=False)[mine] > length[other]
        word, near = asked.take(pa.array(mine)), pa.record_batch({"word": names.take(pa.array(other)), "n": times.take(pa.array(other))})
        yield pa.record_batch({"word": word.column("word"), "near": near.column("word"), "near_n": near.column("n")})
        word, near = word.filter(pa.array(back)), near.filter(pa.array(back))
        yield pa.record_batch({"word": near.column("word"), "near": word.column("word"), "near_n": word.column("n")})
