"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from slipwatch.llm import spelling
from slipwatch.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected_variants(words):
    n = {w: c for w, c in Counter(w for w in words if w is not None).items() if len(w) >= 5 and c >= 3}
    close = {w: [v for v in n if near(v, w)] for w in n}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] >= 2 * n[word]:
            form[word] = best
    rows = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n[word], len(close[word]), n.get(form.get(word))))
    return rows


@pytest.fixture(scope="module")
def words():
    """Made-up words with typos, ties, chains of forms, very long words and letters of other scripts."""
    rng = random.Random(3)
    words = []
    for stem in ["letter", "tattle", "hassle", "radial", "élevé", "ÿÿÿÿÿ", "слово", "a" * 5000, "\U0001F600" * 6]:
        for _ in range(25):
            typo, at = list(stem), rng.randrange(len(stem))
            typo[at : at + rng.randrange(2)] = rng.choice(["", "e", "t", "x", "é"])
            words += ["".join(typo)] * rng.randrange(1, 9)
        words += [stem] * rng.randrange(1, 90)
    chain = "abcdefghijklmnop"
    for i in range(8):  # each word is near the next one, which occurs twice as often
        words += [chain[: 5 + i]] * (3 * 2**i)
    return words + [None] * 9 + [""] * 9 + ["four"] * 9 + ["single", "twice", "twice"]


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 3])
def test_variants_equal_comparison_of_all_pairs(spark, words, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    table = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, root string").repartition(3)
    rows = [tuple(r) for r in spelling_variants(table).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected_variants(words)
    assert max(len(r[2]) for r in rows if r[0] == "abcde") == 12


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants(empty).collect() == []


def test_letter_runs(spark):
    texts = ["Das HAUS-haus, ÄÖ İx\x00don't 12ab", None, "", " \n", "É" * 3 + "ÿZ×÷Ā" + "q" * 40_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    runs = sorted(tuple(r) for r in letter_runs(docs).collect())
    assert runs == sorted([(0, w) for w in ["das", "haus", "haus", "ÄÖ", "x", "don", "t", "ab"]] + [(4, "ÉÉÉÿz×÷"), (4, "q" * 40_000)])
