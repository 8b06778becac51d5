"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from slipwatch.llm import phrases
from slipwatch.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, w1 string, n int"


def expected_collocations(rows, least, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts: dict = {}
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        frequent = {phrase: c for phrase, c in f.items() if len(phrase) > 1 and c >= least}
        inner = {p[i:j] for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and c >= f[p[i:j]]}
        ranked = []
        for phrase, a in frequent.items():
            if phrase not in inner:
                score, _, left, right = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with set phrases, loops, odd white space and marks, nulls and a very long text."""
    rng = random.Random(6)

    def text(count):
        words = []
        while len(words) < count:
            words += rng.choice([["New", "york", "city"], ["in", "spite", "of", "the", "é"], ["a"], ["b"], ["c"], [f"w{rng.randrange(60)}"]])
        return "".join(w + rng.choice([" ", " ", " ", "\t", ", ", "\n", ".", "\x0b", " "]) for w in words)

    texts = [(text(rng.randrange(80)), rng.choice(["en", "en", "de", None])) for _ in range(150)]
    texts += [("loop " * 300, "en"), (text(40_000), "de"), (None, "en"), ("", "en"), (" .\n, ", "fr"), (None, "xx")]
    return [(i, t, lang, "x", 1) for i, (t, lang) in enumerate(texts)]


@pytest.mark.parametrize("bits", [phrases.FILTER_BITS, 64])
def test_collocations_equal_a_count_of_every_phrase(spark, rows, monkeypatch, bits):
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(tuple(r) for r in collocations(docs, least=4, top=150).collect()) == expected_collocations(rows, 4, 150)


def test_states_may_span_batches(spark, rows):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        got = collocations(spark.createDataFrame(rows, SCHEMA), least=4, top=10**6).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, got)) == expected_collocations(rows, 4, 10**6)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
