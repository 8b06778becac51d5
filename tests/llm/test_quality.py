"""Quality rules: counts against plain loops, and verdicts on text that diverges from its language."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from slipwatch.llm.quality import jensen_shannon, judge_quality

SCHEMA = "doc_id long, text string, lang string, kept string, n_words string"
COMMON = "the of and to in is that it was for with as on be at by this are from or".split()


def prose(rng, count):
    """Made-up prose: half common words, half rare ones, in sentences."""
    words = [rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choices("abcdefgilmnoprstu", k=7)) for _ in range(count)]
    return " ".join(w + "." if i % 12 == 11 else w for i, w in enumerate(words))


def counts(text):
    """The plain counts of one text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    clean = [prose(rng, rng.choice([60, 200, 900])) for _ in range(60)]
    noisy = [re.sub(r" ", lambda _: rng.choice(["### ", "%%% ", "&&& "]), prose(rng, 200)) for _ in range(3)]
    menus = [" | ".join("".join(rng.choices("abcdefgilmnoprstu", k=7)) for _ in range(150)) for _ in range(3)]
    odd = [None, "", " \n\t\n ", "short text", "a b c " * 40, "a\n\na\n a\na\r\na", "é ü\x0bx\x85y 中文 \U0001F600 <#>", "x" * 100_000,
           "\n".join(["the same line of text, again and again"] * 30), prose(rng, 60_000), clean[0]]
    return clean, noisy, menus, odd


def test_counts_and_verdicts(spark, texts):
    clean, noisy, menus, odd = texts
    everything = clean + noisy + menus + odd
    docs = spark.createDataFrame([(i, t, None if t in odd[:3] else "en", "x", "y") for i, t in enumerate(everything)], SCHEMA).repartition(3)
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(rows) == len(everything)
    for i, text in enumerate(everything):
        row = rows[i]
        assert tuple(row)[1:6] == counts(text), text and text[:50]
        assert row.base_failed == (row.n_words < 50 or row.n_repeat_words > 0.5 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert all(rows[i].kept for i in range(len(clean)))
    diverging = [rows[i] for i in range(len(clean), len(clean) + len(noisy) + len(menus))]
    assert not any(r.kept or r.base_failed for r in diverging)
    assert all(r.class_distance > 0.3 for r in diverging[:3]) and all(r.word_distance > 0.45 for r in diverging[3:])


def test_each_language_has_its_own_reference(spark):
    rng = random.Random(4)
    english = [prose(rng, 300) for _ in range(20)]
    other = [t.translate(str.maketrans("abcdefghijklmnopqrstuvwxyz", "бцдефгхийклмнопярстувшчызж")) for t in english]
    rows = [(i, t, "en", "", "") for i, t in enumerate(english)] + [(100 + i, t, "xx", "", "") for i, t in enumerate(other)]
    rows.append((200, other[0][::-1], "en", "", ""))
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(200) and all(kept.values())


def test_no_documents(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []


def test_distance():
    p, q = np.array([[0.5, 0.5, 0], [1, 0, 0]]), np.array([[0.5, 0.5, 0], [0, 0.5, 0.5]])
    assert jensen_shannon(p, q).tolist() == [0, 1]
