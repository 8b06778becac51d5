"""The corpus operators against brute-force versions and on odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slipwatch.llm import lines as line_search
from slipwatch.llm import repeated_passages
from slipwatch.llm.decontamination import benchmark_passages, closest_match, drop_contaminated
from slipwatch.llm.fm_index import FMIndex
from slipwatch.llm.licenses import license_notices
from slipwatch.llm.lines import repeated_lines
from slipwatch.llm.mixing import mix_sources, mixing_plan
from slipwatch.llm.near_duplicates import aligned_similarity, drop_near_duplicates, near_duplicate_classes
from slipwatch.llm.neighbors import nearest_neighbors
from slipwatch.llm.repeated_passages import drop_repeated_passages
from slipwatch.llm.sharding import assign_shards
from slipwatch.llm.toxicity import drop_toxic, toxicity_scores
from slipwatch.llm.urls import judge_pages

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, size string, row string"


def make_docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, count, vocabulary=400):
    return [f"w{min(rng.randrange(vocabulary), rng.randrange(vocabulary))}" for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, loops, odd white space, nulls and a very long text."""
    rng = random.Random(5)
    base = [prose(rng, rng.choice([3, 30, 60, 200])) for _ in range(40)]
    near = [list(b) for b in base[:15]]
    for words in near:
        words[len(words) // 2] = "changed"
    passage = prose(rng, 50)
    shared = [prose(rng, 20) + passage + prose(rng, 20) for _ in range(4)]
    texts = [" ".join(w) for w in base + near + shared] + [" ".join(base[3])] * 3
    texts += [None, None, "", "", " \n\t ", "one", "again " * 90, "a b " * 60, "é ü\x0bx  y", " ".join(prose(rng, 30_000))]
    return texts


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("index_words", [repeated_passages.INDEX_WORDS, 200, 0])
def test_repeated_passages_equal_brute_force(spark, texts, monkeypatch, index_words):
    monkeypatch.setattr(repeated_passages, "INDEX_WORDS", index_words)
    seen: dict = {}
    for text in texts:
        words = words_of(text)
        for i in range(len(words) - 34):
            seen[tuple(words[i : i + 35])] = seen.get(tuple(words[i : i + 35]), 0) + 1
    expected = []
    for i, text in enumerate(texts):
        words = words_of(text)
        gone = {j for s in range(len(words) - 34) if seen[tuple(words[s : s + 35])] > 1 for j in range(s, s + 35)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        expected.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert sorted(map(tuple, drop_repeated_passages(make_docs(spark, texts)).collect())) == expected


def test_passage_shared_by_many_documents_is_not_indexed_whole(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join(f"a{n}x{i}" for i in range(30)) + f" {passage} " + " ".join(f"b{n}x{i}" for i in range(30)) for n in range(300)]
    indexed, repeats = spark.sparkContext.accumulator(0), repeated_passages._repeats

    def counted(batches, window):
        batches = list(batches)
        indexed.add(sum(b.num_rows for b in batches))
        return repeats(iter(batches), window)

    monkeypatch.setattr(repeated_passages, "_repeats", counted)
    monkeypatch.setattr(repeated_passages, "INDEX_WORDS", 5000)
    got = drop_repeated_passages(make_docs(spark, texts)).collect()
    assert {(r.n_words, r.n_removed) for r in got} == {(100, 40)}
    assert indexed.value < 100


def test_fm_index_counts_every_sequence():
    rng = np.random.default_rng(1)
    segments = [rng.integers(0, 4, rng.integers(1, 12)).astype(np.uint64) for _ in range(30)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in segments])])
    index = FMIndex(np.concatenate(segments), first)
    for _ in range(300):
        wanted = rng.integers(0, 4, rng.integers(1, 5)).astype(np.uint64)
        low, high = np.array([0]), np.array([index.size])
        for word in wanted[::-1]:
            low, high = index.extend(np.searchsorted(index.words, [word]) + 1, low, high)
        times = sum((s[i : i + len(wanted)] == wanted).all() for s in segments for i in range(len(s) - len(wanted) + 1))
        assert high[0] - low[0] == times


def test_near_duplicates(spark, texts):
    docs = make_docs(spark, texts)
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert len(classes) == len(texts)

    def shingles(text):
        words = words_of(text)
        return np.array([hash(tuple(words[i : i + 5])) & (1 << 62) - 1 for i in range(max(1, len(words) - 4))], np.uint64)

    for i, one in enumerate(texts):
        for j in range(i):
            if one is None or texts[j] is None:
                assert classes[i] != classes[j]
            elif one == texts[j] or words_of(one) and words_of(texts[j]) and aligned_similarity(shingles(one), shingles(texts[j]), 0.8) >= 0.8:
                assert classes[i] == classes[j]
            elif not set(shingles(one).tolist()) & set(shingles(texts[j]).tolist()):
                assert classes[i] != classes[j]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({classes[i] for i in classes})


def test_near_duplicates_within_a_large_template_family(spark):
    """Texts about 0.7 similar to each other share buckets; pairs 0.9 similar among them are still found."""
    rng = random.Random(12)
    template, texts = [f"t{i}" for i in range(204)], []
    for i in range(300):
        words = list(template)
        for at in rng.sample(range(0, 200, 5), 7):
            words[at] = f"own{i}x{at}"
        twin = list(words)
        twin[rng.randrange(20, 180)] = f"twin{i}"
        texts += [" ".join(words), " ".join(twin)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(make_docs(spark, texts)).collect()}
    assert sum(classes[i] == classes[i + 1] for i in range(0, len(texts), 2)) == 300
    assert len(set(classes.values())) > 200


def test_alignment_counts_matches_in_order():
    x = np.arange(100, dtype=np.uint64)
    assert aligned_similarity(x, np.delete(x, [10, 50]), 0.8) == pytest.approx(98 / 100)
    assert aligned_similarity(x, np.roll(x, 50), 0.8) < 0.8


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(8)
    item = prose(rng, 40, 4000)
    edited = list(item)
    edited[7], edited[20:21] = "other", []
    half = item[:18]
    docs = make_docs(spark, [" ".join(prose(rng, 50) + x + prose(rng, 50)) for x in (item, edited, half, [])] + [None, "", ", ".join(item).upper()])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.edits) for r in benchmark_passages(docs, items).collect()}
    assert found == {(0, 7, 50, 0), (1, 7, 50, 2), (6, 7, 0, 0)}
    assert [r.doc_id for r in drop_contaminated(docs, items).orderBy("doc_id").collect()] == [2, 3, 4, 5]
    assert drop_contaminated(docs, items.limit(0)).count() == 7


def test_closest_match_equals_dynamic_programming():
    rng = random.Random(2)
    for _ in range(500):
        wanted, text = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (9, 20))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(wanted):
            new = [i + 1]
            for j, y in enumerate(text):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        assert closest_match(wanted, text, 99)[2] == min(row)


def test_neighbors_find_nine_in_ten_and_rank_exactly(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 64)) * rng.choice([1.0, 1.3], (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 64), (9002, [float("nan")] * 64), (9003, [None] * 64), (9004, [1.0]), (9005, [float("inf")] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = nearest_neighbors(table, table.where("vec_id % 50 = 0"), 20).collect()
    assert len(got) == 30 * 20 and max(r.vec_id for r in got) < 9000
    hits = 0
    for query in range(0, 1500, 50):
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & {m[1] for m in mine})
        assert [m[2] for m in mine] == pytest.approx(sorted((scores[m[1]] for m in mine), reverse=True))
    assert hits >= 0.9 * 600
    assert nearest_neighbors(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("lengths", ["one long row", "widely spread"])
def test_neighbors_of_uneven_lengths(spark, lengths):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors *= np.where(np.arange(4000) == 7, 100, 1)[:, None] if lengths == "one long row" else np.exp(rng.normal(size=(4000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found: dict = {}
    for r in nearest_neighbors(table, table.where("vec_id % 40 = 0"), 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 4000, 40):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & found[query])
    assert hits >= 0.9 * 20 * 100


def test_mix_meets_targets(spark, texts):
    docs = make_docs(spark, texts)
    plan = {r.doc_id: r for r in mixing_plan(docs).collect()}
    assert len(plan) == len(texts) and all(0 <= r.taken <= 2 * r.size for r in plan.values())
    sources = {i: None if i % 5 == 4 else f"s{i % 3}" for i in plan}
    total = 0
    for source in set(sources.values()):
        own = [plan[i] for i in plan if sources[i] == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        total += own[0].target
    assert total == pytest.approx(1.5 * sum(r.size for r in plan.values()))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    taken: dict = {}
    for r in mixed.collect():
        assert texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(words_of(r.text))
    assert taken == {i: r.taken for i, r in plan.items() if r.taken}
    assert mixing_plan(docs.limit(0)).count() == 0


def test_licenses(spark):
    texts = ["Released under the MIT License. mit-license, MIT\nLicence", "GNU General Public License, v3; Apache  LICENSE", None, "",
             "permission is hereby granted, free of charge, to any other person obtaining a copy of this software", "general public"]
    got = {r.doc_id: r for r in license_notices(make_docs(spark, texts + [texts[0]])).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (9, 2, 3, 5, "mit")
    assert got[6][1:] == got[0][1:]
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 1, 5, "apache,gpl")
    assert got[2][1:] == got[3][1:] == (0, 0, None, None, "", "", 0.0)
    assert (got[4].base_labels, got[4].labels) == ("", "mit") and 0.8 <= got[4].score < 1
    assert got[5].labels == ""


def test_similar_licenses_are_told_apart(spark):
    kinds = ["BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
    texts = [f"Some text. Licensed under CC {kind} 4.0. More text." for kind in kinds]
    texts += ["Licensed under CC BY 4.0, pictures licensed under CC BY-NC 4.0", "MIT License. Licensed under CC BY-SA 4.0"]
    got = {r.doc_id: r.labels for r in license_notices(make_docs(spark, texts)).collect()}
    assert [got[i] for i in range(8)] == [f"cc-{kind.lower()}" for kind in kinds] + ["cc-by,cc-by-nc", "cc-by-sa,mit"]


def test_lines_equal_brute_force(spark):
    rng = random.Random(4)
    lines = [prose(rng, rng.choice([1, 2, 7, 8, 9, 15]), 9) for _ in range(30)]
    for words in lines[:20]:
        changed = list(words)
        at = rng.randrange(len(changed))
        changed[at : at + 1] = rng.choice([[], ["new"], ["new", changed[at]]])
        lines.append(changed)
    rng.shuffle(lines)
    texts = ["\n".join(" ".join(x) for x in lines[i : i + 6]) for i in range(0, len(lines), 6)] + [None, "", "\n \n", " w1 w2\nw1 w2 "]

    def same(a, b):
        if a == b:
            return True
        if max(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
            return False
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        return row[-1] <= 1

    seen, expected = [], {}
    for i, text in enumerate(texts):
        expected[i] = []
        for no, line in enumerate(text.split("\n") if text is not None else []):
            if words := line.split():
                if any(same(words, other) for other in seen):
                    expected[i].append(no)
                seen.append(words)
    got = repeated_lines(make_docs(spark, texts)).collect()
    assert {r.doc_id: r.removed for r in got} == expected
    assert all(r.n_removed == len(r.removed) and r.n_lines == len(texts[r.doc_id].split("\n") if texts[r.doc_id] is not None else []) for r in got)


def test_lines_with_one_edit_anywhere_repeat(spark):
    texts, gone = [], set()
    for n in (7, 8, 9, 16, 17, 31):
        line = [f"w{n}x{i}" for i in range(n)]
        others = [line[:i] + ["new"] + line[i:] for i in range(n + 1)]  # an added word
        if n >= 8:
            others += [line[:i] + line[i + 1 :] for i in range(n)] + [line[:i] + ["other"] + line[i + 1 :] for i in range(n)]
        gone |= set(range(len(texts) + 1, len(texts) + 1 + len(others)))
        far = line[1:-1] + ["two", "more"] + ["words"]
        texts += map(" ".join, [line, *others, far])
    got = repeated_lines(make_docs(spark, texts)).where("n_removed > 0").collect()
    assert {r.doc_id for r in got} == gone


def test_lines_that_meet_no_other_one_are_not_moved(spark, monkeypatch):
    monkeypatch.setattr(line_search, "MARKS", 1 << 10)
    rows, wanted = spark.range(10000).selectExpr("id", "xxhash64(id) key"), spark.range(0, 10000, 100).selectExpr("xxhash64(id) key")
    found = line_search._marked(rows, F.col("key"), wanted)
    ids = {r.id for r in found.collect()}
    assert ids >= set(range(0, 10000, 100)) and len(ids) < 200
    # The result is gathered from lines that were picked before any shuffle, however large the tables are.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repeated_lines(make_docs(spark, ["a line\na line", "another"]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"Exchange hashpartitioning\(id#[^\n]*\n[^\n]*Project[^\n]*\n([^\n]*(Project|Filter)[^\n]*\n)*[^\n]*BroadcastHashJoin", plan), plan


def test_lines_are_the_same_when_all_hashes_are_marked(spark, monkeypatch):
    rng = random.Random(8)
    texts = ["\n".join(" ".join(prose(rng, 9, 3)) for _ in range(4)) for _ in range(60)]
    expected = sorted(repeated_lines(make_docs(spark, texts)).collect())
    monkeypatch.setattr(line_search, "MARKS", 1)
    assert sorted(repeated_lines(make_docs(spark, texts)).collect()) == expected


def test_toxicity_is_learnt_and_names_of_groups_are_not(spark):
    # Made-up sentences: "vile" marks toxic ones, and some sentences of both kinds mention a group.
    rng = random.Random(6)
    texts, toxic = [], []
    for i in range(400):
        words = prose(rng, 30, 60)
        toxic.append(int(i % 4 == 0))
        words[5:5] = ["vile", "vile"] * toxic[-1] + (["muslim"] if toxic[-1] and i % 8 == 0 else [])
        texts.append(" ".join(words))
    neutral = " ".join(prose(rng, 30, 60) + ["muslim"])
    docs = make_docs(spark, texts + [neutral, None, ""])
    labels = spark.createDataFrame(list(enumerate(toxic)) + [(401, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    held = [r for r in got.values() if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == toxic[r.doc_id] for r in held) >= 0.97 * len(held)
    assert got[400].predicted == 0 and all(0 <= r.score <= 1 for r in got.values())
    assert drop_toxic(docs, labels, docs).columns == docs.columns
    assert all(r.score == 0 for r in toxicity_scores(docs, labels.limit(0)).collect())


def test_shards(spark, texts):
    docs = make_docs(spark, texts * 3 + [None]).selectExpr("if(doc_id % 50 = 3, null, doc_id) doc_id", "text", "size")
    rows = assign_shards(docs).collect()
    assert len(rows) == docs.count()
    for shard in range(24):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    assert assign_shards(docs.limit(0)).count() == 0


def test_page_verdicts(spark):
    link = '<a href="https://bad.example.com/x">'
    pages = [
        (1, "https://Www.Example.org/es/1?x", None), (2, "http://example.org/en/12#a", ""), (3, "http://a.example.org", ""),
        (4, "http://bad.example.com/de/1", ""), (5, "http://friend.example.net/1", link), (6, None, None), (7, "no scheme", ""),
        (8, "http://org.example.net/es/", ""), (9, "http://x.org/en/1/://b", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got == {
        1: ("www.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("a.example.org", "", None, got[3][3]), 4: ("bad.example.com", "/de/1", "com/de/", "block"),
        5: ("friend.example.net", "/1", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("org.example.net", "/es/", None, "allow"), 9: ("x.org", "/en/1/://b", "org/", "allow")}
