"""Finding license notices by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined with the word pairs of known templates.  Pairs that
match in the same order lie on one diagonal (place in the text less place in the template) and vote for it.  A
full diagonal is the template word for word.  Neighbouring diagonals, as left by an inserted or missing word, are
merged and count from a share of the template on.  Where notices overlap, only the one found most fully counts, so a
notice is not taken for a similar one of another license.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices that may be worded a little differently (at most 60 words each).
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under cc by 4 0": "cc-by",
    "all rights reserved": "proprietary",
}
#: Share of a notice's word pairs that must be found.
LEAST_SHARE = 0.8
#: Diagonals at most so far apart belong to one notice.
DRIFT = 2
#: What parts the words of a lower-case text; splitting there is far quicker than matching each word.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licenses that each document names.

    Words are runs of ASCII letters and digits and of non-ASCII characters, without case.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (the first and last such
    place, from 0; else null), ``base_labels`` (of phrases), ``labels`` (of phrases and notices) and ``score`` (the best share
    of a template found).  A null text is empty.
    """
    spark, digest = docs.sparkSession, F.unhex(F.md5("text")).alias("digest")
    templates = spark.createDataFrame(
        [(i, at, f"{a} {b}", len(text.split()) - 1, label, i < len(phrases))
         for i, (text, label) in enumerate([*phrases.items(), *notices.items()])
         for at, (a, b) in enumerate(zip(text.split(), text.split()[1:]))],
        "template int, at int, pair string, pairs int, label string, exact boolean",
    ).withColumn("hash", F.xxhash64(F.split("pair", " ")[0], F.split("pair", " ")[1])).drop("pair")

    words = docs.where("text is not null").select(digest, F.array_remove(F.split(F.lower("text"), _BETWEEN), "").alias("words"))
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    # The templates are a fixed list, so they are small enough for every task.
    votes = words.select("digest", F.posexplode(pairs).alias("place", "hash")).join(F.broadcast(templates), "hash")
    # Votes are bits, so that equal texts, which share a digest, count once.
    diagonals = votes.withColumn("diagonal", F.expr("place - at")).groupBy("digest", "template", "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes"), F.min("place").alias("begin"), F.max("place").alias("end"), *[F.first(c).alias(c) for c in ("pairs", "label", "exact")])
    order = Window.partitionBy("digest", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(DRIFT), F.lit(True))
    spans = diagonals.withColumn("far", far.cast("int")).withColumn("span", F.sum("far").over(order)).groupBy(
        "digest", "template", "span").agg(
        F.min("diagonal").alias("start"), F.bit_count(F.bit_or("votes")).alias("votes"),
        F.min("begin").alias("begin"), F.max("end").alias("end"), *[F.first(c).alias(c) for c in ("pairs", "label", "exact")])
    spans = spans.withColumn("share", F.expr("votes / pairs")).where(F.expr(f"share >= if(exact, 1, {LEAST_SHARE})"))

    def names(labels):
        return F.array_join(F.array_sort(labels), ",")

    def base(value: str):
        return F.when(F.col("exact"), F.col(value))

    found = spans.groupBy("digest").agg(
        F.count(base("start")).alias("n_base"), F.min(base("start")).cast("bigint").alias("first_word"),
        F.max(base("start")).cast("bigint").alias("last_word"), F.collect_set(base("label")).alias("base"),
        F.collect_list(F.when(~F.col("exact"), F.struct("share", "pairs", "begin", "end", "label"))).alias("notices"),
        F.max("share").alias("score"))
    # From the best notice down, each one stays unless it overlaps a better one that stays.
    best = F.expr("""aggregate(sort_array(notices, false), slice(notices, 1, 0), (kept, x) -> if(
        exists(kept, y -> y.begin <= x.end and x.begin <= y.end and (y.share > x.share or y.pairs > x.pairs)),
        kept, concat(kept, array(x))))""")
    found = found.withColumn("base_labels", names("base")).withColumn(
        "labels", names(F.array_union("base", F.transform(best, lambda notice: notice["label"]))))
    count = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("bigint")
    return docs.select("doc_id", digest, F.coalesce(count, F.lit(0)).alias("n_words")).join(found, "digest", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document in ``documents`` names."""
    return license_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
