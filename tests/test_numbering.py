"""Distributed row numbers equal a brute-force numbering, also with one group holding most rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from slipwatch.operators.numbering import number_rows
from slipwatch.session import release_cached


def test_numbers_match_sorted_order_under_skew(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        rep = None if i % 17 == 0 else rnd.choice(["R1", "R2", "R017", "R017 "])
        rows.append((group, rep, i))
    df = spark.createDataFrame(rows, "grp string, rep string, pos long").repartition(5)
    out = number_rows(df, [F.col("rep").asc_nulls_last(), F.col("pos")], group=["grp"], partitions=7).collect()
    got = {(r.grp, r.pos): r.row_no for r in out}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is None, r[1] or "", r[2]))
        for k, r in enumerate(members, 1):
            expected[(g, r[2])] = k
    assert got == expected


def test_empty_input(spark):
    df = spark.createDataFrame([], "rep string, pos long")
    assert number_rows(df, ["pos"]).count() == 0


def test_numbers_hold_when_caches_are_released_before_the_action(spark):
    df = spark.range(300_000).selectExpr("hash(id) % 1000 as rep", "id as pos", "cast(id as string) as other").repartition(6)
    out = number_rows(df, ["rep", "pos"]).select("other", "row_no")
    release_cached()
    assert out.agg(F.count("*"), F.countDistinct("row_no"), F.min("row_no"), F.max("row_no")).first()[:] == (300_000, 300_000, 1, 300_000)
