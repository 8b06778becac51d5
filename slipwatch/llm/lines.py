"""Removing lines that repeat an earlier line, also if one word differs.

Lines count as equal up to one word replaced, added or left out, if the longer has at least eight words.  Each one is turned into its
deletion neighbourhood: the line itself and the line without each of its words in turn, as hashed keys.
Lines that share a key are within one edit, and only the earliest place under each key is passed on, so no
pairs of lines are ever listed.  Most lines meet no other one.  Hashes alone tell which do, and only the texts of those move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slipwatch.session import new_work_dir

#: Lines that are both shorter must be equal.
EDIT_WORDS = 8
#: Groups of 64 bits that mark wanted hashes.  A large input marks more of them, never more than these.
MARKS = 1 << 20


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of each document that repeat an earlier one.

    Earlier means a smaller doc_id, or the same one and a smaller line number.  Words are parted by single spaces,
    outer white space does not count, and blank lines never repeat.  Returns one row per row of ``docs``: ``doc_id``, ``n_lines``,
    ``n_removed`` and ``removed`` (line numbers from 0, in order).  A null text has no lines.  Rows with the same
    doc_id and text get the same result.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "lines")
    rows = docs.select("doc_id", F.unhex(F.md5("text")).alias("digest"), F.split("text", "\n").alias("lines"))
    places = rows.select("doc_id", "digest", F.posexplode("lines").alias("no", "line"))
    places = places.withColumn("line", _trimmed("line")).where("line != ''").withColumn("code", F.xxhash64("line"))

    # Only lines that occur again or share a half with another one can be removed anywhere.
    halves = _with_halves(places)
    keys = halves.select("half.key", F.when(F.col("half.words") == 0, F.xxhash64("doc_id", "no")).otherwise(F.col("code")).alias("owner"))
    keys.groupBy("key").agg((F.min("owner") != F.max("owner")).alias("more")).where("more").select("key").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    found = _marked(halves, F.col("half.key"), shared)
    found = found.select(_id(), F.struct("doc_id", "no").alias("place"), "code", "n", "half", F.when(F.col("half.words") > 0, F.col("line")).alias("line"))
    found.groupBy("id").agg(
        F.min("place").alias("place"), F.max("place").alias("last"), F.first("code").alias("code"), F.first("n").alias("n"), F.max("line").alias("line"),
        F.collect_set(F.when(F.col("half.words") > 0, F.col("half"))).alias("halves")).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    lines.join(_earliest_near(lines.where("line is not null"), shared), "id", "left").select(
        "id", "code", F.least("place", F.coalesce("near", "place")).alias("first"), "last").where("last > first").write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    gone = _marked(places, F.col("code"), first.select(F.col("code").alias("key"))).select(
        "digest", F.struct("doc_id", "no").alias("place"), _id()).join(first.select("id", "first"), "id").where("place > first").groupBy(
        F.col("place.doc_id").alias("at"), F.col("digest").alias("text")).agg(F.array_sort(F.collect_set("place.no")).alias("removed"))
    n_lines = F.greatest(F.coalesce(F.size("lines"), F.lit(0)), F.lit(0))
    return rows.select("doc_id", "digest", n_lines.cast("bigint").alias("n_lines")).join(
        gone, F.col("digest").eqNullSafe(F.col("text")) & F.col("doc_id").eqNullSafe(F.col("at")), "left",
    ).select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed"),
             F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document in ``documents`` that repeat an earlier line."""
    return repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _id() -> Column:
    return F.unhex(F.md5("line")).alias("id")


def _trimmed(line: str) -> Column:
    """The line without outer white space; most lines have none, which is cheaper to see than to strip."""
    outer = F.lit(False)
    for space in " \t\r":
        outer = outer | F.startswith(F.col(line), F.lit(space)) | F.endswith(F.col(line), F.lit(space))
    return F.when(outer, F.trim(line, F.lit(" \t\r"))).otherwise(F.col(line))


def _words(line: str, count: Column, start: bool = True) -> Column:
    """The first (or last) words of a line with single spaces."""
    return F.call_function("substring_index", F.col(line), F.lit(" "), count if start else -count)


def _half_words(m: Column) -> Column:
    """At most half of ``m`` words, and the same for most neighbouring ``m``: 3, 4, 6, 8, 11, 16 and so on."""
    return F.round(F.pow(F.lit(2.0), F.floor(2 * F.log2(m / 2)) / 2)).cast("int")


def _with_halves(places: DataFrame) -> DataFrame:
    """Each line with each ``half`` by which it meets others: itself (0 words), and its words before or after an edit.

    A line stands for itself and for a line one word shorter.
    """
    def half(words: str, front: bool) -> Column:
        return F.struct(F.xxhash64(F.lit(front), _words("line", F.col(words), front)).alias("key"), F.col(words).alias("words"), F.lit(front).alias("front"))

    whole = F.struct(F.col("code").alias("key"), F.lit(0).alias("words"), F.lit(True).alias("front"))
    places = places.withColumn("n", F.size(F.split("line", " ")))
    places = places.withColumns({
        "own": F.when(F.col("n") >= EDIT_WORDS - 1, _half_words(F.col("n"))),
        "less": F.when(F.col("n") >= EDIT_WORDS, _half_words(F.col("n") - 1))})
    halves = [F.when(F.col("own").isNotNull(), half("own", front)) for front in (True, False)]
    halves += [F.when(F.col("less") != F.col("own"), half("less", front)) for front in (True, False)]
    return places.withColumn("half", F.explode(F.array(whole, *halves))).where("half is not null").drop("own", "less")


def _marked(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """``rows`` whose hash is among the wanted ones, and a few others, found without moving the rows.

    Each wanted hash marks two bits of one group.
    """
    def group(key: Column) -> Column:
        return key.bitwiseAND(F.lit(MARKS - 1))

    def bit(key: Column, start: int) -> Column:
        place = F.shiftrightunsigned(key, start).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)

    def bits(key: Column) -> Column:
        return bit(key, 58).bitwiseOR(bit(key, 52))

    marks = wanted.groupBy(group(F.col("key")).alias("group")).agg(F.bit_or(bits(F.col("key"))).alias("marks"))
    return rows.join(F.broadcast(marks), group(key) == F.col("group")).where(F.col("marks").bitwiseAND(bits(key)) == bits(key)).drop("group", "marks")


def _earliest_near(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """``id`` and ``near``: the earliest place of a line within one edit, for lines that may have one.

    Lines first meet outside the place of the edit: by one half, then by all but a short span of the other half.
    Only those that meet take out each word of such a span, so a line of n words makes about the root of n keys.
    """
    halves = lines.select("code", "line", "n", F.explode("halves").alias("half")).select("code", "line", "n", "half.*").join(shared, "key")
    halves = halves.withColumn("m", F.explode(F.array("n", F.expr("n - 1")))).where((F.col("m") >= EDIT_WORDS - 1) & (_half_words(F.col("m")) == F.col("words")))
    halves = halves.withColumns({"start": F.expr("if(front, words, 0)"), "end": F.expr("if(front, m, m - words)")})
    spans = _meeting_spans(halves.withColumn("step", F.expr("int(ceil(sqrt(end - start)))")))
    # The longer line may have its extra word right after the span.
    spans = spans.groupBy("code").agg(F.collect_set(F.expr("sequence(start, end + n - m - 1)")).alias("spans"))
    left_out = F.array_distinct(F.flatten("spans"))
    met = lines.join(spans, "code").select("id", "place", "line", "n", F.explode(F.concat(F.array(F.lit(-1)), left_out)).alias("i"))
    before, after = _words("line", F.col("i")), _words("line", F.col("n") - 1 - F.col("i"), False)
    rest = F.concat_ws(" ", F.when(F.col("i") > 0, before), F.when(F.col("i") < F.col("n") - 1, after))
    # Without word i on both sides: a replaced word.  The whole line against one without a word: an added word.
    replaced = F.when((F.col("n") >= EDIT_WORDS) & (F.col("i") >= 0), F.xxhash64("i", rest))
    added = F.when(F.col("i") < 0, F.xxhash64(F.lit(-1), "line")).otherwise(F.xxhash64(F.lit(-1), rest))
    key = F.array(F.struct(replaced.alias("key"), F.lit(False).alias("cut")), F.struct(added.alias("key"), (F.col("i") >= 0).alias("cut")))
    keys = met.select("id", "place", F.explode(key).alias("key")).select("id", "place", "key.*").where("key is not null")
    # Two lines that both lost a word may differ in two places, so a cut line looks for whole ones only.
    first = keys.groupBy("key").agg(F.min("place").alias("any"), F.min(F.when(~F.col("cut"), F.col("place"))).alias("whole"))
    return keys.join(first, "key").groupBy("id").agg(F.min(F.when(F.col("cut"), F.col("whole")).otherwise(F.col("any"))).alias("near"))


def _meeting_spans(spans: DataFrame) -> DataFrame:
    """Spans of ``step`` words, cut from those given, outside which some other line reads the same."""
    cut = spans.withColumn("from", F.explode(F.expr("sequence(start, end - 1, step)"))).withColumn("to", F.expr("least(from + step, end)"))
    outside = F.xxhash64("m", "from", "to", _words("line", F.col("from")), _words("line", F.col("m") - F.col("to"), False))
    cut = cut.select("code", "n", "m", F.col("from").alias("start"), F.col("to").alias("end"), outside.alias("outside"))
    shared = cut.groupBy("outside").agg((F.min("code") != F.max("code")).alias("more")).where("more").select("outside")
    return cut.join(shared, "outside").drop("outside")
