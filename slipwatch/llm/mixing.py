"""Mixing sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but no more than its words times the most epochs
allowed.  What capped sources leave over goes to the others by weight.  A source's target is then met by
whole repetitions of all its documents and one fractional repetition: documents in a seeded order until
the target is reached, the last of them cut to fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipwatch.session import checkpoint_root

#: Weights of the sources, in the order of their names, null last; they repeat.
WEIGHTS = (5, 2, 1)
#: Size of the mix against the size of all documents.
SHARE = 1.5
MAX_EPOCHS = 2
SEED = 17
_WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source's seeded order that are summed up before single documents are looked at.
_SLICE_BITS = 12
#: Sources up to this number are broadcast to the documents; more are joined by a shuffle.
_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source, from rows with ``source`` and ``size``.

    Sources are few rows; only they are ranked, not their documents.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    every = F.array(*map(F.lit, weights))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(every, (F.row_number().over(names) - 1) % len(weights)).cast("double"))
    # A source is capped if the water rises above its cap when all that fill up earlier are capped.
    cap = F.col("source_size") * F.lit(float(epochs))
    fills = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, everything = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumns({"cap": cap, "level": level}).withColumn("capped", F.expr("cap / weight <= level"))
    # From the first source that is not capped on, the level only falls; there it is right.
    level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return sources.select(
        "source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight")).alias("target"))


def mixing_plan(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes of each document.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (its words; 0 for a null text), ``source_size``,
    ``target`` (words the mix takes of its source) and ``taken`` (words it takes of this document, repeats counted).
    Equal rows are taken alike.  ``options`` are those of ``source_targets``.
    """
    sized = _sized(docs).checkpoint()
    return _with_taken(sized, sized, options).select("doc_id", "size", "source_size", "target", "taken")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated as often as the plan takes them, with the same columns.

    A document taken in part comes last and is cut after the words taken; ``n_chars``, if there, follows.
    """
    rule = _sized(docs).drop("doc_id").checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), *_size_and_draw("source"))
    whole = F.floor(F.expr("taken / size")).cast("int")
    copies = F.expr("transform(sequence(1, whole + if(part > 0, 1, 0)), i -> if(i > whole, part, 0L))")
    rows = _with_taken(rows, rule, options).where("taken > 0").withColumns({"whole": whole, "part": F.expr("taken % size")})
    rows = rows.select("doc", F.explode(copies).alias("part"))
    start = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*" + _WORD), 0), 1, F.col("part").cast("int")), "")
    text = F.when(F.col("part") > 0, start).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document in ``documents``."""
    return mixing_plan(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _size_and_draw(source: str) -> list:
    return [
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), "doc_id", "text").alias("draw"),
    ]


def _sized(docs: DataFrame) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    return docs.select("doc_id", *_size_and_draw("source"))


def _with_taken(rows: DataFrame, sized: DataFrame, options: dict) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``taken``, by rules learnt from ``sized``."""
    targets = source_targets(sized, **options).withColumns({
        "whole": F.expr("if(source_size > 0, floor(target / source_size), 0)"),
        "wanted": F.expr("cast(round(target) as bigint)")}).withColumn("wanted", F.expr("wanted - whole * source_size"))
    targets = targets.withColumn("key", _key()).checkpoint()
    # First the slice of the seeded order in which a source's fractional repetition ends, then the draw.
    piece = F.shiftright("draw", 64 - _SLICE_BITS)
    slices = sized.withColumns({"key": _key(), "slice": piece}).groupBy("key", "slice").agg(F.sum("size").alias("size"))
    ends = _end(slices, targets.select("key", "wanted"), "slice")
    draws = sized.withColumns({"key": _key(), "slice": piece}).join(ends.select("key", "slice", "left"), ["key", "slice"])
    draws = draws.groupBy("key", "draw").agg(F.sum("size").alias("size"), F.count("*").alias("ties"))
    last = _end(draws, ends.select("key", F.col("left").alias("wanted")), "draw")
    rules = targets.join(last.select("key", F.col("draw").alias("last"), F.expr("left div ties").alias("part")), "key", "left").drop("source")
    if targets.count() <= _BROADCAST_SOURCES:
        rules = F.broadcast(rules)
    extra = F.expr("case when last is null then 0 when draw < last then size when draw = last then part else 0 end")
    return rows.withColumn("key", _key()).join(rules, "key").withColumn("taken", F.col("whole") * F.col("size") + extra)


def _key():
    """A source's name as a value that joins, null too."""
    return F.struct(F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"))


def _end(parts: DataFrame, wanted: DataFrame, order: str) -> DataFrame:
    """Of each source's parts in order, the one in which the wanted size is reached, and what is left for it."""
    before = Window.partitionBy("key").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(wanted, "key").where(
        "before < wanted and before + size >= wanted").withColumn("left", F.expr("wanted - before"))
