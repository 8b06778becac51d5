"""Placing documents on shards by a hierarchical weighted hash tree.

A document descends from region to rack to shard.  At each level every branch draws a number from the document's id,
scaled by the weight of the branch, and the smallest draw wins.  A branch's draw depends on nothing else, so
changing weights moves documents only into or out of the branches that changed.  New shards are added as a
region of their own: they take documents, and no document moves between old shards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipwatch.session import checkpoint_root

#: Region, rack and weight by shard.
Tree = Mapping[int, tuple[str, str, float]]

SHARDS = 24


def even_tree(shards: int = SHARDS, racks: int = 3, per_rack: int = 4) -> Tree:
    """Equal shards, filled into racks of ``per_rack`` and regions of ``racks``."""
    return {i: (f"region{i // (racks * per_rack)}", f"rack{i // per_rack % racks}", 1.0) for i in range(shards)}


def grown_tree(tree: Tree, more: int = 1) -> Tree:
    """``tree`` with shards of average weight in a new region."""
    first, weight = max(tree) + 1, sum(w for *_, w in tree.values()) / len(tree)
    return dict(tree) | {i: (f"added{first}", "rack0", weight) for i in range(first, first + more)}


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that a key descends to.  Equal keys meet in one shard; nulls do, too."""
    branches: dict[str, dict[str, float]] = {}
    for shard, (region, rack, weight) in tree.items():
        for parent, child in (("", region), (region, f"{region}/{rack}"), (f"{region}/{rack}", str(shard))):
            children = branches.setdefault(parent, {})
            children[child] = children.get(child, 0.0) + weight
    known = F.create_map(*[
        x for parent, children in branches.items()
        for x in (F.lit(parent), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in children.items()]))])

    def draw(branch: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(F.coalesce(key.cast("string"), F.lit("")), branch["name"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(chance) / branch["weight"]).alias("draw"), branch["name"].alias("name"))

    at = F.lit("")
    for _ in range(3):
        at = F.array_min(F.transform(known[at], draw))["name"]
    return at.cast("int")


def assign_shards(docs: DataFrame, tree: Tree | None = None) -> DataFrame:
    """The shard of each document, its place there, and where it would be with one more shard.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text, 0 if null, and 8 for the id),
    ``text_crc32`` (of an empty text if null), ``law`` (always ``key``: the id and the tree decide), ``shard``, ``slot``
    (0, 1, ... within the shard) and ``grown_shard``.
    """
    checkpoint_root(docs.sparkSession)
    tree = tree or even_tree()
    text = F.coalesce("text", F.lit(""))
    # Once written, the partitions keep their rows, so places can be counted partition by partition.
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown_tree(tree)).alias("grown_shard")).checkpoint()
    placed = placed.withColumns({"part": F.spark_partition_id(), "nth": F.monotonically_increasing_id()})
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("nth"))
    return placed.withColumn("own", own).join(parts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("earlier") + F.col("own") - 1).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document in ``documents``."""
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
