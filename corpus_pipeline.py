"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and sharded.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that the stage before it kept, and returns
documents again; the last one returns their places on the shards.  ``run`` writes each stage's result to
the shared folder before the next one reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipwatch.llm.decontamination import drop_contaminated
from slipwatch.llm.mixing import mix_sources
from slipwatch.llm.near_duplicates import drop_near_duplicates
from slipwatch.llm.sharding import assign_shards
from slipwatch.llm.toxicity import drop_toxic
from slipwatch.session import new_work_dir


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    labelled = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), labelled)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mix_sources(docs)


def place(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of each document of the mix."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", keep_civil),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_unseen),
    ("mixing", mix),
    ("sharding", place),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
