"""Prepare a corpus of documents for training.

The stages run in order; each takes what the one before it kept and returns
documents with unchanged columns.  The last adds the number of the shard.

* ``quality``: drop short and repetitive documents.
* ``near_duplicates``: keep one document of every group of similar ones.
* ``decontamination``: drop documents that hold a benchmark item.
* ``mixing``: take each source as often as its share of the mix asks for.
* ``sharding``: put documents into shards of nearly equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.llm import decontamination, mixing, near_duplicates, repetition, sharding
from plantpulse.session import new_run_dir
from plantpulse.sinks.tables import stage
from plantpulse.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return repetition.drop_repetitive(docs)


def dedupe(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return sharding.with_shard(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", dedupe),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
