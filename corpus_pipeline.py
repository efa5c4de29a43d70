"""From raw documents to shards of a training corpus, stage by stage.

Each stage takes what the one before it kept, and is written as a table
before the next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import contamination, language, mixing, sharding, simhash
from tillroll.llm.jobs import SHARDS
from tillroll.llm.samples import fold
from tillroll.sources import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text that a labelled language can be found for: all that have a letter."""
    return language.in_known_language(docs, language.train(docs.where(fold("doc_id", 4) != 2)))


def single_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_copies(docs, words=4, max_distance=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return contamination.uncontaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix of weighted sources takes them."""
    return mixing.mixed_documents(docs, mixing.cycled_weights(docs))


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [("language", known_languages), ("near_duplicates", single_copies), ("benchmarks", without_benchmarks),
          ("mix", mixed_sources), ("shards", sharded)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``.

    The stages' tables lie in a new folder beside the session's checkpoints,
    or in the warehouse where no checkpoint folder is set.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
